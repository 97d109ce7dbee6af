"""Batch scoring with saved models. Never trains, and overwrites only its own version's output."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from gustline.config import HORIZONS, STANDARD_AIR_DENSITY
from gustline.forecasting.examples import EXAMPLE_KEY, build_model_inputs
from gustline.forecasting.models import predict
from gustline.forecasting.registry import ModelRegistry
from gustline.functions import clock
from gustline.functions.sql import (
    array_of,
    literal,
    to_aliased_columns,
    case_by_horizon,
)
from gustline.operators.publishing import with_predicted_potential
from gustline.operators.ranking import top_row_per_group
from gustline.operators.verification import (
    compute_error_metrics,
    compute_version_metrics,
)
from gustline.plans.merges import publish_forecasts
from gustline.schemas import FORECAST_LOG
from gustline.sources.tables import Table
from gustline.sources.warehouse import Warehouse


def latest_forecasts(
    warehouse: Warehouse,
    features: DataFrame,
    version: int,
    air_density: float = STANDARD_AIR_DENSITY,
) -> DataFrame:
    """Forecast every horizon from each station's latest hour that has all model features."""
    models = ModelRegistry(warehouse.models).load(version)
    latest = top_row_per_group(
        build_model_inputs(features), ["station_id"], ["issue_time DESC"]
    )
    inputs = latest.selectExpr("*", f"explode({array_of(HORIZONS)}) AS horizon_h")
    forecasts = predict(models, inputs).selectExpr(
        *EXAMPLE_KEY,
        "state",
        f"{clock.add_hours('issue_time', 'horizon_h')} AS valid_time",
        "prediction AS predicted_ms",
    )
    return write_version(
        warehouse.latest_forecasts,
        with_predicted_potential(forecasts, air_density),
        version,
    )


def publish_latest(
    warehouse: Warehouse,
    version: int,
    batch: int,
    air_density: float = STANDARD_AIR_DENSITY,
) -> None:
    """Publish a model version's stored ``latest_forecasts`` as one batch of the forecast log.

    The next scoring run overwrites those rows; published forecasts are retained for verification.
    """
    written_at = f"{literal(datetime.now(UTC))} AS written_at"
    forecast_log = warehouse.latest_forecasts.read_partitions([version]).selectExpr(
        "*", written_at
    )
    versions = ModelRegistry(warehouse.models).model_versions()
    publish_forecasts(
        warehouse, batch, forecast_log.select(*FORECAST_LOG), versions, air_density
    )


def verify_published(warehouse: Warehouse) -> DataFrame:
    """Write and return error metrics for published forecasts against hourly observations."""
    metrics = compute_version_metrics(
        warehouse.published.read(), warehouse.station_hourly.read_checked()
    )
    return warehouse.published_metrics.overwrite(metrics).read()


def build_daily_outlook(
    warehouse: Warehouse,
    examples: DataFrame,
    version: int,
    air_density: float = STANDARD_AIR_DENSITY,
) -> DataFrame:
    """Score examples issued at midnight and write the predictions, metrics and state averages.

    Returns the stored state outlook.
    """
    models = ModelRegistry(warehouse.models).load(version)
    family = case_by_horizon(
        {h: literal(model.family) for h, model in models.items()}, "string"
    )
    predictions = predict(models, examples.filter("hour_of_day = 0")).selectExpr(
        "*",
        f"{family} AS model_family",
        "label AS observed_ms",
        "prediction AS predicted_ms",
    )
    by_station = write_version(
        warehouse.station_outlook,
        with_predicted_potential(predictions, air_density),
        version,
    )
    errors = by_station.selectExpr("*", "predicted_ms - observed_ms AS error_ms")
    metrics = compute_error_metrics(
        errors,
        ["horizon_h", "model_family"],
        forecast_count="count(*)",
        verified_count="count(*)",
    )
    write_version(warehouse.outlook_metrics, metrics, version)
    by_state = by_station.groupBy(
        "state", "issue_time", "horizon_h", "valid_time", "model_family"
    )
    aggregations = to_aliased_columns(
        station_count="count(*)",
        observed_ms="avg(observed_ms)",
        predicted_ms="avg(predicted_ms)",
        predicted_potential_wm2="avg(predicted_potential_wm2)",
    )
    return write_version(warehouse.state_outlook, by_state.agg(*aggregations), version)


def write_version(table: Table, df: DataFrame, version: int) -> DataFrame:
    """Overwrite the table's partition for one model version and read it back."""
    table.overwrite_partition(
        version, df.selectExpr("*", f"{version:d}L AS model_version")
    )
    return read_version(table, version)


def read_version(table: Table, version: int) -> DataFrame:
    return table.read_partitions([version]).drop("model_version")
