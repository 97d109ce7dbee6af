"""Validate and deduplicate the append-only forecast log into one published value per forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline import schemas
from gustline.config import HORIZONS, STANDARD_AIR_DENSITY
from gustline.functions import clock
from gustline.functions.physics import power_density
from gustline.functions.sql import assign, between, to_aliased_columns
from gustline.functions.text import is_finite
from gustline.operators.joins import join_lookup

FORECAST_KEY = ("station_id", "model_version", "issue_time", "horizon_h")

PUBLISHED_FORECASTS: schemas.Schema = {
    "station_id": "string",
    "model_version": "bigint",
    "issue_time": "timestamp",
    "horizon_h": "int",
    "model_family": "string",
    "valid_time": "timestamp",
    "predicted_ms": "double",
    "predicted_potential_wm2": "double",
    "written_at": "timestamp",
}
REJECTED_FORECASTS: schemas.Schema = {**schemas.FORECAST_LOG, "reason": "string"}


def validate_forecast_log(
    forecast_log: DataFrame, model_versions: DataFrame
) -> DataFrame:
    """Add ``model_family`` and a rejection ``reason``, which is null for valid rows."""
    schemas.require_schema(forecast_log, schemas.FORECAST_LOG, "the forecast log")
    families = model_versions.select("model_version", "model_family")
    return join_lookup(
        forecast_log, families, "model_version", "station_id", "left"
    ).selectExpr(
        "*",
        f"""CASE
            WHEN model_family IS NULL THEN 'unregistered_version'
            WHEN NOT {between('horizon_h', min(HORIZONS), max(HORIZONS))} THEN 'bad_horizon'
            WHEN predicted_ms IS NULL OR NOT {is_finite('predicted_ms')} THEN 'bad_prediction'
        END AS reason""",
    )


def filter_rejected_forecasts(validated_log: DataFrame) -> DataFrame:
    return validated_log.filter("reason IS NOT NULL").selectExpr(*REJECTED_FORECASTS)


def filter_accepted_forecasts(validated_log: DataFrame) -> DataFrame:
    return validated_log.filter("reason IS NULL").drop("reason")


def deduplicate_forecasts(
    forecasts: DataFrame, air_density: float = STANDARD_AIR_DENSITY
) -> DataFrame:
    """Return the latest prediction per forecast key, floored at 0.

    Ties on ``written_at`` are broken by the highest prediction. The input may be accepted log
    rows, published forecasts or both. The max aggregation makes merging idempotent and independent
    of batch boundaries and order.
    """
    return (
        forecasts.groupBy(*FORECAST_KEY, "model_family")
        .agg(*to_aliased_columns(latest="max(struct(written_at, predicted_ms))"))
        .transform(
            assign,
            valid_time=clock.add_hours("issue_time", "horizon_h"),
            predicted_ms="greatest(0D, latest.predicted_ms)",
            written_at="latest.written_at",
        )
        .transform(with_predicted_potential, air_density)
        .selectExpr(*PUBLISHED_FORECASTS)
    )


def with_predicted_potential(
    forecasts: DataFrame, air_density: float = STANDARD_AIR_DENSITY
) -> DataFrame:
    """Add the wind power density at the predicted speed.

    This is an underestimate, as it omits the energy contributed by gusts and forecast error.
    """
    power_density_sql = power_density("predicted_ms", air_density)
    return assign(forecasts, predicted_potential_wm2=power_density_sql)
