"""Publish and verify forecasts from earlier model runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import publishing, verification
from gustline.plans.dataset import Dataset
from gustline.plans.merges import split_by_time, publish_forecasts
from gustline.session import materialize

LOG_BATCH_STARTS = (datetime(2020, 1, 1),)


def _build_published_forecasts(data: Dataset) -> DataFrame:
    validated = publishing.validate_forecast_log(
        data.table("issued_forecasts"), data.table("model_versions")
    )
    return publishing.deduplicate_forecasts(
        publishing.filter_accepted_forecasts(validated)
    )


def forecast_version_publish(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Merge the forecast log in batches into a deduplicated table of published forecasts."""
    data = Dataset(spark, data_dir, output_root)
    versions = data.table("model_versions")
    batches = split_by_time(
        data.table("issued_forecasts"), "written_at", LOG_BATCH_STARTS
    )
    for batch_id, forecast_log in enumerate(batches, start=1):
        publish_forecasts(data.warehouse, batch_id, forecast_log, versions)
    return data.warehouse.published.read()


def forecast_error_metrics(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Verify published forecasts against observed wind and write error metrics by model version."""
    data = Dataset(spark, data_dir, output_root)
    metrics = verification.compute_version_metrics(
        _build_published_forecasts(data), data.hourly
    )
    return data.warehouse.published_metrics.overwrite(metrics).read()


def model_family_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three model families per horizon, using only the cases that all of them forecast."""
    data = Dataset(spark, data_dir)
    return verification.compare_model_families(
        _build_published_forecasts(data), data.hourly
    )


def forecast_skill_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's skill against a persistence baseline, by region and period."""
    data = Dataset(spark, data_dir)
    speeds = materialize(
        data.hourly.select("station_id", "hour_start", "state", "mean_speed_ms")
    )
    return verification.compute_skill_by_region(
        _build_published_forecasts(data), speeds
    )
