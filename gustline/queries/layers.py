"""Build the bronze, silver and gold wind tables. Each job reads back the table it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import cleaning, wind
from gustline.plans.dataset import Dataset
from gustline.plans.layers import build_layers


def bronze_build(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Decode raw reports into typed measurements and flags, and write them partitioned by year."""
    data = Dataset(spark, data_dir, output_root)
    return data.warehouse.bronze.overwrite(data.bronze).read()


def silver_build(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write bronze, then clean it, filter to master stations and study years, and write silver."""
    data = Dataset(spark, data_dir, output_root)
    build_layers(data.warehouse, data.observations, data.master, data.config, "silver")
    return data.warehouse.silver.read()


def wind_report_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind power density for every report with a usable wind speed."""
    return wind.add_wind_potential(
        cleaning.usable_wind(Dataset(spark, data_dir).silver)
    ).select(
        "station_id",
        "observed_at",
        "state",
        "wind_type",
        "wind_direction_deg",
        "wind_speed_ms",
        "potential_wm2",
    )


def wind_station_hourly(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write wind, energy potential and related weather measurements per station and hour."""
    data = Dataset(spark, data_dir, output_root)
    return data.warehouse.station_hourly.overwrite(data.hourly).read()


def wind_station_daily(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write wind speed and energy potential per station and day."""
    data = Dataset(spark, data_dir, output_root)
    return data.warehouse.station_daily.overwrite(data.daily).read()


def wind_region_daily(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write wind speed and energy potential per state and day."""
    data = Dataset(spark, data_dir, output_root)
    return data.warehouse.region_daily.overwrite(wind.region_daily(data.daily)).read()


def wind_region_monthly(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write wind speed and energy potential per state and month."""
    data = Dataset(spark, data_dir, output_root)
    return data.warehouse.region_monthly.overwrite(
        wind.region_monthly(data.daily)
    ).read()
