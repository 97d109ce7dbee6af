"""Build, refresh and profile the station master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import sites, station_profile, stations
from gustline.operators.ranking import top_n_rows
from gustline.operators.summary import describe
from gustline.plans.dataset import Dataset
from gustline.plans.merges import refresh_master
from gustline.sources.station_csv import read_station_history


def station_master_build(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the contiguous US stations as CSV; they define the scope of all downstream jobs."""
    data = Dataset(spark, data_dir, output_root)
    return data.warehouse.save_master(data.master)


def station_master_refresh(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the station master, apply the next metadata snapshot and return the change set."""
    data = Dataset(spark, data_dir, output_root)
    snapshot = read_station_history(spark, data.path("station_history_next"))
    data.warehouse.save_master(data.master)
    return refresh_master(data.warehouse, snapshot)


def station_master_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten master stations by ID, to spot-check a build."""
    return top_n_rows(Dataset(spark, data_dir).master, ["station_id"], 10)


def station_scope_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations remaining after each scope filter and reconcile with the master."""
    data = Dataset(spark, data_dir)
    return station_profile.build_scope_funnel(data.stations, data.master)


def master_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one monitoring row showing whether the scope funnel's count matches the master."""
    data = Dataset(spark, data_dir)
    return station_profile.reconcile_master(data.stations, data.master)


def station_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations excluded from the master, with their exclusion reasons."""
    return station_profile.find_exclusion_reasons(Dataset(spark, data_dir).stations)


def stations_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by station count."""
    return station_profile.top_values_by_station_count(
        Dataset(spark, data_dir).stations, "country_code", 10
    )


def stations_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 states by master station count."""
    return station_profile.top_values_by_station_count(
        Dataset(spark, data_dir).master, "state", 25
    )


def selected_state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count master stations per development state: all time, study years and development years."""
    return station_profile.compute_state_coverage(Dataset(spark, data_dir).master)


def project_window_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master stations whose period of record overlaps the study years."""
    return stations.filter_overlapping_years(Dataset(spark, data_dir).master)


def station_master_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for master station coordinates and begin and end years."""
    master = Dataset(spark, data_dir).master
    return describe(master, ["latitude", "longitude", "begin_year", "end_year"])


def coverage_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest years covered by any master station."""
    return station_profile.compute_coverage_extent(Dataset(spark, data_dir).master)


def station_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of master station begin and end years."""
    return station_profile.compute_year_histogram(Dataset(spark, data_dir).master)


def development_station_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 150 development stations, balanced across four states."""
    subset = stations.sample_development_stations(Dataset(spark, data_dir).master)
    return subset.select(
        "station_id", "state", "latitude", "longitude", "state_rank", "position"
    )


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group colocated master stations into sites to avoid double-counting renumbered stations."""
    return sites.group_colocated_stations(Dataset(spark, data_dir).master)
