"""Data quality queries for raw, decoded and cleaned reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.config import QualityGate, QualityPolicy
from gustline.functions.measurements import MEASUREMENT_NAMES
from gustline.operators import archive, episodes, gate, quality, raw_audit, sketches
from gustline.operators.summary import describe
from gustline.plans.dataset import Dataset
from gustline.sources.archive import blocks_from_table
from gustline.sources.tables import save


def report_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the availability of wind and optional fields by network and report type."""
    return raw_audit.profile_report_types(Dataset(spark, data_dir).observations)


def quality_gate_report(
    spark: SparkSession, data_dir: str, *, limits: QualityGate = QualityGate()
) -> DataFrame:
    """Run the metadata, archive and report quality checks required to overwrite the layers."""
    data = Dataset(spark, data_dir)
    lines = archive.sort_lines(blocks_from_table(data.table("archive_files")))
    return (
        gate.check_stations(data.table("station_history"), data.master, limits)
        .union(gate.check_archive(lines, limits))
        .union(gate.check_wind_reports(data.observations, QualityPolicy(), limits))
    )


def raw_report_quarantine(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Quarantine fields that fail to decode and write error counts by type."""
    data = Dataset(spark, data_dir, output_root)
    errors = save(
        raw_audit.find_decode_errors(data.observations), data.warehouse.field_quarantine
    )
    save(raw_audit.count_decode_errors(errors), data.warehouse.field_fault_counts)
    return errors


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lateness of each day's deliveries and count the past station-days they affect."""
    return raw_audit.compute_delivery_lateness(Dataset(spark, data_dir).observations)


def repeated_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with duplicate reports, either exact duplicates or conflicting versions."""
    return raw_audit.count_duplicate_reports(Dataset(spark, data_dir).observations)


def station_metadata_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting stations that are unlisted, out of scope, relocated or out of period."""
    data = Dataset(spark, data_dir)
    return raw_audit.find_metadata_conflicts(data.observations, data.stations)


def measurement_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each measurement's values that are valid, missing, rejected by flag or out of range."""
    return quality.build_quality_report(Dataset(spark, data_dir).bronze)


def quality_flag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile measurements by quality flag, to decide which flags to accept."""
    return quality.profile_quality_flags(Dataset(spark, data_dir).bronze)


def measurement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each cleaned measurement, with exact quartiles."""
    return describe(
        Dataset(spark, data_dir).silver, MEASUREMENT_NAMES, label="measurement"
    )


def station_year_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind data completeness per station-year, to assess suitability for modelling."""
    return quality.compute_station_year_completeness(Dataset(spark, data_dir).silver)


def station_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least six hours in each station's usable wind data."""
    return episodes.find_reporting_gaps(Dataset(spark, data_dir).hourly)


def stuck_wind_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find constant-speed runs of at least eight hours, a fault that flag and range checks miss."""
    return episodes.find_stuck_sensor_runs(Dataset(spark, data_dir).hourly)


def approx_measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each cleaned measurement per state."""
    return sketches.estimate_measurement_quantiles(Dataset(spark, data_dir).silver)


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting stations and station-hours, per year and overall."""
    return sketches.estimate_coverage_counts(Dataset(spark, data_dir).bronze)


def approx_frequent_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent values of each packed field, to detect sentinels and defaults."""
    return sketches.estimate_frequent_field_values(
        Dataset(spark, data_dir).observations
    )
