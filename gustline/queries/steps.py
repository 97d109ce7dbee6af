"""Queries that run individual pipeline steps on their full input to inspect them in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.functions.measurements import MEASUREMENT_NAMES
from gustline.operators import cleaning, decoding, features, stations
from gustline.plans.dataset import Dataset
from gustline.schemas import DECODED_WEATHER

_REPORT_ID_COLUMNS = ("station", "date_text")


def _read_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_keys(Dataset(spark, data_dir).table("station_history"))


def station_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw USAF and WBAN codes and the derived station ID for each metadata row."""
    return _read_station_history(spark, data_dir).select("usaf", "wban", "station_id")


def station_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed station name, country and state for each metadata row."""
    stations_df = stations.station_text(_read_station_history(spark, data_dir))
    return stations_df.select("station_id", "station_name", "country_code", "state")


def station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric coordinates and elevation for each metadata row."""
    stations_df = stations.station_coordinates(_read_station_history(spark, data_dir))
    return stations_df.select("station_id", "latitude", "longitude", "elevation_m")


def station_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period of record for each metadata row as dates and years."""
    stations_df = stations.station_period(_read_station_history(spark, data_dir))
    return stations_df.select(
        "station_id", "begin_date", "end_date", "begin_year", "end_year"
    )


def drop_unlocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed metadata rows that have a station ID and coordinates, before deduplication."""
    history_df = Dataset(spark, data_dir).table("station_history")
    return stations.drop_missing_coordinates(stations.parse_station_records(history_df))


def latest_station_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the output of ``drop_unlocated``, keeping the latest record per station ID."""
    return stations.get_latest_station_records(drop_unlocated(spark, data_dir))


def in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations that pass the country filter."""
    return stations.filter_by_country(Dataset(spark, data_dir).stations)


def with_valid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations with non-zero latitude and longitude."""
    return stations.filter_valid_coordinates(Dataset(spark, data_dir).stations)


def outside_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations outside Alaska, Hawaii and the US territories."""
    return stations.exclude_states(Dataset(spark, data_dir).stations)


def in_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations within the contiguous US bounding box, regardless of country."""
    return stations.filter_by_bounding_box(Dataset(spark, data_dir).stations)


def with_known_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations with a known state."""
    return stations.filter_known_state(Dataset(spark, data_dir).stations)


def with_known_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations whose period of record has a known start and end."""
    return stations.filter_known_period(Dataset(spark, data_dir).stations)


def in_states_and_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return master stations that are eligible for the development subset."""
    return stations.filter_development_candidates(Dataset(spark, data_dir).master)


def core_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw reports against the core schema and select its columns."""
    return decoding.core_columns(Dataset(spark, data_dir).observations)


def observation_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed observation timestamp for each report."""
    parsed_df = decoding.observation_time(core_columns(spark, data_dir))
    return parsed_df.select(*_REPORT_ID_COLUMNS, "observed_at", "year")


def _decode_report_field(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    decoded_df = decoding.decode_fields(core_columns(spark, data_dir), [field])
    return decoded_df.select(
        *_REPORT_ID_COLUMNS,
        field,
        *(c for c in DECODED_WEATHER if c in decoded_df.columns),
    )


def decode_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw wind field with its decoded direction, type, speed and quality flags."""
    return _decode_report_field(spark, data_dir, "wnd")


def decode_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw air temperature field with its decoded value and quality flag."""
    return _decode_report_field(spark, data_dir, "tmp")


def decode_dew_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw dew point field with its decoded value and quality flag."""
    return _decode_report_field(spark, data_dir, "dew")


def decode_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw visibility field with its decoded value and quality flag."""
    return _decode_report_field(spark, data_dir, "vis")


def decode_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ceiling height field with its decoded value and quality flag."""
    return _decode_report_field(spark, data_dir, "cig")


def decode_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sea-level pressure field with its decoded value and quality flag."""
    return _decode_report_field(spark, data_dir, "slp")


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's unscaled integer measurements, replacing sentinel values with null."""
    unpacked_df = decoding.unpack_fields(core_columns(spark, data_dir))
    return decoding.null_sentinels(unpacked_df).select(
        *_REPORT_ID_COLUMNS, *MEASUREMENT_NAMES
    )


def standard_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the output of ``null_sentinels`` to degrees, m/s, degrees Celsius, metres and hPa."""
    scaled_df = decoding.standard_units(null_sentinels(spark, data_dir))
    return scaled_df.select(*_REPORT_ID_COLUMNS, *MEASUREMENT_NAMES)


def _select_measurements(reports: DataFrame) -> DataFrame:
    return reports.select("station_id", "observed_at", *MEASUREMENT_NAMES)


def apply_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's measurements with only the quality flag checks applied."""
    return _select_measurements(
        cleaning.apply_quality_flags(Dataset(spark, data_dir).bronze)
    )


def apply_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's measurements with only the range checks applied."""
    return _select_measurements(cleaning.apply_ranges(Dataset(spark, data_dir).bronze))


def usable_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned reports that have a wind speed, across all stations and years."""
    return _select_measurements(
        cleaning.usable_wind(cleaning.clean_reports(Dataset(spark, data_dir).bronze))
    )


def with_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return master stations' reports for all years, with name and location from the master."""
    dataset = Dataset(spark, data_dir)
    joined_df = cleaning.join_station_master(dataset.bronze, dataset.master)
    return joined_df.select(
        "station_id", "observed_at", *cleaning.STATION_DETAIL_COLUMNS
    )


def _read_hourly_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).hourly.select(
        "station_id", "hour_start", "mean_speed_ms"
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly wind speeds with 1-hour and 24-hour lag features."""
    return features.add_lag_features(_read_hourly_speeds(spark, data_dir))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly wind speeds with 6-hour and 24-hour rolling means and standard deviations."""
    return features.add_rolling_features(_read_hourly_speeds(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly wind speeds with hour-of-day, day-of-week and season features."""
    return features.calendar_features(_read_hourly_speeds(spark, data_dir))


def forecast_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly wind speeds with target values at horizons of 24, 48 and 72 hours."""
    return features.add_forecast_targets(_read_hourly_speeds(spark, data_dir))
