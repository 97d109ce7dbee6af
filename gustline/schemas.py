"""Schema definitions and validation for the input data and storage layers.

A schema is an ordered mapping of column names to Spark SQL type names.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Schema = dict[str, str]

# Maps the required station metadata CSV headers to column names.
HISTORY_HEADER = {
    "USAF": "usaf",
    "WBAN": "wban",
    "STATION NAME": "station_name",
    "CTRY": "ctry",
    "STATE": "state",
    "LAT": "lat",
    "LON": "lon",
    "ELEV(M)": "elev_m",
    "BEGIN": "begin_ymd",
    "END": "end_ymd",
}

# Maps the core archive CSV headers to column names.
ARCHIVE_HEADER = {
    "STATION": "station",
    "DATE": "date_text",
    "SOURCE": "source_code",
    "LATITUDE": "latitude",
    "LONGITUDE": "longitude",
    "ELEVATION": "elevation",
    "NAME": "station_name",
    "REPORT_TYPE": "report_type",
    "QUALITY_CONTROL": "quality_control",
    "WND": "wnd",
    "CIG": "cig",
    "VIS": "vis",
    "TMP": "tmp",
    "DEW": "dew",
    "SLP": "slp",
}

STATIONS: Schema = {
    "station_id": "string",
    "station_name": "string",
    "country_code": "string",
    "state": "string",
    "latitude": "double",
    "longitude": "double",
    "elevation_m": "double",
    "begin_date": "date",
    "end_date": "date",
    "begin_year": "int",
    "end_year": "int",
}

RAW_REPORTS: Schema = {
    "station": "string",
    "date_text": "string",
    "source_code": "string",
    "latitude": "double",
    "longitude": "double",
    "elevation": "double",
    "station_name": "string",
    "report_type": "string",
    "quality_control": "string",
    "wnd": "string",
    "cig": "string",
    "vis": "string",
    "tmp": "string",
    "dew": "string",
    "slp": "string",
}

DECODED_WEATHER: Schema = {
    "wind_direction_deg": "int",
    "wind_direction_qc": "string",
    "wind_type": "string",
    "wind_speed_ms": "double",
    "wind_speed_qc": "string",
    "temperature_c": "double",
    "temperature_qc": "string",
    "dew_point_c": "double",
    "dew_point_qc": "string",
    "visibility_m": "int",
    "visibility_qc": "string",
    "ceiling_height_m": "int",
    "ceiling_qc": "string",
    "sea_level_pressure_hpa": "double",
    "pressure_qc": "string",
}

BRONZE: Schema = {
    "station_id": "string",
    "observed_at": "timestamp",
    "year": "int",
    "source_code": "string",
    "latitude": "double",
    "longitude": "double",
    "elevation": "double",
    "station_name": "string",
    "report_type": "string",
    "quality_control": "string",
    **DECODED_WEATHER,
}

SILVER: Schema = {
    "station_id": "string",
    "observed_at": "timestamp",
    "year": "int",
    "report_type": "string",
    "station_name": "string",
    "state": "string",
    "latitude": "double",
    "longitude": "double",
    "elevation_m": "double",
    **DECODED_WEATHER,
}

STATION_HOURLY: Schema = {
    "station_id": "string",
    "hour_start": "timestamp",
    "state": "string",
    "year": "int",
    "report_count": "bigint",
    "mean_speed_ms": "double",
    "min_speed_ms": "double",
    "max_speed_ms": "double",
    "mean_potential_wm2": "double",
    "mean_direction_deg": "double",
    "temperature_c": "double",
    "dew_point_c": "double",
    "sea_level_pressure_hpa": "double",
    "visibility_m": "double",
    "ceiling_height_m": "double",
}

STATION_DAILY: Schema = {
    "station_id": "string",
    "obs_date": "date",
    "state": "string",
    "year": "int",
    "hour_count": "bigint",
    "report_count": "bigint",
    "mean_speed_ms": "double",
    "min_speed_ms": "double",
    "max_speed_ms": "double",
    "mean_potential_wm2": "double",
}

REGION_DAILY: Schema = {
    "state": "string",
    "obs_date": "date",
    "year": "int",
    "station_count": "bigint",
    "hour_count": "bigint",
    "mean_speed_ms": "double",
    "max_speed_ms": "double",
    "mean_potential_wm2": "double",
}

REGION_MONTHLY: Schema = {
    "state": "string",
    "month_start": "date",
    "year": "int",
    "station_count": "bigint",
    "day_count": "bigint",
    "station_day_count": "bigint",
    "mean_speed_ms": "double",
    "max_speed_ms": "double",
    "mean_potential_wm2": "double",
}

FEATURES: Schema = {
    "station_id": "string",
    "issue_time": "timestamp",
    "year": "int",
    "state": "string",
    "latitude": "double",
    "longitude": "double",
    "elevation_m": "double",
    "speed_ms": "double",
    "temperature_c": "double",
    "dew_point_c": "double",
    "sea_level_pressure_hpa": "double",
    "lag_1": "double",
    "lag_24": "double",
    "mean_6": "double",
    "std_6": "double",
    "mean_24": "double",
    "std_24": "double",
    "hour_of_day": "int",
    "day_of_week": "int",
    "season": "string",
    "target_24": "double",
    "target_48": "double",
    "target_72": "double",
}

FORECAST_LOG: Schema = {
    "station_id": "string",
    "model_version": "bigint",
    "issue_time": "timestamp",
    "horizon_h": "int",
    "predicted_ms": "double",
    "written_at": "timestamp",
}

LATEST_FORECASTS: Schema = {
    "station_id": "string",
    "horizon_h": "int",
    "state": "string",
    "issue_time": "timestamp",
    "valid_time": "timestamp",
    "predicted_ms": "double",
    "predicted_potential_wm2": "double",
}

STATION_OUTLOOK: Schema = {
    **LATEST_FORECASTS,
    "model_family": "string",
    "observed_ms": "double",
}

STATE_OUTLOOK: Schema = {
    "state": "string",
    "issue_time": "timestamp",
    "horizon_h": "int",
    "valid_time": "timestamp",
    "model_family": "string",
    "station_count": "bigint",
    "observed_ms": "double",
    "predicted_ms": "double",
    "predicted_potential_wm2": "double",
}

TEST_PREDICTIONS: Schema = {
    "station_id": "string",
    "issue_time": "timestamp",
    "horizon_h": "int",
    "label_ms": "double",
    "predicted_ms": "double",
}

TRAINING_METRICS: Schema = {
    "model_family": "string",
    "horizon_h": "int",
    "train_count": "bigint",
    "test_count": "bigint",
    "rmse_ms": "double",
    "mae_ms": "double",
    "baseline_rmse_ms": "double",
    "error_rank": "int",
}

FORECAST_METRICS: Schema = {
    "horizon_h": "int",
    "model_family": "string",
    "forecast_count": "bigint",
    "verified_count": "bigint",
    "rmse_ms": "double",
    "mae_ms": "double",
    "bias_ms": "double",
}


class SchemaError(ValueError):
    """Raised when a table is missing required columns or has mismatched column types."""


def schema_of(df: DataFrame) -> Schema:
    return {field.name: field.dataType.simpleString() for field in df.schema}


def as_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def create_small_dataframe(
    spark: SparkSession, schema: Schema, records: Iterable[dict] = ()
) -> DataFrame:
    """Create a DataFrame from a few records, using Arrow so that Spark has size statistics."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(as_ddl(schema)))
    return spark.createDataFrame(pa.Table.from_pylist(list(records), arrow_schema))


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``SchemaError`` if ``df`` is missing any of ``columns``, listing all missing names."""
    actual_columns = set(df.columns)
    if missing_columns := [name for name in columns if name not in actual_columns]:
        raise SchemaError(
            f"{table_name} lacks required columns: {', '.join(missing_columns)}"
        )


def require_schema(df: DataFrame, schema: Schema, table_name: str) -> None:
    """Raise ``SchemaError`` unless ``df`` has every column in ``schema`` with the expected type."""
    require_columns(df, schema, table_name)
    actual_schema = schema_of(df)
    type_mismatches = [
        f"{name} is {actual_schema[name]}, not {expected_type}"
        for name, expected_type in schema.items()
        if actual_schema[name] != expected_type
    ]
    if type_mismatches:
        raise SchemaError(
            f"{table_name} has mistyped columns: {'; '.join(type_mismatches)}"
        )
