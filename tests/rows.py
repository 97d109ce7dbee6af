"""Builders for small test inputs. All stations, reports and forecasts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gustline import schemas
from gustline.operators.raw_audit import OPTIONAL_FIELDS

A = "00000199999"
B = "00000299999"
C = "00000399999"
START = datetime(2019, 12, 31)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
HISTORY_SCHEMA = dict.fromkeys([*schemas.HISTORY_HEADER.values(), "icao"], "string")
OBSERVATIONS_SCHEMA = {
    **schemas.RAW_REPORTS,
    **dict.fromkeys(OPTIONAL_FIELDS, "string"),
    "received_at": "timestamp",
}
MODEL_VERSIONS_SCHEMA = {"model_version": "bigint", "model_family": "string"}
INPUT_SCHEMAS = {
    "station_history": HISTORY_SCHEMA,
    "station_history_next": HISTORY_SCHEMA,
    "observations": OBSERVATIONS_SCHEMA,
    "archive_files": {
        "file_path": "string",
        "modified_at": "timestamp",
        "file_text": "string",
    },
    "issued_forecasts": schemas.FORECAST_LOG,
    "model_versions": MODEL_VERSIONS_SCHEMA,
}
MODEL_VERSION_ROWS = [
    {"model_version": version, "model_family": family}
    for version, family in enumerate(
        ["linear", "forest", "boosted", "linear", "Linear"], start=1
    )
]


def create_arrow_table(schema: schemas.Schema, records: Iterable[Mapping]) -> pa.Table:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(list(records), arrow_schema)


def create_df(
    spark: SparkSession, schema: schemas.Schema, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, records))


def write_inputs(input_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all six input tables as Parquet and return the directory. Omitted tables are empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def listing(number: int, **changes: str | None) -> dict:
    """Build a station metadata row whose defaults pass every scope filter."""
    return {
        "usaf": f"{number:06d}",
        "wban": "99999",
        "station_name": f"STATION {number}",
        "ctry": "US",
        "state": "TX",
        "lat": "+31.000",
        "lon": "-100.000",
        "elev_m": "+0100.0",
        "begin_ymd": "19900101",
        "end_ymd": "20251231",
    } | changes


LISTINGS = (
    listing(1),
    listing(2, lat="32.5"),
    listing(3, state="MN", lat="45", lon="-93"),
)


def create_history_df(
    spark: SparkSession, records: Iterable[Mapping] = LISTINGS
) -> DataFrame:
    return create_df(spark, HISTORY_SCHEMA, records)


def timestamp_at_hour(hours: float) -> datetime:
    """Return 2019-12-31 00:00 plus ``hours``, so that short series cross a year boundary."""
    return START + timedelta(hours=hours)


def report(hours: float, speed: float = 5, direction: int = 180, **changes) -> dict:
    """Build a raw report. Defaults to a valid report for station A, received a day later."""
    return {
        "station": A,
        "date_text": timestamp_at_hour(hours).strftime("%Y-%m-%dT%H:%M:%S"),
        "source_code": "4",
        "latitude": 31.0,
        "longitude": -100.0,
        "elevation": 100.0,
        "station_name": "SOMEWHERE, TX US",
        "report_type": "FM-15",
        "quality_control": "V020",
        "wnd": f"{direction:03d},1,N,{round(speed * 10):04d},1",
        "cig": "22000,1,9,N",
        "vis": "009999,1,9,9",
        "tmp": "+0150,1",
        "dew": "-0050,1",
        "slp": "10132,1",
        "received_at": timestamp_at_hour(hours + 24),
    } | changes


def reports(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, OBSERVATIONS_SCHEMA, records)


def forecast(hours: int, speed: float | None, **changes) -> dict:
    """Build a forecast. Defaults: station A, version 1, 24h horizon, written 5h after issue."""
    return {
        "station_id": A,
        "model_version": 1,
        "issue_time": timestamp_at_hour(hours),
        "horizon_h": 24,
        "predicted_ms": speed,
        "written_at": timestamp_at_hour(hours + 5),
    } | changes


def hourly(
    spark: SparkSession, speeds_by_hour: Mapping[int, float], station_id: str = A
) -> DataFrame:
    """Build an hourly DataFrame for one station, with one report per given hour."""
    records = [
        {
            "station_id": station_id,
            "hour_start": timestamp_at_hour(hour),
            "state": "TX",
            "year": timestamp_at_hour(hour).year,
        }
        | dict.fromkeys(["mean_speed_ms", "min_speed_ms", "max_speed_ms"], speed)
        | {"report_count": 1, "mean_potential_wm2": 0.6125 * speed**3}
        for hour, speed in speeds_by_hour.items()
    ]
    return create_df(spark, schemas.STATION_HOURLY, records)


def format_csv_line(fields: Iterable[object]) -> str:
    quoted = (
        "" if f is None else '"' + str(f).replace('"', '""') + '"' for f in fields
    )
    return ",".join(quoted)


def format_csv_text(
    records: Iterable[Mapping],
    header: Sequence[str] = tuple(schemas.ARCHIVE_HEADER),
    end="\n",
) -> str:
    """Format archive or metadata records as CSV with ``header``, quoting every non-null value."""
    header_to_column = schemas.HISTORY_HEADER | schemas.ARCHIVE_HEADER
    lines = [
        header,
        *([r.get(header_to_column.get(h, h.lower())) for h in header] for r in records),
    ]
    return "".join(format_csv_line(line) + end for line in lines)


def write_files(root: Path, contents_by_path: Mapping[str, str]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for path, text in contents_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def make_archive_file_rows(contents_by_path: Mapping[str, str]) -> list[dict]:
    modified_at = datetime(2024, 5, 1, tzinfo=UTC)
    return [
        {"file_path": path, "modified_at": modified_at, "file_text": text}
        for path, text in contents_by_path.items()
    ]
