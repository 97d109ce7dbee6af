"""Raw to bronze: parse timestamps, measurements and flags without dropping or shuffling rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from gustline import schemas
from gustline.config import Years
from gustline.functions.measurements import (
    MEASUREMENTS,
    SUBFIELD_COUNTS,
    WIND_TYPE_INDEX,
    Measurement,
    get_measurements_for_fields,
)
from gustline.functions.sql import assign, between
from gustline.functions.text import to_integer, to_report_time
from gustline.operators.joins import join_lookup


def core_columns(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Validate the schema and select the 15 core columns plus those in ``keep``.

    Remarks and sparse fields are dropped.
    """
    schemas.require_schema(raw, schemas.RAW_REPORTS, "the table of raw reports")
    return raw.selectExpr(*keep, *schemas.RAW_REPORTS)


def observation_time(raw: DataFrame) -> DataFrame:
    """Add ``observed_at`` and ``year``, derived only from the report's ``date_text``."""
    with_timestamp = assign(raw, observed_at=to_report_time("date_text"))
    return assign(with_timestamp, year="year(observed_at)")


def filter_raw_by_years(raw: DataFrame, years: Years) -> DataFrame:
    """Filter to ``years`` by string comparison on ``date_text``. Invalid timestamps may pass.

    Unlike a filter on the parsed timestamp, this is pushed down to the scan and skips row groups.
    """
    start = f"{years.first:04d}-01-01T00:00:00"
    end = f"{years.last:04d}-12-31T23:59:59"
    return raw.filter(between("date_text", start, end))


def filter_observations_in_scope(
    raw: DataFrame, stations: DataFrame, years: Years
) -> DataFrame:
    """Return unmodified raw reports from ``stations`` with a valid timestamp within ``years``."""
    in_range = filter_raw_by_years(raw, years).filter(
        f"{to_report_time('date_text')} IS NOT NULL"
    )
    station_ids = stations.selectExpr("station_id AS station")
    return join_lookup(in_range, station_ids, "station", "date_text", "left_semi")


def unpack_fields(
    raw: DataFrame, fields: Sequence[str] = tuple(SUBFIELD_COUNTS)
) -> DataFrame:
    """Split packed fields into unscaled integer and flag columns.

    A field with the wrong number of subfields yields only nulls, as their positions are ambiguous.
    """
    split_exprs = {f"{field}_pieces": f"split({field}, ',')" for field in fields}

    def get_subfield(field: str, index: int) -> str:
        return f"IF(size({field}_pieces) = {SUBFIELD_COUNTS[field]}, {field}_pieces[{index}], NULL)"

    unpacked = (
        {"wind_type": get_subfield("wnd", WIND_TYPE_INDEX)} if "wnd" in fields else {}
    )
    for measurement in get_measurements_for_fields(*fields):
        unpacked[measurement.name] = to_integer(
            get_subfield(measurement.field, measurement.piece)
        )
        unpacked[measurement.flag] = get_subfield(
            measurement.field, measurement.piece + 1
        )
    return assign(assign(raw, **split_exprs), **unpacked).drop(*split_exprs)


def null_sentinels(
    unpacked: DataFrame, measurements: Iterable[Measurement] = MEASUREMENTS
) -> DataFrame:
    """Replace each measurement's missing-value sentinel with null."""
    return assign(
        unpacked, **{m.name: f"nullif({m.name}, {m.sentinel:d})" for m in measurements}
    )


def standard_units(
    unpacked: DataFrame, measurements: Iterable[Measurement] = MEASUREMENTS
) -> DataFrame:
    """Convert values stored in tenths to m/s, °C and hPa. Degrees and metres remain integers."""
    scaled_exprs = {
        m.name: f"{m.name} / {m.divisor:d}" for m in measurements if m.divisor != 1
    }
    return assign(unpacked, **scaled_exprs)


def decode_fields(
    raw: DataFrame, fields: Sequence[str] = tuple(SUBFIELD_COUNTS)
) -> DataFrame:
    """Decode packed fields into measurements and flags, without applying flag or range checks."""
    measurements = get_measurements_for_fields(*fields)
    return (
        unpack_fields(raw, fields)
        .transform(null_sentinels, measurements)
        .transform(standard_units, measurements)
    )


def bronze(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each raw report into one bronze row, passing through the columns in ``keep``."""
    decoded = (
        core_columns(raw, keep).transform(observation_time).transform(decode_fields)
    )
    return decoded.withColumnRenamed("station", "station_id").selectExpr(
        *keep, *schemas.BRONZE
    )
