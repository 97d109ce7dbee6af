"""Data quality audits of raw reports: decode errors, lateness, duplicates and metadata conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gustline.config import StationScope
from gustline.functions.measurements import SUBFIELD_COUNTS, get_measurements_for_fields
from gustline.functions.physics import great_circle_km
from gustline.functions.sql import all_of, assign, literal, to_aliased_columns
from gustline.functions.text import is_finite, is_integer, to_report_time
from gustline.operators.decoding import core_columns, decode_fields, observation_time
from gustline.operators.joins import join_lookup
from gustline.operators.stations import scope_rules

OPTIONAL_FIELDS = ("call_sign", "aa1", "cn1", "ct1", "ga1", "ka1", "ob1", "rem")

# REPORT_KEY identifies a report; VERSION_KEY identifies one version of its content.
REPORT_KEY = ("station", "date_text", "report_type")
VERSION_KEY = (*REPORT_KEY, *SUBFIELD_COUNTS)


def profile_report_types(
    raw: DataFrame, optional_fields: Sequence[str] = OPTIONAL_FIELDS
) -> DataFrame:
    """Compute report, station and wind counts and field fill rates per source and report type."""
    return (
        decode_fields(raw, ["wnd"])
        .groupBy("source_code", "report_type")
        .agg(
            *to_aliased_columns(
                report_count="count(*)",
                station_count="count(DISTINCT station)",
                wind_count="count(wind_speed_ms)",
                **{
                    f"{name}_rate": f"count_if({name} != '') / count(*)"
                    for name in optional_fields
                },
            )
        )
    )


def find_decode_errors(raw: DataFrame) -> DataFrame:
    """Return one row per undecodable report field, with the first failed check as ``reason``.

    Sentinels, rejected quality flags and implausible values decode successfully and are handled
    during cleaning.
    """
    checks = {
        "date_text": f"WHEN {to_report_time('date_text')} IS NULL THEN 'bad_time'"
    }
    for field, subfield_count in SUBFIELD_COUNTS.items():
        all_integers = all_of(
            is_integer(f"{field}_pieces[{m.piece}]")
            for m in get_measurements_for_fields(field)
        )
        checks[
            field
        ] = f"""WHEN size({field}_pieces) != {subfield_count} THEN 'wrong_shape'
            WHEN NOT {all_integers} THEN 'bad_number'"""
    stack_args = ", ".join(
        f"'{field}', CASE WHEN coalesce({field}, '') = '' THEN 'missing' {check} END, {field}"
        for field, check in checks.items()
    )
    return (
        core_columns(raw, keep=["received_at"])
        .transform(
            assign, **{f"{f}_pieces": f"split({f}, ',')" for f in SUBFIELD_COUNTS}
        )
        .selectExpr(
            "station",
            "date_text",
            "received_at",
            f"stack({len(checks)}, {stack_args}) AS (field, reason, raw_value)",
        )
        .filter("reason IS NOT NULL")
    )


def count_decode_errors(errors: DataFrame) -> DataFrame:
    return errors.groupBy("field", "reason").agg(
        *to_aliased_columns(fault_count="count(*)")
    )


def compute_delivery_lateness(
    raw: DataFrame, late_after_hours: float = 48.0
) -> DataFrame:
    """Summarize late-arriving reports and the station-days they affect, per delivery date."""
    return (
        observation_time(raw)
        .selectExpr(
            "to_date(received_at) AS delivery_date",
            "(unix_micros(received_at) - unix_micros(observed_at)) / 3.6e9 AS delay_h",
            f"delay_h > {literal(late_after_hours)} AS is_late",
            "IF(is_late, station, NULL) AS late_station",
            "IF(is_late, to_date(observed_at), NULL) AS late_date",
        )
        .groupBy("delivery_date")
        .agg(
            *to_aliased_columns(
                report_count="count(*)",
                undated_count="count(*) - count(delay_h)",
                late_count="count_if(is_late)",
                reopened_day_count="count(DISTINCT late_station, late_date)",
                max_delay_h="max(delay_h)",
            )
        )
    )


def count_duplicate_reports(raw: DataFrame) -> DataFrame:
    """Count duplicate and conflicting reports for each station that has any.

    Aggregates by version, then report, then station. Each stage uses partial aggregation, so
    neither a high-volume station nor a heavily duplicated report causes reducer skew.
    """
    versions = (
        raw.filter(f"{to_report_time('date_text')} IS NOT NULL")
        .groupBy(*VERSION_KEY)
        .agg(*to_aliased_columns(copies="count(*)"))
    )
    reports = versions.groupBy(*REPORT_KEY).agg(
        *to_aliased_columns(copies="sum(copies)", versions="count(*)")
    )
    return (
        reports.groupBy(*to_aliased_columns(station_id="station"))
        .agg(
            *to_aliased_columns(
                report_count="sum(copies)",
                key_count="count(*)",
                repeat_count="sum(copies - versions)",
                conflict_key_count="count_if(versions > 1)",
                max_copies="max(copies)",
            )
        )
        .filter("max_copies > 1")
    )


def find_metadata_conflicts(
    raw: DataFrame,
    stations: DataFrame,
    scope: StationScope = StationScope(),
    tolerance_km: float = 5.0,
) -> DataFrame:
    """Return each reporting station's status and counts of reports that contradict its metadata.

    Reports are pre-aggregated by day and position before the metadata join.
    """
    daily_positions = (
        observation_time(raw)
        .groupBy(
            *to_aliased_columns(station_id="station", day="to_date(observed_at)"),
            "latitude",
            "longitude",
        )
        .agg(*to_aliased_columns(reports="count(*)"))
    )
    metadata = stations.selectExpr(
        "station_id",
        f"IF({all_of(scope_rules(scope).values())}, 'master', 'out_of_scope') AS status",
        "latitude AS listed_latitude",
        "longitude AS listed_longitude",
        "begin_date",
        "end_date",
    )
    distance = great_circle_km(
        "latitude", "longitude", "listed_latitude", "listed_longitude"
    )
    is_displaced = all_of(
        [
            is_finite("latitude"),
            is_finite("longitude"),
            f"{distance} > {literal(tolerance_km)}",
        ]
    )

    def conflict_count_expr(condition: str) -> str:
        return f"sum(IF({condition}, reports, 0)) FILTER (WHERE status != 'unlisted')"

    return (
        join_lookup(daily_positions, metadata, "station_id", "day", "left")
        .fillna({"status": "unlisted"})
        .groupBy("station_id", "status")
        .agg(
            *to_aliased_columns(
                report_count="sum(reports)",
                outside_period_count=conflict_count_expr(
                    "day < begin_date OR day > end_date"
                ),
                displaced_count=conflict_count_expr(is_displaced),
            )
        )
    )
