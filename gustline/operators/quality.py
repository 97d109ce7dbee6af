"""Data quality metrics: values kept or rejected by cleaning, and time series completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline.config import QualityPolicy
from gustline.functions.measurements import MEASUREMENT_NAMES, MEASUREMENTS
from gustline.functions.sql import (
    array_of,
    literal,
    to_aliased_columns,
    is_in,
    explode_rows,
)


def build_quality_report(
    bronze: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Count each measurement's values by the first rule they fail, if any, in a single pass."""
    count_exprs = {}
    for m in MEASUREMENTS:
        accepted_sql = f"{m.name} IS NOT NULL AND {m.is_accepted(policy)}"
        count_exprs[m.name] = f"""named_struct(
            'present', count({m.name}),
            'accepted', count_if({accepted_sql}),
            'kept', count_if({accepted_sql} AND {m.is_plausible(policy)})
        )"""
    return bronze.agg(*to_aliased_columns(total="count(*)", **count_exprs)).selectExpr(
        explode_rows(
            {
                "measurement": literal(name),
                "total_count": "total",
                "missing_count": f"total - {name}.present",
                "flag_rejected_count": f"{name}.present - {name}.accepted",
                "out_of_range_count": f"{name}.accepted - {name}.kept",
                "kept_count": f"{name}.kept",
                "kept_rate": f"try_divide({name}.kept, total)",
            }
            for name in count_exprs
        )
    )


def profile_quality_flags(
    bronze: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Count missing and out-of-range values per measurement and flag, including rejected flags."""
    unpivot_sql = explode_rows(
        {
            "number": literal(index),
            "flag": m.flag,
            "is_plausible": m.is_plausible(policy),
        }
        for index, m in enumerate(MEASUREMENTS)
    )
    return (
        bronze.selectExpr(unpivot_sql)
        .groupBy("number", "flag")
        .agg(
            *to_aliased_columns(
                report_count="count(*)",
                missing_count="count_if(is_plausible IS NULL)",
                out_of_range_count="count_if(NOT is_plausible)",
            )
        )
        .selectExpr(
            f"{array_of(MEASUREMENT_NAMES)}[number] AS measurement",
            "flag",
            f"coalesce({is_in('flag', policy.accepted_flags)}, false) AS is_accepted",
            "report_count",
            "missing_count",
            "out_of_range_count",
        )
    )


def compute_station_year_completeness(silver: DataFrame) -> DataFrame:
    """Compute usable report count, hourly coverage and median reporting interval per station-year.

    To avoid sorting a high-volume station's entire year in one task, each day is first reduced to
    a histogram of interval lengths. A day can contain at most 415 distinct lengths.
    """
    group_keys = ["station_id", "year", "state"]
    partition_sql = f"PARTITION BY {', '.join(group_keys)}"
    timestamp_counts = (
        silver.selectExpr(
            "*",
            "to_date(observed_at) AS day",
            "IF(wind_speed_ms IS NULL, NULL, unix_seconds(observed_at)) AS second",
        )
        .groupBy(*group_keys, "day", "second")
        .agg(*to_aliased_columns(reports="count(*)", usable="count(second)"))
    )
    interval_counts = (
        timestamp_counts.selectExpr(
            "*", f"lag(second) OVER ({partition_sql}, day ORDER BY second) AS previous"
        )
        .groupBy(
            *group_keys, "day", *to_aliased_columns(interval_s="second - previous")
        )
        .agg(
            *to_aliased_columns(
                reports="sum(reports)",
                usable="sum(usable)",
                times="count(second)",
                new_hours="count(second) - count_if(floor(second / 3600) = floor(previous / 3600))",
                first_second="min(second)",
                last_second="max(second)",
            )
        )
    )
    # Each day's first timestamp has no interval yet, so measure from the last one before that day.
    previous_timestamp_sql = f"""max(last_second) OVER (
        {partition_sql} ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )"""
    return (
        interval_counts.selectExpr(
            "*", f"first_second - {previous_timestamp_sql} AS overnight_s"
        )
        .groupBy(*group_keys)
        .agg(
            *to_aliased_columns(
                report_count="sum(reports)",
                usable_count="sum(usable)",
                hour_count="sum(new_hours)",
                day_count="count_if(interval_s IS NULL AND times > 0)",
                hour_coverage="sum(new_hours) / (24 * dayofyear(make_date(year, 12, 31)))",
                median_interval_s="percentile(coalesce(interval_s, overnight_s), 0.5, times)",
            )
        )
    )
