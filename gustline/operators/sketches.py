"""Single-pass approximate data profiling. Only fixed-size sketches are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from gustline.functions import clock
from gustline.functions.measurements import MEASUREMENT_NAMES, SUBFIELD_COUNTS
from gustline.functions.sql import array_of, literal, to_aliased_columns

QUANTILES = {
    "p05": 0.05,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
}

# Per-task sketches are first merged into this many buckets, so no reducer receives them all.
MERGE_BUCKETS = 256
_MERGE_BUCKET_EXPR = f"spark_partition_id() % {MERGE_BUCKETS} AS lane"


def estimate_measurement_quantiles(
    silver: DataFrame, sketch_size: int = 2000
) -> DataFrame:
    """Estimate quantiles per state and measurement. Each estimate is an observed value.

    A KLL sketch of size 2000 has a normalized rank error below 0.15% with 99% confidence.
    """
    sketches = {
        name: f"kll_sketch_agg_double(double({name}), {sketch_size:d})"
        for name in MEASUREMENT_NAMES
    }
    quantiles = (
        f"kll_sketch_get_quantile_double(sketch, {array_of(QUANTILES.values())})"
    )
    return (
        silver.selectExpr("*", _MERGE_BUCKET_EXPR)
        .groupBy("state", "lane")
        .agg(*to_aliased_columns(**sketches))
        .unpivot("state", list(sketches), "measurement", "sketch")
        .groupBy("state", "measurement")
        .agg(
            *to_aliased_columns(sketch=f"kll_merge_agg_double(sketch, {sketch_size:d})")
        )
        .selectExpr("*", "kll_sketch_get_n_double(sketch) AS value_count")
        .filter("value_count > 0")
        .selectExpr(
            "* EXCEPT (sketch)",
            *(
                f"{quantiles}[{index}] AS {label}"
                for index, label in enumerate(QUANTILES)
            ),
        )
    )


def estimate_coverage_counts(bronze: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct stations and station-hours per year and overall (period ``all``).

    Uses HyperLogLog with ``2 ** precision`` registers; 14 gives a standard error of 0.8%. The total
    is a union of the yearly sketches, so it needs no second pass.
    """
    station_hour = f"xxhash64(station_id, {clock.epoch_hour('observed_at')})"
    return (
        bronze.selectExpr(
            "station_id", "year", f"{station_hour} AS station_hour", _MERGE_BUCKET_EXPR
        )
        .filter("year IS NOT NULL")
        .groupBy("year", "lane")
        .agg(
            *to_aliased_columns(
                reports="count(*)",
                stations=f"hll_sketch_agg(xxhash64(station_id), {precision:d})",
                station_hours=f"hll_sketch_agg(station_hour, {precision:d})",
            )
        )
        .selectExpr("*", "explode(array(format_string('%04d', year), 'all')) AS period")
        .groupBy("period")
        .agg(
            *to_aliased_columns(
                report_count="sum(reports)",
                station_estimate=_distinct_estimate_expr("stations"),
                station_hour_estimate=_distinct_estimate_expr("station_hours"),
            )
        )
    )


def _distinct_estimate_expr(sketch_column: str) -> str:
    """Return SQL for a distinct-count estimate that is independent of input order.

    The estimate of a sketch that was never merged depends on insertion order, so the union is
    merged with itself.
    """
    union = f"hll_union_agg({sketch_column})"
    return f"hll_sketch_estimate(hll_union({union}, {union}))"


def estimate_frequent_field_values(
    raw: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Estimate which raw values of each packed field occur in at least ``min_share`` of all rows.

    A frequent-items sketch with m counters has an error of at most 3.5 n / m. It is sized so that
    this is a fifth of ``min_share``: no frequent value is missed, and no value below half of
    ``min_share`` is returned.
    """
    max_tracked = math.ceil(3.5 * 5 / min_share)
    share_threshold = literal(0.75 * min_share)
    top_k = math.ceil(2 / min_share)
    sketches = {
        field: f"approx_top_k_accumulate({field}, {max_tracked})"
        for field in SUBFIELD_COUNTS
    }
    top_items = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        raw.selectExpr(*SUBFIELD_COUNTS, _MERGE_BUCKET_EXPR)
        .groupBy("lane")
        .agg(*to_aliased_columns(reports="count(*)", **sketches))
        .unpivot("reports", list(sketches), "field", "sketch")
        .groupBy("field")
        .agg(*to_aliased_columns(total_count="sum(reports)", items=top_items))
        .selectExpr(
            "field", "inline(items) AS (raw_value, estimated_count)", "total_count"
        )
        .filter(
            f"raw_value IS NOT NULL AND estimated_count >= {share_threshold} * total_count"
        )
    )
