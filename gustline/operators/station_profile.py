"""Station profiling: scope funnel, exclusion reasons, and geographic and temporal coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from gustline.config import STUDY_YEARS, DevelopmentScope, StationScope, Years
from gustline.functions.sql import (
    all_of,
    literal,
    to_aliased_columns,
    is_in,
    explode_rows,
)
from gustline.operators.ranking import top_n_rows
from gustline.operators.stations import year_overlap_predicate, scope_rules

# Maps each funnel step to the cumulative number of scope rules applied.
FUNNEL_STEPS = {
    "total_metadata_stations": 0,
    "us_stations": 1,
    "valid_coordinate_us_stations": 2,
    "after_excluding_ak_hi_territories": 3,
    "contiguous_us_stations": 4,
    "final_station_master": 6,
}


def _count_funnel_steps(
    stations: DataFrame, master: DataFrame, scope: StationScope
) -> DataFrame:
    """Return one row with all funnel counts, computed in one pass, and the ``master`` row count."""
    rules = list(scope_rules(scope).values())
    count_exprs = {
        step: f"count_if({all_of(rules[:rule_count])})"
        for step, rule_count in FUNNEL_STEPS.items()
    }
    master_count = master.selectExpr("count(*)").scalar()
    return stations.agg(*to_aliased_columns(**count_exprs)).withColumn(
        "master_count", master_count
    )


def build_scope_funnel(
    stations: DataFrame, master: DataFrame, scope: StationScope = StationScope()
) -> DataFrame:
    """Count the stations remaining after each step, and check the last count against ``master``."""
    step_rows = (
        {
            "step_no": literal(step_no),
            "step": literal(step),
            "station_count": step,
            "matches_master": (
                f"{step} = master_count" if step_no == len(FUNNEL_STEPS) else "NULL"
            ),
        }
        for step_no, step in enumerate(FUNNEL_STEPS, start=1)
    )
    return _count_funnel_steps(stations, master, scope).selectExpr(
        explode_rows(step_rows)
    )


def reconcile_master(
    stations: DataFrame, master: DataFrame, scope: StationScope = StationScope()
) -> DataFrame:
    """Return one row comparing the funnel's final count with a separately built master."""
    return _count_funnel_steps(stations, master, scope).selectExpr(
        "final_station_master AS stepwise_count",
        "master_count",
        "final_station_master = master_count AS counts_match",
    )


def find_exclusion_reasons(
    stations: DataFrame, scope: StationScope = StationScope()
) -> DataFrame:
    """Return the stations excluded from the master, with every scope rule they fail."""
    rule_checks = ", ".join(
        f"IF({rule}, NULL, '{name}')" for name, rule in scope_rules(scope).items()
    )
    return (
        stations.selectExpr("*", f"array_compact(array({rule_checks})) AS failed_rules")
        .filter("size(failed_rules) > 0")
        .selectExpr(
            "station_id",
            "country_code",
            "state",
            "failed_rules[0] AS first_rule",
            "failed_rules",
        )
    )


def top_values_by_station_count(stations: DataFrame, column: str, n: int) -> DataFrame:
    """Return the top ``n`` values of ``column`` by station count, treating null as a value."""
    counts = stations.groupBy(column).agg(*to_aliased_columns(station_count="count(*)"))
    return top_n_rows(counts, [desc("station_count"), asc_nulls_last(column)], n)


def compute_state_coverage(
    master: DataFrame,
    scope: DevelopmentScope = DevelopmentScope(),
    years: Years = STUDY_YEARS,
) -> DataFrame:
    """Count stations per development state: in total, during ``years`` and during ``scope.years``."""
    return (
        master.filter(is_in("state", scope.states))
        .groupBy("state")
        .agg(
            *to_aliased_columns(
                station_count="count(*)",
                project_window_count=f"count_if({year_overlap_predicate(years)})",
                development_window_count=f"count_if({year_overlap_predicate(scope.years)})",
            )
        )
    )


def compute_coverage_extent(master: DataFrame) -> DataFrame:
    """Return one row with the earliest begin year and latest end year across all stations."""
    return master.agg(
        *to_aliased_columns(
            earliest_year="min(begin_year)", latest_year="max(end_year)"
        )
    )


def compute_year_histogram(
    master: DataFrame,
    columns: Sequence[str] = ("begin_year", "end_year"),
    bins: int = 30,
) -> DataFrame:
    """Count stations in equal-width bins of each year column, including empty bins.

    The last bin includes its upper edge, and a single-year range is padded by half a year on each
    side. Years are doubled to keep binning in integer arithmetic and avoid rounding errors at edges.
    """
    years = master.selectExpr(
        explode_rows({"column_name": literal(c), "year": c} for c in columns)
    )
    counts = years.filter("year IS NOT NULL").groupBy("column_name", "year").count()
    padding = "int(min(year) = max(year))"
    # The collected list has one entry per distinct year, regardless of the number of stations.
    year_ranges = counts.groupBy("column_name").agg(
        *to_aliased_columns(
            low=f"2 * min(year) - {padding}",
            span=f"2 * (max(year) - min(year) + {padding})",
            years="collect_list(struct(year, count))",
        )
    )
    in_bin = f"least({bins - 1:d}, (2 * y.year - low) * {bins:d} div span) = bin_no"
    return year_ranges.selectExpr(
        "*", f"explode(sequence(0, {bins - 1:d})) AS bin_no"
    ).selectExpr(
        "column_name",
        "bin_no",
        f"(low + bin_no * span / {bins:d}) / 2 AS bin_start",
        f"(low + (bin_no + 1) * span / {bins:d}) / 2 AS bin_end",
        f"aggregate(years, 0L, (total, y) -> total + IF({in_bin}, y.count, 0)) AS station_count",
    )
