"""Detect episodes in the hourly wind table: outages, stuck sensors, ramps and low-wind spells."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline.functions import clock
from gustline.functions.sql import literal, to_aliased_columns
from gustline.functions.statistics import round_for_comparison
from gustline.operators.series import (
    BLOCK_HOURS,
    find_consecutive_runs,
    offset_frame,
    with_window_columns,
)


def build_hourly_grid(hourly: DataFrame) -> DataFrame:
    """Build a dense hourly grid from each station's first hour to its last, with nulls in gaps.

    Observations are aggregated by day, so the per-station window sorts only one row per day. The
    hour ranges, including gaps, are split into blocks and repartitioned before being exploded.
    """
    daily = (
        hourly.selectExpr("*", f"{clock.epoch_hour('hour_start')} AS hour_no")
        .groupBy("station_id", *to_aliased_columns(day="floor(hour_no / 24)"))
        .agg(
            *to_aliased_columns(
                first_no="min(hour_no)",
                last_no="max(hour_no)",
                observed="""map_from_entries(collect_list(
                    struct(hour_no, struct(report_count, mean_speed_ms, mean_potential_wm2))
                ))""",
            )
        )
    )
    next_start_sql = "lead(first_no) OVER (PARTITION BY station_id ORDER BY day)"
    return (
        daily.selectExpr("*", f"coalesce({next_start_sql} - 1, last_no) AS until_no")
        .selectExpr(
            "*", f"explode(sequence(first_no, until_no, {BLOCK_HOURS})) AS from_no"
        )
        .repartition("station_id", "from_no")
        .selectExpr(
            "*",
            f"explode(sequence(from_no, least(from_no + {BLOCK_HOURS - 1}, until_no))) AS no",
        )
        .selectExpr("*", "try_element_at(observed, no) AS seen")
        .selectExpr(
            "station_id",
            f"{clock.from_epoch_hour('no')} AS hour_start",
            "seen IS NOT NULL AS is_observed",
            "coalesce(seen.report_count, 0) AS report_count",
            "seen.mean_speed_ms",
            "seen.mean_potential_wm2",
        )
    )


def find_reporting_gaps(hourly: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find gaps of at least ``min_hours`` between a station's observed hours.

    ``gap_start`` is the first missing hour and ``gap_end`` is the next observed hour.
    """
    return (
        find_consecutive_runs(hourly, ["station_id", "state"])
        .selectExpr(
            "station_id",
            f"{clock.add_hours('last_hour', '1')} AS gap_start",
            "lead(first_hour) OVER (PARTITION BY station_id, state ORDER BY first_hour) AS gap_end",
            "state",
        )
        .selectExpr("*", "timestampdiff(HOUR, gap_start, gap_end) AS missing_hours")
        .filter(f"missing_hours >= {min_hours:d}")
    )


def find_stuck_sensor_runs(hourly: DataFrame, min_hours: int = 8) -> DataFrame:
    """Find runs of at least ``min_hours`` in which every report has the same non-zero speed."""
    constant_speed_hours = hourly.filter(
        "min_speed_ms = max_speed_ms AND min_speed_ms > 0"
    )
    runs = find_consecutive_runs(
        constant_speed_hours,
        ["station_id", "min_speed_ms"],
        {"report_count": "sum"},
        min_hours,
    )
    return runs.selectExpr("* EXCEPT (min_speed_ms)", "min_speed_ms AS speed_ms")


def find_ramp_events(
    hourly: DataFrame, over_hours: int = 3, min_change_ms: float = 4.0
) -> DataFrame:
    """Find runs where speed rose or fell by at least ``min_change_ms`` over ``over_hours``."""
    ramp_hours = (
        with_window_columns(
            hourly, {"earlier_ms": offset_frame("mean_speed_ms", -over_hours)}
        )
        .selectExpr(
            "*",
            f"abs({round_for_comparison('mean_speed_ms - earlier_ms')}) AS size_ms",
            "IF(mean_speed_ms > earlier_ms, 'up', 'down') AS direction",
        )
        .filter(f"size_ms >= {literal(min_change_ms)}")
    )
    events = find_consecutive_runs(
        ramp_hours, ["station_id", "state", "direction"], {"size_ms": "max"}
    )
    return events.selectExpr(
        "station_id",
        "first_hour",
        "last_hour",
        "state",
        "direction",
        "hour_count",
        "IF(direction = 'up', size_ms, -size_ms) AS peak_change_ms",
    )


def find_low_wind_spells(
    hourly: DataFrame, below_ms: float = 3.0, min_hours: int = 12
) -> DataFrame:
    """Find runs of at least ``min_hours`` in which a state's mean speed is under ``below_ms``."""
    low_wind_hours = (
        hourly.groupBy("state", "hour_start")
        .agg(*to_aliased_columns(stations="count(*)", speed_ms="avg(mean_speed_ms)"))
        .filter(f"{round_for_comparison('speed_ms')} < {literal(below_ms)}")
    )
    spells = find_consecutive_runs(
        low_wind_hours, ["state"], {"stations": "min", "speed_ms": "sum"}, min_hours
    )
    return spells.selectExpr(
        "* EXCEPT (stations, speed_ms)",
        "stations AS min_station_count",
        "speed_ms / hour_count AS mean_speed_ms",
    )
