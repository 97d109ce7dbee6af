"""Build model features and targets from the hourly wind table. Only targets use future data."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from gustline import schemas
from gustline.config import HORIZONS
from gustline.functions import clock
from gustline.functions.sql import assign, between
from gustline.functions.statistics import stddev_from_sums
from gustline.operators.series import (
    WindowFrame,
    get_frame_extent,
    offset_frame,
    trailing_frame,
    with_window_columns,
)

LAGS = (1, 24)
ROLLING_WIDTHS = (6, 24)
WEEK_HOURS = 168


def _lag_frames(lags: Iterable[int]) -> dict[str, WindowFrame]:
    return {f"lag_{hours}": offset_frame("mean_speed_ms", -hours) for hours in lags}


def _rolling_frames(widths: Iterable[int]) -> dict[str, WindowFrame]:
    return {
        f"{statistic}_{hours}": trailing_frame(f"{agg_func}(mean_speed_ms)", hours)
        for hours in widths
        for statistic, agg_func in (("mean", "avg"), ("std", "stddev_samp"))
    }


def _target_frames(horizons: Iterable[int], target: str) -> dict[str, WindowFrame]:
    return {f"target_{hours}": offset_frame(target, hours) for hours in horizons}


def _feature_table_frames(target: str = "mean_speed_ms") -> dict[str, WindowFrame]:
    return (
        _lag_frames(LAGS)
        | _rolling_frames(ROLLING_WIDTHS)
        | _target_frames(HORIZONS, target)
    )


def add_lag_features(hourly: DataFrame, lags: Iterable[int] = LAGS) -> DataFrame:
    """Add ``lag_<n>``, the speed exactly n clock hours earlier."""
    return with_window_columns(hourly, _lag_frames(lags))


def add_rolling_features(
    hourly: DataFrame, widths: Iterable[int] = ROLLING_WIDTHS
) -> DataFrame:
    """Add ``mean_<n>`` and ``std_<n>`` of the speeds observed in the last n clock hours."""
    return with_window_columns(hourly, _rolling_frames(widths))


def add_forecast_targets(
    hourly: DataFrame, horizons: Iterable[int] = HORIZONS
) -> DataFrame:
    """Add ``target_<n>``, the speed exactly n clock hours later."""
    return with_window_columns(hourly, _target_frames(horizons, "mean_speed_ms"))


def calendar_features(hourly: DataFrame) -> DataFrame:
    """Add ``hour_of_day``, ``day_of_week`` (Monday is 0) and ``season``."""
    return assign(
        hourly,
        hour_of_day="hour(hour_start)",
        day_of_week="weekday(hour_start)",
        season=clock.season("hour_start"),
    )


def build_feature_table(
    hourly_with_location: DataFrame,
    target: str = "mean_speed_ms",
    keep: Sequence[str] = (),
    by_time: bool = False,
) -> DataFrame:
    """Build the feature table from hourly rows that include station location.

    ``target`` names the hourly column to forecast. Quality flags are never used as features.
    Columns in ``keep`` are passed through. With ``by_time``, the result can be written without
    repartitioning.
    """
    return (
        with_window_columns(
            hourly_with_location, _feature_table_frames(target), by_time
        )
        .transform(calendar_features)
        .withColumnsRenamed({"hour_start": "issue_time", "mean_speed_ms": "speed_ms"})
        .selectExpr(*keep, *schemas.FEATURES)
    )


def filter_hours_for_feature_year(hourly: DataFrame, year: int) -> DataFrame:
    """Filter hourly rows to ``year`` plus the lookback and lookahead the feature table needs."""
    lookback, lookahead = get_frame_extent(_feature_table_frames())
    start = datetime(year, 1, 1) - timedelta(hours=lookback)
    end = datetime(year, 12, 31, 23) + timedelta(hours=lookahead)
    pruned = hourly.filter(between("year", start.year, end.year))
    return pruned.filter(between("hour_start", start, end))


def find_affected_days(changed_hours: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the station-days to recompute for ``changed_hours``, and those needed as input."""
    lookback, lookahead = (
        math.ceil(hours / 24) for hours in get_frame_extent(_feature_table_frames())
    )
    changed_days = changed_hours.selectExpr(
        "station_id", "to_date(hour_start) AS day"
    ).distinct()

    def expand_days(days_before: int, days_after: int) -> DataFrame:
        dates_sql = f"explode(sequence(day - {days_before:d}, day + {days_after:d})) AS obs_date"
        return changed_days.selectExpr("station_id", dates_sql).distinct()

    return expand_days(lookahead, lookback), expand_days(
        lookahead + lookback, lookahead + lookback
    )


def build_trend_features(hourly: DataFrame) -> DataFrame:
    """Build long lags, trailing 7-day statistics, and pressure and temperature changes.

    Spark recomputes a sliding window frame for every row. For a 7-day window that dominates the
    runtime, so the standard deviation is derived from sums, which take half as long as
    ``stddev_samp``.
    """
    long_lags = _lag_frames((48, 72, WEEK_HOURS))
    frames = long_lags | {
        "pressure_3": offset_frame("sea_level_pressure_hpa", -3),
        "pressure_24": offset_frame("sea_level_pressure_hpa", -24),
        "temperature_24": offset_frame("temperature_c", -24),
        "hours_168": trailing_frame("count(*)", WEEK_HOURS),
        "max_168": trailing_frame("max(mean_speed_ms)", WEEK_HOURS),
        "total": trailing_frame("sum(mean_speed_ms)", WEEK_HOURS),
        "squares": trailing_frame("sum(mean_speed_ms * mean_speed_ms)", WEEK_HOURS),
    }
    return with_window_columns(hourly, frames).selectExpr(
        "station_id",
        "hour_start AS issue_time",
        *long_lags,
        "sea_level_pressure_hpa - pressure_3 AS pressure_change_3",
        "sea_level_pressure_hpa - pressure_24 AS pressure_change_24",
        "temperature_c - temperature_24 AS temperature_change_24",
        "hours_168",
        "total / hours_168 AS mean_168",
        f"{stddev_from_sums('hours_168', 'total', 'squares', 'max_168')} AS std_168",
        "max_168",
    )
