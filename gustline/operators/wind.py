"""Gold tables: wind speed and energy potential by station and region, hour, day and month.

Each level averages the one below it, so hours are weighted equally regardless of report count,
and station-days are weighted equally regardless of hour count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gustline.config import STANDARD_AIR_DENSITY
from gustline.functions import clock
from gustline.functions.physics import bearing, power_density
from gustline.functions.sql import assign, to_aliased_columns
from gustline.operators.ordering import in_time_ranges
from gustline.schemas import Schema

SUPPORTING_WEATHER = (
    "temperature_c",
    "dew_point_c",
    "sea_level_pressure_hpa",
    "visibility_m",
    "ceiling_height_m",
)

# The columns of `hourly_totals` that are additive across batches of reports.
_SUMS: Schema = {
    "report_count": "bigint",
    "speed_sum": "double",
    "potential_sum": "double",
    "east_sum": "double",
    "north_sum": "double",
    **{f"{name}_sum": "double" for name in SUPPORTING_WEATHER},
    **{f"{name}_count": "bigint" for name in SUPPORTING_WEATHER},
}

HOURLY_TOTALS: Schema = {
    "station_id": "string",
    "hour_start": "timestamp",
    "state": "string",
    "year": "int",
    "min_speed_ms": "double",
    "max_speed_ms": "double",
    **_SUMS,
}


def add_wind_potential(
    reports: DataFrame, air_density: float = STANDARD_AIR_DENSITY
) -> DataFrame:
    """Add each report's power density, ``potential_wm2``."""
    return assign(reports, potential_wm2=power_density("wind_speed_ms", air_density))


def hourly_totals(
    reports: DataFrame,
    air_density: float = STANDARD_AIR_DENSITY,
    apart_by: Sequence[str] = (),
    by_time: bool = False,
) -> DataFrame:
    """Return sums, counts, min and max of valid reports, grouped by station-hour and ``apart_by``.

    Partial aggregation runs before the shuffle, and even the busiest station is reduced to one
    row per hour. ``state`` is preserved if present. With ``by_time``, the reports are instead
    repartitioned by ``in_time_ranges``, so the result can be written without another shuffle.

    Reports without a speed are masked, not filtered: Catalyst would push a filter below the
    decoding and parse the wind field again for every reference to the speed.
    """
    masked_exprs = {
        name: f"IF(wind_speed_ms IS NULL, NULL, double({name}))"
        for name in ("wind_direction_deg", *SUPPORTING_WEATHER)
    }
    with_hour_df = assign(reports, hour_start=clock.hour_start("observed_at"))
    return (
        add_wind_potential(
            in_time_ranges(with_hour_df, "hour_start") if by_time else with_hour_df,
            air_density,
        )
        .transform(assign, **masked_exprs)
        .groupBy(*_hour_key(reports), *apart_by)
        .agg(
            *to_aliased_columns(
                report_count="count(wind_speed_ms)",
                min_speed_ms="min(wind_speed_ms)",
                max_speed_ms="max(wind_speed_ms)",
                speed_sum="sum(wind_speed_ms)",
                potential_sum="sum(potential_wm2)",
                east_sum="sum(sin(radians(wind_direction_deg)))",
                north_sum="sum(cos(radians(wind_direction_deg)))",
                **{f"{name}_sum": f"sum({name})" for name in SUPPORTING_WEATHER},
                **{f"{name}_count": f"count({name})" for name in SUPPORTING_WEATHER},
                year="year(hour_start)",
            )
        )
        .filter("report_count > 0")
    )


def combine_totals(totals: DataFrame, **extra: str) -> DataFrame:
    """Merge the totals for each station-hour across batches of reports."""
    return totals.groupBy(*_hour_key(totals), "year").agg(
        *to_aliased_columns(
            min_speed_ms="min(min_speed_ms)",
            max_speed_ms="max(max_speed_ms)",
            **{name: f"sum({name})" for name in _SUMS},
            **extra,
        )
    )


def with_first_state(totals: DataFrame, period_col: str, batch: str) -> DataFrame:
    """Set ``state`` to its value in the earliest ``batch`` for each station and ``period_col``.

    The station master may assign a different state between batches. A period that is already
    stored then keeps its original state instead of appearing under both.
    """
    return assign(
        totals,
        state=f"min_by(state, {batch}) OVER (PARTITION BY station_id, {period_col})",
    )


def compute_hourly_means(totals: DataFrame, *keep: str) -> DataFrame:
    """Convert hourly totals to means.

    Potential is averaged over reports, because cubing a mean speed understates it. Direction is
    a vector mean, so 350 and 10 degrees average to 0 degrees.
    """
    return totals.selectExpr(
        *_hour_key(totals),
        "year",
        "report_count",
        "speed_sum / report_count AS mean_speed_ms",
        "min_speed_ms",
        "max_speed_ms",
        "potential_sum / report_count AS mean_potential_wm2",
        f"{bearing('east_sum', 'north_sum')} AS mean_direction_deg",
        *(
            f"try_divide({name}_sum, {name}_count) AS {name}"
            for name in SUPPORTING_WEATHER
        ),
        *keep,
    )


def _hour_key(rows: DataFrame) -> list[str]:
    return ["station_id", "hour_start", *(["state"] if "state" in rows.columns else [])]


def station_hourly(
    reports: DataFrame,
    air_density: float = STANDARD_AIR_DENSITY,
    by_time: bool = False,
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate valid reports to one row per station, hour and ``apart_by`` value."""
    return compute_hourly_means(hourly_totals(reports, air_density, apart_by, by_time))


def station_daily(hourly: DataFrame, **extra: str) -> DataFrame:
    """Aggregate observed hours to one row per station and day, with any ``extra`` aggregates."""
    return (
        hourly.selectExpr("*", "to_date(hour_start) AS obs_date")
        .groupBy("station_id", "obs_date", "state", "year")
        .agg(
            *to_aliased_columns(
                hour_count="count(*)",
                report_count="sum(report_count)",
                mean_speed_ms="avg(mean_speed_ms)",
                min_speed_ms="min(min_speed_ms)",
                max_speed_ms="max(max_speed_ms)",
                mean_potential_wm2="avg(mean_potential_wm2)",
                **extra,
            )
        )
    )


def region_daily(daily: DataFrame, region: str = "state") -> DataFrame:
    """Aggregate station-days to one row per region and day."""
    return daily.groupBy(region, "obs_date", "year").agg(
        *to_aliased_columns(
            station_count="count(*)",
            hour_count="sum(hour_count)",
            mean_speed_ms="avg(mean_speed_ms)",
            max_speed_ms="max(max_speed_ms)",
            mean_potential_wm2="avg(mean_potential_wm2)",
        )
    )


def region_monthly(daily: DataFrame, region: str = "state") -> DataFrame:
    """Aggregate station-days to one row per region and month.

    Distinct days are counted with a bitmask, since a second distinct count would make Spark
    duplicate every input row.
    """
    return daily.groupBy(
        region, *to_aliased_columns(month_start=clock.month_start("obs_date")), "year"
    ).agg(
        *to_aliased_columns(
            station_count="count(DISTINCT station_id)",
            day_count="bigint(bit_count(bit_or(shiftleft(1L, day(obs_date)))))",
            station_day_count="count(*)",
            mean_speed_ms="avg(mean_speed_ms)",
            max_speed_ms="max(max_speed_ms)",
            mean_potential_wm2="avg(mean_potential_wm2)",
        )
    )
