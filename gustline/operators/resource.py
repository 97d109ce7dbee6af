"""Wind resource assessment: spatial and temporal distribution, and estimated turbine yield."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline.config import STANDARD_AIR_DENSITY, Turbine
from gustline.functions import clock, physics
from gustline.functions.sql import between, literal, to_aliased_columns
from gustline.functions.statistics import round_for_comparison
from gustline.operators.features import WEEK_HOURS, calendar_features
from gustline.operators.ranking import top_n_per_group

# Elevations outside this range are sentinel values, such as -999.
PLAUSIBLE_ELEVATION_RANGE_M = (-100.0, 5000.0)


def compute_wind_rose(reports: DataFrame) -> DataFrame:
    """Compute each compass sector's share of a station's valid reports and wind energy.

    Calm reports go in the ``CALM`` sector, and winds without a direction in ``UNKNOWN``.
    """
    sector_expr = f"""CASE
        WHEN wind_speed_ms = 0 THEN 'CALM'
        WHEN wind_direction_deg IS NULL THEN 'UNKNOWN'
        ELSE {physics.compass_sector('wind_direction_deg')}
    END"""
    sector_stats = reports.groupBy(
        "station_id", *to_aliased_columns(sector=sector_expr)
    ).agg(
        *to_aliased_columns(
            report_count="count(wind_speed_ms)",
            mean_speed_ms="avg(wind_speed_ms)",
            energy=f"sum({physics.power_density('wind_speed_ms')})",
        )
    )
    return sector_stats.filter("report_count > 0").selectExpr(
        "station_id",
        "sector",
        "report_count",
        "report_count / sum(report_count) OVER (PARTITION BY station_id) AS frequency",
        "mean_speed_ms",
        "try_divide(energy, sum(energy) OVER (PARTITION BY station_id)) AS energy_share",
    )


def compute_diurnal_seasonal_profile(hourly: DataFrame) -> DataFrame:
    """Aggregate wind by state, season and UTC hour, weighting station-hours equally."""
    return (
        calendar_features(hourly)
        .groupBy("state", "season", "hour_of_day")
        .agg(
            *to_aliased_columns(
                hour_count="count(*)",
                station_count="count(DISTINCT station_id)",
                mean_speed_ms="avg(mean_speed_ms)",
                std_speed_ms="stddev_samp(mean_speed_ms)",
                mean_potential_wm2="avg(mean_potential_wm2)",
            )
        )
    )


def rank_sites(
    hourly: DataFrame, per_state: int = 10, min_hours: int = WEEK_HOURS
) -> DataFrame:
    """Return each state's top stations by mean potential, requiring ``min_hours`` observed hours.

    The median is exact. Its aggregation buffer holds one count per distinct hourly mean of a
    station, so its size is bounded by the number of hours in the period.
    """
    station_stats = hourly.groupBy("state", "station_id").agg(
        *to_aliased_columns(
            hour_count="count(*)",
            mean_speed_ms="avg(mean_speed_ms)",
            median_speed_ms="median(mean_speed_ms)",
            mean_potential_wm2="avg(mean_potential_wm2)",
        )
    )
    eligible = station_stats.filter(f"hour_count >= {min_hours:d}")
    order_by = [f"{round_for_comparison('mean_potential_wm2')} DESC", "station_id"]
    ranked = top_n_per_group(eligible, ["state"], order_by, per_state)
    return ranked.selectExpr("state", "position", "* EXCEPT (state, position)")


def compute_potential_map(located_hourly: DataFrame) -> DataFrame:
    """Aggregate wind by season and one-degree grid cell.

    Stations are weighted equally, regardless of record length.
    """
    mean_exprs = {
        "mean_speed_ms": "avg(mean_speed_ms)",
        "mean_potential_wm2": "avg(mean_potential_wm2)",
    }
    group_keys = {
        "cell_lat": "int(floor(latitude))",
        "cell_lon": "int(floor(longitude))",
        "season": clock.season("hour_start"),
    }
    return (
        located_hourly.groupBy("station_id", *to_aliased_columns(**group_keys))
        .agg(*to_aliased_columns(hour_count="count(*)", **mean_exprs))
        .groupBy(*group_keys)
        .agg(
            *to_aliased_columns(
                station_count="count(*)", hour_count="sum(hour_count)", **mean_exprs
            )
        )
    )


def compute_air_density_potential(
    located_hourly: DataFrame, assumed_density: float = STANDARD_AIR_DENSITY
) -> DataFrame:
    """Compute monthly potential at each station's actual air density and at ``assumed_density``.

    ``assumed_density`` must match the density used to build the hourly table. Only hours with
    temperature and pressure, at stations with a plausible elevation, are included.
    """
    density = physics.station_air_density(
        "temperature_c", "sea_level_pressure_hpa", "elevation_m"
    )
    return (
        located_hourly.filter(between("elevation_m", *PLAUSIBLE_ELEVATION_RANGE_M))
        .filter("temperature_c IS NOT NULL AND sea_level_pressure_hpa IS NOT NULL")
        .selectExpr("*", f"{density} AS density")
        .groupBy(
            "station_id",
            *to_aliased_columns(month_start=clock.month_start("hour_start")),
        )
        .agg(
            *to_aliased_columns(
                hour_count="count(*)",
                mean_density_kgm3="avg(density)",
                standard_potential_wm2="avg(mean_potential_wm2)",
                adjusted_potential_wm2=(
                    f"avg(mean_potential_wm2 * density) / {literal(assumed_density)}"
                ),
            )
        )
    )


def capacity_factor(hourly: DataFrame, turbine: Turbine = Turbine()) -> DataFrame:
    """Estimate monthly turbine yield per station. Missing hours are excluded, not treated as calm."""
    return (
        hourly.selectExpr(
            "*",
            f"{physics.hub_speed('mean_speed_ms', turbine)} AS hub_ms",
            f"{physics.turbine_output('hub_ms', turbine)} AS output",
        )
        .groupBy(
            "station_id",
            *to_aliased_columns(month_start=clock.month_start("hour_start")),
            "state",
        )
        .agg(
            *to_aliased_columns(
                hour_count="count(*)",
                mean_hub_speed_ms="avg(hub_ms)",
                full_load_hours="sum(output)",
                capacity_factor="avg(output)",
            )
        )
    )


def compute_monthly_anomaly(region_monthly: DataFrame) -> DataFrame:
    """Compare each month's potential with that calendar month's long-term mean and prior year."""
    month_window = "PARTITION BY state, month(month_start)"
    prior_year_window = (
        f"{month_window} ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    long_term_mean = f"avg(mean_potential_wm2) OVER ({month_window})"
    prior_year_potential = f"max(mean_potential_wm2) OVER ({prior_year_window})"
    return region_monthly.selectExpr(
        "state",
        "month_start",
        "mean_potential_wm2",
        f"{long_term_mean} AS normal_potential_wm2",
        f"count(*) OVER ({month_window}) AS normal_year_count",
        f"try_divide(mean_potential_wm2, {long_term_mean}) AS wind_index",
        f"try_divide(mean_potential_wm2, {prior_year_potential}) AS prior_year_ratio",
    )
