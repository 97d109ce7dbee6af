"""Wind resource analysis by direction, season, site and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import episodes, regimes, resource, weibull, wind
from gustline.plans.dataset import Dataset


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and energy share by direction for each station."""
    data = Dataset(spark, data_dir)
    return resource.compute_wind_rose(data.cleaned).join(
        data.master, "station_id", "left_semi"
    )


def diurnal_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's wind profile by season and hour of day."""
    return resource.compute_diurnal_seasonal_profile(Dataset(spark, data_dir).hourly)


def wind_site_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by wind energy potential in each state."""
    return resource.rank_sites(Dataset(spark, data_dir).hourly)


def wind_potential_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind and energy potential by one-degree grid cell and season for a resource map."""
    return resource.compute_potential_map(Dataset(spark, data_dir).hourly)


def air_density_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly energy potential at actual and standard air density."""
    return resource.compute_air_density_potential(Dataset(spark, data_dir).hourly)


def turbine_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly capacity factor of a generic turbine at each station."""
    return resource.capacity_factor(Dataset(spark, data_dir).hourly)


def region_monthly_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's monthly energy potential with its normal and with the previous year."""
    return resource.compute_monthly_anomaly(
        wind.region_monthly(Dataset(spark, data_dir).daily)
    )


def wind_ramp_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speed changes of at least 4 m/s in three hours, which matter most to a power grid."""
    return episodes.find_ramp_events(Dataset(spark, data_dir).hourly)


def low_wind_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least twelve hours when statewide wind is too low to generate power."""
    return episodes.find_low_wind_spells(Dataset(spark, data_dir).hourly)


def station_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each station's wind speed, the standard summary of a site."""
    return weibull.weibull_fit(Dataset(spark, data_dir).hourly)


def wind_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by the shape of their diurnal wind profile."""
    return regimes.cluster_profiles(
        regimes.build_daily_profiles(Dataset(spark, data_dir).hourly)
    )
