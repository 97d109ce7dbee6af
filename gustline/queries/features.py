"""Feature engineering queries and the analyses that support feature selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.config import ForecastSettings
from gustline.forecasting.examples import (
    EXAMPLE_KEY,
    labelled_examples,
    build_model_inputs,
    split_by_time,
)
from gustline.operators import episodes, feature_study, features
from gustline.plans.dataset import Dataset


def station_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous hourly wind series per station, with nulls for unobserved hours."""
    return episodes.build_hourly_grid(Dataset(spark, data_dir).hourly)


def feature_table_build(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write lag, rolling, calendar, weather and location features and targets per station-hour."""
    data = Dataset(spark, data_dir, output_root)
    return data.warehouse.features.overwrite(data.features).read()


def weather_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build extra features: long lags, past-week statistics, pressure and temperature changes."""
    return features.build_trend_features(Dataset(spark, data_dir).hourly)


def time_split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled examples per horizon, split so no training label falls in the test period."""
    examples = labelled_examples(build_model_inputs(Dataset(spark, data_dir).features))
    return split_by_time(examples, ForecastSettings.cutoff).selectExpr(
        *EXAMPLE_KEY, "valid_time", "state", "split", "speed_ms", "label AS label_ms"
    )


def wind_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind autocorrelation per state at lags from one hour to three days."""
    return feature_study.compute_autocorrelation(Dataset(spark, data_dir).hourly)


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's completeness and its correlation with the wind targets."""
    return feature_study.compute_target_correlation(Dataset(spark, data_dir).features)
