"""Build labelled examples from the feature table and split them by time. Nulls are not imputed."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from gustline.config import HORIZONS
from gustline.functions import clock
from gustline.functions.sql import all_of, assign, literal, explode_rows
from gustline.schemas import require_columns

_CYCLICAL_FEATURES = {
    "hour_sin": "sin(2 * pi() * hour_of_day / 24)",
    "hour_cos": "cos(2 * pi() * hour_of_day / 24)",
    "year_sin": "sin(2 * pi() * dayofyear(issue_time) / 365.25D)",
    "year_cos": "cos(2 * pi() * dayofyear(issue_time) / 365.25D)",
}

WIND_FEATURES = ("speed_ms", "lag_1", "lag_24", "mean_6", "std_6", "mean_24", "std_24")
WEATHER_FEATURES = ("temperature_c", "dew_point_c", "sea_level_pressure_hpa")
LOCATION_FEATURES = ("latitude", "longitude")
TIME_FEATURES = ("day_of_week", *_CYCLICAL_FEATURES)
MODEL_FEATURES = WIND_FEATURES + WEATHER_FEATURES + LOCATION_FEATURES + TIME_FEATURES

EXAMPLE_KEY = ("station_id", "issue_time", "horizon_h")


def build_model_inputs(features_df: DataFrame) -> DataFrame:
    """Drop rows with a null model feature and add the cyclical time features.

    Hour of day and day of year are sine/cosine encoded, so that 23:00 is adjacent to midnight.
    """
    stored_cols = [name for name in MODEL_FEATURES if name not in _CYCLICAL_FEATURES]
    require_columns(
        features_df, ["issue_time", "hour_of_day", *stored_cols], "the feature table"
    )
    complete_df = features_df.filter(
        all_of(f"{name} IS NOT NULL" for name in stored_cols)
    )
    return assign(complete_df, **_CYCLICAL_FEATURES)


def labelled_examples(inputs_df: DataFrame) -> DataFrame:
    """Unpivot targets into ``label``, one row per input and horizon, dropping null labels."""
    targets_expr = explode_rows(
        {"horizon_h": literal(h), "label": f"target_{h}"} for h in HORIZONS
    )
    return (
        inputs_df.selectExpr(
            "station_id",
            "issue_time",
            "state",
            "hour_of_day",
            *MODEL_FEATURES,
            targets_expr,
        )
        .filter("label IS NOT NULL")
        .selectExpr("*", f"{clock.add_hours('issue_time', 'horizon_h')} AS valid_time")
    )


def filter_train_examples(examples_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the training set: examples whose label was observed before ``cutoff``."""
    return examples_df.filter(
        f"issue_time < {literal(cutoff)} AND valid_time < {literal(cutoff)}"
    )


def filter_test_examples(examples_df: DataFrame, cutoff: date) -> DataFrame:
    """Return the test set: examples issued at or after ``cutoff``."""
    return examples_df.filter(f"issue_time >= {literal(cutoff)}")


def split_by_time(examples_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Add a train/test ``split`` column, dropping examples that straddle the cutoff."""
    split_expr = f"""CASE
        WHEN valid_time < {literal(cutoff)} THEN 'train'
        WHEN issue_time >= {literal(cutoff)} THEN 'test'
    END"""
    return assign(examples_df, split=split_expr).filter("split IS NOT NULL")
