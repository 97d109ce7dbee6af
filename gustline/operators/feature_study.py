"""Autocorrelation and feature-target correlation, used to select lags and features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gustline.config import HORIZONS
from gustline.functions.sql import array_of, literal, to_aliased_columns, explode_rows
from gustline.functions.statistics import correlation
from gustline.operators.series import offset_frame, with_window_columns

AUTOCORRELATION_LAGS = (1, 2, 3, 6, 12, 24, 48, 72)
NUMERIC_FEATURES = (
    "speed_ms",
    "lag_1",
    "lag_24",
    "mean_6",
    "std_6",
    "mean_24",
    "std_24",
    "temperature_c",
    "dew_point_c",
    "sea_level_pressure_hpa",
    "latitude",
    "longitude",
    "elevation_m",
)


def compute_autocorrelation(
    hourly: DataFrame, lags: Sequence[int] = AUTOCORRELATION_LAGS
) -> DataFrame:
    """Compute wind speed autocorrelation per state and lag, pairing hours within each station."""
    lagged = with_window_columns(
        hourly, {f"lag_{lag}": offset_frame("mean_speed_ms", -lag) for lag in lags}
    )
    unpivot_sql = explode_rows(
        {"lag_h": literal(lag), "earlier_ms": f"lag_{lag}"} for lag in lags
    )
    return (
        lagged.selectExpr("state", "station_id", "mean_speed_ms", unpivot_sql)
        .filter("earlier_ms IS NOT NULL")
        .groupBy("state", "lag_h")
        .agg(
            *to_aliased_columns(
                pair_count="count(*)",
                station_count="count(DISTINCT station_id)",
                correlation=correlation("earlier_ms", "mean_speed_ms"),
            )
        )
    )


def compute_target_correlation(
    features: DataFrame, feature_names: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute labelled row count, pair count and target correlation per feature and horizon."""
    unpivot_sql = explode_rows(
        {"horizon_h": literal(h), "target": f"target_{h}"} for h in HORIZONS
    )
    correlations = (
        features.selectExpr(*feature_names, unpivot_sql)
        .filter("target IS NOT NULL")
        .selectExpr(
            "*", f"posexplode(array({', '.join(feature_names)})) AS (feature_no, value)"
        )
        .groupBy("feature_no", "horizon_h")
        .agg(
            *to_aliased_columns(
                labelled_count="count(*)",
                pair_count="count(value)",
                correlation=correlation("value", "target"),
            )
        )
    )
    feature_horizon_grid = features.sparkSession.sql(
        f"SELECT posexplode({array_of(feature_names)}) AS (feature_no, feature)"
    ).selectExpr("*", f"explode({array_of(HORIZONS)}) AS horizon_h")
    return (
        feature_horizon_grid.join(correlations, ["feature_no", "horizon_h"], "left")
        .fillna({"labelled_count": 0, "pair_count": 0})
        .select("feature", "horizon_h", "labelled_count", "pair_count", "correlation")
    )
