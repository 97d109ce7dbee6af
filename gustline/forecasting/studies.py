"""Model evaluation studies: baselines, per-station regressions, feature ablation and backtests.

Each study scans its examples more than once, so pass a materialized DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from gustline.forecasting import examples as ex
from gustline.forecasting.linear import Moments, gather_moments, moments_by_horizon
from gustline.functions.sql import (
    literal,
    to_aliased_columns,
    case_by_horizon,
    explode_rows,
)
from gustline.functions.statistics import mae, rmse
from gustline.operators.joins import join_lookup
from gustline.operators.verification import compute_error_metrics, rank_by_error
from gustline.schemas import Schema, create_small_dataframe

FEATURE_SETS = {
    "wind": ex.WIND_FEATURES,
    "wind_place_time": ex.WIND_FEATURES + ex.LOCATION_FEATURES + ex.TIME_FEATURES,
    "all": ex.MODEL_FEATURES,
}
BACKTEST_CUTOFFS = (
    date(2019, 1, 1),
    date(2019, 7, 1),
    date(2020, 1, 1),
    date(2020, 7, 1),
)

_FIT_SCHEMA: Schema = {
    "horizon_h": "int",
    "train_count": "bigint",
    "intercept": "double",
    "weights": "array<double>",
}


def summarize_labels(train_df: DataFrame) -> DataFrame:
    """Compute ``train_count`` and ``mean_label`` (a baseline any model must beat) per horizon."""
    return train_df.groupBy("horizon_h").agg(
        *to_aliased_columns(train_count="count(*)", mean_label="avg(label)")
    )


def evaluate_baselines(examples_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute test error metrics for three baseline forecasts and rank them per horizon.

    The baselines are persistence (current speed), the 24-hour rolling mean and climatology (the
    training mean by state and hour of day). Climatology falls back to the overall training mean
    when there is no training data for that state and hour.
    """
    climatology_keys = ["horizon_h", "state", "hour_of_day"]
    train_df = ex.filter_train_examples(examples_df, cutoff)
    climatology_df = train_df.groupBy(*climatology_keys).agg(
        *to_aliased_columns(usual_ms="avg(label)")
    )
    test_df = join_lookup(
        ex.filter_test_examples(examples_df, cutoff),
        climatology_df,
        climatology_keys,
        "station_id",
        "left",
    )
    overall_means = {
        row.horizon_h: literal(row.mean_label)
        for row in summarize_labels(train_df).collect()
    }
    baselines = {
        "persistence": "speed_ms",
        "rolling_mean": "mean_24",
        "climatology": "coalesce(usual_ms, overall_ms)",
    }
    errors_df = (
        test_df.selectExpr("*", f"{case_by_horizon(overall_means)} AS overall_ms")
        .filter("overall_ms IS NOT NULL")
        .selectExpr(
            "horizon_h",
            explode_rows(
                {"baseline": literal(name), "error_ms": f"{forecast} - label"}
                for name, forecast in baselines.items()
            ),
        )
    )
    metrics_df = compute_error_metrics(
        errors_df, ["baseline", "horizon_h"], test_count="count(*)"
    )
    return rank_by_error(metrics_df, "baseline")


def fit_station_regressions(
    examples_df: DataFrame,
    cutoff: datetime,
    min_examples: int = 48,
    min_spread_ms: float = 0.001,
) -> DataFrame:
    """Fit and evaluate a linear regression of future on current speed per station and horizon.

    The least-squares fits use SQL aggregates, which avoids collecting a station's examples in a
    single task.
    """
    key_cols = ["station_id", "horizon_h"]
    regressions_df = (
        ex.filter_train_examples(examples_df, cutoff)
        .groupBy(*key_cols)
        .agg(
            *to_aliased_columns(
                train_count="count(*)",
                spread="max(speed_ms) - min(speed_ms)",
                slope="regr_slope(label, speed_ms)",
                intercept="regr_intercept(label, speed_ms)",
            )
        )
        .filter(
            f"train_count >= {min_examples:d} AND spread > {literal(min_spread_ms)}"
        )
    )
    error_expr = "greatest(0D, intercept + slope * speed_ms) - label"
    metrics_df = (
        join_lookup(
            ex.filter_test_examples(examples_df, cutoff),
            regressions_df,
            key_cols,
            "issue_time",
        )
        .groupBy(*key_cols)
        .agg(
            *to_aliased_columns(
                test_count="count(*)",
                test_rmse_ms=rmse(error_expr),
                test_mae_ms=mae(error_expr),
            )
        )
    )
    return regressions_df.join(metrics_df, key_cols, "left").selectExpr(
        *key_cols,
        "train_count",
        "coalesce(test_count, 0) AS test_count",
        "slope",
        "intercept",
        "test_rmse_ms",
        "test_mae_ms",
    )


def run_feature_ablation(
    examples_df: DataFrame,
    cutoff: datetime,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
) -> DataFrame:
    """Fit and evaluate a linear model per feature set and horizon, all on the same examples."""
    horizon_moments = moments_by_horizon(ex.filter_train_examples(examples_df, cutoff))
    fits = [
        {
            "feature_set": name,
            "feature_count": len(features),
            **_fit_linear_model(horizon, moments, features),
        }
        for name, features in feature_sets.items()
        for horizon, moments in horizon_moments.items()
    ]
    metadata_schema = {"feature_set": "string", "feature_count": "int"}
    errors_df = _compute_fit_errors(
        ex.filter_test_examples(examples_df, cutoff), fits, metadata_schema
    )
    group_cols = ["feature_set", "horizon_h", "feature_count", "train_count"]
    return compute_error_metrics(errors_df, group_cols, test_count="count(*)").drop(
        "bias_ms"
    )


def run_rolling_backtest(
    examples_df: DataFrame,
    cutoffs: Sequence[date] = BACKTEST_CUTOFFS,
    test_months: int = 6,
    min_train: int = 1000,
) -> DataFrame:
    """Train a linear model on all data before each cutoff and test on the next ``test_months``."""
    fits = [
        {"cutoff_date": cutoff, **_fit_linear_model(horizon, moments)}
        for cutoff, horizon_moments in _compute_cumulative_moments(
            examples_df, cutoffs
        ).items()
        for horizon, moments in horizon_moments.items()
        if moments.count >= min_train
    ]
    errors_df = _compute_fit_errors(
        ex.filter_test_examples(examples_df, min(cutoffs)),
        fits,
        {"cutoff_date": "date"},
    )
    errors_df = errors_df.filter(
        f"issue_time >= cutoff_date AND issue_time < add_months(cutoff_date, {test_months:d})"
    )
    return errors_df.groupBy("cutoff_date", "horizon_h", "train_count").agg(
        *to_aliased_columns(
            test_count="count(*)",
            rmse_ms=rmse("error_ms"),
            mae_ms=mae("error_ms"),
            persistence_rmse_ms=rmse("speed_ms - label"),
        )
    )


def _compute_cumulative_moments(
    examples_df: DataFrame, cutoffs: Sequence[date]
) -> dict[date, dict[int, Moments]]:
    """Accumulate moments by cutoff and horizon, aggregating each period between cutoffs once."""
    when_clauses = " ".join(
        f"WHEN valid_time < {literal(c)} THEN {literal(c)}" for c in sorted(cutoffs)
    )
    train_df = examples_df.selectExpr(
        "*", f"CASE {when_clauses} END AS known_by"
    ).filter("known_by IS NOT NULL")
    totals = {cutoff: {} for cutoff in cutoffs}
    for (horizon, known_by), moments in gather_moments(
        train_df, ["horizon_h", "known_by"]
    ).items():
        for total in (totals[cutoff] for cutoff in totals if known_by <= cutoff):
            total[horizon] = total[horizon] + moments if horizon in total else moments
    return totals


def _fit_linear_model(
    horizon: int, moments: Moments, features: Sequence[str] = ex.MODEL_FEATURES
) -> dict:
    """Fit a linear model and return it as a ``_FIT_SCHEMA`` row. Excluded features get weight 0."""
    model = moments.fit(features)
    return {
        "horizon_h": horizon,
        "train_count": moments.count,
        "intercept": model.intercept,
        "weights": [model.coefficients.get(name, 0.0) for name in ex.MODEL_FEATURES],
    }


def _compute_fit_errors(
    examples_df: DataFrame, fits: Sequence[dict], metadata_schema: Schema
) -> DataFrame:
    """Join examples to a small lookup of fitted models on horizon and compute ``error_ms``."""
    fits_df = create_small_dataframe(
        examples_df.sparkSession, metadata_schema | _FIT_SCHEMA, fits
    )
    weighted_sum = " + ".join(
        f"weights[{i}] * {name}" for i, name in enumerate(ex.MODEL_FEATURES)
    )
    return join_lookup(
        examples_df, fits_df, "horizon_h", spread_by="issue_time"
    ).selectExpr("*", f"greatest(0D, intercept + {weighted_sum}) - label AS error_ms")
