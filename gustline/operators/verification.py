"""Verification of published forecasts against observed wind speeds.

The join key is station and hour, which is unique in the hourly table, so there are no hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gustline.config import MODEL_FAMILIES
from gustline.functions import clock
from gustline.functions.sql import all_of, literal, to_aliased_columns, explode_rows
from gustline.functions.statistics import mae, rmse, round_for_comparison


def join_observations(
    forecasts: DataFrame, hourly: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``observed_ms`` and ``error_ms``. A missing hour is never filled from a nearby one."""
    observed_df = hourly.selectExpr(
        "station_id", "hour_start AS valid_time", "mean_speed_ms AS observed_ms"
    )
    joined_df = forecasts.join(observed_df, ["station_id", "valid_time"], how)
    return joined_df.selectExpr("*", "predicted_ms - observed_ms AS error_ms")


def compute_error_metrics(
    errors: DataFrame, group_cols: Sequence[str], **extra: str
) -> DataFrame:
    """Return any ``extra`` aggregates plus RMSE, MAE and bias of non-null ``error_ms`` by group."""
    metrics = {
        "rmse_ms": rmse("error_ms"),
        "mae_ms": mae("error_ms"),
        "bias_ms": "avg(error_ms)",
    }
    return errors.groupBy(*group_cols).agg(*to_aliased_columns(**extra, **metrics))


def rank_by_error(metrics: DataFrame, tiebreak_col: str) -> DataFrame:
    """Add ``error_rank`` over the few candidates per horizon, by RMSE and then ``tiebreak_col``."""
    window_spec = f"PARTITION BY horizon_h ORDER BY {round_for_comparison('rmse_ms')}, {tiebreak_col}"
    return metrics.selectExpr("*", f"row_number() OVER ({window_spec}) AS error_rank")


def compute_version_metrics(forecasts: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return error metrics per model version and horizon, null if no forecast could be verified."""
    return compute_error_metrics(
        join_observations(forecasts, hourly, "left"),
        ["model_version", "horizon_h", "model_family"],
        forecast_count="count(*)",
        verified_count="count(error_ms)",
    )


def compare_model_families(
    forecasts: DataFrame, hourly: DataFrame, families: Sequence[str] = MODEL_FAMILIES
) -> DataFrame:
    """Rank model families on the cases they all forecast, using each one's latest version per case.

    The family with the lowest absolute error wins a case. Ties count as a win for each tied family.
    """
    family_by_col = {f"error_{index}": family for index, family in enumerate(families)}
    latest_error_exprs = {
        name: f"max_by(error_ms, model_version) FILTER (WHERE model_family = {literal(family)})"
        for name, family in family_by_col.items()
    }
    shared_cases_df = (
        join_observations(forecasts, hourly)
        .groupBy("station_id", "valid_time", "horizon_h")
        .agg(*to_aliased_columns(**latest_error_exprs))
        .filter(all_of(f"{name} IS NOT NULL" for name in family_by_col))
    )
    unpivoted_df = shared_cases_df.selectExpr(
        "horizon_h",
        f"array_min(array({', '.join(f'abs({name})' for name in family_by_col)})) AS least_ms",
        explode_rows(
            {"model_family": literal(f), "error_ms": name}
            for name, f in family_by_col.items()
        ),
    )
    metrics_df = compute_error_metrics(
        unpivoted_df,
        ["model_family", "horizon_h"],
        case_count="count(*)",
        win_count=f"count_if({round_for_comparison('abs(error_ms)')} = {round_for_comparison('least_ms')})",
    )
    return rank_by_error(metrics_df.drop("bias_ms"), "model_family")


def compute_skill_by_region(forecasts: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return the RMSE skill score against persistence per version, horizon, state and month."""
    persistence_df = hourly.selectExpr(
        "station_id",
        "hour_start AS issue_time",
        "state",
        "mean_speed_ms AS persistence_ms",
    )
    return (
        join_observations(forecasts, hourly)
        .join(persistence_df, ["station_id", "issue_time"])
        .groupBy(
            "model_version",
            "horizon_h",
            "state",
            *to_aliased_columns(month_start=clock.month_start("valid_time")),
        )
        .agg(
            *to_aliased_columns(
                case_count="count(*)",
                rmse_ms=rmse("error_ms"),
                persistence_rmse_ms=rmse("persistence_ms - observed_ms"),
            )
        )
        .selectExpr(
            "*",
            "IF(persistence_rmse_ms < 1e-6, NULL, 1 - rmse_ms / persistence_rmse_ms) AS skill",
        )
    )
