"""Maximum-likelihood Weibull distributions of hourly wind speed, one per station."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gustline.functions.sql import literal, to_aliased_columns
from gustline.session import register_module_by_value

register_module_by_value(__name__)

# A speed range below this indicates a stuck sensor and gives no finite shape parameter.
MIN_SPREAD_MS = 0.001
_TOLERANCE = 1e-12


def weibull_fit(hourly: DataFrame, min_hours: int = 100) -> DataFrame:
    """Fit ``shape_k`` and ``scale_ms`` for stations with at least ``min_hours`` non-calm hours.

    Calm hours are excluded from the fit and reported as ``calm_share``. The likelihood equation
    is solved on a histogram of each station's distinct hourly speeds, whose size is bounded by
    the number of hours regardless of report volume.
    """
    histograms_df = (
        hourly.groupBy(
            "station_id", *to_aliased_columns(speed="nullif(mean_speed_ms, 0D)")
        )
        .agg(*to_aliased_columns(hours="count(*)"))
        .groupBy("station_id")
        .agg(
            *to_aliased_columns(
                hour_count="sum(IF(speed > 0, hours, 0))",
                calm_share="sum(IF(speed IS NULL, hours, 0)) / sum(hours)",
                spread="max(speed) - min(speed)",
                tally="collect_list(IF(speed > 0, struct(speed, hours), NULL))",
            )
        )
        .filter(f"hour_count >= {min_hours:d} AND spread > {literal(MIN_SPREAD_MS)}")
    )
    fit_udf = arrow_udf(_fit_speed_histograms, "array<double>")
    return histograms_df.withColumn("fit", fit_udf("tally")).selectExpr(
        "station_id",
        "hour_count",
        "calm_share",
        "fit[0] AS shape_k",
        "fit[1] AS scale_ms",
    )


def _fit_speed_histograms(tallies: pa.Array) -> pa.Array:
    fits = [
        solve_weibull(*map(np.asarray, histogram.values.flatten()))
        for histogram in tallies
    ]
    return pa.array(fits, pa.list_(pa.float64()))


def solve_weibull(speeds: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Return the Weibull shape and scale for ``speeds`` weighted by ``counts``.

    Speeds must be positive and not all equal. They are normalized by their maximum to avoid
    overflow. The likelihood equation increases with the shape and is solved by Newton's method,
    falling back to bisection when a step leaves the bracket.
    """
    log_speeds = np.log(speeds / speeds.max())
    mean_log = np.average(log_speeds, weights=counts)
    low, high = -1 / mean_log, np.inf
    shape = low
    while True:
        weights = counts * np.exp(shape * log_speeds)
        weighted_mean = np.average(log_speeds, weights=weights)
        residual = weighted_mean - 1 / shape - mean_log
        slope = (
            np.average((log_speeds - weighted_mean) ** 2, weights=weights)
            + 1 / shape**2
        )
        low, high = (shape, high) if residual < 0 else (low, shape)
        step = residual / slope
        if not min(abs(step), high - low) > _TOLERANCE * shape:
            return float(shape), float(
                speeds.max() * (weights.sum() / counts.sum()) ** (1 / shape)
            )
        shape = shape - step if low < shape - step < high else (low + high) / 2
