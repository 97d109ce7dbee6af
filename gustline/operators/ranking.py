"""Global and per-group top-N selection. Each task applies the limit locally before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int = 10
) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``, assigned after the limit."""
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(n).select(position, "*")


def top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``rank_col``.

    ``order_by`` takes SQL sort expressions.
    """
    window_sql = f"PARTITION BY {', '.join(group_keys)} ORDER BY {', '.join(order_by)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window_sql}) AS {rank_col}")
    return ranked.filter(f"{rank_col} <= {n:d}")


def top_row_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return top_n_per_group(df, group_keys, order_by, 1, "preference").drop("preference")
