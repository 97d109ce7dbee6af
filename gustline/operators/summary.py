"""Summary statistics with exact quartiles, without collecting a column into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gustline.functions.sql import array_of, to_aliased_columns
from gustline.session import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe(
    df: DataFrame, columns: Sequence[str], label: str = "column_name"
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and quartiles of each column.

    Quartiles are interpolated linearly. A column with no values still gets a row, with count 0.
    Spark's exact ``percentile`` is avoided because it holds all distinct values in one buffer.
    """
    squared_deviations_expr = "sum(copies * (value - mean) * (value - mean))"
    stats_df = (
        _rank_distinct_values(df, columns)
        .groupBy("column_no")
        .agg(
            *to_aliased_columns(
                value_count="sum(copies)",
                mean_value="max(mean)",
                std_value=f"sqrt(try_divide({squared_deviations_expr}, sum(copies) - 1))",
                min_value="min(value)",
                **{
                    name: _quantile_expr(quantile)
                    for name, quantile in QUARTILES.items()
                },
                max_value="max(value)",
            )
        )
    )
    columns_df = df.sparkSession.sql(
        f"SELECT posexplode({array_of(columns)}) AS (column_no, {label})"
    )
    return (
        columns_df.join(stats_df, "column_no", "left")
        .fillna({"value_count": 0})
        .drop("column_no")
    )


def _rank_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values with their frequency (``copies``) and rank (``below``).

    Values are range-partitioned. The rank is the number of smaller values: a running count within
    each partition plus the sizes of the preceding partitions.
    """
    values_expr = ", ".join(f"double({name})" for name in columns)
    value_counts_df = materialize(
        df.selectExpr(f"posexplode(array({values_expr})) AS (column_no, value)")
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .agg(*to_aliased_columns(copies="count(*)"))
        .repartitionByRange("column_no", "value")
        .selectExpr("*", "spark_partition_id() AS slice")
    )
    partition_stats_df = (
        value_counts_df.groupBy("column_no", "slice")
        .agg(*to_aliased_columns(size="sum(copies)", total="sum(copies * value)"))
        .selectExpr(
            "column_no",
            "slice",
            "sum(size) OVER (PARTITION BY column_no ORDER BY slice) - size AS before_slice",
            "sum(size) OVER (PARTITION BY column_no) AS n",
            "sum(total) OVER (PARTITION BY column_no) AS total",
        )
    )
    local_rank_expr = (
        "sum(copies) OVER (PARTITION BY column_no, slice ORDER BY value) - copies"
    )
    return value_counts_df.join(partition_stats_df, ["column_no", "slice"]).selectExpr(
        "*", "total / n AS mean", f"before_slice + {local_rank_expr} AS below"
    )


def _quantile_expr(quantile: float) -> str:
    position = f"{quantile}D * (n - 1)"
    lower = f"max(IF(below <= floor({position}), value, NULL))"
    upper = f"max(IF(below <= ceil({position}), value, NULL))"
    return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
