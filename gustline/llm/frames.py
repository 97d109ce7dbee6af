"""Skew-safe DataFrame helpers for corpus operators. None sends all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    create_map,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from gustline.operators.joins import fits_broadcast
from gustline.session import materialize

# A token delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# ``monotonically_increasing_id`` stores the partition ID above this many low-order bits.
_ROW_BITS = 33
# Enough samples to estimate a key's frequency with about 10% relative error.
_SAMPLES_PER_SALT = 100


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``rows`` not in ``names``, ignoring case as Spark does."""
    excluded = {name.lower() for name in names}
    escaped_names = (
        name.replace("`", "``") for name in rows.columns if name.lower() not in excluded
    )
    return [col(f"`{name}`") for name in escaped_names]


def pack_row(rows: DataFrame, exclude: Iterable[str] = ()) -> Column:
    """Pack the input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return struct(*columns_except(rows, exclude)).alias("row")


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing columns with the same names."""
    field_names = rows.select(struct_col).schema[0].dataType.names
    return rows.select(pack_row(rows, field_names), struct_col.alias("result")).select(
        "row.*", "result.*"
    )


def salt_column(rows: DataFrame, spread_by: str) -> Column:
    """Return a salt that spreads a key over all shuffle partitions, stable across task retries."""
    return pmod(xxhash64(spread_by), lit(_get_salt_count(rows)))


def _get_salt_count(rows: DataFrame) -> int:
    return 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join skewed ``rows`` to a lookup that may grow too large to broadcast.

    Unless the lookup can be broadcast, each hot key is salted in proportion to its frequency, and
    only hot keys are replicated in the lookup. Frequencies are sampled, which affects partitioning
    but not the result. The number of hot keys is roughly bounded by the salt count at any scale.
    ``rows`` is scanned three times. ``spread_by`` is an expression that varies within a key.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    fraction = min(
        _SAMPLES_PER_SALT * _get_salt_count(rows) / max(rows.count(), 1), 1.0
    )
    sampled_keys = rows.select(keys).sample(fraction, seed=0)
    salt_counts = sampled_keys.groupBy(keys).agg(
        ceil(F.count("*") / _SAMPLES_PER_SALT).alias("salt")
    )
    hot_keys = broadcast(materialize(salt_counts.filter("salt > 1")))

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(hot_keys, keys, "left").withColumn("salt", F.expr(salt_expr))

    salted_rows = with_salt(
        rows, f"if(salt IS NULL, 0, pmod(xxhash64({spread_by}), salt))"
    )
    replicated_lookup = with_salt(lookup, "explode(sequence(0, coalesce(salt, 1) - 1))")
    return salted_rows.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **aggregations: tuple[str, str],
) -> DataFrame:
    """Add group aggregates to every row, each specified as ``(min | max | sum, expression)``.

    This is a skew-safe window over ``keys``. Each group is salted by ``spread_by`` and
    pre-aggregated to one row per salt, so the window runs only over the partial aggregates.
    """
    salted_rows = rows.withColumn("salt", salt_column(rows, spread_by))
    partial_aggs = salted_rows.groupBy(*keys, "salt").agg(
        *(
            F.expr(f"{agg_func}({expr})").alias(name)
            for name, (agg_func, expr) in aggregations.items()
        )
    )
    window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {
            name: F.expr(f"{agg_func}({name})").over(window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted_rows.join(group_aggs, [*keys, "salt"]).drop("salt")


def with_prefix_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col`` within each group, for groups of any size.

    ``order_by`` must start with a 64-bit hash, whose leading bits split a group into even range
    buckets. Each bucket is summed independently, then offset by the totals of preceding buckets.
    """

    def sum_preceding(*partition_cols: str, sort_cols: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value_col).over(window) - col(value_col)

    bucketed = rows.withColumn(
        "stretch", shiftright(order_by[0], 64 - _get_salt_count(rows).bit_length())
    )
    bucket_totals = bucketed.groupBy(*keys, "stretch").agg(
        F.sum(value_col).alias(value_col)
    )
    offsets = bucket_totals.select(
        *keys, "stretch", sum_preceding(*keys, sort_cols=["stretch"]).alias(output_col)
    )
    return (
        bucketed.join(offsets, [*keys, "stretch"])
        .withColumn(
            output_col,
            col(output_col) + sum_preceding(*keys, "stretch", sort_cols=order_by),
        )
        .drop("stretch")
    )


def with_monotonic_id(
    rows: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add IDs that increase with ``order_by`` but are not necessarily consecutive.

    ``order_by`` must have no ties, so that task retries produce the same IDs.
    """
    return materialize(
        rows.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )


def with_row_index(
    rows: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a zero-based row index for a tie-free ``order_by``. Collects one count per partition."""
    rows_with_id = with_monotonic_id(rows, order_by, output_col)
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(rows_with_id.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    shifts = ", ".join(
        f"{(index << _ROW_BITS) - offset}L" for index, offset in enumerate(offsets)
    )
    return rows_with_id.withColumn(
        output_col, col(output_col) - get(F.expr(f"array({shifts})"), partition_id)
    )


def sample_by_stratum(
    rows: DataFrame, stratum_col: str, max_rows: int, hash_col: Column
) -> DataFrame:
    """Sample up to ``max_rows`` rows per stratum, taking those with the lowest 64-bit ``hash_col``.

    Assumes few strata. Rows with equal hashes are kept or dropped together. Only about twice
    ``max_rows`` hashes per stratum are collected to find the thresholds; full rows are not shuffled.
    """
    counts = dict(rows.groupBy(stratum_col).count().collect())
    if all(count <= max_rows for count in counts.values()):
        return rows

    def filter_below(thresholds: dict) -> DataFrame:
        threshold_map = create_map(
            *(lit(part) for entry in thresholds.items() for part in entry)
        )
        return rows.filter(normalized_hash < threshold_map[col(stratum_col)])

    normalized_hash = hash_col / 2.0**64 + 0.5
    thresholds = {
        stratum: (2 * max_rows + 20) / count for stratum, count in counts.items()
    }
    running_counts = dict.fromkeys(counts, 0)
    for stratum, hash_value, n_rows in sorted(
        filter_below(thresholds).groupBy(stratum_col, normalized_hash).count().collect()
    ):
        running_counts[stratum] += n_rows
        if running_counts[stratum] > max_rows:
            thresholds[stratum] = min(thresholds[stratum], hash_value)
    return filter_below(thresholds)
