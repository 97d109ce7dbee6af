"""Join a large table to a lookup table that is usually, but not always, broadcastable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

SALT_COUNT = 16


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    The size comes from the bytes of the files or cached blocks behind ``rows`` and takes no
    credit for filters. Where it is unknown, it counts as too large.
    """
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_bytes) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    return broadcast(rows) if fits_broadcast(rows) else rows


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on possibly skewed keys, as an inner, left or left-semi join.

    A small lookup is broadcast to avoid shuffling ``rows``. Otherwise the keys are salted with a
    hash of ``spread_by``, which keeps the salt deterministic across task retries. Adaptive query
    execution splits any partitions that are still too large.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), join_keys, how)
    salted = rows.selectExpr("*", f"pmod(hash({spread_by}), {SALT_COUNT}) AS salt")
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, {SALT_COUNT - 1})) AS salt"
    )
    # Spark's size estimate ignores the replication, so without the hint it would broadcast.
    return salted.join(replicated.hint("shuffle_hash"), [*join_keys, "salt"], how).drop(
        "salt"
    )


def prefiltered(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``rows`` with a broadcast semi-join on ``keys``, unless ``keys`` is too large."""
    return (
        rows.join(broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else rows
    )
