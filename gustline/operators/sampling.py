"""Exact-size uniform sampling, determined only by row content and the seed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline.functions.sql import literal, to_aliased_columns
from gustline.operators.joins import broadcast_if_small
from gustline.session import materialize

SAMPLE_SIZE = 10_000


def sample_rows(df: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer.

    Each row gets a pseudorandom sort key from a hash of its content, and the smallest keys are
    selected. Duplicate rows are numbered so that each copy gets its own key. Selection shuffles
    only 128-bit fingerprints; a second scan then retrieves the sampled rows.
    """
    hash_inputs = ", ".join(f"`{name}`, isnull(`{name}`)" for name in df.columns)
    fingerprint = {
        "fingerprint_high": f"xxhash64({seed:d}L, 1, {hash_inputs})",
        "fingerprint_low": f"xxhash64({seed:d}L, 2, {hash_inputs})",
    }
    fingerprinted = df.select("*", *to_aliased_columns(**fingerprint))

    def uniform_expr(salt: str) -> str:
        return f"(shiftrightunsigned(xxhash64({', '.join(fingerprint)}, {salt}), 11) / {2.0**53}D)"

    # If a row has more than `size` copies, only its `size` smallest keys can be selected. They are
    # uniform below the next smallest key, derived from the exponential spacings of order statistics.
    key_upper_bound = f"""-expm1(aggregate(
        sequence(0L, {size:d}L), 0D,
        (total, j) -> total + log1p(-{uniform_expr('-1 - j')}) / (copies - j)
    ))"""
    sort_keys = (
        fingerprinted.groupBy(*fingerprint)
        .agg(*to_aliased_columns(copies="count(*)"))
        .selectExpr("*", f"IF(copies > {size:d}, {key_upper_bound}, 1D) AS ceiling")
        .selectExpr("*", f"explode(sequence(1L, least(copies, {size:d}))) AS copy")
        .selectExpr(*fingerprint, f"ceiling * {uniform_expr('copy')} AS lot")
    )
    # Pre-filter to about twice the sample size before sorting. Double the threshold if too few pass.
    threshold = (2 * size + 20) / max(df.count(), 1)
    while (
        candidates := materialize(sort_keys.filter(f"lot <= {literal(threshold)}"))
    ).count() < size and threshold < 1:
        threshold *= 2
    sampled_keys = candidates.orderBy("lot", *fingerprint).limit(size)
    sample_counts = materialize(
        sampled_keys.groupBy(*fingerprint).agg(*to_aliased_columns(won="int(count(*))"))
    )
    return (
        fingerprinted.join(broadcast_if_small(sample_counts), list(fingerprint))
        .distinct()
        .selectExpr("*", "explode(sequence(1, won))")
        .select(*df.columns)
    )
