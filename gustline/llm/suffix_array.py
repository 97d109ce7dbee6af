"""The suffix array of many sequences, with built-in functions only.

Prefix doubling is from Manber and Myers, "Suffix arrays" (1993). Common prefixes follow
Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    lag,
    last,
    lead,
    struct,
    when,
)

from gustline.llm.frames import with_row_index, with_monotonic_id
from gustline.session import materialize


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort all suffixes of sequences that lie end to end.

    ``symbols`` has a row for each ``place``, with its non-negative ``symbol`` and the number of
    symbols ``remaining`` in its sequence, itself included. The result has each place's ``slot``
    in sorted order, equal suffixes by place, and its ``ranks`` by its first 1, 2, 4, … symbols.

    Each pass ranks the distinct pairs of a suffix's rank and the rank one width further on. It
    ends when a pass tells no further suffixes apart. A frequent pair is reduced to one row before
    the sort, and adaptive execution splits it in the join back.
    """
    n_ranks, longest = symbols.agg(count_distinct("symbol"), F.max("remaining")).first()
    ranked = symbols.selectExpr(
        "place", "remaining", "symbol AS rank", "array(symbol) AS ranks"
    )
    sequence = Window.partitionBy(col("place") + col("remaining")).orderBy("place")
    width = 1
    while width < (longest or 0):
        paired = materialize(
            ranked.withColumn("ahead", lead("rank", width, -1).over(sequence))
        )
        pair = ["rank", "ahead"]
        names = with_monotonic_id(paired.select(pair).distinct(), pair, "name")
        ranked = paired.join(names, pair).selectExpr(
            "place", "remaining", "name AS rank", "array_append(ranks, name) AS ranks"
        )
        width *= 2
        before, n_ranks = n_ranks, names.count()
        if n_ranks == before:
            break
    return with_row_index(ranked, ["rank", "place"], "slot").drop("rank")


def build_lcp_array(suffixes: DataFrame) -> DataFrame:
    """For each ``slot`` that begins like the one before: both places and the ``common`` length.

    Where two places and also their successors are neighbours, the first length is the second plus
    one, so only the last pair of such a chain is compared. Its ranks fix the length within a
    factor of two, and only the symbols in that range are looked up. Suffixes that share all their
    ranks are equal to the end, however early the doubling stopped.
    """
    earlier = suffixes.selectExpr(
        "slot + 1 AS slot",
        "place AS other",
        "remaining AS other_remaining",
        "ranks AS other_ranks",
    )
    equal_ranks = (
        "size(filter(zip_with(ranks, other_ranks, (a, b) -> a = b), equal -> equal))"
    )
    backwards = Window.partitionBy("sequence").orderBy(desc("place"))
    chained = (
        lag(struct("place", "other"))
        .over(backwards)
        .eqNullSafe(expr("struct(place + 1 AS place, other + 1 AS other)"))
    )
    pairs = materialize(
        suffixes.join(earlier, "slot")
        .filter("ranks[0] = other_ranks[0]")
        .selectExpr(
            "slot",
            "place",
            "other",
            "place + remaining AS sequence",
            f"if(ranks = other_ranks, remaining, shiftleft(1L, {equal_ranks} - 1)) AS certain",
            "least(remaining, other_remaining, 2 * certain - 1) AS possible",
        )
        .withColumn("chain_end", when(~chained, col("place")))
    )

    def symbol_at(place: str, name: str) -> DataFrame:
        return suffixes.selectExpr(f"place AS {place}", f"ranks[0] AS {name}")

    mismatches = (
        pairs.filter("chain_end IS NOT NULL AND certain < possible")
        .selectExpr(
            "place", "other", "explode(sequence(certain, possible - 1)) AS step"
        )
        .selectExpr("place", "step", "place + step AS here", "other + step AS there")
        .join(symbol_at("here", "ours"), "here")
        .join(symbol_at("there", "theirs"), "there")
        .filter("ours != theirs")
        .groupBy("place")
        .agg(F.min("step").alias("mismatch"))
    )
    reach = last(expr("chain_end + coalesce(mismatch, possible)"), ignorenulls=True)
    return pairs.join(mismatches, "place", "left").select(
        "slot", "place", "other", (reach.over(backwards) - col("place")).alias("common")
    )
