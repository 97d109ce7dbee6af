"""Link similar texts within each bucket without generating all pairs of its members.

Members are compared with a pivot: first the member with the lowest private (unshared) weight, then
the one that shares buckets with the most others. This resolves a group of duplicates in linear
time. A text is unmatched (``is_stray``) if it is still outside its pivot's connected component and
its weights do not rule out a match. Unmatched texts are compared with the rest of their bucket in
blocks of bounded size, which emit only edges. If there are many, as when two large groups of
duplicates resemble each other, the bucket is pruned first.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, count, expr, xxhash64

from gustline.llm.classes import merge_components, map_to_roots
from gustline.llm.frames import salt_column, with_group_totals
from gustline.llm.words import find_sorted
from gustline.operators.joins import join_lookup
from gustline.session import materialize

TEXTS_PER_BLOCK = 256
# Pruning continues while each pass leaves at most this fraction of the block pairs to compare.
_MIN_PROGRESS_RATIO = 0.9


def link_buckets(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the same connected components as an all-pairs comparison within each bucket.

    A sketch holds its ``buckets``, the ``shingles`` shared with other texts, their ``weights``, and
    a ``node``: the ``private`` weight of its unshared shingles, the ``total`` weight and a ``key``.
    """
    components = sketches.selectExpr("node", "node AS root").limit(0)
    members = sketches.selectExpr(
        "node", "node AS root", "0 AS reach", "explode(buckets) bucket"
    )
    for find_edges in (
        _find_closest_pivot_edges,
        _find_pivot_edges,
        _find_unmatched_edges,
    ):
        members = materialize(
            _filter_unresolved_buckets(map_to_roots(members, "root", components))
        )
        if members.isEmpty():
            break
        components = merge_components(
            components, find_edges(members, sketches, threshold)
        )
        members = members.withColumn(
            "reach", F.sum("size").over(Window.partitionBy("node"))
        )
    return components


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding ``pivot`` and ``size``."""
    totals = with_group_totals(
        members.select("bucket", "node", "root", "reach"),
        ["bucket"],
        "node",
        pivot=("min", "struct(-reach, struct(node, root) AS member)"),
        size=("sum", "1"),
        least_private=("min", "node.private"),
        first_class=("min", "root.key"),
        last_class=("max", "root.key"),
    )
    return totals.filter("first_class != last_class").selectExpr(
        "bucket", "node", "root", "pivot.member AS pivot", "size", "least_private"
    )


def _build_pivot_pairs(members: DataFrame) -> DataFrame:
    pairs = members.filter("root != pivot.root").selectExpr(
        "struct(node, root) AS a", "pivot AS b"
    )
    return pairs.groupBy("a", "b").agg(count("*").alias("n_buckets"))


def _find_closest_pivot_edges(
    members: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Compare each text with only the most frequent pivot among its buckets."""
    closest = (
        _build_pivot_pairs(members)
        .groupBy("a")
        .agg(expr("min(struct(-n_buckets, b)).b AS b"))
    )
    return _verify_pairs(closest, sketches, threshold)


def _find_pivot_edges(
    members: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    return _verify_pairs(
        _build_pivot_pairs(members).select("a", "b"), sketches, threshold
    )


def _verify_pairs(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the roots of pairs whose weighted Jaccard similarity is at least ``threshold``."""

    def meets_threshold(overlap: Column) -> Column:
        return overlap >= threshold * (expr("a.node.total + b.node.total") - overlap)

    max_overlap = expr(
        "least(a.node.total - a.node.private, b.node.total - b.node.private)"
    )
    scored = _with_overlaps(pairs.filter(meets_threshold(max_overlap)), sketches)
    return scored.filter(meets_threshold(col("overlap"))).selectExpr(
        "a.root AS a", "b.root AS b"
    )


def _with_overlaps(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add the ``overlap`` of ``a`` and ``b``. The join on ``b`` is salted to handle skew."""

    def select_vectors(side: str) -> DataFrame:
        vector = f"struct(shingles, weights) AS {side}_vector"
        return sketches.selectExpr(f"node.key AS {side}_key", vector)

    overlap_udf = arrow_udf(_compute_overlaps, "double").asNondeterministic()
    pairs = materialize(pairs).withColumns(
        {
            "a_key": col("a.node.key"),
            "b_key": col("b.node.key"),
            "salt": salt_column(pairs, "a"),
        }
    )
    salted_vectors = (
        pairs.select("b_key", "salt").distinct().join(select_vectors("b"), "b_key")
    )
    return (
        pairs.join(select_vectors("a"), "a_key")
        .join(salted_vectors, ["b_key", "salt"])
        .select("a", "b", overlap_udf("a_vector", "b_vector").alias("overlap"))
    )


def _find_unmatched_edges(
    members: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Compare each block of a bucket's unmatched texts with each block of candidate members."""
    members, unmatched_stats = _thinned(members, sketches, threshold)
    members = members.withColumn("lot", xxhash64("node"))
    block_pairs_expr = """inline(concat(
        transform(sequence(0, n_stray_blocks - 1), each ->
            struct(each AS stray_block, pmod(lot, n_blocks) AS block, false AS asks)),
        transform(if(is_stray, sequence(0, n_blocks - 1), array()), each ->
            struct(pmod(lot, n_stray_blocks) AS stray_block, each AS block, true AS asks))
    ))"""
    return (
        join_lookup(members, unmatched_stats, "bucket", spread_by="lot")
        .filter(_may_match("stray_private", threshold) | col("is_stray"))
        .join(
            sketches.selectExpr("node", "struct(shingles, weights) AS vector"), "node"
        )
        .selectExpr("bucket", block_pairs_expr, "root", "node.total", "vector")
        .groupBy("bucket", "stray_block", "block")
        .applyInArrow(
            lambda block: _find_block_edges(block, threshold),
            members.selectExpr("root AS a", "root AS b").schema,
        )
    )


def _may_match(private: str, threshold: float) -> Column:
    """Check whether a node could match a text whose unshared weight is in column ``private``."""
    return expr(f"(node.total - node.private) / (node.total + {private})") >= threshold


def _thinned(
    members: DataFrame, sketches: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the members to compare, flagged with ``is_stray``, and per-bucket unmatched stats.

    In buckets with multiple blocks of unmatched texts, members that cannot add an edge are pruned.
    """
    is_unmatched = expr("root != pivot.root") & _may_match("least_private", threshold)
    aggregations = (
        ceil(count("*") / TEXTS_PER_BLOCK).alias("n_stray_blocks"),
        ceil(F.max("size") / TEXTS_PER_BLOCK).alias("n_blocks"),
        F.min("node.private").alias("stray_private"),
    )
    n_block_pairs = math.inf
    while True:
        members = members.withColumn("is_stray", is_unmatched)
        unmatched_stats = materialize(
            members.filter("is_stray").groupBy("bucket").agg(*aggregations)
        )
        large_buckets = unmatched_stats.filter("n_stray_blocks > 1")
        prev_block_pairs, (n_block_pairs,) = (
            n_block_pairs,
            large_buckets.selectExpr("sum(n_stray_blocks * n_blocks)").first(),
        )
        if not n_block_pairs or n_block_pairs > _MIN_PROGRESS_RATIO * prev_block_pairs:
            return members, unmatched_stats
        joined = join_lookup(
            members, large_buckets, "bucket", spread_by="node", how="left"
        )
        remaining = _prune_candidates(
            joined.filter("n_blocks IS NOT NULL"), sketches, threshold
        )
        # Choose the next pivot from the largest remaining component.
        remaining = with_group_totals(
            remaining, ["bucket", "root"], "node", reach=("sum", "1")
        )
        remaining = _filter_unresolved_buckets(materialize(remaining))
        members = materialize(
            remaining.union(joined.filter("n_blocks IS NULL").select(remaining.columns))
        )


def _prune_candidates(
    members: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Keep unmatched texts and the members of the pivot's component that they could match.

    An unmatched text's overlap with a member is at most its overlap with the pivot plus the
    member's non-private weight outside the pivot. One comparison per text thus bounds all pairs.
    """
    members = members.filter("is_stray OR root = pivot.root")
    pairs = members.selectExpr("struct(node, root) AS a", "pivot AS b").distinct()
    overlaps = _with_overlaps(pairs, sketches).selectExpr(
        "a.node", "b AS pivot", "overlap"
    )
    scored = materialize(members.join(overlaps, ["node", "pivot"]))
    # Two texts are similar if their overlap is at least the sum of this term for both.
    required_overlap = f"node.total * {threshold / (1 + threshold)}D"
    min_deficit = "min", f"if(is_stray, {required_overlap} - overlap, NULL)"
    return materialize(
        with_group_totals(scored, ["bucket"], "node", least_lack=min_deficit)
        .filter(
            f"is_stray OR node.total - node.private - overlap - {required_overlap} >= least_lack"
        )
        .select("bucket", "node", "root")
    )


def _find_block_edges(block: pa.Table, threshold: float) -> pa.Table:
    """Return enough edges to connect each unmatched text to every component with a similar text."""
    shingles, weights = zip(*map(_decode_vector, block["vector"]))
    sizes = [len(row_shingles) for row_shingles in shingles]
    vocabulary, col_indices = np.unique(np.concatenate(shingles), return_inverse=True)
    row_indices = np.repeat(np.arange(len(block)), sizes)
    all_weights = np.concatenate(weights)
    roots = block["root"].combine_chunks()
    totals = block["total"].to_numpy()
    components = roots.field("key").dictionary_encode().indices.to_numpy()
    edges = []
    for query in np.flatnonzero(block["asks"]):
        query_weights = np.zeros(len(vocabulary))
        query_weights[np.searchsorted(vocabulary, shingles[query])] = weights[query]
        overlaps = np.bincount(
            row_indices, np.minimum(query_weights[col_indices], all_weights)
        )
        is_similar = overlaps >= threshold * (totals + totals[query] - overlaps)
        for other in np.flatnonzero(is_similar & (components != components[query])):
            # Merge components as edges are added, so a block emits fewer edges than it has texts.
            if components[other] != components[query]:
                edges.append((query, other))
                components = np.where(
                    components == components[other], components[query], components
                )
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": roots.take(a), "b": roots.take(b)})


def _compute_overlaps(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    """Sum the minimum weight of each shared shingle for every pair of vectors."""
    overlaps = []
    for left, right in zip(ours, theirs):
        (left_shingles, left_weights), (right_shingles, right_weights) = _decode_vector(
            left
        ), _decode_vector(right)
        left_indices, right_indices = find_sorted(left_shingles, right_shingles)
        overlaps.append(
            np.minimum(left_weights[left_indices], right_weights[right_indices]).sum()
        )
    return pa.array(overlaps, pa.float64())


def _decode_vector(vector: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    shingles = vector["shingles"].as_py()
    weights = vector["weights"].as_py()
    return np.frombuffer(shingles, np.uint64), np.frombuffer(weights, np.float64)
