"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline.functions.sql import to_aliased_columns
from gustline.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, a member node's ID.

    Each iteration merges every node into the lowest-hash member of its neighbourhood. This shrinks
    any graph by a constant fraction on average, so even a long chain converges in a logarithmic
    number of iterations. Neighbourhoods are reduced by partial aggregation, never collected.
    """
    edges = materialize(edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").distinct())
    labels = edges.selectExpr("a AS node", "a AS component").limit(0)
    contractions: list[DataFrame] = []
    while not edges.isEmpty():
        contraction = materialize(_min_hash_neighbours(edges, seed=len(contractions)))
        contractions.append(contraction)
        edges = materialize(
            edges.join(contraction.selectExpr("node AS a", "merged AS merged_a"), "a")
            .join(contraction.selectExpr("node AS b", "merged AS merged_b"), "b")
            .selectExpr("merged_a AS a", "merged_b AS b")
            .filter("a != b")
            .distinct()
        )
    for contraction in reversed(contractions):
        parent_labels = labels.withColumnRenamed("node", "merged")
        labels = contraction.join(parent_labels, "merged", "left").selectExpr(
            "node", "coalesce(component, merged) AS component"
        )
    return labels


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to ``merged``, the lowest-hash node among itself and its neighbours."""
    src_sql, dst_sql = (
        f"named_struct('lot', xxhash64({col}, {seed}), 'node', {col})" for col in "ab"
    )
    return edges.groupBy(*to_aliased_columns(node="a")).agg(
        *to_aliased_columns(merged=f"min(least({src_sql}, {dst_sql})).node")
    )
