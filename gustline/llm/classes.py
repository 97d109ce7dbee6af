"""Connected components, stored as a table mapping each ``node`` to its component's ``root``.

The root is the smallest node in its component and has no row. Components are merged by hooking and
pointer jumping, following Shiloach and Vishkin, "An O(log n) parallel connectivity algorithm"
(1982). Duplicates of one text form a star centered on its smallest node, which takes a single pass
regardless of size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from gustline.llm.frames import join_skewed
from gustline.session import materialize


def map_to_roots(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, salting skewed join keys."""
    roots = components.selectExpr(f"node AS {column}", "root AS new_root")
    joined = join_skewed(df, roots, [column], ", ".join(df.columns), "left")
    return joined.withColumn(column, coalesce("new_root", column)).select(df.columns)


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges``, each between distinct roots ``a`` and ``b``."""
    edges = materialize(edges)
    while not edges.isEmpty():
        parents = edges.groupBy(greatest("a", "b").alias("node"))
        parents = _compress_paths(parents.agg(F.min(least("a", "b")).alias("root")))
        components = materialize(
            map_to_roots(components, "root", parents).unionByName(parents)
        )
        edges = map_to_roots(map_to_roots(edges, "a", parents), "b", parents)
        edges = materialize(edges.filter("a != b").distinct())
    return components


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node at the root of its tree. Each pass halves the depth."""
    while True:
        forest = materialize(forest)
        if forest.join(forest.selectExpr("root AS node").distinct(), "node").isEmpty():
            return forest
        forest = map_to_roots(forest, "root", forest)
