"""An optimizer barrier that stops Catalyst from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def computed_once(rows: DataFrame, *names: str) -> DataFrame:
    """Block predicate pushdown on the columns in ``names``, leaving the data unchanged.

    Catalyst pushes a filter below a projection by inlining the column's expression at every
    reference. After a few decoding and cleaning steps, one field is parsed dozens of times per
    row. A filter cannot be pushed below the generator that produces its column, so each column is
    wrapped in a single-element ``explode``. Filters on other columns still reach the scan.
    """
    for name in names:
        rows = rows.withColumn(name, expr(f"explode(array({name}))"))
    return rows
