"""Range partitioning that lets an aggregation and the subsequent write share one shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame


def in_time_ranges(rows: DataFrame, time: str) -> DataFrame:
    """Range-partition ``rows`` evenly by ``time``, then ``station_id``.

    An aggregation or window keyed on both columns needs no further shuffle. Neither does a write
    partitioned by year or month, since each task holds a contiguous time range. Spark scans
    ``rows`` an extra time to sample the range boundaries, so the input should be stored or cached.
    """
    return rows.repartitionByRange(time, "station_id")
