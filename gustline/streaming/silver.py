"""Clean and deduplicate reports as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline import schemas
from gustline.config import RunConfig
from gustline.functions.sql import assign
from gustline.operators.joins import prefiltered
from gustline.operators.ordering import in_time_ranges
from gustline.operators.raw_audit import VERSION_KEY
from gustline.session import cached
from gustline.sources.warehouse import Warehouse
from gustline.streaming.job import BATCH, ReportStreamJob

# Prefix each field with its length (-1 for null) so distinct reports never share a hash input.
_LENGTH_PREFIXED_FIELDS = ", ".join(
    f"string(coalesce(octet_length({c}), -1)), {c}" for c in VERSION_KEY
)
_DIGEST_EXPR = f"unhex(sha2(concat_ws(':', {_LENGTH_PREFIXED_FIELDS}), 256))"
_DEDUP_KEY = ("station_id", "observed_at", "digest")
_DEDUP_ROW_NUMBER = (
    f"row_number() OVER (PARTITION BY {', '.join(_DEDUP_KEY)} ORDER BY batch)"
)


class SilverFeed(ReportStreamJob):
    """Appends each distinct report once, no matter how late its duplicates arrive.

    Each row stores a digest of its raw text. Duplicates share an observation time, so a batch
    is compared only with the digests in its own month partitions. A single shuffle deduplicates
    within and across batches and partitions the remaining rows for writing.
    """

    folder = "streams/silver"

    def __init__(
        self, warehouse: Warehouse, master: DataFrame, config: RunConfig
    ) -> None:
        super().__init__(warehouse, master, config)
        table_schema = schemas.SILVER | {"digest": "binary"} | BATCH
        self.table = warehouse.monthly_table(
            f"{self.folder}/reports", table_schema, "observed_at", "batch"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        silver_df = self.to_silver(
            batch_df.selectExpr("*", f"{_DIGEST_EXPR} AS digest"), keep=["digest"]
        )
        with cached(silver_df) as new_df:
            existing_df = self.table.read_leaves(self.table.leaves_of(new_df))
            previous_keys_df = existing_df.filter(f"batch < {batch_id:d}").select(
                *_DEDUP_KEY, "batch"
            )
            combined_df = assign(new_df, batch=f"{batch_id:d}L").unionByName(
                prefiltered(previous_keys_df, new_df.select("digest")),
                allowMissingColumns=True,
            )
            ranked_df = assign(
                in_time_ranges(combined_df, "observed_at"), copy=_DEDUP_ROW_NUMBER
            )
            deduplicated_df = ranked_df.filter(f"copy = 1 AND batch = {batch_id:d}")
            self.table.without_rebalancing().overwrite_partitions(deduplicated_df)

    def read(self) -> DataFrame:
        return self.table.read().drop("digest", "batch")
