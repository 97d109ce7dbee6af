"""Incrementally update the hourly wind table from a stream of reports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from gustline import schemas
from gustline.config import RunConfig
from gustline.functions.sql import assign
from gustline.operators import wind
from gustline.session import cached
from gustline.sources.tables import Table
from gustline.sources.warehouse import Warehouse
from gustline.streaming.job import BATCH, ReportStreamJob

# Each hourly row also stores the running totals for its means and the last applied batch ID.
HOURLY_STATE_SCHEMA = schemas.STATION_HOURLY | wind.HOURLY_TOTALS | BATCH
_INTERNAL_COLUMNS = [
    name for name in HOURLY_STATE_SCHEMA if name not in schemas.STATION_HOURLY
]
_WIND_COLUMNS = (
    "station_id",
    "observed_at",
    "state",
    "wind_speed_ms",
    "wind_direction_deg",
)


@contextmanager
def batch_totals(silver: DataFrame, air_density: float) -> Iterator[DataFrame]:
    """Yield hourly totals range-partitioned by time, caching reports to decode them only once."""
    with cached(silver.select(*_WIND_COLUMNS, *wind.SUPPORTING_WEATHER)) as reports_df:
        yield wind.hourly_totals(reports_df, air_density, by_time=True)


def upsert_totals(table: Table, totals_df: DataFrame, batch_id: int) -> None:
    """Merge the output of ``batch_totals`` into an ``HOURLY_STATE_SCHEMA`` table exactly once."""
    applied_expr = f"any(NOT is_new AND batch >= {batch_id:d}) OVER (PARTITION BY station_id, hour_start)"

    def merge_totals(hourly_df: DataFrame) -> DataFrame:
        deduplicated_df = assign(hourly_df, applied=applied_expr).filter(
            "NOT (is_new AND applied)"
        )
        with_state_df = wind.with_first_state(deduplicated_df, "hour_start", "batch")
        return wind.compute_hourly_means(
            wind.combine_totals(with_state_df, batch="max(batch)"), *_INTERNAL_COLUMNS
        )

    tagged_df = totals_df.selectExpr("*", f"{batch_id:d}L AS batch")
    table.merge_by_time(
        wind.compute_hourly_means(tagged_df, *_INTERNAL_COLUMNS), merge_totals
    )


class HourlyWindFeed(ReportStreamJob):
    """Upserts every station-hour with a usable report in the batch, however late it arrives."""

    folder = "streams/station_hourly"

    def __init__(
        self, warehouse: Warehouse, master: DataFrame, config: RunConfig
    ) -> None:
        super().__init__(warehouse, master, config)
        self.table = warehouse.monthly_table(
            f"{self.folder}/hours", HOURLY_STATE_SCHEMA, "hour_start"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with batch_totals(
            self.to_silver(batch_df), self.config.air_density
        ) as totals_df:
            upsert_totals(self.table, totals_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop(*_INTERNAL_COLUMNS)
