"""Maintain each station's latest hourly wind and trailing 24-hour features for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline.config import RunConfig
from gustline.functions import clock
from gustline.functions.sql import to_aliased_columns
from gustline.operators import wind
from gustline.operators.ranking import top_n_per_group
from gustline.schemas import Schema
from gustline.sources.warehouse import Warehouse
from gustline.streaming.job import BATCH, ReportStreamJob, not_yet_applied

LATEST_WIND: Schema = {
    "station_id": "string",
    "state": "string",
    "issue_time": "timestamp",
    "speed_ms": "double",
    "lag_1": "double",
    "lag_24": "double",
    "mean_24": "double",
    "std_24": "double",
    "hours_24": "bigint",
}
_RECENT_HOURS_SCHEMA: Schema = {
    "recent": "array<struct<hour_no:bigint,report_count:bigint,speed_sum:double>>"
}
_MAX_AGE_HOURS = 24
_LAST_BATCH_AGGREGATES = {"batch": "max(batch)", "state": "max_by(state, batch)"}


class LatestWindFeed(ReportStreamJob):
    """Maintains one row per station, including the totals for its latest 25 clock hours.

    The latest hour never decreases, so hours outside that window can safely be dropped.
    """

    folder = "streams/latest_wind"

    def __init__(
        self, warehouse: Warehouse, master: DataFrame, config: RunConfig
    ) -> None:
        super().__init__(warehouse, master, config)
        self.table = warehouse.table(
            f"{self.folder}/stations", LATEST_WIND | _RECENT_HOURS_SCHEMA | BATCH
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_recent_hours(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            combined_df = existing_df.unionByName(
                not_yet_applied(new_df, existing_df, ["station_id"], batch_id)
            )
            sum_exprs = {
                "report_count": "sum(report_count)",
                "speed_sum": "sum(speed_sum)",
            }
            return _compute_latest_wind(
                combined_df.selectExpr("station_id", "state", "batch", "inline(recent)")
                .groupBy("station_id", "hour_no")
                .agg(*to_aliased_columns(**sum_exprs, **_LAST_BATCH_AGGREGATES))
            )

        hourly_df = wind.hourly_totals(self.to_silver(batch_df)).selectExpr(
            "*",
            f"{clock.epoch_hour('hour_start')} AS hour_no",
            f"{batch_id:d}L AS batch",
        )
        self.table.merge(
            _compute_latest_wind(hourly_df), ["station_id"], merge_recent_hours
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(*LATEST_WIND)


def _compute_latest_wind(hourly_df: DataFrame) -> DataFrame:
    recent_df = top_n_per_group(
        hourly_df, ["station_id"], ["hour_no DESC"], _MAX_AGE_HOURS + 1
    )
    return (
        recent_df.selectExpr(
            "*",
            "max(hour_no) OVER (PARTITION BY station_id) - hour_no AS age",
            "speed_sum / report_count AS speed",
        )
        .filter(f"age <= {_MAX_AGE_HOURS}")
        .groupBy("station_id")
        .agg(
            *to_aliased_columns(
                issue_time=clock.from_epoch_hour("max(hour_no)"),
                speed_ms="max(speed) FILTER (WHERE age = 0)",
                lag_1="max(speed) FILTER (WHERE age = 1)",
                lag_24="max(speed) FILTER (WHERE age = 24)",
                mean_24="avg(speed) FILTER (WHERE age < 24)",
                std_24="stddev_samp(speed) FILTER (WHERE age < 24)",
                hours_24="count_if(age < 24)",
                recent="collect_list(struct(hour_no, report_count, speed_sum))",
                **_LAST_BATCH_AGGREGATES,
            )
        )
    )
