"""Verify a stream of forecasts by joining it with the reports that arrive days later."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline.config import RunConfig
from gustline.operators import publishing
from gustline.operators.joins import broadcast_if_small
from gustline.operators.verification import join_observations
from gustline.schemas import Schema
from gustline.session import cached, run_concurrently
from gustline.sources.tables import Table
from gustline.sources.warehouse import Warehouse
from gustline.streaming.hourly import HOURLY_STATE_SCHEMA, upsert_totals, batch_totals
from gustline.streaming.job import ReportStreamJob

VERIFIED_FORECASTS: Schema = {
    "station_id": "string",
    "model_version": "bigint",
    "issue_time": "timestamp",
    "horizon_h": "int",
    "valid_time": "timestamp",
    "predicted_ms": "double",
    "observed_ms": "double",
    "error_ms": "double",
}
_YEAR_SCHEMA: Schema = {"year": "int"}
_JOIN_KEY = ["station_id", "valid_time"]


def union_streams(reports_df: DataFrame, forecast_log_df: DataFrame) -> DataFrame:
    """Union the report and forecast streams so that a single writer processes both."""
    return reports_df.selectExpr("struct(*) AS report").unionByName(
        forecast_log_df.selectExpr("struct(*) AS forecast"), allowMissingColumns=True
    )


class ForecastVerifier(ReportStreamJob):
    """Consumes the output of ``union_streams``. Either side may arrive first or be redelivered.

    Hourly totals and current forecasts are stored in separate tables, partitioned by the month
    observed or forecast. Each batch is merged into both, then the affected station-hours are
    verified again. Forecast log rows that publishing would quarantine are skipped.
    """

    folder = "streams/verification"

    def __init__(
        self,
        warehouse: Warehouse,
        master: DataFrame,
        model_versions: DataFrame,
        config: RunConfig,
    ) -> None:
        super().__init__(warehouse, master, config)
        self.model_versions = model_versions

        def define_table(name: str, schema: Schema, time_column: str) -> Table:
            return warehouse.monthly_table(
                f"{self.folder}/{name}", schema | _YEAR_SCHEMA, time_column
            )

        self.table = define_table("verified", VERIFIED_FORECASTS, "valid_time")
        self.hours = define_table("hours", HOURLY_STATE_SCHEMA, "hour_start")
        self.forecasts = define_table(
            "forecasts", publishing.PUBLISHED_FORECASTS, "valid_time"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        reports_df = self.to_silver(
            batch_df.filter("report IS NOT NULL").select("report.*")
        )
        log_df = batch_df.filter("forecast IS NOT NULL").select("forecast.*")
        accepted_df = publishing.filter_accepted_forecasts(
            publishing.validate_forecast_log(log_df, self.model_versions)
        )
        with (
            batch_totals(reports_df, self.config.air_density) as hourly_df,
            cached(hourly_df) as totals_df,
            cached(self._current(accepted_df)) as forecasts_df,
        ):
            run_concurrently(
                self.warehouse.spark,
                lambda: upsert_totals(self.hours, totals_df, batch_id),
                lambda: self.forecasts.merge(forecasts_df, _JOIN_KEY, self._supersede),
            )
            observed_keys_df = totals_df.selectExpr(
                "station_id", "hour_start AS valid_time", "year"
            )
            self._verify(
                observed_keys_df.unionByName(forecasts_df.select(*_JOIN_KEY, "year"))
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("year")

    def _current(self, forecasts_df: DataFrame) -> DataFrame:
        deduplicated_df = publishing.deduplicate_forecasts(
            forecasts_df, self.config.air_density
        )
        return deduplicated_df.selectExpr("*", "year(valid_time) AS year")

    def _supersede(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return self._current(existing_df.unionByName(new_df))

    def _verify(self, affected_keys_df: DataFrame) -> None:
        month_partitions = self.table.leaves_of(affected_keys_df)
        affected_forecasts_df = self.forecasts.read_leaves(month_partitions).join(
            broadcast_if_small(affected_keys_df.select(*_JOIN_KEY)),
            _JOIN_KEY,
            "left_semi",
        )
        verified_df = join_observations(
            affected_forecasts_df, self.hours.read_leaves(month_partitions)
        )
        self.table.upsert(verified_df, publishing.FORECAST_KEY)
