"""Warehouse table definitions and their locations under an output root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline import schemas
from gustline.operators.archive import QUARANTINED_LINES_SCHEMA
from gustline.operators.corrections import CURRENT_REPORTS
from gustline.operators.publishing import PUBLISHED_FORECASTS, REJECTED_FORECASTS
from gustline.operators.wind import HOURLY_TOTALS
from gustline.session import prepare_session
from gustline.sources.archive import MANIFEST
from gustline.sources.station_csv import read_station_master, write_station_master
from gustline.sources.storage import Location
from gustline.sources.tables import MONTH, Table

# Accepted and rejected archive lines from a single read, partitioned by path year (0 if absent).
LANDED_LINES = {
    **QUARANTINED_LINES_SCHEMA,
    **schemas.RAW_REPORTS,
    "path_year": "int",
    "outcome": "string",
}


class Warehouse:
    """Table layout for full builds, which overwrite whole year partitions."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = prepare_session(spark)
        self.root = Location(spark, root)
        self.runs = self.root / "progress/runs"
        self.deliveries = self.root / "progress/deliveries"

        self.master = self.root / "stations/master"
        self.master_changes = self.root / "stations/changes"
        self.master_refreshes = self.root / "progress/refreshes"
        self.chosen_stations = self.root / "stations/chosen"

        self.landing = self.report_table(
            "landing/archive", LANDED_LINES, "path_year", "outcome"
        )
        self.landed_files = self.report_table("landing/files", MANIFEST)
        self.archive_quarantine = self.table(
            "quarantine/archive", QUARANTINED_LINES_SCHEMA
        )
        self.field_quarantine = self.root / "quarantine/fields"
        self.field_fault_counts = self.root / "metrics/field_faults"
        self.samples = self.root / "samples"

        self.bronze = self.report_table("bronze/reports", schemas.BRONZE, "year")
        self.silver = self.report_table("silver/reports", schemas.SILVER, "year")
        self.current_reports = self.monthly_table(
            "silver/current", CURRENT_REPORTS, "observed_at"
        )

        self.station_hourly = self.table(
            "gold/station_hourly", schemas.STATION_HOURLY, "year"
        )
        self.station_daily = self.table(
            "gold/station_daily", schemas.STATION_DAILY, "year"
        )
        self.region_daily = self.table(
            "gold/region_daily", schemas.REGION_DAILY, "year"
        )
        self.region_monthly = self.table(
            "gold/region_monthly", schemas.REGION_MONTHLY, "year"
        )
        self.features = self.table("gold/features", schemas.FEATURES, "year")
        self.corrected_daily = self.monthly_table(
            "gold/corrected_daily", schemas.STATION_DAILY, "obs_date"
        )

        self.models = self.root / "models"
        self.tuning = self.root / "tuning"
        self.test_predictions = self._by_version(
            "forecasts/test", schemas.TEST_PREDICTIONS
        )
        self.latest_forecasts = self._by_version(
            "forecasts/latest", schemas.LATEST_FORECASTS
        )
        self.station_outlook = self._by_version(
            "forecasts/stations", schemas.STATION_OUTLOOK
        )
        self.state_outlook = self._by_version("forecasts/states", schemas.STATE_OUTLOOK)
        self.training_metrics = self._by_version(
            "metrics/training", schemas.TRAINING_METRICS
        )
        self.outlook_metrics = self._by_version(
            "metrics/outlook", schemas.FORECAST_METRICS
        )
        self.published_metrics = self._by_version(
            "metrics/published", schemas.FORECAST_METRICS
        )

        self.published = self.monthly_table(
            "forecasts/published",
            PUBLISHED_FORECASTS,
            "issue_time",
            outer="model_version",
        )
        self.forecast_quarantine = self.table(
            "quarantine/forecasts", REJECTED_FORECASTS | {"batch": "bigint"}, "batch"
        )

    def table(self, name: str, schema: schemas.Schema, *partition_by: str) -> Table:
        return Table(self.root / name, schema, partition_by)

    def monthly_table(
        self,
        name: str,
        schema: schemas.Schema,
        time: str,
        *subpartition_columns: str,
        outer: str = "year",
    ) -> Table:
        """Define a table partitioned by month of ``time``. Batches rewrite only affected months."""
        return Table(
            self.root / name,
            schema,
            (outer, MONTH, *subpartition_columns),
            month_of=time,
        )

    def report_table(
        self, name: str, schema: schemas.Schema, *partition_by: str
    ) -> Table:
        """Define a table with one row per report, too large to shuffle just to even out files."""
        return Table(self.root / name, schema, partition_by, rebalance=False)

    def _by_version(self, name: str, schema: schemas.Schema) -> Table:
        return self.table(name, {"model_version": "bigint"} | schema, "model_version")

    def save_master(self, master: DataFrame) -> DataFrame:
        write_station_master(master, self.master.uri)
        if self.master_is_stale():
            self._mark_refresh("applied")
        return self.read_master()

    def read_master(self) -> DataFrame:
        """Read the station master, using the change list instead while a refresh is pending."""
        if self.master_is_stale():
            changes_df = self.spark.read.parquet(self.master_changes.uri)
            return changes_df.filter("change_type != 'removed'").select(
                *schemas.STATIONS
            )
        return read_station_master(self.spark, self.master.uri)

    def adopt_master_changes(self) -> None:
        """Commit the stored change list as the source of truth for the station master."""
        self._mark_refresh("adopted")

    def master_is_stale(self) -> bool:
        """Return whether a committed change list has yet to be applied to the master files."""
        return len(self.master_refreshes.names()) % 2 == 1

    def _mark_refresh(self, step: str) -> None:
        (
            self.master_refreshes
            / f"{len(self.master_refreshes.names()) // 2 + 1}.{step}"
        ).claim()


class DeliveryWarehouse(Warehouse):
    """Table layout for incremental loads, where each numbered run ingests one delivery.

    Each run writes its own partition within each year or month, which a retry overwrites.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        run_schema = {"run": "int"}
        self.bronze = self.report_table(
            "bronze/reports", schemas.BRONZE | run_schema, "year", "run"
        )
        self.silver = self.report_table(
            "silver/reports", schemas.SILVER | run_schema, "year", "run"
        )
        self.hourly_totals = self.monthly_table(
            "silver/hourly_totals", HOURLY_TOTALS | run_schema, "hour_start", "run"
        )
        self.station_hourly = self.monthly_table(
            "gold/station_hourly", schemas.STATION_HOURLY, "hour_start"
        )
        self.station_daily = self.monthly_table(
            "gold/station_daily",
            schemas.STATION_DAILY | {"last_run": "int"},
            "obs_date",
        )
        self.features = self.monthly_table(
            "gold/features", schemas.FEATURES, "issue_time"
        )


def detect_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Return a ``DeliveryWarehouse`` if ``root`` has received deliveries, else a ``Warehouse``."""
    warehouse = Warehouse(spark, root)
    return (
        DeliveryWarehouse(spark, root) if warehouse.deliveries.exists() else warehouse
    )
