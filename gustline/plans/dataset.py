"""Access to a directory of tables, with each layer read from storage or derived lazily."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gustline import schemas
from gustline.config import PERMISSIVE_THRESHOLDS, STUDY_YEARS, QualityGate, RunConfig
from gustline.forecasting.examples import labelled_examples, build_model_inputs
from gustline.operators import cleaning, decoding, features, stations, wind
from gustline.operators.barrier import computed_once
from gustline.operators.joins import prefiltered
from gustline.session import materialize, prepare_session, new_scratch_path
from gustline.sources.warehouse import Warehouse, detect_warehouse


class Dataset:
    """The Parquet tables at ``<folder>/<name>.parquet``, processed with the default rules.

    Intermediate layers are not persisted, so a query decodes only the fields it needs. Jobs that
    do write use ``output_root``, or a new directory under the cluster's shared scratch path.

    ``folder`` may also be the output root of earlier runs or deliveries. In that case the station
    master and any stored layers are read directly, without decoding again.
    """

    def __init__(
        self, spark: SparkSession, folder: str, output_root: str | None = None
    ) -> None:
        self.spark = prepare_session(spark)
        self.folder = folder
        self._output_root = output_root

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def config(self) -> RunConfig:
        return RunConfig(
            output_root=self._output_root or new_scratch_path(self.spark, "output").uri,
            station_history=self.path("station_history"),
            observations=self.path("observations"),
            gate=QualityGate() if self._output_root else PERMISSIVE_THRESHOLDS,
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.config.output_root)

    @cached_property
    def observations(self) -> DataFrame:
        return self.table("observations")

    @cached_property
    def stations(self) -> DataFrame:
        return stations.load_stations(self.table("station_history"))

    @cached_property
    def master(self) -> DataFrame:
        return (
            self._built.read_master()
            if self._built
            else stations.build_station_master(self.stations)
        )

    @cached_property
    def bronze(self) -> DataFrame:
        return self._stored("bronze", schemas.BRONZE) or decoding.bronze(
            self.observations
        )

    @cached_property
    def silver(self) -> DataFrame:
        stored_df = self._stored("silver", schemas.SILVER)
        return stored_df or cleaning.build_silver_from_raw(
            self.observations, self.master
        )

    @cached_property
    def cleaned(self) -> DataFrame:
        """Silver without station attributes, for queries that aggregate before joining the master.

        Stations missing from the master are dropped before decoding if the master's IDs can be
        broadcast. Otherwise their rows remain in the result.
        """
        if stored_df := self._stored("silver", schemas.SILVER):
            return stored_df
        filtered_df = prefiltered(
            self.observations, self.master.selectExpr("station_id AS station")
        )
        bronze_df = decoding.bronze(
            decoding.filter_raw_by_years(filtered_df, STUDY_YEARS)
        )
        return cleaning.clean_reports(
            computed_once(bronze_df, "observed_at").filter("observed_at IS NOT NULL")
        )

    @cached_property
    def hourly(self) -> DataFrame:
        """The hourly wind table, enriched with each station's location.

        Reports are aggregated by hour before joining the station master, so the join is small
        and free of skew whether or not the master can be broadcast.
        """
        stored_df = self._stored("station_hourly", schemas.STATION_HOURLY)
        hourly_df = stored_df or wind.station_hourly(self.cleaned)
        stored_source_df = stored_df or self._stored("silver", schemas.SILVER)
        station_ids_df = stored_source_df or self.observations.selectExpr(
            "station AS station_id"
        )
        return cleaning.join_station_master(
            hourly_df, self.master, time="hour_start", among=station_ids_df
        )

    @cached_property
    def daily(self) -> DataFrame:
        stored_df = self._stored("station_daily", schemas.STATION_DAILY)
        return stored_df or wind.station_daily(self.hourly)

    @cached_property
    def features(self) -> DataFrame:
        return self._stored(
            "features", schemas.FEATURES
        ) or features.build_feature_table(self.hourly)

    def examples(self, target: str = "mean_speed_ms") -> DataFrame:
        """Return labelled examples, materializing the inputs because training rereads them."""
        inputs_df = build_model_inputs(
            features.build_feature_table(self.hourly, target)
        )
        return labelled_examples(materialize(inputs_df))

    @cached_property
    def _built(self) -> Warehouse | None:
        warehouse = detect_warehouse(self.spark, self.folder)
        return warehouse if warehouse.master.exists() else None

    def _stored(self, name: str, schema: schemas.Schema) -> DataFrame | None:
        table = getattr(self._built, name, None)
        return (
            table.read_checked().select(*schema)
            if table and table.location.exists()
            else None
        )
