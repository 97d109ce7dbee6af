"""The batch pipeline from raw input to gold tables, features or forecasts, with one entry point."""

from __future__ import annotations

from dataclasses import asdict
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from gustline.config import RunConfig, Years
from gustline.forecasting import selection
from gustline.forecasting.examples import (
    filter_test_examples,
    filter_train_examples,
    labelled_examples,
    build_model_inputs,
)
from gustline.forecasting.models import at_horizon, fit_models
from gustline.forecasting.registry import ModelRegistry
from gustline.operators import decoding, gate, stations
from gustline.plans import ingest, layers, scoring
from gustline.plans.progress import ProgressTracker, Record
from gustline.session import map_concurrently, materialize
from gustline.sources.station_csv import (
    read_station_history,
    read_station_master,
    write_station_master,
)
from gustline.sources.warehouse import Warehouse, detect_warehouse

_HOURLY_STAGES = ("stations", "ingest", "gate", "bronze", "silver", "station_hourly")
_ROLLUP_STAGES = ("station_daily", "region_daily", "region_monthly")
_FORECAST_STAGES = ("features", "model_choice", "model_version", "models", "outlook")

STAGES_BY_GOAL = {
    "gold": _HOURLY_STAGES + _ROLLUP_STAGES,
    "features": (*_HOURLY_STAGES, "features"),
    "forecast": _HOURLY_STAGES + _FORECAST_STAGES,
    "all": _HOURLY_STAGES + _ROLLUP_STAGES + _FORECAST_STAGES,
}


def open_warehouse(spark: SparkSession, config: RunConfig) -> Warehouse:
    """Open the warehouse. Development runs use a separate one to avoid overwriting full tables."""
    root = config.output_root.rstrip("/")
    return detect_warehouse(
        spark, f"{root}/development" if config.development_only else root
    )


def build_stations(warehouse: Warehouse, config: RunConfig) -> DataFrame:
    """Write the station master, plus a sample in development runs; return the run's stations."""
    if not config.station_history:
        raise ValueError("the configuration does not set station_history")
    history_df = read_station_history(warehouse.spark, config.station_history)
    master_df = stations.build_station_master(
        stations.load_stations(history_df), config.stations
    )
    gate.enforce_checks(gate.check_stations(history_df, master_df, config.gate))
    master_df = warehouse.save_master(master_df)
    if config.development_only:
        sample_df = stations.sample_development_stations(master_df, config.development)
        write_station_master(sample_df, warehouse.chosen_stations.uri)
    return read_run_stations(warehouse, config)


def read_run_stations(warehouse: Warehouse, config: RunConfig) -> DataFrame:
    """Read the stations in scope for the run: the development sample or the full master."""
    if config.development_only:
        return read_station_master(warehouse.spark, warehouse.chosen_stations.uri)
    return warehouse.read_master()


def run_ingest(warehouse: Warehouse, config: RunConfig) -> DataFrame:
    """Ingest new or changed archive files in the run's scope and return all accepted reports."""
    if config.development_only:
        stations_df = read_run_stations(warehouse, config)
        return ingest.ingest_scope(
            warehouse, config.archive_root, stations_df, config.kept_years
        )
    return ingest.ingest_archive(warehouse, config.archive_root)


def read_run_reports(warehouse: Warehouse, config: RunConfig) -> DataFrame:
    """Read the run's raw reports from the configured table, or else from the landing table."""
    if config.observations:
        raw_df = decoding.core_columns(
            warehouse.spark.read.parquet(config.observations)
        )
    else:
        raw_df = ingest.read_landed_reports(warehouse)
    if not config.development_only:
        return raw_df
    return decoding.filter_observations_in_scope(
        raw_df, read_run_stations(warehouse, config), config.kept_years
    )


def check_input(
    warehouse: Warehouse, config: RunConfig, year: int | None = None
) -> Record:
    """Validate the run's reports against the quality gate, optionally for a single year."""
    raw_df = read_run_reports(warehouse, config)
    if year:
        raw_df = decoding.filter_raw_by_years(raw_df, Years(year, year))
    checks_df = gate.check_wind_reports(raw_df, config.quality, config.gate)
    if config.archive_root:
        lines_df = (
            warehouse.landing.read_partitions([year])
            if year
            else warehouse.landing.read()
        )
        checks_df = checks_df.union(gate.check_archive(lines_df, config.gate))
    return gate.enforce_checks(checks_df)


def backfill_year(
    warehouse: Warehouse, master: DataFrame, config: RunConfig, year: int
) -> None:
    """Rebuild one year of the stored layers from current input, if it passes the quality gate."""
    if config.archive_root:
        run_ingest(warehouse, config)
    check_input(warehouse, config, year)
    layers.rebuild_year(
        warehouse, read_run_reports(warehouse, config), master, config, year
    )


def materialize_examples(warehouse: Warehouse) -> DataFrame:
    """Return labelled examples, materializing the inputs because training rereads them."""
    return labelled_examples(
        materialize(build_model_inputs(warehouse.features.read_checked()))
    )


def run_flow(
    spark: SparkSession,
    config: RunConfig,
    goal: str = "all",
    stop_after: str | None = None,
) -> dict[str, Record]:
    """Run the stages for ``goal`` and return each stage's result record, such as its row count.

    Each stage reads the stored output of earlier stages, and the first failed check aborts the
    run. Rerunning with the same settings after a failure or ``stop_after`` resumes from the first
    incomplete stage. The pipeline starts from scratch after a completed run or a
    ``GateError``, which is raised before bronze or any downstream layer is modified.
    """
    if not (config.archive_root or config.observations):
        raise ValueError("the configuration sets neither archive_root nor observations")
    stages = [
        stage
        for stage in STAGES_BY_GOAL[goal]
        if stage != "ingest" or config.archive_root
    ]
    if stop_after not in (None, *stages):
        raise ValueError(f"goal {goal} has no stage {stop_after}")
    warehouse = open_warehouse(spark, config)
    if warehouse.deliveries.exists():
        raise ValueError(
            f"{warehouse.root.uri} holds deliveries, which a full run would discard"
        )

    flow = _FlowStages(warehouse, config)
    progress = ProgressTracker.resume_or_start(
        warehouse.runs, {"goal": goal, **asdict(config)}
    )
    for stage in stages:
        try:
            flow.records[stage] = progress.once(stage, partial(flow.run, stage))
        except gate.GateError:
            progress.finish()
            raise
        if stage == stop_after:
            return flow.records
    progress.finish()
    return flow.records


class _FlowStages:
    """Stage implementations. Stages share state only through stored tables and ``records``."""

    def __init__(self, warehouse: Warehouse, config: RunConfig) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.config = config
        self.registry = ModelRegistry(warehouse.models)
        self.records: dict[str, Record] = {}

    def run(self, stage: str) -> Record:
        handlers = {
            "stations": self.save_stations,
            "ingest": self.read_archive,
            "gate": partial(check_input, self.warehouse, self.config),
            "bronze": self.decode,
            "model_choice": self.compare_families,
            "model_version": self.reserve_version,
            "models": self.fit_chosen_models,
            "outlook": self.issue_outlook,
        }
        return handlers.get(stage, partial(self.build_layer, stage))()

    def save_stations(self) -> Record:
        return {"rows": build_stations(self.warehouse, self.config).count()}

    def read_archive(self) -> Record:
        reports_df = run_ingest(self.warehouse, self.config)
        rejected_df = self.warehouse.archive_quarantine.read()
        return {"rows": reports_df.count(), "quarantined": rejected_df.count()}

    def decode(self) -> Record:
        bronze_df = decoding.bronze(read_run_reports(self.warehouse, self.config))
        return {"rows": self.warehouse.bronze.overwrite(bronze_df).read().count()}

    def build_layer(self, name: str) -> Record:
        layer = layers.derived_layers(self.warehouse, self._stations, self.config)[name]
        return {"rows": layer.build().read().count()}

    def compare_families(self) -> Record:
        errors_by_horizon = selection.validation_errors(
            self._train, self.config.forecast
        )
        return {
            "choices": [
                {
                    "horizon_h": horizon,
                    "family": selection.best_family(rmse_by_family),
                    "rmse_ms": rmse_by_family,
                }
                for horizon, rmse_by_family in errors_by_horizon.items()
            ]
        }

    def reserve_version(self) -> Record:
        return {"version": self.registry.reserve_version()}

    def fit_chosen_models(self) -> Record:
        version = self.records["model_version"]["version"]
        settings = self.config.forecast
        family_by_horizon = {
            c["horizon_h"]: c["family"] for c in self.records["model_choice"]["choices"]
        }
        train_df = self._train

        def fit_unless_saved(horizon: int) -> None:
            if not self.registry.has_model(version, horizon):
                models = fit_models(
                    at_horizon(train_df, horizon), family_by_horizon[horizon], settings
                )
                self.registry.save(version, horizon, models[horizon])

        map_concurrently(self.spark, fit_unless_saved, family_by_horizon)
        self.registry.seal(version, family_by_horizon, settings.cutoff)
        return {"models": len(family_by_horizon)}

    def issue_outlook(self) -> Record:
        version = self.records["model_version"]["version"]
        test_df = filter_test_examples(self._examples, self.config.forecast.cutoff)
        outlook_df = scoring.build_daily_outlook(
            self.warehouse, test_df, version, self.config.air_density
        )
        return {"rows": outlook_df.count()}

    @cached_property
    def _stations(self) -> DataFrame:
        return read_run_stations(self.warehouse, self.config)

    @cached_property
    def _examples(self) -> DataFrame:
        return materialize_examples(self.warehouse)

    @cached_property
    def _train(self) -> DataFrame:
        return filter_train_examples(self._examples, self.config.forecast.cutoff)
