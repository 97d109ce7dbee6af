"""End-to-end pipeline runs, development extracts and table maintenance jobs."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gustline.config import DevelopmentScope
from gustline.forecasting.examples import filter_train_examples
from gustline.forecasting.models import fit_models
from gustline.forecasting.registry import ModelRegistry
from gustline.operators import decoding, sampling, stations
from gustline.plans import deliveries, layers, scoring
from gustline.plans.dataset import Dataset
from gustline.plans.flow import open_warehouse, run_flow, materialize_examples
from gustline.plans.merges import apply_corrections, split_by_time, merge_corrections
from gustline.session import materialize
from gustline.sources.tables import save
from gustline.sources.warehouse import DeliveryWarehouse

REBUILT_YEAR = 2019
INITIAL_LOAD_CUTOFF = datetime(2020, 1, 3)


def raw_to_forecast_run(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run from raw reports through model selection to a daily wind and energy outlook per state."""
    data = Dataset(spark, data_dir, output_root)
    records = run_flow(spark, data.config, "forecast")
    return scoring.read_version(
        data.warehouse.state_outlook, records["model_version"]["version"]
    )


def delivery_to_verification_run(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Ingest the initial load and publish forecasts, then ingest later reports and verify."""
    data = Dataset(spark, data_dir, output_root)
    config = data.config
    master = materialize(data.master)
    warehouse = DeliveryWarehouse(spark, config.output_root)
    initial_load, incremental_load = split_by_time(
        data.observations, "received_at", [INITIAL_LOAD_CUTOFF]
    )

    deliveries.apply_delivery(warehouse, 1, initial_load, master, config)
    deliveries.upsert_affected_features(warehouse, 1, master)
    cutoff = config.forecast.cutoff
    models = fit_models(
        filter_train_examples(materialize_examples(warehouse), cutoff), "linear"
    )
    version = ModelRegistry(warehouse.models).register(models, cutoff)
    scoring.latest_forecasts(warehouse, warehouse.features.read(), version)
    scoring.publish_latest(warehouse, version, batch=1)

    deliveries.apply_delivery(warehouse, 2, incremental_load, master, config)
    deliveries.upsert_affected_features(warehouse, 2, master)
    return scoring.verify_published(warehouse)


def development_run(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the pipeline on 150 stations and three years to build a small feature table."""
    config = replace(
        Dataset(spark, data_dir, output_root).config, development_only=True
    )
    run_flow(spark, config, "features")
    return open_warehouse(spark, config).features.read()


def observations_in_scope(
    spark: SparkSession, data_dir: str, *, scope: DevelopmentScope = DevelopmentScope()
) -> DataFrame:
    """Return the raw, undecoded reports for the development states and years."""
    data = Dataset(spark, data_dir)
    scoped_stations = stations.filter_development_candidates(data.master, scope)
    raw = decoding.core_columns(data.observations)
    return decoding.filter_observations_in_scope(raw, scoped_stations, scope.years)


def development_row_sample(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    size: int = sampling.SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Write a reproducible uniform sample of raw reports (10,000 by default) for local testing."""
    data = Dataset(spark, data_dir, output_root)
    sample = sampling.sample_rows(decoding.core_columns(data.observations), size, seed)
    return save(sample, data.warehouse.samples / f"reports_{size}_seed_{seed}")


def year_backfill(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    year: int = REBUILT_YEAR,
) -> DataFrame:
    """Backfill one year of the stored layers from all its reports and return ``station_daily``.

    If the layers do not exist yet, they are first built from the initial load.
    """
    data = Dataset(spark, data_dir, output_root)
    warehouse = data.warehouse
    master = materialize(data.master)
    if not warehouse.station_daily.location.exists():
        initial_load, _ = split_by_time(
            data.observations, "received_at", [INITIAL_LOAD_CUTOFF]
        )
        layers.build_layers(
            warehouse, initial_load, master, data.config, *layers.STATION_LAYERS
        )
    layers.rebuild_year(warehouse, data.observations, master, data.config, year)
    return warehouse.station_daily.read()


def feature_year_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    year: int = REBUILT_YEAR,
) -> DataFrame:
    """Rebuild one year of the feature table from the hourly table and return that partition.

    If the hourly table does not exist yet, it is built first.
    """
    data = Dataset(spark, data_dir, output_root)
    warehouse = data.warehouse
    if not warehouse.station_hourly.location.exists():
        warehouse.station_hourly.overwrite(data.hourly)
    layers.rebuild_feature_year(warehouse, data.master, data.config, year)
    return warehouse.features.read_partitions([year])


def silver_corrections_upsert(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert the initial load and then all later deliveries into the current reports table."""
    data = Dataset(spark, data_dir, output_root)
    for raw in split_by_time(data.observations, "received_at", [INITIAL_LOAD_CUTOFF]):
        merge_corrections(data.warehouse, raw, data.master, data.config)
    return data.warehouse.current_reports.read().drop("year")


def corrected_station_daily(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain daily wind aggregates per station, using only the latest version of each report."""
    data = Dataset(spark, data_dir, output_root)
    master = materialize(data.master)
    for raw in split_by_time(data.observations, "received_at", [INITIAL_LOAD_CUTOFF]):
        apply_corrections(data.warehouse, raw, master, data.config)
    return data.warehouse.corrected_daily.read()
