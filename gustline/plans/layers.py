"""Full and per-year builds of the stored layers from their upstream tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gustline.config import RunConfig, Years
from gustline.operators import cleaning, decoding, features, wind
from gustline.sources.tables import Table
from gustline.sources.warehouse import Warehouse

STATION_LAYERS = ("silver", "station_hourly", "station_daily")
REGION_LAYERS = ("region_daily", "region_monthly")


@dataclass(frozen=True)
class Layer:
    """A target table derived from an upstream source table."""

    source: Table
    derive: Callable[[DataFrame], DataFrame]
    target: Table

    def build(self) -> Table:
        """Overwrite the target. Both schemas are validated before anything is written."""
        return self.target.overwrite(self.derive(self.source.read_checked()))


def derived_layers(
    warehouse: Warehouse, master: DataFrame, config: RunConfig
) -> dict[str, Layer]:
    """Return every layer downstream of bronze, keyed by name and in dependency order."""

    def to_silver(bronze: DataFrame) -> DataFrame:
        return cleaning.silver(bronze, master, config.quality, config.kept_years)

    def to_hourly(silver: DataFrame) -> DataFrame:
        return wind.station_hourly(silver, config.air_density, by_time=True)

    def to_features(hourly: DataFrame) -> DataFrame:
        enriched_df = cleaning.join_station_master(hourly, master, time="hour_start")
        return features.build_feature_table(enriched_df, by_time=True)

    hourly_table = warehouse.station_hourly
    daily_table = warehouse.station_daily
    return {
        "silver": Layer(warehouse.bronze, to_silver, warehouse.silver),
        "station_hourly": Layer(
            warehouse.silver, to_hourly, hourly_table.without_rebalancing()
        ),
        "station_daily": Layer(hourly_table, wind.station_daily, daily_table),
        "region_daily": Layer(daily_table, wind.region_daily, warehouse.region_daily),
        "region_monthly": Layer(
            daily_table, wind.region_monthly, warehouse.region_monthly
        ),
        "features": Layer(
            hourly_table, to_features, warehouse.features.without_rebalancing()
        ),
    }


def build_layers(
    warehouse: Warehouse,
    raw: DataFrame,
    master: DataFrame,
    config: RunConfig,
    *layer_names: str,
) -> None:
    """Overwrite bronze with the decoded ``raw`` reports, then build the named layers in order."""
    warehouse.bronze.overwrite(decoding.bronze(raw))
    layers = derived_layers(warehouse, master, config)
    for name in layer_names:
        layers[name].build()


def rebuild_year(
    warehouse: Warehouse,
    raw: DataFrame,
    master: DataFrame,
    config: RunConfig,
    year: int,
) -> None:
    """Idempotently overwrite one year of bronze and of any existing silver and gold tables.

    These tables have no cross-year dependencies, so other years' partitions are neither read nor
    modified. The feature table does depend on other years; use ``rebuild_feature_year`` for it.
    """
    warehouse.bronze.check_layout()
    reports_df = decoding.filter_raw_by_years(raw, Years(year, year))
    warehouse.bronze.overwrite_partition(year, decoding.bronze(reports_df))
    layers = derived_layers(warehouse, master, config)
    for layer in map(layers.get, STATION_LAYERS + REGION_LAYERS):
        if layer.target.location.exists():
            derived_df = layer.derive(layer.source.read_partitions([year]))
            layer.target.overwrite_partition(year, derived_df)


def rebuild_feature_year(
    warehouse: Warehouse, master: DataFrame, config: RunConfig, year: int
) -> None:
    """Overwrite one year of features, using only its hours and the adjacent hours it depends on."""
    layer = derived_layers(warehouse, master, config)["features"]
    hourly_df = features.filter_hours_for_feature_year(
        layer.source.read_checked(), year
    )
    layer.target.overwrite_partition(year, layer.derive(hourly_df))
