"""Merge new input into stored tables. Merges are idempotent and independent of batch order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from gustline.config import STANDARD_AIR_DENSITY, RunConfig, StationScope
from gustline.functions.sql import literal
from gustline.operators import cleaning, corrections, publishing, stations, wind
from gustline.operators.joins import prefiltered
from gustline.operators.ordering import in_time_ranges
from gustline.session import cached, materialize, run_concurrently
from gustline.sources.tables import save
from gustline.sources.warehouse import Warehouse


def split_by_time(
    df: DataFrame, column: str, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    """Split ``df`` into consecutive time ranges. Each boundary starts a new batch (inclusive)."""
    starts = ["true", *(f"{column} >= {literal(boundary)}" for boundary in boundaries)]
    ends = [*(f"{column} < {literal(boundary)}" for boundary in boundaries), "true"]
    return [df.filter(f"{start} AND {end}") for start, end in zip(starts, ends)]


def merge_corrections(
    warehouse: Warehouse, raw: DataFrame, master: DataFrame, config: RunConfig
) -> None:
    """Clean and merge a batch of raw reports, keeping the latest version of each report."""
    policy, years = config.quality, config.kept_years
    silver = cleaning.build_silver_from_raw(
        raw, master, policy, years, keep=["received_at"]
    )
    with cached(corrections.to_report_versions(silver)) as versions:
        latest = corrections.current_versions(in_time_ranges(versions, "observed_at"))
        warehouse.current_reports.merge_by_time(latest, corrections.current_versions)


def apply_corrections(
    warehouse: Warehouse, raw: DataFrame, master: DataFrame, config: RunConfig
) -> None:
    """Run ``merge_corrections``, then recompute the affected station-days from current reports.

    Only the months in the batch are read and overwritten. Recomputed days take their ``state``
    from the current station master. A day whose wind values are all missing or retracted keeps
    its row, with zero counts and null speeds.

    Reports are shuffled once, by station-day, for both the join and the hourly aggregation. A day
    has at most one current report per second and report type, regardless of redeliveries.
    """
    merge_corrections(warehouse, raw, master, config)
    key_columns = ["station_id", "obs_date"]
    date_expr = "to_date(observed_at) AS obs_date"
    silver = cleaning.build_silver_from_raw(
        raw, master, config.quality, config.kept_years
    )
    days = materialize(
        silver.selectExpr("station_id", date_expr, "state", "year").distinct()
    )
    reports = (
        warehouse.current_reports.read_leaves(warehouse.corrected_daily.leaves_of(days))
        .selectExpr("* EXCEPT (state, year)", date_expr)
        .transform(prefiltered, days.select(*key_columns))
        .join(days.hint("shuffle_hash"), key_columns)
    )
    hourly = wind.station_hourly(reports, config.air_density, apart_by=["obs_date"])
    daily = wind.station_daily(hourly)
    updates = days.join(daily, days.columns, "left").fillna(
        0, ["hour_count", "report_count"]
    )
    warehouse.corrected_daily.upsert(updates, key_columns)


def publish_forecasts(
    warehouse: Warehouse,
    batch: int,
    forecast_log: DataFrame,
    model_versions: DataFrame,
    air_density: float = STANDARD_AIR_DENSITY,
) -> None:
    """Merge a batch of the forecast log into the published table and quarantine invalid rows.

    For each model version, only months with an accepted row in the batch are rewritten.
    """
    validated = publishing.validate_forecast_log(forecast_log, model_versions)
    rejected = publishing.filter_rejected_forecasts(validated).selectExpr(
        "*", f"{batch:d}L AS batch"
    )
    updates = publishing.deduplicate_forecasts(
        publishing.filter_accepted_forecasts(validated), air_density
    )

    def merge_forecasts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return publishing.deduplicate_forecasts(
            existing.unionByName(incoming), air_density
        )

    run_concurrently(
        warehouse.spark,
        lambda: warehouse.forecast_quarantine.overwrite_partition(batch, rejected),
        lambda: warehouse.published.merge(
            updates, publishing.FORECAST_KEY, merge_forecasts
        ),
    )


def refresh_master(
    warehouse: Warehouse, history: DataFrame, scope: StationScope = StationScope()
) -> DataFrame:
    """Sync the stored station master with a full metadata snapshot and return the change set.

    A snapshot with a missing column fails before anything is written. The change set is written
    first, and its inserts, updates and deletes are then applied from storage. If interrupted, the
    master stays readable, and a retry completes the refresh and returns the same change set.
    """
    new_master = stations.build_station_master(stations.load_stations(history), scope)
    if warehouse.master_is_stale():
        recovered = warehouse.save_master(warehouse.read_master())
        if (
            stations.master_changes(recovered, new_master)
            .filter("change_type != 'unchanged'")
            .isEmpty()
        ):
            return warehouse.spark.read.parquet(warehouse.master_changes.uri)
    changes = save(
        stations.master_changes(warehouse.read_master(), new_master),
        warehouse.master_changes,
    )
    warehouse.adopt_master_changes()
    warehouse.save_master(warehouse.read_master())
    return changes
