"""Incremental updates to the stored layers, one scheduled delivery at a time."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gustline.config import RunConfig
from gustline.functions import clock
from gustline.functions.sql import assign
from gustline.operators import cleaning, decoding, features, wind
from gustline.operators.joins import broadcast_if_small, fits_broadcast, join_lookup
from gustline.operators.ordering import in_time_ranges
from gustline.plans.progress import ProgressTracker, Record
from gustline.schemas import SchemaError
from gustline.session import materialize, run_concurrently
from gustline.sources.tables import Table
from gustline.sources.warehouse import DeliveryWarehouse

log = logging.getLogger(__name__)


def apply_delivery(
    warehouse: DeliveryWarehouse,
    run_id: int,
    raw: DataFrame,
    master: DataFrame,
    config: RunConfig,
    retries: int = 1,
    retry_delay_s: float = 0.0,
) -> Record:
    """Load the reports of delivery ``run_id`` and upsert the affected gold rows.

    A late-arriving report always updates the hour it was observed in. Every step is idempotent,
    overwriting the output of earlier attempts at this run, so retries neither lose nor duplicate
    reports. Runs already marked complete are skipped, and schema errors are not retried.
    """

    def apply_with_retries() -> Record:
        for _ in range(retries):
            try:
                return _apply_delivery_once(warehouse, run_id, raw, master, config)
            except SchemaError:
                raise
            except Exception as error:
                log.warning("run %d failed and will be retried: %s", run_id, error)
                time.sleep(retry_delay_s)
        return _apply_delivery_once(warehouse, run_id, raw, master, config)

    return ProgressTracker(warehouse.deliveries).once(
        f"run_{run_id}", apply_with_retries
    )


def upsert_affected_features(
    warehouse: DeliveryWarehouse, run_id: int, master: DataFrame
) -> Record:
    """Upsert the feature rows that depend on the hours already loaded by delivery ``run_id``."""

    def upsert_features() -> Record:
        changed_df = warehouse.hourly_totals.read_partitions([run_id], "run")
        stale_df, required_df = features.find_affected_days(changed_df)
        days_df = materialize(
            required_df.join(
                assign(stale_df, is_stale="true"), required_df.columns, "left"
            )
        )
        month_partitions = warehouse.station_daily.leaves_of(
            assign(days_df, year="year(obs_date)")
        )
        hourly_df = _join_station_days(
            warehouse.station_hourly.read_leaves(month_partitions),
            "hour_start",
            days_df,
            "inner",
        )
        enriched_df = cleaning.join_station_master(
            hourly_df, master, time="hour_start", among=days_df
        )
        updates_df = features.build_feature_table(
            enriched_df, keep=["is_stale"], by_time=True
        ).filter("is_stale")
        warehouse.features.without_rebalancing().upsert(
            updates_df, ["station_id", "issue_time"]
        )
        return {"read_months": month_partitions}

    return ProgressTracker(warehouse.deliveries).once(
        f"features_{run_id}", upsert_features
    )


def reprocess_year_from_bronze(
    warehouse: DeliveryWarehouse, master: DataFrame, config: RunConfig, year: int
) -> None:
    """Rebuild one year of silver and gold from bronze after the rules or station master change.

    Each report keeps its original run ID, so later deliveries can be applied on top of the result.
    """

    def overwrite_and_read_year(table: Table, df: DataFrame) -> DataFrame:
        return table.overwrite_partition(year, df).read_partitions([year])

    warehouse.bronze.check(year)
    bronze_df = warehouse.bronze.read_partitions([year])
    cleaned_df = cleaning.silver(
        bronze_df, master, config.quality, config.kept_years, keep=["run"]
    )
    silver_df = overwrite_and_read_year(warehouse.silver, cleaned_df)
    run_totals_df = wind.hourly_totals(silver_df, config.air_density, apart_by=["run"])
    hourly_df = _aggregate_across_runs(
        overwrite_and_read_year(warehouse.hourly_totals, run_totals_df)
    )
    overwrite_and_read_year(warehouse.station_hourly, hourly_df)
    daily_df = overwrite_and_read_year(
        warehouse.station_daily, wind.station_daily(hourly_df, last_run="max(last_run)")
    )
    overwrite_and_read_year(warehouse.region_daily, wind.region_daily(daily_df))
    overwrite_and_read_year(warehouse.region_monthly, wind.region_monthly(daily_df))


def _apply_delivery_once(
    warehouse: DeliveryWarehouse,
    run_id: int,
    raw: DataFrame,
    master: DataFrame,
    config: RunConfig,
) -> Record:
    def overwrite_and_read_run(table: Table, df: DataFrame) -> DataFrame:
        table.overwrite_partitions(df.selectExpr("*", f"{run_id:d} AS run"))
        return table.read_partitions([run_id], "run")

    warehouse.bronze.check_layout()
    bronze_df = overwrite_and_read_run(warehouse.bronze, decoding.bronze(raw))
    cleaned_df = cleaning.silver(bronze_df, master, config.quality, config.kept_years)
    silver_df = overwrite_and_read_run(warehouse.silver, cleaned_df)
    hourly_totals_df = wind.hourly_totals(silver_df, config.air_density, by_time=True)
    run_totals_df = overwrite_and_read_run(
        warehouse.hourly_totals.without_rebalancing(), hourly_totals_df
    )

    month_partitions = warehouse.hourly_totals.leaves_of(run_totals_df)
    updates_df = _recompute_affected_hours(
        warehouse.hourly_totals.read_leaves(month_partitions), run_totals_df, run_id
    )
    hourly_df = materialize(updates_df, "zstd")
    hourly_table = warehouse.station_hourly.without_rebalancing()
    run_concurrently(
        warehouse.spark,
        lambda: hourly_table.upsert(hourly_df, ["station_id", "hour_start"]),
        lambda: _upsert_rollups(warehouse, hourly_df, month_partitions),
    )
    return {"rows": bronze_df.count(), "revised_months": month_partitions}


def _recompute_affected_hours(
    stored_totals: DataFrame, new_totals: DataFrame, run_id: int
) -> DataFrame:
    """Recompute every hour of the station-days with new totals, across all runs.

    Earlier reports are not reread. Only days that overlap with another run need reaggregating.
    If those days are few enough to broadcast, the hours of all other days are not shuffled.
    """

    def get_station_days(totals: DataFrame) -> DataFrame:
        return totals.selectExpr(
            "station_id", "to_date(hour_start) AS obs_date"
        ).distinct()

    overlap_days_df = materialize(
        get_station_days(new_totals).intersect(
            get_station_days(stored_totals.filter(f"run != {run_id:d}"))
        )
    )
    overlap_totals_df = _join_station_days(stored_totals, "hour_start", overlap_days_df)
    merged_hourly_df = _aggregate_across_runs(
        wind.with_first_state(overlap_totals_df, "obs_date", "run")
    )
    new_day_totals_df = _join_station_days(
        new_totals, "hour_start", overlap_days_df, "left_anti"
    )
    new_hourly_df = wind.compute_hourly_means(new_day_totals_df, "run AS last_run")
    if fits_broadcast(overlap_days_df):
        return new_hourly_df.unionByName(in_time_ranges(merged_hourly_df, "hour_start"))
    return in_time_ranges(new_hourly_df.unionByName(merged_hourly_df), "hour_start")


def _aggregate_across_runs(totals: DataFrame) -> DataFrame:
    return wind.compute_hourly_means(
        wind.combine_totals(totals, last_run="max(run)"), "last_run"
    )


def _upsert_rollups(
    warehouse: DeliveryWarehouse, hourly: DataFrame, month_partitions: list[str]
) -> None:
    daily_updates_df = wind.station_daily(hourly, last_run="max(last_run)")
    warehouse.station_daily.upsert(daily_updates_df, ["station_id", "obs_date"])

    month_expr = f"{clock.month_start('obs_date')} AS month_start"
    daily_df = warehouse.station_daily.read_leaves(month_partitions).selectExpr(
        "*", month_expr
    )
    affected_keys_df = hourly.selectExpr(
        "state", "to_date(hour_start) AS obs_date", month_expr
    )
    day_key = ["state", "obs_date"]
    month_key = ["state", "month_start"]
    region_daily_df = wind.region_daily(
        _semi_join_keys(daily_df, affected_keys_df, day_key, spread_by="station_id")
    )
    region_monthly_df = wind.region_monthly(
        _semi_join_keys(daily_df, affected_keys_df, month_key, spread_by="station_id")
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.region_daily.upsert(region_daily_df, day_key),
        lambda: warehouse.region_monthly.upsert(region_monthly_df, month_key),
    )


def _join_station_days(
    df: DataFrame, time_col: str, station_days: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Join hourly rows to station-days on station and ``obs_date``, the date of ``time_col``.

    The number of hours per day is bounded, so there are no hot keys.
    """
    with_date_df = assign(df, obs_date=f"to_date({time_col})")
    return with_date_df.join(
        broadcast_if_small(station_days), ["station_id", "obs_date"], how
    )


def _semi_join_keys(
    df: DataFrame, affected_keys: DataFrame, join_key: Sequence[str], spread_by: str
) -> DataFrame:
    return join_lookup(
        df, affected_keys.select(*join_key).distinct(), join_key, spread_by, "left_semi"
    )
