"""Check how many shuffles and sorts jobs perform on large tables before writing them."""

import re

import pytest

from gustline import schemas
from gustline.operators import stations, wind
from gustline.operators.joins import fits_broadcast
from gustline.plans import deliveries, layers, merges
from gustline.session import materialize
from gustline.sources import tables
from gustline.sources.tables import Table
from gustline.sources.warehouse import DeliveryWarehouse
from gustline.streaming.hourly import HourlyWindFeed
from gustline.streaming.silver import SilverFeed
from gustline.streaming.verification import ForecastVerifier, union_streams
from tests import rows
from tests.rows import A, B, timestamp_at_hour, report
from tests.support import get_physical_plan, session_settings, to_sorted_tuples, values

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def written(spark, monkeypatch):
    """Return a function that gets the physical plan of a table's latest direct or staged write."""
    plans, original_write = {}, Table._write

    def write_spy(table, df, *args, **kwargs):
        plans[re.sub(r"/merge-\w+$", "", table.location.uri)] = get_physical_plan(df)
        original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_write", write_spy)
    return lambda table, staged=False: plans[
        table.location.uri + (".staging" if staged else "")
    ]


def get_shuffle_types(plan):
    """Return each shuffle's partitioning type, last shuffle first, up to the first cached input."""
    return re.findall(
        r"Exchange (hash|range)partitioning", plan.partition("InMemoryRelation")[0]
    )


def test_stations_without_reports_do_not_force_a_shuffle(
    spark, warehouse, config, written
):
    history_df = rows.create_history_df(spark, map(rows.listing, range(1, 30_000)))
    master_df = materialize(
        stations.build_station_master(stations.load_stations(history_df))
    )
    raw_df = rows.reports(
        spark, [report(0), report(1, station=B), report(2, station="unlisted")]
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "20k"}):
        assert not fits_broadcast(master_df.select("station_id", "state"))
        layers.build_layers(warehouse, raw_df, master_df, config, "silver")
    assert get_shuffle_types(written(warehouse.silver)) == []
    assert to_sorted_tuples(warehouse.silver.read(), "station_id", "state") == [
        (A, "TX"),
        (B, "TX"),
    ]


def test_hourly_table_is_built_and_written_with_one_shuffle(
    spark, warehouse, master, config, written
):
    raw_df = rows.reports(spark, [report(0, 2), report(0.5, 4), report(30, 5)])
    layers.build_layers(warehouse, raw_df, master, config, "silver", "station_hourly")
    assert get_shuffle_types(written(warehouse.station_hourly)) == ["range"]
    assert to_sorted_tuples(
        warehouse.station_hourly.read(), "year", "mean_speed_ms"
    ) == [
        (2019, 3),
        (2020, 5),
    ]


def test_features_are_built_and_written_with_one_shuffle(
    spark, warehouse, master, config, written
):
    warehouse.station_hourly.overwrite(rows.hourly(spark, {23: 1.0, 24: 2.0}))
    layers.derived_layers(warehouse, master, config)["features"].build()
    assert get_shuffle_types(written(warehouse.features)) == ["range"]
    assert to_sorted_tuples(warehouse.features.read(), "year", "lag_1") == [
        (2019, None),
        (2020, 1),
    ]


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_delivery_reaggregates_only_days_overlapping_other_runs(
    spark, master, config, monkeypatch, limit
):
    warehouse = DeliveryWarehouse(spark, config.output_root)
    row_counts = []
    original_combine_totals = wind.combine_totals

    def combine_totals_spy(totals_df, **kwargs):
        row_counts.append(totals_df.count())
        return original_combine_totals(totals_df, **kwargs)

    monkeypatch.setattr(wind, "combine_totals", combine_totals_spy)
    records_by_run = {
        1: [report(0, 2), report(1, 7)],
        2: [report(0.5, 4), report(0, 9, station=B)],
    }
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        for run_number, records in records_by_run.items():
            deliveries.apply_delivery(
                warehouse, run_number, rows.reports(spark, records), master, config
            )
    assert row_counts == [0, 3]
    hourly_df = warehouse.station_hourly.read()
    assert to_sorted_tuples(hourly_df, "station_id", "mean_speed_ms") == [
        (A, 3),
        (A, 7),
        (B, 9),
    ]


def test_feature_upsert_does_not_shuffle_after_window(spark, master, config, written):
    warehouse = DeliveryWarehouse(spark, config.output_root)
    raw_df = rows.reports(spark, [report(0, 2), report(24, 7)])
    deliveries.apply_delivery(warehouse, 1, raw_df, master, config)
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        deliveries.upsert_affected_features(warehouse, 1, master)
    assert get_shuffle_types(written(warehouse.features).partition("Window [")[0]) == []
    assert to_sorted_tuples(warehouse.features.read(), "speed_ms", "target_24") == [
        (2, 7),
        (7, None),
    ]


def test_silver_feed_deduplicates_with_one_shuffle(
    spark, warehouse, master, config, written
):
    job = SilverFeed(warehouse, master, config)
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        for batch_id, speeds in enumerate([(2, 2), (2, 4, 4)]):
            job.apply_batch(
                rows.reports(spark, [report(0, speed) for speed in speeds]), batch_id
            )
    assert get_shuffle_types(written(job.table)) == ["range"]
    assert values(job.read(), "wind_speed_ms") == [2, 4]


def test_hourly_feed_upserts_with_one_shuffle(
    spark, warehouse, master, config, written
):
    job = HourlyWindFeed(warehouse, master, config)
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        for batch_id, speed in [(0, 2), (1, 4), (1, 4)]:
            job.apply_batch(rows.reports(spark, [report(0, speed)]), batch_id)
    assert get_shuffle_types(written(job.table, staged=True)) == ["range"]
    assert to_sorted_tuples(job.read(), "report_count", "mean_speed_ms") == [(2, 3)]


def test_verifier_writes_new_hourly_rows_without_repartitioning(
    spark, warehouse, master, config, written
):
    versions_df = rows.create_df(
        spark, rows.MODEL_VERSIONS_SCHEMA, rows.MODEL_VERSION_ROWS
    )
    job = ForecastVerifier(warehouse, master, versions_df, config)
    forecast_log_df = rows.create_df(
        spark, schemas.FORECAST_LOG, [rows.forecast(0, 6.0)]
    )
    job.apply_batch(
        union_streams(rows.reports(spark, [report(24, 4)]), forecast_log_df), 0
    )
    assert get_shuffle_types(written(job.hours)) == []
    assert "rangepartitioning(hour_start" in written(job.hours)
    assert values(job.read(), "error_ms") == [2]


def test_corrections_are_merged_with_one_shuffle(
    spark, warehouse, master, config, written
):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        for version in (report(0, 9, received_at=timestamp_at_hour(99)), report(0, 2)):
            merges.merge_corrections(
                warehouse, rows.reports(spark, [version]), master, config
            )
    current_reports = warehouse.current_reports
    assert get_shuffle_types(written(current_reports, staged=True)) == ["range"]
    assert to_sorted_tuples(
        current_reports.read(), "wind_speed_ms", "first_received_at"
    ) == [(9, timestamp_at_hour(24))]


def test_corrected_daily_table_uses_reports_written_with_one_shuffle(
    spark, warehouse, master, config, written
):
    raw_df = rows.reports(
        spark,
        [report(0, 2), report(0, 8, received_at=timestamp_at_hour(99)), report(1, 4)],
    )
    merges.apply_corrections(warehouse, raw_df, master, config)
    assert get_shuffle_types(written(warehouse.current_reports)) == ["range"]
    assert to_sorted_tuples(
        warehouse.corrected_daily.read(), "report_count", "mean_speed_ms"
    ) == [(2, 6)]


def test_corrected_hourly_aggregation_needs_no_extra_shuffle(
    spark, warehouse, master, config, written
):
    raw_df = rows.reports(
        spark, [report(0, 2), report(0.5, 4), report(1, 7), report(30, 9)]
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        merges.apply_corrections(warehouse, raw_df, master, config)
    daily_table = warehouse.corrected_daily
    assert not re.search(
        "Exchange hashpartitioning.*(hour_start|salt)", written(daily_table)
    )
    assert to_sorted_tuples(
        daily_table.read(), "hour_count", "report_count", "mean_speed_ms"
    ) == [
        (1, 1, 9),
        (2, 3, 5),
    ]


def test_only_days_with_existing_and_new_reports_are_merged(
    spark, warehouse, master, config, monkeypatch
):
    row_counts = []
    original_repartition = tables.in_time_ranges

    def repartition_spy(reports_df, time_col):
        row_counts.append(reports_df.count())
        return original_repartition(reports_df, time_col)

    monkeypatch.setattr(tables, "in_time_ranges", repartition_spy)
    first_batch = [
        report(0, 2),
        *(report(minute / 60, 3, station=B) for minute in range(1200)),
    ]
    second_batch = [
        report(0, 8, received_at=timestamp_at_hour(99)),
        *(report(-n / 60, 5) for n in range(1, 1201)),
    ]
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "10k"}):
        for records in (first_batch, second_batch):
            merges.merge_corrections(
                warehouse, rows.reports(spark, records), master, config
            )
    assert row_counts == [2]
    speeds = values(warehouse.current_reports.read(), "wind_speed_ms")
    assert speeds == [3] * 1200 + [5] * 1200 + [8]
