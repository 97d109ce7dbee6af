"""Test table storage and merges for failure recovery, idempotency and order independence."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from gustline import schemas
from gustline.functions.sql import to_aliased_columns
from gustline.plans import layers, merges
from gustline.queries.definitions import resolve_definition
from gustline.sources import warehouse as warehouse_module
from gustline.sources.station_csv import write_station_master
from gustline.sources.tables import Table
from tests import awkward, rows
from tests.rows import A, B, C, timestamp_at_hour, forecast, report
from tests.support import (
    Stopped,
    assert_same_rows,
    get_parquet_mtimes,
    other_months_unread,
    run_sql,
    session_settings,
    inject_failure_once,
    to_sorted_tuples,
    values,
)

SCHEMA = {"key": "string", "year": "int", "value": "int"}
EXISTING_ROWS = [("a", 2019, 1), ("b", 2019, 1), ("c", 2020, 1), ("d", None, 1)]


@pytest.fixture
def make(spark):
    return lambda *records: rows.create_df(
        spark, SCHEMA, (dict(zip(SCHEMA, r)) for r in records)
    )


@pytest.fixture(params=[("year",), ()], ids=["partitioned", "flat"])
def table(request, warehouse, make):
    return warehouse.table("table", SCHEMA, *request.param).overwrite(
        make(*EXISTING_ROWS)
    )


def test_upsert_inserts_and_updates_rows_readable_as_plain_parquet(spark, table, make):
    table.upsert(make(("b", 2019, 2), ("e", None, 2)), ["key"])
    expected = [("a", 1), ("b", 2), ("c", 1), ("d", 1), ("e", 2)]
    assert (
        to_sorted_tuples(spark.read.parquet(table.location.uri), "key", "value")
        == expected
    )
    assert not get_parquet_mtimes(f"{table.location.uri}.staging")


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_merge_result_is_same_with_and_without_broadcast(
    spark, table, make, broadcast_limit
):
    def keep_max_value(existing_df, updates_df):
        return (
            existing_df.unionByName(updates_df)
            .groupBy("key", "year")
            .agg(*to_aliased_columns(value="max(value)"))
        )

    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        table.merge(
            make(("a", 2019, 0), ("b", 2019, 2), ("e", 2021, 0)),
            ["key"],
            keep_max_value,
        )
    assert values(table.read(), "value", by="key") == [1, 2, 1, 1, 0]


def test_read_partitions_filters_at_any_partition_level(warehouse, make):
    table = warehouse.table("table", SCHEMA, "year", "key").overwrite(
        make(*EXISTING_ROWS)
    )
    assert values(table.read_partitions([2020, None, 1900]), "key") == ["c", "d"]
    assert to_sorted_tuples(table.read_partitions(["b"], "key")) == [("b", 2019, 1)]
    assert table.read_partitions([]).isEmpty()


def test_failed_merge_leaves_table_unchanged(table, make):
    def fail_merge(existing_df, updates_df):
        return existing_df.selectExpr(
            "key", "year", "int(raise_error('lost')) AS value"
        )

    with pytest.raises(PySparkException, match="lost"):
        table.merge(make(("b", 2019, 2)), ["key"], fail_merge)
    assert to_sorted_tuples(table.read()) == EXISTING_ROWS


def test_merge_interrupted_during_publish_is_readable_and_recovers(
    table, make, monkeypatch
):
    inject_failure_once(monkeypatch, Table, "_publish")
    with pytest.raises(Stopped):
        table.upsert(make(("b", 2019, 2)), ["key"])
    # Simulate the worst case: the old files are deleted and the new ones are not yet in place.
    for file_path in get_parquet_mtimes(table.location.uri):
        if "year=2019" in file_path or not table.partition_by:
            Path(table.location.uri, file_path).unlink()
    assert values(table.read(), "value", by="key") == [1, 2, 1, 1]

    table.upsert(make(("a", 2019, 3)), ["key"])
    assert values(table.read(), "value", by="key") == [3, 2, 1, 1]


def test_overwrite_partition_with_no_matching_rows_clears_it(warehouse, make):
    table = warehouse.table("table", SCHEMA, "year").overwrite(make(*EXISTING_ROWS))
    table.overwrite_partition(2019, make(("x", 2020, 9)))
    assert to_sorted_tuples(table.read_checked()) == EXISTING_ROWS[2:]


def test_writes_refuse_to_overwrite_unrelated_files(warehouse, master, make):
    notes_dir = rows.write_files(
        Path(warehouse.root.uri, "notes"), {"keep.txt": "mine"}
    )
    with pytest.raises(FileExistsError, match="not earlier output"):
        warehouse.table("notes", SCHEMA).overwrite(make(*EXISTING_ROWS))
    for path in (notes_dir, f"{notes_dir}/keep.txt"):
        with pytest.raises(FileExistsError, match="not earlier output"):
            write_station_master(master, path)
    assert Path(notes_dir, "keep.txt").read_text() == "mine"


def test_schema_mismatch_is_rejected_on_write_and_read(warehouse, table, make):
    with pytest.raises(schemas.SchemaError, match="value"):
        table.overwrite(make(*EXISTING_ROWS).drop("value"))
    assert to_sorted_tuples(table.read()) == EXISTING_ROWS
    with pytest.raises(schemas.SchemaError, match="value is int, not double"):
        warehouse.table("table", SCHEMA | {"value": "double"}).read_checked()
    with pytest.raises(FileNotFoundError):
        warehouse.silver.read_checked()


def test_schema_mismatch_in_last_year_partition_fails_silver_build(
    spark, warehouse, master, config
):
    layers.build_layers(
        warehouse, rows.reports(spark, [report(0), report(30)]), master, config
    )
    partition_dir = Path(warehouse.bronze.location.uri, "year=2020")
    parquet_file = pq.ParquetFile(next(partition_dir.glob("part-*")))
    assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"
    renamed_df = spark.createDataFrame(parquet_file.read()).withColumnRenamed(
        "wind_speed_ms", "speed"
    )
    renamed_df.write.parquet(str(partition_dir), mode="overwrite")
    with pytest.raises(schemas.SchemaError, match="year=2020.*wind_speed_ms"):
        layers.derived_layers(warehouse, master, config)["silver"].build()
    warehouse.bronze.check(2019)


def test_single_report_merge_reads_and_rewrites_one_month_partition(
    spark, warehouse, master, config
):
    def merge_reports(*reports):
        merges.merge_corrections(
            warehouse, rows.reports(spark, reports), master, config
        )

    merge_reports(*(report(-24 * days) for days in (0, 40, 80)))
    with other_months_unread(config.output_root, month=12):
        merge_reports(report(0, 9, received_at=timestamp_at_hour(99)))
    assert values(warehouse.current_reports.read(), "wind_speed_ms") == [5, 5, 9]


def test_failed_master_refresh_preserves_stations_and_reports_changes_on_retry(
    spark, warehouse, master, monkeypatch
):
    def fail_during_write(stations, path):
        write_station_master(stations.filter("raise_error('lost') IS NULL"), path)

    warehouse.save_master(master)
    history_df = rows.create_history_df(
        spark, [rows.listing(1), rows.listing(2, state="OK")]
    )
    with monkeypatch.context() as patch, pytest.raises(PySparkException, match="lost"):
        patch.setattr(warehouse_module, "write_station_master", fail_during_write)
        merges.refresh_master(warehouse, history_df)
    assert to_sorted_tuples(warehouse.read_master(), "station_id", "state") == [
        (A, "TX"),
        (B, "OK"),
    ]

    changes = to_sorted_tuples(
        merges.refresh_master(warehouse, history_df), "station_id", "change_type"
    )
    assert changes == [(A, "unchanged"), (B, "changed"), (C, "removed")]
    assert spark.read.csv(warehouse.master.uri, header=True).count() == 2
    assert (
        values(merges.refresh_master(warehouse, history_df), "change_type")
        == ["unchanged"] * 2
    )


def test_corrections_are_independent_of_batching_and_order(
    spark, warehouse, config, tmp_path
):
    input_dir = awkward.write(tmp_path / "tables")
    master_df = spark.createDataFrame(
        run_sql(input_dir, resolve_definition("station_master_build"))
    )
    raw_df = rows.reports(spark, awkward.REPORTS)
    early_df, late_df = merges.split_by_time(
        raw_df, "received_at", [timestamp_at_hour(100)]
    )
    for batch_df in (late_df, early_df, late_df):
        merges.merge_corrections(warehouse, batch_df, master_df, config)
    expected = run_sql(input_dir, resolve_definition("silver_corrections_upsert"))
    assert_same_rows(warehouse.current_reports.read().drop("year"), expected)


def test_correction_replaces_entire_record_even_with_null_wind(
    spark, warehouse, master, config
):
    for version in (
        report(0, wnd=None, received_at=timestamp_at_hour(90)),
        report(0, 9),
    ):
        merges.merge_corrections(
            warehouse, rows.reports(spark, [version]), master, config
        )
    current_df = warehouse.current_reports.read()
    assert to_sorted_tuples(
        current_df, "wind_speed_ms", "first_received_at", "received_at"
    ) == [(None, timestamp_at_hour(24), timestamp_at_hour(90))]


def test_corrections_update_only_affected_days_and_can_zero_report_count(
    spark, warehouse, master, config
):
    def apply_corrections(*reports):
        merges.apply_corrections(
            warehouse, rows.reports(spark, reports), master, config
        )

    apply_corrections(
        report(0, 2), report(0, 2), report(1, 4), report(0, 7, station=B), report(30, 5)
    )
    partition_2020_path = f"{warehouse.corrected_daily.location.uri}/year=2020"
    mtimes_before = get_parquet_mtimes(partition_2020_path)
    for _ in range(2):
        apply_corrections(
            report(0, 8, received_at=timestamp_at_hour(99)),
            report(0, station=B, wnd=None, received_at=timestamp_at_hour(99)),
        )
    daily_df = warehouse.corrected_daily.read()
    assert to_sorted_tuples(
        daily_df, "station_id", "year", "report_count", "mean_speed_ms"
    ) == [
        (A, 2019, 2, 6.0),
        (A, 2020, 1, 5.0),
        (B, 2019, 0, None),
    ]
    assert get_parquet_mtimes(partition_2020_path) == mtimes_before


def test_publish_quarantines_invalid_rows_and_skips_unaffected_versions(
    spark, warehouse
):
    def publish(batch_id, *forecast_log):
        versions_df = rows.create_df(
            spark, rows.MODEL_VERSIONS_SCHEMA, rows.MODEL_VERSION_ROWS
        )
        forecast_log = rows.create_df(spark, schemas.FORECAST_LOG, forecast_log)
        merges.publish_forecasts(warehouse, batch_id, forecast_log, versions_df)

    publish(1, forecast(0, 4.0), forecast(24, 4.0), forecast(0, 5.0, model_version=2))
    version_2_path = f"{warehouse.published.location.uri}/model_version=2"
    mtimes_before = get_parquet_mtimes(version_2_path)
    for _ in range(2):
        publish(
            2,
            forecast(0, -3.0, written_at=timestamp_at_hour(9)),
            forecast(24, 8.0, written_at=timestamp_at_hour(25)),
            forecast(0, float("nan"), model_version=2, written_at=timestamp_at_hour(9)),
            forecast(0, 1.0, horizon_h=96),
            forecast(0, 1.0, model_version=40),
        )
    assert to_sorted_tuples(
        warehouse.published.read(), "model_version", "issue_time", "predicted_ms"
    ) == [
        (1, timestamp_at_hour(0), 0.0),
        (1, timestamp_at_hour(24), 4.0),
        (2, timestamp_at_hour(0), 5.0),
    ]
    assert get_parquet_mtimes(version_2_path) == mtimes_before
    reasons = values(warehouse.forecast_quarantine.read(), "reason")
    assert reasons == ["bad_horizon", "bad_prediction", "unregistered_version"]
