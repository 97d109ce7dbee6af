"""End-to-end pipeline tests: failure recovery, incremental deliveries and backfills."""

from dataclasses import replace
from pathlib import Path

import pytest

from gustline.config import QualityGate, StationScope, Years
from gustline.operators.gate import GateError
from gustline.plans import layers
from gustline.plans.dataset import Dataset
from gustline.plans.deliveries import apply_delivery, upsert_affected_features
from gustline.plans.flow import backfill_year, open_warehouse, run_flow
from gustline.plans.merges import split_by_time
from gustline.queries import resource, runs
from gustline.queries.definitions import resolve_definition, with_definitions
from gustline.schemas import HISTORY_HEADER, SchemaError
from gustline.session import materialize
from gustline.sources.tables import Table
from gustline.sources.warehouse import DeliveryWarehouse
from tests import awkward, rows
from tests.rows import A, B, timestamp_at_hour, report
from tests.support import (
    Stopped,
    assert_same_rows,
    get_parquet_mtimes,
    other_months_unread,
    run_sql,
    inject_failure_once,
    to_sorted_tuples,
    values,
)

GOLD_TABLES = ("station_hourly", "station_daily", "region_daily", "region_monthly")


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return Dataset(spark, awkward.write(tmp_path_factory.mktemp("tables")))


@pytest.fixture
def from_tables(data, config):
    return replace(data.config, output_root=config.output_root)


@pytest.fixture
def from_files(config, tmp_path):
    rows.write_files(
        tmp_path,
        {"history.csv": rows.format_csv_text(awkward.LISTINGS, HISTORY_HEADER)},
    )
    return replace(
        config,
        station_history=str(tmp_path / "history.csv"),
        archive_root=rows.write_files(tmp_path / "archive", awkward.ARCHIVE),
    )


def test_interrupted_run_resumes_from_incomplete_stage(
    spark, data, warehouse, from_files, monkeypatch
):
    inject_failure_once(
        monkeypatch, Table, "overwrite", lambda t, _: t == warehouse.silver, after=True
    )
    with pytest.raises(Stopped):
        run_flow(spark, from_files, "gold")
    # Simulate a partial write with a truncated Parquet file.
    Path(warehouse.silver.location.uri, "year=2019", "part-torn.parquet").write_bytes(
        b"PAR1"
    )
    bronze_mtimes = get_parquet_mtimes(warehouse.bronze.location.uri)

    stage_metrics = run_flow(spark, from_files, "gold")
    assert get_parquet_mtimes(warehouse.bronze.location.uri) == bronze_mtimes
    assert stage_metrics["ingest"] == {
        "rows": stage_metrics["bronze"]["rows"],
        "quarantined": 7,
    }
    for name in GOLD_TABLES:
        sql = with_definitions(f"FROM wind_{name}", raw_reports="FROM archive_reports")
        expected = run_sql(data.folder, sql)
        assert_same_rows(getattr(warehouse, name).read(), expected)
        assert stage_metrics[name] == {"rows": expected.num_rows}

    assert run_flow(spark, from_files, "gold") == stage_metrics
    assert (
        get_parquet_mtimes(warehouse.bronze.location.uri)
        .keys()
        .isdisjoint(bronze_mtimes)
    )


def test_invalid_input_fails_quality_gate_and_preserves_existing_layers(
    spark, warehouse, from_files
):
    config = replace(from_files, archive_root=f"{from_files.archive_root}-small")

    def run_with_csv(csv_text, run_config=config):
        rows.write_files(Path(config.archive_root), {f"2019/{A}.csv": csv_text})
        run_flow(spark, run_config, "gold")

    run_with_csv(rows.format_csv_text([report(0, 5)]))
    mtimes_before = [
        get_parquet_mtimes(f"{config.output_root}/{name}")
        for name in ("bronze", "silver", "gold")
    ]
    with pytest.raises(GateError, match="quarantined_files 1 of 1"):
        run_with_csv("not,a,header")
    with pytest.raises(GateError, match="usable_wind 1 of 2"):
        strict_config = replace(config, gate=QualityGate(min_usable_wind_share=0.6))
        run_with_csv(
            rows.format_csv_text([report(0), report(1, wnd=None)]), strict_config
        )
    with pytest.raises(GateError, match="master_stations 0 of"):
        run_with_csv("", replace(config, stations=StationScope(country="XX")))
    assert [
        get_parquet_mtimes(f"{config.output_root}/{n}")
        for n in ("bronze", "silver", "gold")
    ] == mtimes_before
    assert not warehouse.read_master().isEmpty()


def test_rerun_after_quality_gate_failure_reads_corrected_input(
    spark, warehouse, from_files
):
    config = replace(from_files, archive_root=f"{from_files.archive_root}-small")
    rows.write_files(Path(config.archive_root), {"a.csv": ""})
    with pytest.raises(GateError):
        run_flow(spark, config, "gold", stop_after="gate")
    rows.write_files(
        Path(config.archive_root), {"a.csv": rows.format_csv_text([report(0)])}
    )
    assert (
        run_flow(spark, config, "gold", stop_after="gate")["gate"]["usable_wind"] == 1
    )


def test_backfill_reads_only_changed_archive_year(spark, warehouse, from_files):
    root = Path(f"{from_files.archive_root}-small")
    reports_by_path = {
        f"2019/{A}.csv": [report(0)],
        f"2019/{B}.csv": [report(1)],
        "2020/x.csv": [report(30)],
    }
    rows.write_files(
        root,
        {
            path: rows.format_csv_text(reports)
            for path, reports in reports_by_path.items()
        },
    )
    config = replace(from_files, archive_root=str(root))
    run_flow(spark, config, "gold", stop_after="station_daily")
    other_year_mtimes = get_parquet_mtimes(
        f"{warehouse.landing.location.uri}/path_year=2020"
    )

    rows.write_files(root, {f"2019/{A}.csv": rows.format_csv_text([report(0, 9)] * 2)})
    (root / f"2019/{B}.csv").unlink()
    backfill_year(warehouse, warehouse.read_master(), config, 2019)
    daily_rows = to_sorted_tuples(
        warehouse.station_daily.read(), "year", "report_count", "mean_speed_ms"
    )
    assert daily_rows == [(2019, 2, 9.0), (2020, 1, 5.0)]
    assert (
        get_parquet_mtimes(f"{warehouse.landing.location.uri}/path_year=2020")
        == other_year_mtimes
        != {}
    )


def test_queries_on_output_root_read_only_stored_layers(spark, data, from_tables):
    run_flow(spark, from_tables, "gold", stop_after="station_hourly")
    for query in (resource.wind_site_ranking, resource.wind_rose):
        actual_df = query(spark, from_tables.output_root)
        assert all(from_tables.output_root in file for file in actual_df.inputFiles())
        assert_same_rows(
            actual_df, run_sql(data.folder, resolve_definition(query.__name__))
        )


def test_deliveries_produce_features_forecasts_and_verification_metrics(
    spark, data, config
):
    metrics_df = runs.delivery_to_verification_run(
        spark, data.folder, config.output_root
    )
    warehouse = open_warehouse(spark, config)
    expected_features = run_sql(data.folder, resolve_definition("feature_table_build"))
    assert_same_rows(warehouse.features.read(), expected_features)

    speeds = {
        (s, t): v
        for s, t, v in to_sorted_tuples(
            expected_features, "station_id", "issue_time", "speed_ms"
        )
    }
    forecasts = to_sorted_tuples(
        warehouse.published.read(),
        "horizon_h",
        "station_id",
        "valid_time",
        "predicted_ms",
    )
    actual = to_sorted_tuples(
        metrics_df, "horizon_h", "forecast_count", "verified_count", "bias_ms"
    )
    for horizon, row in zip((24, 48, 72), actual, strict=True):
        errors = [
            v - speeds[s, t]
            for h, s, t, v in forecasts
            if h == horizon and (s, t) in speeds
        ]
        assert row == (
            horizon,
            3,
            len(errors),
            pytest.approx(sum(errors) / len(errors)),
        )


def test_single_report_delivery_does_not_read_other_months(spark, master, config):
    warehouse = DeliveryWarehouse(spark, config.output_root)

    def deliver(run_id, *reports):
        apply_delivery(
            warehouse, run_id, rows.reports(spark, reports), master, config, retries=0
        )
        upsert_affected_features(warehouse, run_id, master)

    deliver(1, *(report(-24 * days) for days in (14, 18, 40, 80)))
    with other_months_unread(config.output_root, month=12):
        deliver(2, report(-24 * 15, 9))
    assert to_sorted_tuples(
        warehouse.features.read(), "issue_time", "target_72", "lag_24"
    )[2:] == [
        (timestamp_at_hour(-24 * 18), 9.0, None),
        (timestamp_at_hour(-24 * 15), None, None),
        (timestamp_at_hour(-24 * 14), None, 9.0),
    ]


def test_config_change_invalidates_completed_stages(spark, warehouse, from_tables):
    run_flow(spark, from_tables, "gold", stop_after="silver")
    run_flow(
        spark,
        replace(from_tables, years=Years(2020, 2020)),
        "gold",
        stop_after="silver",
    )
    assert set(values(warehouse.silver.read(), "year")) == {2020}


def test_schema_validation_failure_aborts_run_before_next_write(
    spark, warehouse, from_tables
):
    run_flow(spark, from_tables, "gold", stop_after="bronze")
    spark.range(1).write.parquet(warehouse.bronze.location.uri, mode="overwrite")
    with pytest.raises(SchemaError, match="wind_speed_ms"):
        run_flow(spark, from_tables, "gold")
    assert not warehouse.silver.location.exists()


def test_development_run_reads_subset_and_writes_isolated_output(
    spark, warehouse, from_files
):
    config = replace(from_files, development_only=True)
    run_flow(spark, config, "features", stop_after="bronze")
    assert warehouse.root.names() == ["development"]
    paths = values(open_warehouse(spark, config).landing.read(), "file_path")
    assert {path[:5] for path in paths} == {"2018/", "2019/", "2020/"}


def test_incremental_deliveries_with_retry_match_full_build(
    spark, data, config, monkeypatch
):
    warehouse = DeliveryWarehouse(spark, config.output_root)
    master_df = materialize(data.master)
    first_batch_df, second_batch_df = split_by_time(
        data.observations, "received_at", [timestamp_at_hour(30)]
    )
    apply_delivery(warehouse, 1, first_batch_df, master_df, config)
    failures = inject_failure_once(
        monkeypatch, Table, "_publish", lambda t, _: t == warehouse.region_daily
    )
    apply_delivery(warehouse, 2, second_batch_df, master_df, config)
    assert failures

    layer_definitions = {"bronze": "bronze_build", "silver": "silver_build"}
    for name, definition_name in (
        layer_definitions | {name: f"wind_{name}" for name in GOLD_TABLES}
    ).items():
        actual_df = getattr(warehouse, name).read().drop("run", "last_run")
        assert_same_rows(
            actual_df, run_sql(data.folder, resolve_definition(definition_name))
        )


def test_daily_last_run_is_latest_run_with_usable_report(spark, master, config):
    warehouse = DeliveryWarehouse(spark, config.output_root)

    def deliver(run_id, *reports):
        apply_delivery(
            warehouse, run_id, rows.reports(spark, reports), master, config, retries=0
        )

    deliver(1)
    deliver(3, report(0, 2), report(0, wnd=None, station=B))
    deliver(2, report(0.5, 4), report(0, station=B))
    mtimes_before = get_parquet_mtimes(config.output_root)
    deliver(3, report(0, 2))
    deliver(4)
    assert get_parquet_mtimes(config.output_root) == mtimes_before
    daily_rows = to_sorted_tuples(
        warehouse.station_daily.read(), "station_id", "mean_speed_ms", "last_run"
    )
    assert daily_rows == [(A, 3.0, 3), (B, 5.0, 2)]


def test_existing_daily_row_keeps_state_when_master_relocates_station(
    spark, master, config
):
    warehouse = DeliveryWarehouse(spark, config.output_root)
    updated_master_df = master.replace("TX", "OK")
    apply_delivery(warehouse, 1, rows.reports(spark, [report(0)]), master, config)
    apply_delivery(
        warehouse,
        2,
        rows.reports(spark, map(report, [0, 1, 24])),
        updated_master_df,
        config,
    )
    assert to_sorted_tuples(
        warehouse.station_daily.read(), "state", "report_count"
    ) == [("OK", 1), ("TX", 3)]
    assert to_sorted_tuples(warehouse.region_daily.read(), "state", "hour_count") == [
        ("OK", 1),
        ("TX", 2),
    ]


def test_full_builds_and_deliveries_reject_each_others_tables(
    spark, warehouse, master, from_tables
):
    raw_df = rows.reports(spark, [report(0)])
    config = from_tables
    layers.build_layers(warehouse, raw_df, master, config)
    with pytest.raises(SchemaError, match="run"):
        apply_delivery(
            DeliveryWarehouse(spark, config.output_root), 1, raw_df, master, config
        )

    config = replace(config, output_root=f"{config.output_root}-delivered")
    apply_delivery(
        DeliveryWarehouse(spark, config.output_root), 1, raw_df, master, config
    )
    with pytest.raises(ValueError, match="holds deliveries"):
        run_flow(spark, config)
    with pytest.raises(SchemaError, match="run"):
        layers.rebuild_year(open_warehouse(spark, config), raw_df, master, config, 2019)


def test_year_rebuild_leaves_other_year_partitions_unchanged(data, warehouse, config):
    def get_other_year_mtimes():
        mtimes = get_parquet_mtimes(config.output_root)
        return {
            path: mtime for path, mtime in mtimes.items() if "year=2019" not in path
        }

    master_df = materialize(data.master)
    raw_df = data.observations
    incomplete_df = raw_df.filter("NOT coalesce(date_text LIKE '2019-12-2%', false)")
    layer_names = layers.derived_layers(warehouse, master_df, config)
    layers.build_layers(warehouse, incomplete_df, master_df, config, *layer_names)
    mtimes_before = get_other_year_mtimes()

    layers.rebuild_year(warehouse, raw_df, master_df, config, 2019)
    layers.rebuild_feature_year(warehouse, master_df, config, 2019)
    assert get_other_year_mtimes() == mtimes_before
    table_definitions = {
        "region_monthly": "wind_region_monthly",
        "features": "feature_table_build",
    }
    for table, definition_name in table_definitions.items():
        assert_same_rows(
            getattr(warehouse, table).read(),
            run_sql(data.folder, resolve_definition(definition_name)),
        )
