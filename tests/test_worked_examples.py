"""Test queries on small edge-case inputs against hand-calculated results."""

import math
from datetime import date

import pytest
from pytest import approx

from gustline.queries import (
    archive,
    features,
    forecasts,
    quality,
    resource,
    runs,
    stations,
    steps,
)
from gustline.schemas import ARCHIVE_HEADER
from tests import rows
from tests.rows import (
    A,
    B,
    C,
    timestamp_at_hour,
    format_csv_text,
    forecast,
    listing,
    report,
)
from tests.support import to_sorted_tuples, values

CORE_COLUMNS = list(ARCHIVE_HEADER)


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes the input tables and returns a query runner for them."""

    def create_query_runner(**tables):
        defaults = {
            "station_history": rows.LISTINGS,
            "model_versions": rows.MODEL_VERSION_ROWS,
        }
        input_dir = rows.write_inputs(tmp_path / "tables", **defaults | tables)
        return lambda query, *args: query(spark, input_dir, *args).toArrow()

    return create_query_runner


def test_forecast_errors_skill_and_ranks(given):
    # Versions 1 and 4 are linear, 2 is a forest and 3 is boosted. Hour 72 has no observation.
    predictions_by_version = {1: [9, 0, 7], 2: [7, 2], 3: [5, 6], 4: [6.5]}
    forecast_log = [
        forecast(24 * day, speed, model_version=version)
        for version, speeds in predictions_by_version.items()
        for day, speed in enumerate(speeds)
    ]
    run_query = given(
        observations=[report(0, 6), report(24, 6), report(48, 4), report(73, 7)],
        issued_forecasts=[*forecast_log, forecast(24, 5, horizon_h=48)],
    )
    assert to_sorted_tuples(run_query(forecasts.forecast_error_metrics)) == [
        (1, 24, "linear", 3, 2, approx(math.sqrt(12.5)), 3.5, -0.5),
        (1, 48, "linear", 1, 0, None, None, None),
        (2, 24, "forest", 2, 2, approx(math.sqrt(2.5)), 1.5, -0.5),
        (3, 24, "boosted", 2, 2, approx(math.sqrt(2.5)), 1.5, 0.5),
        (4, 24, "linear", 1, 1, 0.5, 0.5, 0.5),
    ]
    assert to_sorted_tuples(run_query(forecasts.model_family_comparison)) == [
        ("boosted", 24, 2, 1, approx(math.sqrt(2.5)), 1.5, 1),
        ("forest", 24, 2, 1, approx(math.sqrt(2.5)), 1.5, 2),
        ("linear", 24, 2, 1, approx(math.sqrt(8.125)), 2.25, 3),
    ]
    skill_scores = run_query(forecasts.forecast_skill_by_region)
    assert set(to_sorted_tuples(skill_scores, "state", "month_start")) == {
        ("TX", date(2020, 1, 1))
    }
    assert to_sorted_tuples(skill_scores, "model_version", "case_count", "skill") == [
        (1, 2, approx(-1.5)),
        (2, 2, approx(1 - math.sqrt(1.25))),
        (3, 2, approx(1 - math.sqrt(1.25))),
        (4, 1, None),
    ]


def test_site_ranking_requires_168_hours_and_breaks_ties_by_station_id(given):
    hour_counts = {B: 168, A: 168, C: 167}
    reports = [
        report(h, 2 + 2 * (h % 2), station=s)
        for s, n in hour_counts.items()
        for h in range(n)
    ]
    assert to_sorted_tuples(
        given(observations=reports)(resource.wind_site_ranking)
    ) == [
        ("TX", rank, station, 168, 3, 3, approx(0.6125 * 36))
        for rank, station in [(1, A), (2, B)]
    ]


def test_low_wind_spell_requires_12_consecutive_hours_below_threshold(given):
    across_new_year = [report(hour, 2) for hour in range(18, 30)] + [
        report(20, 3.2, station=B)
    ]
    too_short = [report(hour, 2) for hour in range(40, 51)] + [report(51, 3)]
    with_gap = [report(hour, 2) for hour in range(60, 80) if hour != 70]
    spells = given(observations=across_new_year + too_short + with_gap)(
        resource.low_wind_spells
    )
    assert to_sorted_tuples(spells) == [
        ("TX", timestamp_at_hour(18), timestamp_at_hour(29), 12, 1, approx(2.05))
    ]


def test_wind_resource_queries_and_calendar_features(given):
    run_query = given(
        station_history=[
            listing(1, lon="-97.2", elev_m="0"),
            listing(2, lon="-98", elev_m="-999"),
        ],
        observations=[report(0, 2), report(-8760, 4), report(1, 8, station=B)],
    )
    assert to_sorted_tuples(run_query(resource.diurnal_seasonal_profile)) == [
        ("TX", "DJF", 0, 2, 1, 3, approx(math.sqrt(2)), approx(0.6125 * 36)),
        ("TX", "DJF", 1, 1, 1, 8, None, approx(0.6125 * 512)),
    ]
    assert to_sorted_tuples(run_query(resource.wind_potential_map)) == [
        (31, -98, "DJF", 2, 3, 5.5, approx(0.6125 * 274))
    ]
    assert to_sorted_tuples(run_query(resource.air_density_potential)) == [
        (A, date(2018, 12, 1), 1, approx(1.224952), approx(39.2), approx(39.19846)),
        (A, date(2019, 12, 1), 1, approx(1.224952), approx(4.9), approx(4.899807)),
    ]
    columns = ["month_start", "normal_year_count", "wind_index", "prior_year_ratio"]
    assert to_sorted_tuples(run_query(resource.region_monthly_anomaly), *columns) == [
        (date(2018, 12, 1), 2, approx(64 / 162), None),
        (date(2019, 12, 1), 2, approx(260 / 162), approx(260 / 64)),
    ]
    calendar_rows = to_sorted_tuples(
        run_query(steps.calendar_features), "day_of_week", "hour_of_day", "season"
    )
    assert calendar_rows == [(0, 0, "DJF"), (1, 0, "DJF"), (1, 1, "DJF")]


def test_report_is_late_only_when_delay_exceeds_48_hours(given):
    dated_reports = [
        report(hour, received_at=timestamp_at_hour(50)) for hour in (2, 1.5, 1, -1, 51)
    ]
    undated_reports = [
        report(0, date_text="soon", received_at=timestamp_at_hour(hour))
        for hour in (50, 80)
    ]
    assert to_sorted_tuples(
        given(observations=dated_reports + undated_reports)(quality.delivery_lateness)
    ) == [
        (date(2020, 1, 2), 6, 1, 3, 2, 51),
        (date(2020, 1, 3), 1, 1, 0, 0, None),
    ]


def test_raw_report_audits(spark, given, tmp_path):
    run_query = given(
        station_history=[listing(1, end_ymd="20191231"), listing(2, state="AK")],
        observations=[
            report(0, rem=" "),
            report(0, rem=""),
            report(0, wnd="180,1,N,0901,5", latitude=31.05),
            report(24, wnd="180,1,N,9999,9", latitude=31.04),
            report(0, station=B, wnd="180,1,N,x,1", tmp=""),
            report(0, station="other", report_type=None, wnd="180,1", tmp=None),
        ],
    )
    assert to_sorted_tuples(run_query(quality.repeated_report_audit)) == [
        (A, 4, 2, 1, 1, 3)
    ]
    columns = ["report_type", "report_count", "station_count", "wind_count", "rem_rate"]
    assert to_sorted_tuples(run_query(quality.report_type_profile), *columns) == [
        ("FM-15", 5, 2, 3, 0.2),
        (None, 1, 1, 0, 0),
    ]
    assert to_sorted_tuples(run_query(quality.station_metadata_conflicts)) == [
        (A, "master", 4, 1, 1),
        (B, "out_of_scope", 1, 0, 0),
        ("other", "unlisted", 1, None, None),
    ]
    assert to_sorted_tuples(run_query(quality.quality_flag_profile))[-4:] == [
        ("wind_speed_ms", "1", True, 3, 1, 0),
        ("wind_speed_ms", "5", True, 1, 0, 1),
        ("wind_speed_ms", "9", False, 1, 1, 0),
        ("wind_speed_ms", None, False, 1, 1, 0),
    ]
    assert (
        to_sorted_tuples(run_query(steps.usable_wind), "station_id", "wind_speed_ms")
        == [(A, 5)] * 2
    )
    assert values(run_query(runs.observations_in_scope), "station") == [A] * 4

    assert run_query(quality.raw_report_quarantine, str(tmp_path / "out")).num_rows == 4
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/metrics/field_faults")
    ) == [
        ("tmp", "missing", 2),
        ("wnd", "bad_number", 1),
        ("wnd", "wrong_shape", 1),
    ]


def test_station_counts_break_ties_by_code_point_with_nulls_last(given):
    run_query = given(
        station_history=[
            listing(9, begin_ymd="20201231", end_ymd="20260101"),
            listing(10, begin_ymd="19500101", end_ymd="19950101"),
            listing(0, usaf="A00001", state="CA", end_ymd="19941231"),
            listing(11, state="ab"),
            listing(12, ctry=None),
            listing(13, ctry="MX"),
        ]
    )
    assert to_sorted_tuples(run_query(stations.stations_per_country)) == [
        (1, "US", 4),
        (2, "MX", 1),
        (3, None, 1),
    ]
    assert to_sorted_tuples(run_query(stations.stations_per_state)) == [
        (1, "TX", 2),
        (2, "CA", 1),
        (3, "ab", 1),
    ]
    assert to_sorted_tuples(run_query(stations.selected_state_coverage)) == [
        ("CA", 1, 0, 0),
        ("TX", 2, 2, 1),
    ]
    assert to_sorted_tuples(run_query(stations.coverage_extent)) == [(1950, 2026)]
    preview_ids = values(
        run_query(stations.station_master_preview), "station_id", by="position"
    )
    assert [station_id[:6] for station_id in preview_ids] == [
        "000009",
        "000010",
        "000011",
        "A00001",
    ]


def test_archive_audits(given):
    faulty_reports = [
        report(0, aa1=" "),
        report(30),
        report(0, date_text="", station=B),
    ]
    file_contents = {
        f"2019/{A}.csv": format_csv_text(faulty_reports, [*CORE_COLUMNS, "AA1"])
        + "short\n",
        f"2019/{B}.csv": "",
        f"2020/{A}.csv": format_csv_text([], [*CORE_COLUMNS, "AA1"]),
        "misc/notes.csv": "REM\nx\n",
        f"resent/2019/{A}.csv": format_csv_text([report(0)]),
    }
    period = {"begin_ymd": "20190601", "end_ymd": "20200101"}
    run_query = given(
        archive_files=rows.make_archive_file_rows(
            file_contents | {"2018/upper.CSV": ""}
        ),
        station_history=[listing(1, **period), listing(2, **period)],
    )
    assert to_sorted_tuples(run_query(archive.file_manifest)) == [
        (path, len(text)) for path, text in file_contents.items()
    ]
    assert values(run_query(archive.manifest_years), "path_year") == ["2019", "2020"]
    columns = ["path_year", "file_count", "station_count", "layout_count"]
    assert to_sorted_tuples(run_query(archive.archive_year_inventory), *columns) == [
        ("2019", 3, 2, 2),
        ("2020", 1, 1, 1),
    ]
    assert to_sorted_tuples(run_query(archive.archive_column_sparsity)) == [
        ("AA1", 2, 3, 1, 0.25)
    ]
    assert [
        row[1:] for row in to_sorted_tuples(run_query(archive.archive_file_validation))
    ] == [
        ("faulty", 4, 1, 1, 1, 1),
        ("empty", 0, None, None, None, None),
        ("no_rows", 0, 0, 0, 0, 0),
        ("bad_header", 1, None, None, None, None),
        ("ok", 1, 0, 0, 0, 0),
    ]
    assert to_sorted_tuples(run_query(archive.archive_missing_files)) == [
        ("TX", 2019, 2, 1, 1, 0),
        ("TX", 2020, 2, 1, 0, 1),
    ]
