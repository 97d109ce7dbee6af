from datetime import date

import pytest

from gustline.config import BoundingBox, DevelopmentScope, StationScope, Years
from gustline.operators import station_profile, stations
from gustline.plans.merges import refresh_master
from gustline.schemas import HISTORY_HEADER, SchemaError
from gustline.sources import station_csv
from tests import awkward, rows
from tests.rows import A, B, C, listing
from tests.support import assert_same_rows, to_sorted_tuples, values

# One station per scope rule failure case, plus three that pass every rule.
FILTER_STAGE_LISTINGS = [
    listing(1),
    listing(1, begin_ymd="19700101", end_ymd="19891231"),
    listing(2, lat="abc"),
    listing(3, ctry="CA", state="ON", lat="45.0", lon="-80.0"),
    listing(4, lon="0"),
    listing(5, state="AK", lat="61.0", lon="-150.0"),
    listing(6, state="FL", lat="24.499", lon="-81.0"),
    listing(7, state=None),
    listing(8, state="MN", begin_ymd="19990230"),
    listing(
        9,
        state="CA",
        lat="24.5",
        lon="-125.0",
        begin_ymd="19400101",
        end_ymd="19950101",
    ),
    listing(10, state="IA", begin_ymd="19400101", end_ymd="19501231"),
]


def load(spark, listings):
    return stations.load_stations(rows.create_history_df(spark, listings))


def collect_station_numbers(df):
    return [int(station_id[:6]) for station_id in values(df, "station_id")]


def parse_column_values(spark, input_column, raw_values, output_column):
    listings = [
        listing(number, **{input_column: raw_value})
        for number, raw_value in enumerate(raw_values)
    ]
    return values(
        stations.parse_station_records(rows.create_history_df(spark, listings)),
        output_column,
        by="station_id",
    )


def test_null_markers_match_exactly_and_unicode_whitespace_is_trimmed(spark):
    names = {"NA": None, "": None, " NA": "NA", "na": "na", " \tA b　": "A b", "  ": ""}
    assert parse_column_values(spark, "station_name", names, "station_name") == list(
        names.values()
    )


def test_numeric_parsing_accepts_only_finite_decimals(spark):
    valid = {
        "-097.125": -97.125,
        " +1e2\t": 100.0,
        ".5": 0.5,
        "5.": 5.0,
        "-999": -999.0,
    }
    invalid = ["inf", "NaN", "1e999", "1d", "0x1p3", "1,5", "31.5N", "١"]
    actual = parse_column_values(spark, "elev_m", [*valid, *invalid], "elevation_m")
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_date_parsing_accepts_only_valid_yyyymmdd(spark):
    invalid = ["20190229", "2020011", "2020-01-01", "202001011", "00000101", "20201301"]
    actual = parse_column_values(spark, "end_ymd", [" 20200229 ", *invalid], "end_date")
    assert actual == [date(2020, 2, 29), *[None] * len(invalid)]


def test_deduplication_requires_coordinates_and_prefers_latest_end_then_earliest_begin(
    spark,
):
    listings = [
        listing(1, station_name="no end", end_ymd=None),
        listing(1, station_name="unlocated", end_ymd="20300101", lat=None),
        listing(1, station_name="begins later", begin_ymd="20000101"),
        listing(1, station_name="no begin", begin_ymd=None),
        listing(1, station_name=None),
        listing(1, station_name="winner", end_ymd="20250101"),
        listing(1, station_name="Ω sorts later"),
    ]
    for ordered_listings in (listings, listings[::-1] * 2):
        assert values(load(spark, ordered_listings), "station_name") == ["winner"]


def test_scope_rules_apply_after_deduplication(spark):
    listings = [listing(1, state="HI"), listing(1, end_ymd="20101231")]
    assert stations.build_station_master(load(spark, listings)).isEmpty()


def test_funnel_and_exclusion_reasons_account_for_every_station(spark):
    stations_df = load(spark, FILTER_STAGE_LISTINGS)
    master_df = stations.build_station_master(stations_df)
    funnel_df = station_profile.build_scope_funnel(stations_df, master_df)
    assert collect_station_numbers(master_df) == [1, 9, 10]
    assert values(funnel_df, "station_count", by="step_no") == [9, 8, 7, 6, 5, 3]
    assert values(funnel_df, "matches_master", by="step_no") == [None] * 5 + [True]
    assert values(
        station_profile.find_exclusion_reasons(stations_df),
        "failed_rules",
        by="station_id",
    ) == [
        ["not_us"],
        ["zero_coordinate", "outside_box"],
        ["excluded_state", "outside_box"],
        ["outside_box"],
        ["unknown_state"],
        ["unknown_period"],
    ]


def test_reconciliation_detects_station_missing_from_master(spark):
    stations_df = load(spark, FILTER_STAGE_LISTINGS)
    incomplete_master_df = stations.build_station_master(stations_df).filter(
        "state != 'IA'"
    )
    assert to_sorted_tuples(
        station_profile.reconcile_master(stations_df, incomplete_master_df)
    ) == [(3, 2, False)]


def test_year_filters_keep_stations_with_partial_overlap(spark):
    master_df = stations.build_station_master(load(spark, FILTER_STAGE_LISTINGS))
    assert collect_station_numbers(stations.filter_overlapping_years(master_df)) == [
        1,
        9,
    ]
    assert collect_station_numbers(
        stations.filter_by_states_and_years(master_df, ["CA", "IA"], Years(1950, 1950))
    ) == [9, 10]


def test_scope_is_configurable_and_safe_from_sql_injection(spark):
    stations_df = load(spark, FILTER_STAGE_LISTINGS)
    scope_with_alaska = StationScope(
        excluded_states=(), box=BoundingBox(north=72, west=-170)
    )
    assert collect_station_numbers(
        stations.build_station_master(stations_df, scope_with_alaska)
    ) == [1, 5, 9, 10]
    assert stations.filter_by_country(stations_df, "\\' OR 'a' = 'a").isEmpty()


def test_development_sample_is_balanced_until_state_is_exhausted(spark):
    states = ["TX"] * 30 + ["CA"] * 10 + ["FL"] * 2 + ["IA"] * 5
    master_df = load(
        spark, [listing(number, state=state) for number, state in enumerate(states)]
    )
    scope = DevelopmentScope(station_count=11)
    sample_df = stations.sample_development_stations(master_df, scope)
    assert to_sorted_tuples(sample_df.groupBy("state").count()) == [
        ("CA", 5),
        ("FL", 2),
        ("TX", 4),
    ]
    assert_same_rows(
        sample_df, stations.sample_development_stations(master_df.repartition(5), scope)
    )


def test_histogram_widens_single_year_range_and_includes_upper_bound(spark):
    begin_dates = ["19900101", "19910101", "20200101"]
    master_df = load(
        spark,
        [listing(n, begin_ymd=begin_date) for n, begin_date in enumerate(begin_dates)],
    )
    non_empty_bins_df = station_profile.compute_year_histogram(master_df).filter(
        "station_count > 0"
    )
    assert to_sorted_tuples(
        non_empty_bins_df, "column_name", "bin_no", "bin_start", "station_count"
    ) == [
        ("begin_year", 0, 1990.0, 1),
        ("begin_year", 1, 1991.0, 1),
        ("begin_year", 29, 2019.0, 1),
        ("end_year", 15, 2025.0, 3),
    ]


def test_metadata_is_read_by_header_name_and_extra_columns_are_ignored(spark, tmp_path):
    csv_text = rows.format_csv_text(
        awkward.LISTINGS, ["ICAO", *reversed(HISTORY_HEADER)]
    )
    rows.write_files(tmp_path, {"history.csv": csv_text})
    history_df = station_csv.read_station_history(spark, str(tmp_path / "history.csv"))
    assert history_df.columns == list(HISTORY_HEADER.values())
    assert_same_rows(stations.load_stations(history_df), load(spark, awkward.LISTINGS))


def test_errors_identify_missing_metadata_file_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="history.csv"):
        station_csv.read_station_history(spark, str(tmp_path / "history.csv"))
    header = [
        name.replace("LAT", "lat") for name in HISTORY_HEADER if name != "ELEV(M)"
    ]
    rows.write_files(
        tmp_path, {"history.csv": rows.format_csv_text([listing(1)], header)}
    )
    with pytest.raises(SchemaError, match=r"LAT, ELEV\(M\)$"):
        station_csv.read_station_history(spark, str(tmp_path / "history.csv"))


def test_master_csv_round_trips_and_overwrites_previous_version(
    spark, tmp_path, master
):
    path = str(tmp_path / "new" / "parents" / "master")
    names = ["A\r\nB", "A\rB", '"', "ENDS IN \\", "#1", '""']
    listings = awkward.LISTINGS + [
        listing(50 + n, station_name=x) for n, x in enumerate(names)
    ]
    edge_case_master_df = stations.build_station_master(load(spark, listings))
    station_csv.write_station_master(master, path)
    station_csv.write_station_master(edge_case_master_df, path)
    assert_same_rows(station_csv.read_station_master(spark, path), edge_case_master_df)


def test_refresh_applies_release_and_is_idempotent(spark, warehouse, master):
    release_df = rows.create_history_df(
        spark, [listing(1, state=" TX"), listing(2, elev_m=None), listing(4)]
    )
    warehouse.save_master(master)
    changes_df = refresh_master(warehouse, release_df)
    assert to_sorted_tuples(
        changes_df, "station_id", "change_type", "changed_columns"
    ) == [
        (A, "unchanged", []),
        (B, "changed", ["latitude", "elevation_m"]),
        (C, "removed", []),
        ("00000499999", "added", []),
    ]
    assert_same_rows(warehouse.read_master(), stations.load_stations(release_df))
    assert (
        values(refresh_master(warehouse, release_df), "change_type")
        == ["unchanged"] * 3
    )


def test_release_with_missing_column_leaves_master_unchanged(spark, warehouse, master):
    warehouse.save_master(master)
    with pytest.raises(SchemaError, match="ctry"):
        refresh_master(warehouse, rows.create_history_df(spark).drop("ctry"))
    assert_same_rows(warehouse.read_master(), master)
