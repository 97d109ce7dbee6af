"""Test the gold tables and wind resource analyses against hand-calculated values."""

import numpy as np
import pytest
from pytest import approx

from gustline.config import Turbine
from gustline.operators import cleaning, quality, resource, wind
from gustline.operators.weibull import solve_weibull, weibull_fit
from tests import awkward, rows
from tests.rows import A, B, C, report
from tests.support import assert_same_rows, to_sorted_tuples, values


@pytest.fixture
def silver(spark, master):
    return lambda records: cleaning.build_silver_from_raw(
        rows.reports(spark, records), master
    )


def test_station_hourly_averages_per_report_potential_and_direction_vectors(silver):
    unusable_report = report(0.7, wnd="090,1,N,9999,9", tmp="+0400,1")
    reports = [report(0, 2, 350), report(0.5, 4, 10), unusable_report]
    (row,) = wind.station_hourly(silver(reports)).collect()
    assert (row.report_count, row.mean_speed_ms, row.temperature_c) == (2, 3.0, 15.0)
    assert row.mean_potential_wm2 == approx(22.05)
    assert row.mean_direction_deg == 0


def test_mean_direction_is_null_for_opposing_or_missing_directions(silver):
    reports = [
        report(0, 3, 90),
        report(0.5, 9, 270),
        report(1, 0, 999),
        report(2, 3, 360),
    ]
    hourly_df = wind.station_hourly(silver(reports))
    assert values(hourly_df, "mean_direction_deg", by="hour_start") == [None, None, 0.0]


def test_rollup_means_are_not_weighted_by_report_or_hour_count(silver):
    reports = [
        *[report(0, 10)] * 9,
        report(1, 2),
        report(0, 2, station=B),
        report(-24, 1),
    ]
    daily_df = wind.station_daily(wind.station_hourly(silver(reports)))
    assert values(daily_df, "mean_speed_ms") == [1.0, 2.0, 6.0]
    assert values(wind.region_daily(daily_df), "mean_speed_ms") == [1.0, 4.0]
    count_columns = ["station_count", "day_count", "station_day_count"]
    assert to_sorted_tuples(
        wind.region_monthly(daily_df), *count_columns, "mean_speed_ms"
    ) == [(2, 2, 3, 3.0)]


def test_combined_batch_totals_match_full_aggregation(silver):
    first_df, second_df = (
        wind.hourly_totals(silver(awkward.REPORTS[start::2])) for start in (0, 1)
    )
    combined_df = wind.compute_hourly_means(
        wind.combine_totals(first_df.unionByName(second_df))
    )
    assert_same_rows(combined_df, wind.station_hourly(silver(awkward.REPORTS)))


def test_median_interval_spans_days_but_not_years_and_ignores_duplicates(silver):
    hours = [-48, -47, -47, 0, 0.5, 23.5, 24]
    completeness_df = quality.compute_station_year_completeness(
        silver([*map(report, hours), report(-20, wnd="")])
    )
    count_columns = ["usable_count", "hour_count", "day_count"]
    assert to_sorted_tuples(
        completeness_df, "year", *count_columns, "median_interval_s"
    ) == [
        (2019, 6, 4, 2, 12 * 3600.0),
        (2020, 1, 1, 1, None),
    ]


def test_wind_rose_sectors_are_centred_on_north(silver):
    reports = [report(0, 2, degrees) for degrees in (338, 360, 0, 22, 23, 337, 999)]
    wind_rose_df = resource.compute_wind_rose(silver([*reports, report(0, 0, 90)]))
    assert to_sorted_tuples(wind_rose_df, "sector", "frequency", "energy_share") == [
        ("CALM", 1 / 8, 0),
        ("N", 4 / 8, approx(4 / 7)),
        *((sector, 1 / 8, approx(1 / 7)) for sector in ("NE", "NW", "UNKNOWN")),
    ]


def test_turbine_runs_from_cut_in_to_cut_out(spark):
    hourly_df = rows.hourly(spark, {0: 2.9, 1: 6.0, 2: 12.0, 3: 25.0, 9: 25.1})
    (row,) = resource.capacity_factor(hourly_df, Turbine(hub_height_m=10)).collect()
    assert row.full_load_hours == approx(2 + 189 / 1701)
    assert row.capacity_factor == approx(row.full_load_hours / 5)


def log_likelihood(speeds, shape, scale):
    scaled = speeds / scale
    return np.sum(np.log(shape / scale) + (shape - 1) * np.log(scaled) - scaled**shape)


def test_weibull_fit_maximises_likelihood_and_skips_ineligible_stations(spark):
    speeds = np.round(7 * np.random.default_rng(1).weibull(2, 900), 1) + 0.1
    hourly_df = (
        rows.hourly(spark, dict(enumerate([*speeds, *[0.0] * 100])))
        .unionByName(rows.hourly(spark, dict(enumerate(speeds[:99])), B))
        .unionByName(rows.hourly(spark, dict.fromkeys(range(200), 4.0), C))
    )
    ((station, hour_count, calm_share, shape, scale),) = weibull_fit(
        hourly_df
    ).collect()
    assert (station, hour_count, calm_share) == (A, 900, 0.1)
    max_log_likelihood = log_likelihood(speeds, shape, scale)
    for factor in (0.9999, 1.0001):
        assert log_likelihood(speeds, shape * factor, scale) < max_log_likelihood
        assert log_likelihood(speeds, shape, scale * factor) < max_log_likelihood


@pytest.mark.parametrize(
    "speeds, counts",
    [
        ([89.998, 90], [1, 10**5]),
        ([89.998, 90], [10**5, 1]),
        ([1e-6, 0.1, 90], [500, 3, 1]),
    ],
)
def test_weibull_solver_converges_for_extreme_distributions(speeds, counts):
    log_speeds = np.log(speeds) - np.log(max(speeds))
    shape, scale = solve_weibull(np.array(speeds, float), np.array(counts))
    weighted_log_mean = np.average(
        log_speeds, weights=counts * np.exp(shape * log_speeds)
    )
    assert weighted_log_mean - np.average(log_speeds, weights=counts) == approx(
        1 / shape, rel=1e-8
    )
    assert min(speeds) < scale <= max(speeds)
