"""Tests for time series features and episodes across gaps, year ends and block boundaries."""

import random

import numpy as np
from pytest import approx

from gustline.operators import cleaning, episodes, features
from gustline.operators.series import BLOCK_HOURS, find_consecutive_runs
from tests import rows
from tests.rows import START, timestamp_at_hour
from tests.support import assert_same_rows, to_sorted_tuples, values

HOURS_SINCE_1970 = (START - START.replace(1970, 1, 1)).days * 24
BLOCK_BOUNDARY_HOUR = -HOURS_SINCE_1970 % BLOCK_HOURS


def generate_series_with_gaps(hours):
    rng = random.Random(3)
    return {hour: rng.randrange(150) / 10 for hour in hours if rng.random() < 0.8}


def test_features_and_targets_do_not_fill_gaps(spark):
    hourly_df = rows.hourly(spark, {0: 1.0, 1: 2.0, 3: 4.0, 24: 5.0})
    table = features.add_forecast_targets(
        features.add_rolling_features(features.add_lag_features(hourly_df))
    )
    table = table.toArrow()
    assert values(table, "lag_1", by="hour_start") == [None, 1.0, None, None]
    assert values(table, "target_24", by="hour_start") == [5.0, None, None, None]
    assert values(table, "mean_24", by="hour_start") == approx([1, 1.5, 7 / 3, 11 / 3])
    assert values(table, "std_6", by="hour_start")[::3] == [None, None]


def test_windows_span_block_boundaries(spark):
    speeds = generate_series_with_gaps(
        range(BLOCK_BOUNDARY_HOUR - 200, BLOCK_BOUNDARY_HOUR + 200)
    )
    hourly_df = rows.hourly(spark, speeds)
    trend_table = features.build_trend_features(hourly_df).toArrow()
    windows = [
        [speeds[h] for h in range(hour - 167, hour + 1) if h in speeds]
        for hour in speeds
    ]
    assert values(trend_table, "lag_168", by="issue_time") == [
        speeds.get(h - 168) for h in speeds
    ]
    assert values(trend_table, "mean_168", by="issue_time") == approx(
        [np.mean(window) for window in windows]
    )
    assert values(trend_table, "max_168", by="issue_time") == [
        max(window) for window in windows
    ]
    targets = values(
        features.add_forecast_targets(hourly_df), "target_72", by="hour_start"
    )
    assert targets == [speeds.get(hour + 72) for hour in speeds]


def test_rolling_stddev_is_exactly_zero_for_constant_speed(spark):
    trend_df = features.build_trend_features(
        rows.hourly(spark, dict.fromkeys(range(300), 89.9))
    )
    assert values(trend_df, "std_168", by="issue_time") == [None, *[0.0] * 299]


def test_features_do_not_leak_future_data(spark, master):
    def build_features_until_cutoff(speeds):
        enriched_df = cleaning.join_station_master(
            rows.hourly(spark, speeds), master, "hour_start"
        )
        features_df = features.build_feature_table(enriched_df).drop(
            "target_24", "target_48", "target_72"
        )
        return features_df.filter(f"issue_time <= '{timestamp_at_hour(50)}'")

    speeds = generate_series_with_gaps(range(100))
    modified_speeds = speeds | dict.fromkeys(range(51, 200), 30.0)
    assert_same_rows(
        build_features_until_cutoff(modified_speeds),
        build_features_until_cutoff(speeds),
    )


def test_runs_are_merged_across_blocks_before_min_length_filter(spark):
    spans = [
        range(BLOCK_BOUNDARY_HOUR - 30, BLOCK_BOUNDARY_HOUR - 23),
        range(BLOCK_BOUNDARY_HOUR - 4, BLOCK_BOUNDARY_HOUR + 4),
        range(BLOCK_BOUNDARY_HOUR + 5, BLOCK_BOUNDARY_HOUR + 2 * BLOCK_HOURS + 1),
        range(
            BLOCK_BOUNDARY_HOUR + 3 * BLOCK_HOURS - 7,
            BLOCK_BOUNDARY_HOUR + 3 * BLOCK_HOURS,
        ),
    ]
    hourly_df = rows.hourly(spark, {hour: 1.0 for span in spans for hour in span})
    runs_df = find_consecutive_runs(
        hourly_df, ["station_id"], {"report_count": "sum"}, min_hours=8
    )
    assert to_sorted_tuples(
        runs_df, "first_hour", "last_hour", "hour_count", "report_count"
    ) == [
        (timestamp_at_hour(span[0]), timestamp_at_hour(span[-1]), len(span), len(span))
        for span in spans[1:3]
    ]


def test_hourly_grid_and_reporting_gaps_cover_multi_year_outage(spark):
    hourly_df = rows.hourly(spark, {5: 1.0, 11: 2.0, 18: 3.0, 20_000: 4.0})
    grid_df = episodes.build_hourly_grid(hourly_df)
    assert values(grid_df, "hour_start") == [
        timestamp_at_hour(hour) for hour in range(5, 20_001)
    ]
    assert values(grid_df.filter("is_observed"), "mean_speed_ms") == [
        1.0,
        2.0,
        3.0,
        4.0,
    ]
    assert to_sorted_tuples(
        episodes.find_reporting_gaps(hourly_df), "gap_start", "gap_end", "missing_hours"
    ) == [
        (timestamp_at_hour(12), timestamp_at_hour(18), 6),
        (timestamp_at_hour(19), timestamp_at_hour(20_000), 19_981),
    ]


def test_stuck_sensor_runs_exclude_zero_speed_and_end_on_speed_change(spark):
    speeds = [0.0] * 20 + [3.1] * 8 + [3.2] * 7
    runs_df = episodes.find_stuck_sensor_runs(
        rows.hourly(spark, dict(enumerate(speeds)))
    )
    assert to_sorted_tuples(runs_df, "first_hour", "hour_count", "speed_ms") == [
        (timestamp_at_hour(20), 8, 3.1)
    ]


def test_ramp_at_exact_threshold_is_detected_despite_floating_point_error(spark):
    speeds = dict(enumerate([0.1, 0.1, 0.1, 4.1, 6.0, 4.0, 0.1]))
    events_df = episodes.find_ramp_events(rows.hourly(spark, speeds))
    assert to_sorted_tuples(
        events_df, "first_hour", "direction", "hour_count", "peak_change_ms"
    ) == [
        (timestamp_at_hour(3), "up", 2, 5.9),
        (timestamp_at_hour(6), "down", 1, -4.0),
    ]
