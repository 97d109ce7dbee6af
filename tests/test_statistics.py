"""Test summary statistics, sketches, sampling and clustering against brute-force results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pytest import approx

from gustline.functions.measurements import SUBFIELD_COUNTS
from gustline.operators import regimes, sketches
from gustline.operators.sampling import sample_rows
from gustline.operators.summary import describe
from gustline.queries import quality, resource, runs
from gustline.queries.definitions import resolve_definition, with_definitions
from tests import awkward, rows
from tests.support import (
    assert_same_rows,
    data_dir,
    run_sql,
    session_settings,
    to_sorted_tuples,
    values,
)

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module", params=["given", "awkward"])
def folder(request, tmp_path_factory):
    if request.param == "given":
        return data_dir("sf0.01")
    return awkward.write(tmp_path_factory.mktemp("awkward"))


def test_quartiles_are_exact_across_many_partitions(spark):
    df = spark.range(3002).selectExpr(
        "IF(id % 3 = 0, 0.25D, sin(id)) AS skewed",
        "try_element_at(array(1, 2, 3, 10), int(id) + 1) AS four",
        "IF(id = 0, 7, NULL) AS one",
        "double(NULL) AS none",
    )
    with session_settings(spark, NO_PARTITION_COALESCING):
        actual = {
            name: stats for name, *stats in to_sorted_tuples(describe(df, df.columns))
        }
    x = np.array(values(df, "skewed"))
    quantiles = np.quantile(x, [0, 0.25, 0.5, 0.75, 1])
    assert actual["skewed"] == approx(
        [len(x), x.mean(), x.std(ddof=1), *quantiles], rel=1e-12
    )
    assert actual["four"][3:] == [1, 1.75, 2.5, 4.75, 10]
    assert actual["one"] == [1, 7, None, 7, 7, 7, 7, 7]
    assert actual["none"] == [0, *[None] * 7]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    cleaned_pdf = run_sql(folder, resolve_definition("cleaned_values")).to_pandas()
    groups = dict(list(cleaned_pdf.groupby(["state", "measurement"]).value))
    quantiles_df = quality.approx_measurement_quantiles(spark, folder)
    for state, measurement, count, *estimates in to_sorted_tuples(quantiles_df):
        group = groups.pop((state, measurement))
        assert count == len(group) and estimates == sorted(estimates)
        for probability, estimate in zip(
            sketches.QUANTILES.values(), estimates, strict=True
        ):
            assert (group == estimate).any()
            assert (group < estimate).sum() <= (probability + 0.005) * count + 1
            assert (group <= estimate).sum() >= (probability - 0.005) * count - 1
    assert not groups


def test_approx_coverage_is_within_five_percent(spark, folder):
    exact_sql = with_definitions("""
        SELECT coalesce(year::TEXT, 'all') AS period, count(*) AS reports,
            count(DISTINCT station_id) AS stations,
            count(DISTINCT (station_id, date_trunc('hour', observed_at))) AS station_hours
        FROM bronze_build WHERE year IS NOT NULL GROUP BY ROLLUP (year)
    """)
    estimates = to_sorted_tuples(quality.approx_coverage_counts(spark, folder))
    for estimate, expected in zip(
        estimates, to_sorted_tuples(run_sql(folder, exact_sql)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == approx(expected[2:], rel=0.05, abs=2)


def test_approx_coverage_is_invariant_to_duplicates_order_and_partitioning(spark):
    reports_df = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "string(id % 9000) AS station_id",
        "timestamp_seconds(id * 1060) AS observed_at",
        "year(observed_at) AS year",
    )
    expected_df, actual_df = (
        sketches.estimate_coverage_counts(df).drop("report_count")
        for df in (reports_df, reports_df.union(reports_df).repartition(5))
    )
    assert_same_rows(actual_df, expected_df)


def assert_frequent_values(raw_df, actual_df):
    table = raw_df.toArrow()
    n = table.num_rows
    exact_counts = Counter(
        (f, x) for f in SUBFIELD_COUNTS for x in table[f].to_pylist() if x is not None
    )
    estimates = {
        (field, text): counts for field, text, *counts in to_sorted_tuples(actual_df)
    }
    assert {key for key, count in exact_counts.items() if count >= 0.01 * n} <= set(
        estimates
    )
    for key, (estimate, total) in estimates.items():
        assert total == n and exact_counts[key] >= 0.005 * n >= abs(
            estimate - exact_counts[key]
        )


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, folder
):
    raw_df = spark.read.parquet(f"{folder}/observations.parquet")
    assert_frequent_values(raw_df, quality.approx_frequent_field_values(spark, folder))


def test_frequent_values_are_detected_in_high_cardinality_columns(spark):
    raw_df = spark.range(100_000).selectExpr(
        "IF(id % 100 = 0, '', string(id)) AS wnd",
        "IF(id < 1000, 'early', string(id)) AS cig",
        "string(id % 100) AS vis",
        "string(id % 201) AS tmp",
        "IF(id % 2 = 0, 'x', NULL) AS dew",
        "string(NULL) AS slp",
    )
    with session_settings(spark, NO_PARTITION_COALESCING):
        assert_frequent_values(raw_df, sketches.estimate_frequent_field_values(raw_df))


def test_report_sample_is_representative_subset_of_input(spark, folder, tmp_path):
    population = to_sorted_tuples(run_sql(folder, resolve_definition("core_columns")))
    sample = to_sorted_tuples(runs.development_row_sample(spark, folder, str(tmp_path)))
    assert len(sample) == min(10_000, len(population))
    assert Counter(map(repr, sample)) <= Counter(map(repr, population))
    sample_counts = Counter(row[0] for row in sample)
    for station, count in Counter(row[0] for row in population).items():
        expected = count * len(sample) / len(population)
        assert abs(sample_counts[station] - expected) <= 5 * expected**0.5 + 5


def test_duplicate_rows_are_sampled_at_same_rate_as_unique_rows(spark):
    df = spark.range(90_000).selectExpr(
        "id % 3 AS kind",
        "CASE id % 3 WHEN 1 THEN id % 300 WHEN 2 THEN id END AS detail",
    )
    sample_df = sample_rows(df, 3000)
    assert values(sample_df.groupBy("kind").count(), "count") == approx(
        [1000] * 3, abs=110
    )
    assert sample_df.where("kind = 1").distinct().count() == 100
    assert_same_rows(sample_rows(df.repartition(7), 3000), sample_df)
    assert to_sorted_tuples(sample_rows(df, 3000, seed=1)) != to_sorted_tuples(
        sample_df
    )


def test_regimes_are_converged_clusters_of_diurnal_profiles(spark, folder):
    profiles_sql = with_definitions("""
        WITH cycle AS (
            SELECT station_id, (hour(hour_start) + floor(longitude / 15 + 0.5) + 24) % 24 AS solar,
                avg(mean_speed_ms) AS speed, count(*) AS n,
                speed / avg(speed) OVER (PARTITION BY station_id) AS scaled
            FROM wind_station_hourly JOIN station_master_build USING (station_id)
            GROUP BY station_id, solar
        )
        SELECT station_id, list(scaled ORDER BY solar) AS profile FROM cycle
        GROUP BY station_id HAVING sum(n) >= 168 AND count(*) = 24 AND max(speed) > 0
    """)
    expected_ids, expected_profiles = zip(
        *to_sorted_tuples(run_sql(folder, profiles_sql))
    )
    station_ids, *result_columns = zip(
        *to_sorted_tuples(resource.wind_regime_clusters(spark, folder))
    )
    profiles, labels, assigned_distances = map(np.array, result_columns)
    assert station_ids == expected_ids and profiles == approx(
        np.array(expected_profiles)
    )

    cluster_ids = list(range(min(4, len(station_ids))))
    assert list(dict.fromkeys(labels)) == cluster_ids
    centroids = np.array(
        [profiles[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert assigned_distances == approx(distances[np.arange(len(station_ids)), labels])
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert (
        np.sum(assigned_distances**2)
        <= np.sum((profiles - profiles.mean(axis=0)) ** 2) / 2
    )


def compute_cluster_ids(spark, levels):
    records = [
        {"station_id": f"{n:03d}", "level": level} for n, level in enumerate(levels)
    ]
    levels_df = rows.create_df(
        spark, {"station_id": "string", "level": "double"}, records
    )
    profiles_df = levels_df.selectExpr(
        "station_id", "array_repeat(level, 24) AS profile"
    )
    return values(regimes.cluster_profiles(profiles_df), "cluster_id", by="station_id")


@pytest.mark.parametrize("levels", [[1, 1, 1], [5, 1, 5, 1], [1] * 300 + [2, 3, 4]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, levels):
    assert compute_cluster_ids(spark, levels) == list(
        map(list(dict.fromkeys(levels)).index, levels)
    )


def test_empty_kmeans_clusters_are_filled_with_worst_fitting_profiles(
    spark, monkeypatch
):
    monkeypatch.setattr(regimes, "KMeans", lambda **kwargs: KMeans(**kwargs | {"k": 2}))
    assert compute_cluster_ids(spark, [1, 2, 9, 101, 102, 120]) == [0, 0, 1, 2, 2, 3]
