"""Tests for site grouping and connected components, with a brute-force pairwise reference."""

import numpy as np

from gustline.operators.components import connected_components
from gustline.operators.sites import group_colocated_stations
from tests import rows
from tests.support import to_sorted_tuples, values

DEGREES_PER_KM = np.degrees(1 / 6371)
LOCATIONS_SCHEMA = {
    "station_id": "string",
    "latitude": "double",
    "longitude": "double",
    "begin_year": "int",
    "end_year": "int",
}


def compute_site_ids(spark, coordinates):
    records = (
        dict(zip(LOCATIONS_SCHEMA, (f"{index:06d}", *lat_lon, 1990, 2020)))
        for index, lat_lon in enumerate(coordinates)
    )
    sites_df = group_colocated_stations(
        rows.create_df(spark, LOCATIONS_SCHEMA, records)
    )
    return [int(site_id) for site_id in values(sites_df, "site_id", by="station_id")]


def compute_site_ids_by_brute_force(coordinates):
    lat, lon = np.radians(coordinates).T
    haversine = np.sin((lat - lat[:, None]) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon - lon[:, None]) / 2) ** 2
    )
    adjacency = 2 * 6371 * np.arcsin(np.sqrt(haversine)) <= 0.3
    labels = np.arange(len(coordinates))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, len(coordinates)).min(axis=1),
            labels,
        )
    return labels.tolist()


def test_sites_match_brute_force_for_uniform_clustered_antimeridian_and_polar_points(
    spark,
):
    rng = np.random.default_rng(2)
    uniform_points = [31, -100] + rng.uniform(0, 7, (400, 2)) * DEGREES_PER_KM
    centres = np.repeat(rng.uniform(0, 4, (60, 2)), 15, axis=0)
    clustered_points = [49, -110] + (
        centres + rng.normal(0, 0.02, centres.shape)
    ) * DEGREES_PER_KM
    boundary_points = [[10, 179.9995], [10, -179.9995], [89.999, 0], [89.999, 180]]
    coordinates = np.vstack(
        [uniform_points, clustered_points, boundary_points, uniform_points[:5]]
    )
    assert compute_site_ids(spark, coordinates) == compute_site_ids_by_brute_force(
        coordinates
    )


def test_dense_clusters_merge_only_if_closest_pair_is_within_threshold(spark):
    """A brute-force pairwise search would take 10^8 comparisons."""
    south_offsets_km = -np.random.default_rng(4).uniform(0.001, 0.05, 10_000)
    for distance_km, site_count in ((0.2999, 1), (0.3001, 2)):
        northings = np.concatenate(
            [south_offsets_km, [0, distance_km], distance_km - south_offsets_km]
        )
        coordinates = [(40 + km * DEGREES_PER_KM, -100.0) for km in northings]
        assert len(set(compute_site_ids(spark, coordinates))) == site_count


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain_df = spark.range(500).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(1001, 3000).selectExpr("1000L AS a", "id AS b")
    self_loop_df = spark.sql("SELECT -1L AS a, -1L AS b")
    labels_df = connected_components(chain_df.union(star_df).union(self_loop_df))
    component_stats_df = labels_df.groupBy("component").agg(
        {"node": "min", "*": "count"}
    )
    assert to_sorted_tuples(component_stats_df, "min(node)", "count(1)") == [
        (-1, 1),
        (0, 501),
        (1000, 2000),
    ]
