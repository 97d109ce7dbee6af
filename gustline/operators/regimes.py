"""Wind regimes: cluster stations by their normalized diurnal wind profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gustline.functions.sql import to_aliased_columns
from gustline.operators.features import WEEK_HOURS
from gustline.operators.joins import join_lookup
from gustline.session import map_concurrently, materialize

HOURS_PER_DAY = 24
_MAX_ITERATIONS = 200


def build_daily_profiles(
    located_hourly: DataFrame, min_hours: int = WEEK_HOURS
) -> DataFrame:
    """Compute each station's mean speed by local solar hour, normalized to a mean of 1.

    A station needs ``min_hours`` observed hours, all 24 hours of the day and a positive mean speed.
    """
    local_hour = (
        f"pmod(hour(hour_start) + floor(longitude / 15 + 0.5D), {HOURS_PER_DAY})"
    )
    return (
        located_hourly.groupBy("station_id", *to_aliased_columns(local_hour=local_hour))
        .agg(*to_aliased_columns(hours="count(*)", speed="avg(mean_speed_ms)"))
        .groupBy("station_id")
        .agg(
            *to_aliased_columns(
                hours="sum(hours)",
                level="avg(speed)",
                cycle="sort_array(collect_list(struct(local_hour, speed)))",
            )
        )
        .filter(
            f"hours >= {min_hours:d} AND size(cycle) = {HOURS_PER_DAY} AND level > 0"
        )
        .selectExpr(
            "station_id", "transform(cycle, entry -> entry.speed / level) AS profile"
        )
    )


def cluster_profiles(
    profiles: DataFrame, cluster_count: int = 4, run_count: int = 3, seed: int = 7
) -> DataFrame:
    """Add a k-means ``cluster_id`` and the ``distance`` to the cluster centroid.

    Keeps the lowest-cost model of ``run_count`` runs. No cluster is empty, so there are fewer than
    ``cluster_count`` only if there are fewer distinct profiles. Clusters are numbered from 0 in
    order of their minimum station id.
    """
    profiles = materialize(profiles)
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    k = profiles.select("profile").distinct().limit(cluster_count).count()
    if k < 2:
        return _with_centroid_distance(profiles.selectExpr("*", "0 AS cluster")).drop(
            "cluster"
        )

    def fit_model(run_index: int) -> KMeansModel:
        params = {"k": k, "seed": seed + run_index, "maxIter": _MAX_ITERATIONS}
        return KMeans(predictionCol="cluster", **params).fit(vectors)

    models = map_concurrently(
        profiles.sparkSession, fit_model, range(run_count)
    ).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assignments = materialize(
        best_model.transform(vectors).select("station_id", "profile", "cluster")
    )
    for offset in range(k - assignments.select("cluster").distinct().count()):
        assignments = _fill_empty_cluster(assignments, k + offset)
    return _with_centroid_distance(assignments).drop("cluster")


def _fill_empty_cluster(assignments: DataFrame, cluster: int) -> DataFrame:
    """Reassign the profile farthest from its centroid to the empty ``cluster``."""
    farthest_profile = (
        _with_centroid_distance(assignments)
        .selectExpr("max_by(profile, distance)")
        .scalar()
    )
    updated_cluster = when(col("profile") == farthest_profile, cluster).otherwise(
        col("cluster")
    )
    return materialize(assignments.withColumn("cluster", updated_cluster))


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    hours = range(HOURS_PER_DAY)
    means = ", ".join(f"avg(profile[{hour}])" for hour in hours)
    squared_distance = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in hours
    )
    centroids = assignments.groupBy("cluster").agg(
        *to_aliased_columns(centre=f"array({means})", least_id="min(station_id)")
    )
    # The unpartitioned window is safe because there is only one row per cluster.
    numbered = centroids.selectExpr(
        "*", "row_number() OVER (ORDER BY least_id) - 1 AS cluster_id"
    )
    return join_lookup(
        assignments, numbered, "cluster", spread_by="station_id"
    ).selectExpr(
        "station_id",
        "profile",
        "cluster",
        "cluster_id",
        f"sqrt({squared_distance}) AS distance",
    )
