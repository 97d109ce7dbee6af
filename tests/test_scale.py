"""Tests for query plan properties that affect scalability on a cluster."""

import re
from types import SimpleNamespace

import pytest

from gustline.operators import cleaning, features
from gustline.operators.joins import SALT_COUNT, fits_broadcast, join_lookup
from gustline.plans.dataset import Dataset
from gustline.queries import archive, forecasts, layers, quality, resource, stations
from gustline.session import materialize, get_shared_folder
from tests import rows
from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    session_settings,
    values,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def data(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield Dataset(spark, data_dir("sf0.001"))


def get_shuffle_keys(df):
    keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\),", get_physical_plan(df)
    )
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_decoding_avoids_shuffles_and_python_udfs(data):
    assert not re.search("Exchange|Python", get_physical_plan(data.bronze))


@pytest.mark.parametrize(
    "query",
    [
        stations.station_scope_funnel,
        stations.station_year_histogram,
        archive.archive_missing_files,
        quality.station_year_completeness,
        quality.station_reporting_gaps,
        resource.low_wind_spells,
        resource.wind_site_ranking,
        forecasts.model_family_comparison,
    ],
)
def test_plans_avoid_cross_joins_and_python_udfs(spark, data, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_physical_plan(query(spark, data.folder))
    )


def test_capacity_factor_query_prunes_columns_and_pushes_down_date_filter(spark, data):
    plan = get_physical_plan(resource.turbine_capacity_factor(spark, data.folder))
    assert "ReadSchema: struct<station:string,date_text:string,wnd:string>" in plan
    assert "GreaterThanOrEqual(date_text,1995-01-01T00:00:00)" in plan


def test_filtering_on_decoded_values_decodes_them_once(spark, data):
    plan = get_physical_plan(layers.wind_report_potential(spark, data.folder))
    assert plan.count("split(wnd") == plan.count("RLIKE(date_text") == 1


def test_small_master_is_broadcast_without_shuffling_reports(data, master):
    assert "BroadcastHashJoin" in get_physical_plan(data.silver)
    assert get_shuffle_keys(cleaning.silver(data.bronze, master)) == []


def test_features_share_one_window_partitioned_by_station_and_block(spark, master):
    enriched_df = cleaning.join_station_master(
        rows.hourly(spark, {0: 1.0, 1: 2.0}), master, "hour_start"
    )
    features_df = features.build_feature_table(enriched_df)
    assert get_shuffle_keys(features_df) == ["station_id, block"]
    assert get_physical_plan(features_df).count("Window [") == 1


def test_feature_year_filter_reads_only_required_hours(spark, data, warehouse):
    hours = [-8761 + 24, -8760 - 1, -8760, 95, 96, 20_000]
    hourly_table = warehouse.station_hourly.overwrite(
        rows.hourly(spark, dict.fromkeys(hours, 1.0))
    )
    filtered_df = features.filter_hours_for_feature_year(hourly_table.read(), 2019)
    assert values(filtered_df, "hour_start") == [
        rows.timestamp_at_hour(hour) for hour in (-8760, -8737, 95)
    ]
    plan = get_physical_plan(filtered_df)
    assert re.search(r"PartitionFilters: \[.*year#\d+ >= 2018.*year#\d+ <= 2020", plan)
    assert "LessThanOrEqual(hour_start,2020-01-03" in plan


def test_lookup_of_unknown_size_is_not_broadcast(spark):
    assert not fits_broadcast(spark.sparkContext.parallelize([(1,)]).toDF("key int"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_distributes_skewed_key_and_matches_plain_join(spark, how):
    facts_df = spark.range(9000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 50, 7)) AS key"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS detail")
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with session_settings(spark, NO_BROADCAST | no_aqe_conf):
        joined_df = join_lookup(facts_df, lookup_df, "key", "id", how)
        assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))
        key_partitions = (
            joined_df.selectExpr("key", "spark_partition_id() AS task")
            .distinct()
            .collect()
        )
    assert sum(row.key == 0 for row in key_partitions) > SALT_COUNT / 2


def test_salted_lookup_is_never_broadcast(spark):
    lookup_df = materialize(
        spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS detail")
    )
    facts_df = spark.range(10**6).selectExpr("id", "id % 50 AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "150k"}):
        assert not fits_broadcast(lookup_df)
        plan = get_physical_plan(
            join_lookup(facts_df, lookup_df, "key", "id").select("id")
        )
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def test_unknown_stations_are_filtered_before_shuffle_when_ids_fit_broadcast(
    spark, data
):
    id_stats = (
        data.master.select("station_id")._jdf.queryExecution().optimizedPlan().stats()
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(id_stats.sizeInBytes())}
    ):
        assert not fits_broadcast(
            data.master.select("station_id", *cleaning.STATION_DETAIL_COLUMNS)
        )
        for df in (data.silver, data.hourly, resource.wind_rose(spark, data.folder)):
            plan_above_scan = get_physical_plan(df).partition("observations.parquet")[0]
            first_stage = plan_above_scan.rpartition("Exchange hashpartitioning")[2]
            assert re.search("BroadcastHashJoin.*LeftSemi", first_stage)


def test_wind_rose_aggregates_before_joining_large_master(spark, data):
    with session_settings(spark, NO_BROADCAST):
        plan = get_physical_plan(resource.wind_rose(spark, data.folder))
    assert (
        "Join"
        not in plan.partition("observations.parquet")[0].rpartition("partial_count")[2]
    )


def test_archive_mirror_is_scanned_once(spark, data):
    assert (
        get_physical_plan(archive.archive_file_validation(spark, data.folder)).count(
            "FileScan"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query", [quality.station_metadata_conflicts, resource.wind_ramp_events]
)
def test_results_do_not_depend_on_broadcasting(spark, data, query):
    expected = query(spark, data.folder).toArrow()
    with session_settings(spark, NO_BROADCAST):
        actual_df = query(spark, data.folder)
        assert "Broadcast" not in get_physical_plan(actual_df)
        assert_same_rows(actual_df, expected)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///x"})
        ).uri
        == "hdfs:///x"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
