"""Skewed keys with broadcast joins disabled, simulating a multi-terabyte corpus."""

import pytest
from pyspark.sql.functions import spark_partition_id

from gustline.llm.frames import join_skewed
from gustline.llm.line_dedup import remove_repeated_lines
from gustline.llm.near_dedup import cluster_near_duplicates
from gustline.llm.url_filter import flag_blocked_captures
from tests.llm.corpus import TextGenerator, make_numbered_documents
from tests.support import assert_same_rows, session_settings, values


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_distributes_hot_key_and_matches_regular_join(spark, how):
    skewed_df = spark.range(40_000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 999, 1)) AS key"
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "id * 3 AS value")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_skewed(skewed_df, lookup_df, ["key"], "id", how)
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert join_skewed(skewed_df.limit(0), lookup_df, ["key"], "id", how).isEmpty()


def test_line_dedup_keeps_shared_footer_only_in_first_document(spark):
    generator = TextGenerator(15)
    footer = f"{generator.text(12)}\n{generator.text(12)}"
    bodies = [generator.text(9) for _ in range(400)]
    deduplicated_df = remove_repeated_lines(
        make_numbered_documents(spark, (f"{text}\n{footer}" for text in bodies))
    )
    assert values(deduplicated_df, "text", by="doc_id") == [
        f"{bodies[0]}\n{footer}",
        *bodies[1:],
    ]


def test_large_groups_of_exact_and_near_duplicates_form_one_cluster(spark):
    text = TextGenerator(16).text(100)
    unrelated_text = TextGenerator(17).text(100)
    texts = [text] * 300 + [f"{text} copy{n}" for n in range(300)] + [unrelated_text]
    clusters_df = cluster_near_duplicates(make_numbered_documents(spark, texts))
    assert values(clusters_df, "class_id", by="doc_id") == [0] * 600 + [600]


def test_url_filter_handles_duplicate_and_null_join_keys(spark):
    captures_df = spark.range(900).selectExpr(
        "id",
        "map('id', id) AS headers",
        "array('http://a.example/', 'http://b.example/' || id, NULL)[int(id % 3)] AS url",
        "timestamp(NULL) AS fetched_at",
    )
    entries_df = spark.createDataFrame(
        [("spam", "a.example", "block", None)],
        "list_name string, pattern string, action string, effective_at timestamp",
    )
    blocked_flags = values(
        flag_blocked_captures(captures_df, entries_df), "blocked", by="id"
    )
    assert blocked_flags == [True, False, False] * 300
