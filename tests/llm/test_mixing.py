"""Test temperature sampling weights and how closely the sampled mix matches them."""

import math
from collections import Counter

import pytest

from gustline.llm.frames import with_prefix_sum
from gustline.llm.mixing import MixTarget, mix_sources, compute_source_weights
from tests.llm.corpus import TextGenerator, make_documents
from tests.support import assert_same_rows

TOKEN_COUNTS = {"books": 9_000, "news": 900, "web": 90_000, "wiki": 100}


def weights(spark, target, token_counts=TOKEN_COUNTS):
    counts_df = spark.createDataFrame(
        list(token_counts.items()), "source string, tokens long"
    )
    return compute_source_weights(counts_df, target).collect()


def test_exponent_meets_target_entropy(spark):
    rows = weights(spark, MixTarget(entropy=0.8, max_epochs=1000))
    norm = sum(count ** rows[0].exponent for count in TOKEN_COUNTS.values())
    for row in rows:
        assert row.source_weight == pytest.approx(
            TOKEN_COUNTS[row.source] ** row.exponent / norm
        )
    entropy = -sum(row.source_weight * math.log(row.source_weight) for row in rows)
    assert entropy == pytest.approx(0.8 * math.log(4), abs=1e-5)


def test_max_epochs_caps_upsampling(spark):
    rows = weights(spark, MixTarget(entropy=1, max_epochs=3))
    assert max(row.budget / row.source_tokens for row in rows) == pytest.approx(
        3, abs=1e-4
    )
    with pytest.raises(ValueError, match="epochs"):
        weights(spark, MixTarget(max_epochs=2, tokens=300_000))


def test_equal_sources_get_equal_weights(spark):
    rows = weights(spark, MixTarget(), {"a": 5, "b": 5, "nothing": 0})
    assert [row.source_weight for row in rows] == [0.5, 0.5]


def test_mix_fills_token_budgets_evenly_regardless_of_partitioning(spark):
    generator = TextGenerator(12)
    source_sizes = {"web": 600, "books": 80, None: 15}
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    records = [
        (n, generator.text(generator.randint(1, 40)), None, s)
        for n, s in enumerate(sources)
    ]
    docs = make_documents(spark, records)
    target = MixTarget(0.9, max_epochs=3.5, tokens=10_000)
    mixed = mix_sources(docs, target, block_docs=16).toArrow()
    assert_same_rows(
        mix_sources(docs.repartition(3, "text"), target, block_docs=16), mixed
    )

    for source, size in source_sizes.items():
        sampled_rows = [row for row in mixed.to_pylist() if row["source"] == source]
        budget = sampled_rows[0]["source_weight"] * 10_000
        assert sum(len(row["text"].split()) for row in sampled_rows) == pytest.approx(
            budget, abs=20
        )
        first_half_tokens = sum(
            row["n_tokens"] for row in sampled_rows if row["position"] < 0.5
        )
        assert first_half_tokens == pytest.approx(budget / 2, abs=20)
        sample_counts = Counter(row["doc_id"] for row in sampled_rows)
        min_count = min(sample_counts.values()) if len(sample_counts) == size else 0
        assert max(sample_counts.values()) <= min(min_count + 1, 4)


def test_prefix_sum_matches_window_over_entire_group(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "if(id % 3 = 0, id % 7, 0) AS key",
        "xxhash64(id div 2) AS lot",
        "id % 11 AS tokens",
    )
    window_expr = (
        "sum(tokens) OVER (PARTITION BY key ORDER BY lot, id) - tokens AS earlier"
    )
    result_df = with_prefix_sum(df, ["key"], ["lot", "id"], "tokens", "earlier")
    assert_same_rows(
        result_df.select("id", "earlier"), df.selectExpr("id", window_expr)
    )
