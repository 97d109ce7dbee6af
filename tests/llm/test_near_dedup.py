"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gustline.llm import buckets, near_dedup, shingles
from gustline.llm.classes import merge_components
from gustline.llm.near_dedup import (
    SimilaritySettings,
    cluster_near_duplicates,
    generate_minhash_params,
    compute_weighted_minhash,
)
from tests.llm.corpus import TextGenerator, make_documents, make_numbered_documents
from tests.support import to_sorted_tuples, values


def cluster_by_brute_force(texts, threshold=0.8):
    def count_shingles(text):
        words = re.findall(r"\w+", text.lower())
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    counts = {text: count_shingles(text) for text in texts}
    doc_frequency = Counter(
        shingle for doc_shingles in counts.values() for shingle in doc_shingles
    )
    idf = {
        shingle: 10 + math.log(len(counts) / n) for shingle, n in doc_frequency.items()
    }
    vectors = [
        Counter({s: n * idf[s] for s, n in counts[text].items()}) for text in texts
    ]
    labels = list(range(len(texts)))
    for (a, vector_a), (b, vector_b) in combinations(enumerate(vectors), 2):
        overlap = (vector_a & vector_b).total()
        if overlap >= threshold * (vector_a.total() + vector_b.total() - overlap):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return labels


def test_clusters_match_brute_force(spark, monkeypatch):
    generator, texts = TextGenerator(2), []
    # Variants near the similarity threshold, some with near-duplicates of their own.
    original = generator.words(200)
    variants = [generator.edited(original, generator.randint(0, 7)) for _ in range(60)]
    texts += [*variants, *(generator.edited(variant, 2) for variant in variants[:20])]
    # A transitive chain of near-duplicates whose endpoints have low similarity.
    texts.append(generator.words(200))
    for _ in range(15):
        texts.append(generator.edited(texts[-1], 3))
    # Texts that share only a long passage, and texts that differ only in how often they repeat it.
    passage = generator.words(100)
    texts += [passage + generator.words(60) for _ in range(15)] + [
        passage * n for n in (2, 9, 10)
    ]
    texts = [" ".join(words) for words in generator.sample(texts, len(texts))]

    monkeypatch.setattr(buckets, "TEXTS_PER_BLOCK", 4)
    monkeypatch.setattr(shingles, "SLAB_BYTES", 10_000)
    cluster_ids = values(
        cluster_near_duplicates(make_numbered_documents(spark, texts)),
        "class_id",
        by="doc_id",
    )
    assert cluster_ids == cluster_by_brute_force(texts)
    assert 20 < len(set(cluster_ids)) < 80


def generate_near_duplicate_groups(generator, n_copies):
    """Generate near-duplicates of two texts with ~0.72 similarity, each ending in a unique word."""
    shared = generator.words(170)
    endings = [generator.words(32), generator.words(32)]
    copies = [[*shared, *endings[n % 2], f"copy{n}"] for n in range(2 * n_copies)]
    return shared, endings, copies


def test_large_similar_groups_are_pruned_before_block_comparison(spark, monkeypatch):
    def record_pruning(members_df, *args):
        remaining_df, outliers_df = original_prune(members_df, *args)
        row_counts.append((members_df.count(), remaining_df.count()))
        return remaining_df, outliers_df

    row_counts, original_prune = [], buckets._thinned
    monkeypatch.setattr(buckets, "_thinned", record_pruning)
    monkeypatch.setattr(buckets, "TEXTS_PER_BLOCK", 16)
    *_, copies = generate_near_duplicate_groups(TextGenerator(13), 200)
    clusters_df = cluster_near_duplicates(
        make_numbered_documents(spark, map(" ".join, copies))
    )
    assert values(clusters_df, "class_id", by="doc_id") == [0, 1] * 200
    [(before, after)] = row_counts
    assert before > 300 and after == 0


def test_pruning_preserves_single_edge_between_large_groups(spark, monkeypatch):
    shared, endings, copies = generate_near_duplicate_groups(TextGenerator(13), 30)
    prefix = TextGenerator(14).words(15, "bb")
    bridge_pair = [[*prefix, *shared, *ending[:15]] for ending in endings]
    texts = [" ".join(words) for words in copies + bridge_pair]
    assert set(cluster_by_brute_force(texts[:-1])) == {0, 1}

    monkeypatch.setattr(buckets, "TEXTS_PER_BLOCK", 4)
    # With all texts in one bucket, the bridge pair is compared only if both texts survive pruning.
    monkeypatch.setattr(
        near_dedup,
        "link_buckets",
        lambda df, threshold: buckets.link_buckets(
            df.withColumn("buckets", lit([0])), threshold
        ),
    )
    cluster_ids = values(
        cluster_near_duplicates(make_numbered_documents(spark, texts)),
        "class_id",
        by="doc_id",
    )
    assert cluster_ids == cluster_by_brute_force(texts) == [0] * len(texts)


def test_handles_short_or_wordless_texts_duplicate_rows_and_null_ids(spark):
    records = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Große Straße"),
        (5, "GROSSE, STRASSE!"),
        (6, "straße große"),
        (6, "straße große"),
        (None, "?!"),
    ]
    assert to_sorted_tuples(
        cluster_near_duplicates(make_documents(spark, records))
    ) == [
        (1, 1, 2, False),
        (2, 1, 2, True),
        (3, 3, 2, False),
        (4, 4, 2, False),
        (5, 4, 2, True),
        (6, 6, 2, False),
        (6, 6, 2, False),
        (None, 3, 2, True),
    ]


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(3)
    hashes = rng.integers(0, 1 << 56, 600, np.uint64)
    weights_a = rng.uniform(1, 30, 600)
    weights_b = weights_a * np.exp(rng.normal(0, spread, 600))
    signature_a, signature_b = (
        compute_weighted_minhash(hashes, w, generate_minhash_params(4000, 0))
        for w in (weights_a, weights_b)
    )
    exact_jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(
        exact_jaccard, abs=0.025
    )


def test_shuffled_chain_and_star_each_form_one_connected_component(spark):
    chain = TextGenerator(4).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 150))]
    empty_df = spark.createDataFrame([], "node long, root long")
    components_df = merge_components(
        empty_df, spark.createDataFrame(edges, "a long, b long")
    )
    assert to_sorted_tuples(components_df) == [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in range(101, 151)
    ]


@pytest.mark.parametrize("n_ranges", [1, 50, 1 << 30])
@pytest.mark.parametrize("count", [0, 1, 2000])
def test_packed_counts_round_trip_for_any_row_length(count, n_ranges):
    rng = np.random.default_rng(5)
    hashes = np.sort(rng.integers(0, 1 << 56, count, np.uint64))
    slab_ids = np.full(count, 3)
    counts = rng.integers(1, 1 << 40, count)
    packed = shingles._pack_counts(
        slab_ids, hashes // np.uint64((1 << 56) // n_ranges), hashes, counts
    )
    assert all(
        map(np.array_equal, shingles._unpack_counts(packed), (slab_ids, hashes, counts))
    )


def test_rejects_invalid_settings():
    for settings in ({"threshold": 0}, {"threshold": 1.1}, {"bands": 0}):
        with pytest.raises(ValueError):
            SimilaritySettings(**settings)
