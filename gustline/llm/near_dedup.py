"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Texts are sketched following Ioffe, "Improved consistent sampling, weighted minhash and L1
sketching" (2010). Texts that match on a band of the sketch share an LSH bucket, and are linked if
their exact weighted Jaccard similarity meets the threshold. Clusters are the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, row_number

from gustline.llm.buckets import link_buckets
from gustline.llm.frames import join_skewed, pack_row, with_group_totals
from gustline.llm.shingles import ShingleVector, map_shingle_vectors
from gustline.llm.words import combine_hashes
from gustline.session import materialize

# A node is a distinct text, with the weight of its unshared (private) shingles and its total weight.
_SKETCH_SCHEMA = """node struct<private: double, total: double, key: binary>, buckets array<long>,
    shingles binary, weights binary"""
_SKETCH_ARROW_SCHEMA = pa.schema(
    {
        "node": pa.struct(
            {"private": pa.float64(), "total": pa.float64(), "key": pa.binary()}
        ),
        "buckets": pa.list_(pa.int64()),
        "shingles": pa.binary(),
        "weights": pa.binary(),
    }
)
_SHINGLE_BATCH_SIZE = 256
# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold, shingling and LSH parameters for near-duplicate detection.

    A shingle found in ``df`` of ``n`` distinct texts has weight ``idf_floor + ln(n / df)`` per
    occurrence. Without a floor, a text would lose weight as it gained near duplicates, until small
    differences prevented them from matching. With the default bands, a pair at the threshold
    shares a bucket with probability 0.998.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 10.0
    bands: int = 20
    band_samples: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if min(self.shingle_words, self.idf_floor, self.bands, self.band_samples) <= 0:
            raise ValueError(
                "shingle_words, idf_floor, bands and band_samples must be positive"
            )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for every row.

    A cluster is identified by its smallest ``doc_id``, and all its other documents are duplicates.
    Case and punctuation are ignored. A text shorter than a shingle forms a single shingle. A text
    without words matches only identical text, and null is treated as empty. Rows with the same id
    and text get the same result, and each counts towards the cluster size. Null ids sort last.
    """
    return _assign_clusters(docs, similarity).selectExpr(
        "document.doc_id",
        "leader.doc_id AS class_id",
        "class_size",
        "document != leader AS is_duplicate",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one row per cluster from ``cluster_near_duplicates``, even if that row repeats."""
    representatives = materialize(
        _assign_clusters(docs, similarity).selectExpr("leader AS document").distinct()
    )
    dedup_window = Window.partitionBy("document").orderBy(
        col("row").dropFields("text").cast("string")
    )
    return (
        docs.select(pack_row(docs), _document_key())
        .join(representatives, "document", "left_semi")
        .withColumn("repeat", row_number().over(dedup_window))
        .filter("repeat = 1")
        .select("row.*")
    )


def compute_weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, hash_params: np.ndarray
) -> np.ndarray:
    """Compute a signature whose hashes match between vectors with probability equal to their similarity.

    Each hash encodes the shingle selected for a sample and its quantised weight. A shingle's five
    uniform variates per sample come from its hash times the odd multipliers in ``hash_params``.
    """
    sample_ids = np.arange(hash_params.shape[1])
    min_scores = np.full(len(sample_ids), np.inf, np.float32)
    signature = np.zeros(len(sample_ids), np.uint64)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        bits = (hash_params * shingles[batch].astype(np.uint32)) >> np.uint32(9)
        uniform = (bits.view(np.int32).astype(np.float32) + 0.5) * 2.0**-23
        r, c = -np.log(uniform[0:2] * uniform[2:4])
        beta = uniform[4]
        steps = np.floor(np.log(weights[batch]).astype(np.float32) / r + beta)
        scores = np.log(c) - r * (steps - beta + 1)
        min_indices = scores.argmin(axis=1)
        step = steps[sample_ids, min_indices].astype(np.int64).view(np.uint64)
        batch_min = scores[sample_ids, min_indices]
        signature = np.where(
            batch_min < min_scores,
            combine_hashes([shingles[batch][min_indices], step]),
            signature,
        )
        min_scores = np.minimum(batch_min, min_scores)
    return signature


def generate_minhash_params(n_samples: int, seed: int) -> np.ndarray:
    return (
        np.random.default_rng(seed).integers(0, 1 << 32, (5, n_samples, 1), np.uint32)
        | 1
    )


def _document_key() -> Column:
    """Build a key that identifies and sorts documents, even with duplicate or null ids."""
    key_sql = "unhex(md5(coalesce(string(text), ''))) AS key"
    return expr(f"struct(doc_id IS NULL AS unnamed, doc_id, {key_sql}) AS document")


def _assign_clusters(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each row's ``document`` key with its cluster's representative (``leader``) and size."""
    texts = docs.select(_document_key(), col("text").cast("string"))
    texts = texts.withColumn("key", col("document.key"))
    doc_sizes = materialize(texts.selectExpr("document", "octet_length(text) AS bytes"))
    n_texts, n_bytes = doc_sizes.agg(
        count_distinct("document.key"), F.sum("bytes")
    ).first()
    hash_params = generate_minhash_params(
        similarity.bands * similarity.band_samples, similarity.seed
    )
    sketches = map_shingle_vectors(
        texts,
        n_bytes or 0,
        similarity.shingle_words,
        lambda doc_frequencies: similarity.idf_floor
        + np.log(n_texts / doc_frequencies),
        lambda vectors: _build_sketches(vectors, similarity, hash_params),
        _SKETCH_SCHEMA,
    )
    components = link_buckets(materialize(sketches), similarity.threshold - _TOLERANCE)
    doc_keys = doc_sizes.select("document", "document.key")
    roots = components.selectExpr("node.key", "root.key AS root")
    assignments = join_skewed(doc_keys, roots, ["key"], "document", "left")
    assignments = assignments.selectExpr("document", "coalesce(root, key) AS root")
    aggregations = {"leader": ("min", "document"), "class_size": ("sum", "1")}
    return with_group_totals(
        materialize(assignments), ["root"], "document", **aggregations
    )


def _build_sketches(
    vectors: Iterator[ShingleVector],
    similarity: SimilaritySettings,
    hash_params: np.ndarray,
) -> pa.Table:
    """Return each text's LSH buckets and shared shingles, skipping texts that share too little to match."""
    rows = []
    band_ids = np.arange(similarity.bands, dtype=np.uint64)
    for vector in vectors:
        total_weight = vector.weights.sum()
        unshared_weight = vector.weights[~vector.shared].sum()
        if 1 - unshared_weight / total_weight < similarity.threshold - _TOLERANCE:
            continue
        signature = compute_weighted_minhash(
            vector.shingles, vector.weights, hash_params
        )
        rows.append(
            {
                "node": {
                    "private": unshared_weight,
                    "total": total_weight,
                    "key": vector.key,
                },
                "buckets": combine_hashes(
                    [band_ids, *signature.reshape(-1, len(band_ids))]
                ).view(np.int64),
                "shingles": vector.shingles[vector.shared].tobytes(),
                "weights": vector.weights[vector.shared].tobytes(),
            }
        )
    return pa.Table.from_pylist(rows, _SKETCH_ARROW_SCHEMA)
