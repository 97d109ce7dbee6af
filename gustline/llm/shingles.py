"""Exact TF-IDF weights for the word shingles of a whole corpus.

A corpus has about as many distinct shingles as words, so their frequencies are too large to
broadcast, and one row per shingle would be several times the size of the texts. Instead, distinct
texts are hash-partitioned into buckets called slabs, and shingle hashes into the same number of
ranges. Each slab emits one packed row of partial counts per range. Each range sums those counts
and returns totals only for shingles that occur in more than one text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from gustline.llm.words import (
    Alphabet,
    normalize_case_variants,
    find_sorted,
    hash_ngrams,
    bounds_to_segment_ids,
    batch_texts,
    find_run_starts,
    mix64,
    iter_strings,
    unicode_alphabet,
)

# Target bytes of text per slab. A larger corpus gets more slabs and ranges, not larger ones.
SLAB_BYTES = 4 << 20
_HASH_BYTES = 7
_HASH_BITS = 8 * _HASH_BYTES

_SHINGLE_COUNTS_SCHEMA = "slab long, hash_range long, shingles binary, counts binary"
_SHINGLE_COUNTS_ARROW_SCHEMA = pa.schema(
    {
        "slab": pa.int64(),
        "hash_range": pa.int64(),
        "shingles": pa.binary(),
        "counts": pa.binary(),
    }
)


@dataclass(frozen=True)
class ShingleVector:
    """A text's sorted distinct shingles, their weights, and a mask of those found in other texts."""

    key: bytes
    shingles: np.ndarray
    weights: np.ndarray
    shared: np.ndarray


def map_shingle_vectors(
    texts: DataFrame,
    n_bytes: int,
    size: int,
    idf: Callable[[np.ndarray], np.ndarray],
    func: Callable[[Iterator[ShingleVector]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the shingle vectors of each slab, skipping texts with no words.

    ``texts`` holds about ``n_bytes`` of ``text`` and a ``key`` shared by identical texts. Duplicates
    are counted once and dropped within each task. A shingle is ``size`` words, or all the words of
    a shorter text. Its weight is its term frequency times ``idf`` of its document frequency.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_slabs = max(math.ceil(n_bytes / SLAB_BYTES), parallelism)
    alphabet = unicode_alphabet()
    encoded_texts = (
        texts.select("key", "text")
        .mapInArrow(
            lambda batches: _encode_words(batches, size, alphabet),
            "key binary, words binary",
        )
        .withColumn("slab", pmod(xxhash64("key"), lit(n_slabs)))
    )
    doc_freqs = (
        encoded_texts.groupBy("slab")
        .applyInArrow(
            lambda slab: _count_shingles(slab, size, n_slabs), _SHINGLE_COUNTS_SCHEMA
        )
        .groupBy("hash_range")
        .applyInArrow(_find_shared_shingles, _SHINGLE_COUNTS_SCHEMA)
    )
    return (
        encoded_texts.groupBy("slab")
        .cogroup(doc_freqs.groupBy("slab"))
        .applyInArrow(
            lambda slab, shared_counts: func(
                _build_vectors(slab, shared_counts, size, idf)
            ),
            schema,
        )
    )


def _encode_words(
    batches: Iterator[pa.RecordBatch], size: int, alphabet: Alphabet
) -> Iterator[pa.RecordBatch]:
    """Encode each distinct text as 4-byte word hashes, zero-padded to at least one shingle."""
    seen_keys: set[bytes] = set()
    for batch in batches:
        new_rows = {
            key: row
            for row, key in enumerate(batch["key"].to_pylist())
            if key not in seen_keys
        }
        seen_keys.update(new_rows)
        texts, encoded = batch["text"], []
        for text_batch in batch_texts(
            normalize_case_variants(
                iter_strings(texts[row] for row in new_rows.values())
            )
        ):
            words = alphabet.split(text_batch)
            hashes = words.hashes.astype(np.uint32)
            encoded += (
                hashes[start:end].tobytes() for start, end in pairwise(words.bounds)
            )
        words_by_key = {
            key: hashes.ljust(4 * size, b"\0")
            for key, hashes in zip(new_rows, encoded)
            if hashes
        }
        if words_by_key:
            yield pa.record_batch(
                {"key": list(words_by_key), "words": list(words_by_key.values())}
            )


def _build_postings(
    slab: pa.Table, size: int
) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Return a slab's distinct keys, their posting offsets, and each posting's shingle and count."""
    words_by_key = dict(zip(slab["key"].to_pylist(), slab["words"].to_pylist()))
    word_hashes = np.frombuffer(b"".join(words_by_key.values()), np.uint32).astype(
        np.uint64
    )
    ngram_hashes = hash_ngrams(mix64(word_hashes), size) >> np.uint64(64 - _HASH_BITS)
    offsets = np.cumsum([0, *(len(words) // 4 for words in words_by_key.values())])
    shingles = np.concatenate(
        [
            np.sort(ngram_hashes[start : end - size + 1])
            for start, end in pairwise(offsets)
        ]
    )
    bounds = offsets - (size - 1) * np.arange(len(offsets))
    run_starts = find_run_starts(bounds_to_segment_ids(bounds), shingles)
    counts = np.diff(run_starts, append=len(shingles))
    return (
        list(words_by_key),
        np.searchsorted(run_starts, bounds),
        shingles[run_starts],
        counts,
    )


def _count_shingles(slab: pa.Table, size: int, n_ranges: int) -> pa.Table:
    _, _, shingles, _ = _build_postings(slab, size)
    shingles, counts = np.unique(shingles, return_counts=True)
    range_ids = shingles // np.uint64((1 << _HASH_BITS) // n_ranges + 1)
    return _pack_counts(
        np.full(len(shingles), slab["slab"][0].as_py()), range_ids, shingles, counts
    )


def _find_shared_shingles(tallies: pa.Table) -> pa.Table:
    slab_ids, shingles, counts = _unpack_counts(tallies)
    _, inverse = np.unique(shingles, return_inverse=True)
    doc_freqs = np.bincount(inverse, counts)[inverse]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    range_ids = np.full(len(shared_indices), tallies["hash_range"][0].as_py())
    return _pack_counts(
        slab_ids[shared_indices],
        range_ids,
        shingles[shared_indices],
        doc_freqs[shared_indices],
    )


def _build_vectors(
    slab: pa.Table,
    shared_counts: pa.Table,
    size: int,
    idf: Callable[[np.ndarray], np.ndarray],
) -> Iterator[ShingleVector]:
    keys, bounds, shingles, counts = _build_postings(slab, size)
    doc_freqs = np.ones(len(shingles))
    if shared_counts.num_rows:
        _, shared_shingles, shared_freqs = _unpack_counts(
            shared_counts.sort_by("hash_range")
        )
        matched, positions = find_sorted(shingles, shared_shingles)
        doc_freqs[matched] = shared_freqs[positions]
    weights = counts * idf(doc_freqs)
    for key, (start, end) in zip(keys, pairwise(bounds)):
        yield ShingleVector(
            key, shingles[start:end], weights[start:end], doc_freqs[start:end] > 1
        )


def _pack_counts(
    slab_ids: np.ndarray,
    range_ids: np.ndarray,
    shingles: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Pack counts into one row per slab and range. Vectorized, as a large corpus has short rows."""
    run_starts = find_run_starts(slab_ids, range_ids)
    bounds = np.append(run_starts, len(slab_ids))
    byte_planes = np.empty(_HASH_BYTES * len(shingles), np.uint8)
    for byte_index, positions in enumerate(_iter_byte_offsets(bounds)):
        byte_planes[positions] = shingles.view(np.uint8)[byte_index::8]
    binary_columns = _to_binary_array(
        byte_planes, _HASH_BYTES * bounds
    ), _to_binary_array(counts.astype(np.int64), 8 * bounds)
    return pa.table(
        [slab_ids[run_starts], range_ids[run_starts].astype(np.int64), *binary_columns],
        schema=_SHINGLE_COUNTS_ARROW_SCHEMA,
    )


def _unpack_counts(tallies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    byte_planes, offsets = _from_binary_array(tallies["shingles"])
    counts, _ = _from_binary_array(tallies["counts"])
    bounds = offsets // _HASH_BYTES
    shingles = np.zeros(bounds[-1], np.uint64)
    for byte_index, positions in enumerate(_iter_byte_offsets(bounds)):
        shingles.view(np.uint8)[byte_index::8] = byte_planes.take(positions)
    return (
        np.repeat(tallies["slab"].to_numpy(), np.diff(bounds)),
        shingles,
        counts.view(np.int64),
    )


def _iter_byte_offsets(bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the buffer offsets for each hash byte. Rows are byte-shuffled to compress better."""
    sizes = np.diff(bounds)
    offsets = np.arange(bounds[-1]) + (_HASH_BYTES - 1) * np.repeat(bounds[:-1], sizes)
    strides = np.repeat(sizes, sizes)
    for _ in range(_HASH_BYTES):
        yield offsets
        offsets += strides


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_binary_array(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary column. Inverse of ``_to_binary_array``."""
    array = column.combine_chunks().cast(pa.binary())
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(array) + 1, 4 * array.offset
    ).astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
