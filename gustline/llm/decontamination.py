"""Find exact and approximate matches of benchmark items in documents.

Document windows of the same length as an item are embedded with random walks. Sampled steps of the
walks form locality-sensitive hash (LSH) keys, with enough repetitions to reach the target recall.
Candidate items are verified by exact edit distance. Documents are only scanned, never shuffled.

An edit changes at most two of an item's bigrams. A window with too few benchmark bigrams therefore
cannot match any item and is filtered out before embedding. Items too short for approximate matching
also skip embedding and are looked up by the hash of all their words.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from gustline.llm.edit_distance import (
    find_closest_passage,
    estimate_repetitions,
    compute_window_keys,
)
from gustline.llm.frames import pack_row
from gustline.llm.words import (
    Alphabet,
    WordBatch,
    normalize_case_variants,
    find_sorted,
    hash_ngrams,
    batch_texts,
    find_run_starts,
    iter_strings,
    unicode_alphabet,
)
from gustline.session import materialize

CONTAMINATION_COLUMNS = ("contaminated", "n_items", "matches")

# Walks diverge over many edits, so longer items are indexed as equal-sized parts. If an item is
# within the allowed edit rate, so is at least one part. Each length uses one bit of a 64-bit mask.
_MAX_WINDOW = 63
_WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class MatchSettings:
    """Match criteria and target recall for benchmark items.

    A match has at most ``max_edit_share`` word insertions, deletions or substitutions per word of
    the item. Matches at that limit are found at a rate of at least ``recall``, and exact matches
    are always found. Items with fewer than ``min_words`` words must match exactly, because
    approximate matches would occur by chance. Exact matching has no minimum item length.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_share <= 1 / 3
            and 0 < self.recall < 1
            and self.min_words >= 4
        ):
            raise ValueError(
                "need max_edit_share in [0, 1/3], recall in (0, 1) and min_words >= 4"
            )

    def max_edits(self, n_words: int) -> int:
        return int(self.max_edit_share * n_words + 1e-9)


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Item ids, word hashes and lookup tables for one benchmark shard.

    ``pair_lengths`` maps a bigram hash to a bitmask of the window lengths containing that bigram.
    ``tables`` maps a window length to its repetition count, sorted keys and the item for each key.
    ``short_tables`` maps a short item length to its sorted hashes and the items for each hash.
    """

    item_ids: pa.Array
    items: list[np.ndarray]
    pair_lengths: np.ndarray
    tables: dict[int, tuple[int, np.ndarray, np.ndarray]]
    short_tables: dict[int, tuple[np.ndarray, list[list[int]]]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    shard_chars: int = 8 << 20,
) -> DataFrame:
    """Search each document's full ``text`` for the ``text`` of every ``item_id`` in ``benchmark``.

    Adds ``contaminated``, ``n_items`` and ``matches``. For each item found, ``matches`` holds the
    word-level ``distance``, ``start`` and ``end`` of its closest match, taking the first on ties.
    Case, punctuation and whitespace are ignored. Null or empty texts on either side never match,
    nor does an empty benchmark. Duplicate documents get the same result, and duplicate items count
    once.

    The benchmark is indexed and broadcast in shards of about ``shard_chars`` characters, using
    about five bytes per character. Each shard requires one pass over the documents.
    """
    packed_docs = docs.select(pack_row(docs, CONTAMINATION_COLUMNS))
    return _with_matches(packed_docs, benchmark, settings, shard_chars).selectExpr(
        "row.*",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    shard_chars: int = 8 << 20,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, unchanged."""
    matched = _with_matches(
        docs.select(pack_row(docs)), benchmark, settings, shard_chars
    )
    return matched.filter("size(matches) = 0").select("row.*")


def _with_matches(
    df: DataFrame, benchmark: DataFrame, settings: MatchSettings, shard_chars: int
) -> DataFrame:
    items = benchmark.selectExpr("item_id", "string(text) AS text").distinct()
    n_shards = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / shard_chars
    )

    def search_shard(shard: int) -> Column:
        item_shard = pmod(xxhash64("item_id", "text"), lit(n_shards))
        return _search_benchmark(
            col("row.text").cast("string"), items.filter(item_shard == shard), settings
        )

    df = df.withColumn("matches", search_shard(0))
    for shard in range(1, n_shards):
        df = materialize(df).withColumn(
            "matches", concat("matches", search_shard(shard))
        )
    return df.withColumn("matches", sort_array("matches"))


def _search_benchmark(
    text: Column, items: DataFrame, settings: MatchSettings
) -> Column:
    alphabet = unicode_alphabet()
    driver_index = _build_index(items.toArrow(), settings, alphabet)
    broadcast_index = items.sparkSession.sparkContext.broadcast(vars(driver_index))
    id_type = items.schema["item_id"].dataType.simpleString()

    @arrow_udf(
        f"array<struct<item_id: {id_type}, distance: long, start: long, end: long>>"
    )
    def search(texts: pa.Array) -> pa.Array:
        index = _BenchmarkIndex(**broadcast_index.value)
        matches_per_text = [
            matches
            for batch in batch_texts(iter_strings(texts))
            for matches in _find_matches(batch, index, settings, alphabet)
        ]
        flat_matches = np.array(
            [match for matches in matches_per_text for match in matches], np.int64
        )
        item_indices, *match_fields = flat_matches.reshape(-1, 4).T
        entries = pa.StructArray.from_arrays(
            [index.item_ids.take(item_indices), *match_fields],
            ["item_id", "distance", "start", "end"],
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, matches_per_text)], dtype=np.int32), entries
        )

    return search.asNondeterministic()(text)


def _build_index(
    shard: pa.Table, settings: MatchSettings, alphabet: Alphabet
) -> _BenchmarkIndex:
    word_batches = map(
        alphabet.split,
        batch_texts(normalize_case_variants(iter_strings(shard["text"]))),
    )
    items = [
        words.hashes[start:end]
        for words in word_batches
        for start, end in pairwise(words.bounds)
    ]
    parts_by_length = defaultdict(list)
    short_items = defaultdict(lambda: defaultdict(list))
    for item, words in enumerate(items):
        if len(words) >= settings.min_words:
            for part in np.array_split(words, math.ceil(len(words) / _MAX_WINDOW)):
                parts_by_length[len(part)].append((item, part))
        elif len(words):
            short_items[len(words)][hash_ngrams(words, len(words))[0]].append(item)

    short_tables = {}
    for length, items_by_hash in short_items.items():
        hashes = sorted(items_by_hash)
        short_tables[length] = (
            np.array(hashes),
            [items_by_hash[key] for key in hashes],
        )

    bigram_masks = np.zeros(1 << max(sum(map(len, items)).bit_length(), 16), np.uint64)
    tables = {}
    for length, entries in parts_by_length.items():
        max_edits = settings.max_edits(length)
        repetitions = estimate_repetitions(
            settings.recall, length, max_edits, settings.seed
        )
        item_indices, windows = zip(*entries)
        keys = []
        for offset in range(0, len(windows), _WINDOW_BATCH_SIZE):
            words = np.concatenate(windows[offset : offset + _WINDOW_BATCH_SIZE])
            bigram_masks[_get_bigram_slots(words, bigram_masks)] |= np.uint64(
                1 << length
            )
            starts = np.arange(0, len(words), length)
            keys.append(
                compute_window_keys(
                    words, starts, length, repetitions, settings.seed
                ).T.ravel()
            )
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        tables[length] = (
            repetitions,
            keys[order],
            np.int32(item_indices)[order // repetitions],
        )
    return _BenchmarkIndex(
        shard["item_id"].combine_chunks(), items, bigram_masks, tables, short_tables
    )


def _get_bigram_slots(words: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hash_ngrams(words, 2).view(np.int64) & (len(table) - 1)


def _find_matches(
    texts: list[str],
    index: _BenchmarkIndex,
    settings: MatchSettings,
    alphabet: Alphabet,
) -> Iterator[list[tuple[int, int, int, int]]]:
    """Yield a list of ``(item, distance, start, end)`` matches for each text."""
    words = alphabet.split(list(normalize_case_variants(texts)))
    best_matches: list[dict] = [{} for _ in texts]
    for text, item, first in _find_exact_matches(words, index):
        best_matches[text][item] = (0, first, first + len(index.items[item]) - 1)
    # Repetitive text has few distinct windows, so cache candidates to embed each window only once.
    candidate_cache: dict[bytes, set[int]] = {}
    for text, length, starts in _find_candidate_windows(words, index, settings):
        doc_words = words.hashes[words.bounds[text] : words.bounds[text + 1]]
        windows = {
            doc_words[s : s + length].tobytes().ljust(8 * length): s
            for s in reversed(starts)
        }
        if uncached := {
            window: s for window, s in windows.items() if window not in candidate_cache
        }:
            uncached_starts = np.array(list(uncached.values()))
            candidate_cache.update(
                zip(
                    uncached,
                    _find_candidate_items(
                        doc_words, length, uncached_starts, index, settings.seed
                    ),
                )
            )
        for item in set().union(*map(candidate_cache.get, windows)):
            pattern = index.items[item].tolist()
            max_edits = settings.max_edits(len(pattern))
            offset = max(starts.start + length - len(pattern) - max_edits, 0)
            context = doc_words[
                offset : starts.stop + len(pattern) + max_edits
            ].tolist()
            distance, first, end = find_closest_passage(pattern, context)
            if distance <= max_edits:
                match = (distance, offset + first, offset + end - 1)
                best_matches[text][item] = min(
                    match, best_matches[text].get(item, match)
                )
    for text, matches in zip(texts, best_matches):
        original_words = alphabet.split([text]) if matches else None
        yield [
            (
                item,
                distance,
                original_words.starts[first] - 1,
                original_words.ends[last] - 1,
            )
            for item, (distance, first, last) in matches.items()
        ]


def _find_exact_matches(
    words: WordBatch, index: _BenchmarkIndex
) -> Iterator[tuple[int, int, int]]:
    """Yield the text index, item index and word offset of each short item's first match per text."""
    for length, (hashes, postings) in index.short_tables.items():
        starts, hash_indices = find_sorted(hash_ngrams(words.hashes, length), hashes)
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        in_bounds = np.flatnonzero(starts + length <= words.bounds[text_indices + 1])
        _, first_hits = np.unique(
            (text_indices * len(hashes) + hash_indices)[in_bounds], return_index=True
        )
        for hit in in_bounds[first_hits]:
            for item in postings[hash_indices[hit]]:
                yield text_indices[hit], item, starts[hit] - words.bounds[
                    text_indices[hit]
                ]


def _find_candidate_windows(
    words: WordBatch, index: _BenchmarkIndex, settings: MatchSettings
) -> Iterator[tuple[int, int, range]]:
    """Yield the text index, length and start range of windows with enough benchmark bigrams."""
    masks = index.pair_lengths.take(_get_bigram_slots(words.hashes, index.pair_lengths))
    hits = np.flatnonzero(masks)
    masks = masks[hits]
    for length in index.tables:
        min_bigrams = length - 1 - 2 * settings.max_edits(length)
        positions = hits[masks & np.uint64(1 << length) != 0]
        min_starts = positions[min_bigrams - 1 :] - (length - 2)
        candidates = np.flatnonzero(min_starts <= positions[: len(min_starts)])
        if not len(candidates):
            continue
        text_indices = np.searchsorted(words.bounds, positions[candidates], "right") - 1
        min_starts = np.maximum(min_starts[candidates] - words.bounds[text_indices], 0)
        max_starts = positions[candidates] - words.bounds[text_indices]
        run_ids = np.cumsum(min_starts > np.roll(max_starts, 1) + 1)
        boundaries = [
            *find_run_starts(text_indices, run_ids, max_starts // _WINDOW_BATCH_SIZE),
            len(candidates),
        ]
        for first, end in pairwise(boundaries):
            yield text_indices[first], length, range(
                min_starts[first], max_starts[end - 1] + 1
            )


def _find_candidate_items(
    words: np.ndarray,
    length: int,
    starts: np.ndarray,
    index: _BenchmarkIndex,
    seed: int,
) -> list[set[int]]:
    """Return the items that share an LSH key with each window."""
    repetitions, keys, item_indices = index.tables[length]
    excerpt = words[starts.min() : starts.max() + length]
    query_keys = compute_window_keys(
        excerpt, starts - starts.min(), length, repetitions, seed
    ).ravel()
    hits, first = find_sorted(query_keys, keys)
    end = np.searchsorted(keys, query_keys[hits], "right")
    sizes = end - first
    items = item_indices[
        np.repeat(end - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
    ]
    candidates: list[set[int]] = [set() for _ in starts]
    for window, item in set(
        zip(np.repeat(hits % len(starts), sizes).tolist(), items.tolist())
    ):
        candidates[window].add(item)
    return candidates
