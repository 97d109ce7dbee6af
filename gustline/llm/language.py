"""Word-level language identification for texts that may mix languages.

A word's script rules out languages that do not use it. The remaining candidates are scored by naive
Bayes on the word and its character trigrams. Viterbi decoding then assigns a language to every
word, with a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, desc, lit, struct, xxhash64

from gustline.llm.frames import sample_by_stratum, pack_row, with_struct_fields
from gustline.llm.words import (
    SCRIPTS,
    Alphabet,
    WordBatch,
    bounds_to_segment_ids,
    batch_texts,
    find_run_starts,
    iter_strings,
    unicode_alphabet,
)

UNDETERMINED = "und"

# Layout of each language's count vector: hashed trigrams, hashed words, then words per script.
_HASH_BITS = 17
_WORD_FEATURE_OFFSET = 1 << _HASH_BITS
_SCRIPT_FEATURE_OFFSET = 2 << _HASH_BITS
_N_FEATURES = _SCRIPT_FEATURE_OFFSET + len(SCRIPTS)

# A language uses a script if more than this fraction of its words are written in it.
_MIN_SCRIPT_SHARE = 0.01
# Interpolation weight that smooths a language's feature distribution towards the overall mean.
_SMOOTHING_WEIGHT = 0.02
# Maximum penalty that one word's features can contribute against a language, in nats.
_MAX_EVIDENCE = 6.0
# Size of a decoding batch, in characters times languages.
_LATTICE_SIZE = 1 << 24

_COUNTS_SCHEMA = "lang string, feature long, n long"
_SPAN_SCHEMA = "struct<start: long, end: long, lang: string>"
_RESULT_SCHEMA = f"lang_pred string, score double, spans array<{_SPAN_SCHEMA}>"


@dataclass(frozen=True)
class LanguageModel:
    """Feature weights and scripts for each language, most frequent first. Uses 1 MB per language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    written_in: np.ndarray


def fit_language_model(
    labelled: DataFrame, docs_per_language: int = 2000, max_languages: int = 256
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of at most ``docs_per_language`` rows per language.

    Rows are sampled by a hash of ``doc_id``. Rows with a null ``lang`` or no words contribute no
    features, and the input is not deduplicated. ``max_languages`` bounds the model's size.
    """
    labelled = labelled.selectExpr(
        "doc_id", "string(text) AS text", "string(lang) AS lang"
    )
    labelled = labelled.filter("lang IS NOT NULL")
    doc_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = tuple(row.lang for row in doc_counts.take(max_languages + 1))
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    alphabet = unicode_alphabet()
    feature_counts = (
        sample_by_stratum(labelled, "lang", docs_per_language, xxhash64("doc_id"))
        .select("lang", "text")
        .mapInArrow(lambda batches: _count_features(batches, alphabet), _COUNTS_SCHEMA)
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _N_FEATURES), np.float32)
    language_ids = pc.index_in(
        feature_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_ids, feature_counts["feature"].to_numpy()] = feature_counts[
        "n"
    ].to_numpy()
    trigrams, words, scripts = np.split(
        counts, [_WORD_FEATURE_OFFSET, _SCRIPT_FEATURE_OFFSET], axis=1
    )
    # Scale down the trigram weights because each character appears in three trigrams.
    weights = np.hstack([_compute_log_ratios(trigrams) / 3, _compute_log_ratios(words)])
    uses_script = scripts > _MIN_SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True)
    return LanguageModel(languages, weights, uses_script)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Predict the language of every word, using only the ``text`` column.

    Adds ``spans`` (single-language spans), ``lang_pred`` (the language with the most words) and
    ``score`` (the fraction of words with that label times the probability that it is correct).
    Each switch costs ``switch_penalty`` nats. Ties go to the language more frequent in training.

    Null texts and texts without letters get ``und``, a score of 0 and no spans, as do all texts
    if the model has no languages. Words in a script that no known language uses are merged into
    the surrounding span and lower the score. Duplicate rows get the same result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    alphabet = unicode_alphabet()

    @arrow_udf(_RESULT_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        batches = batch_texts(
            iter_strings(texts), _LATTICE_SIZE // max(len(local_model.languages), 4)
        )
        return pa.concat_arrays(
            [
                _label_texts(batch, local_model, alphabet, switch_penalty)
                for batch in batches
            ]
        )

    if not model.languages:
        default_result = struct(lit(UNDETERMINED), lit(0.0), array())
        return with_struct_fields(
            docs, default_result.cast(f"struct<{_RESULT_SCHEMA}>")
        )
    return with_struct_fields(
        docs, identify.asNondeterministic()(col("text").cast("string"))
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Return the rows, unchanged, that ``identify_languages`` assigns to one of ``languages``.

    ``languages`` defaults to all languages in the model, so an empty model keeps no rows. The
    default ``min_score`` keeps texts that are split evenly between two or three of them.
    """
    allowed_languages = list(model.languages if languages is None else languages)
    predictions = identify_languages(docs.select(pack_row(docs), "text"), model)
    is_accepted = col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    return predictions.filter(is_accepted).select("row.*")


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Pick a row of ``scores`` per column, maximising each text's total minus switch penalties.

    Texts are ordered longest first and decoded together, so each step is vectorised across texts.
    """
    lengths = np.diff(bounds)
    columns = np.arange(scores.shape[1])
    steps = columns - np.repeat(bounds[:-1], lengths)
    step_offsets = np.concatenate([[0], np.cumsum(np.bincount(steps))])
    packed_indices = step_offsets[steps] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    path_scores = np.empty_like(scores)
    path_scores[:, packed_indices] = scores
    step_offsets = step_offsets.tolist()

    def iter_transitions(step_range: range) -> Iterator[tuple[slice, slice]]:
        for step in step_range:
            prev_start, start, end = step_offsets[step - 1 : step + 2]
            yield slice(prev_start, prev_start + end - start), slice(start, end)

    forward_steps = range(1, len(step_offsets) - 1)
    for prev, curr in iter_transitions(forward_steps):
        prev_scores = path_scores[:, prev]
        prev_scores -= prev_scores.max(axis=0)
        path_scores[:, curr] += np.maximum(prev_scores, -penalty)
    labels = path_scores.argmax(axis=0)
    for prev, curr in iter_transitions(forward_steps[::-1]):
        keeps_label = path_scores[labels[curr], columns[prev]] >= -penalty
        np.copyto(labels[prev], labels[curr], where=keeps_label)
    return labels[packed_indices]


def _extract_features(
    words: WordBatch, alphabet: Alphabet
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each character's trigram hash (0 outside words), and each word's bucket and script."""
    prev_chars = words.folded[:-2]
    chars = words.folded[1:-1]
    next_chars = words.folded[2:]
    hashes = prev_chars * np.uint32(0x9E3779B1) + chars * np.uint32(0x85EBCA77)
    hashes += next_chars * np.uint32(0xC2B2AE3D)
    trigrams = ((hashes >> np.uint32(32 - _HASH_BITS)) * (chars != 0)).astype(np.intp)
    buckets = (words.hashes >> np.uint64(64 - _HASH_BITS)).astype(
        np.intp
    ) + _WORD_FEATURE_OFFSET
    scripts = np.maximum.reduceat(alphabet.scripts.take(words.folded), words.starts)
    return trigrams, buckets, scripts.astype(np.intp)


def _count_features(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            counts = np.zeros(_N_FEATURES, np.int64)
            for texts in batch_texts(
                iter_strings(batch["text"].filter(pc.equal(batch["lang"], language)))
            ):
                trigrams, buckets, scripts = _extract_features(
                    alphabet.split(texts), alphabet
                )
                features = np.concatenate(
                    [trigrams, buckets, scripts + _SCRIPT_FEATURE_OFFSET]
                )
                counts += np.bincount(features, minlength=_N_FEATURES)
            counts[[0, _SCRIPT_FEATURE_OFFSET]] = 0
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(feature_ids)),
                    "feature": feature_ids,
                    "n": counts[feature_ids],
                }
            )


def _compute_log_ratios(counts: np.ndarray) -> np.ndarray:
    """Return smoothed log ratios of per-language to mean feature frequency (0 if never seen)."""
    if not len(counts):
        return counts
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    freqs = counts / totals
    mean_freqs = freqs.mean(axis=0)
    prior = 0.5 / totals.mean()
    return np.log(
        ((1 - _SMOOTHING_WEIGHT) * freqs + _SMOOTHING_WEIGHT * mean_freqs + prior)
        / (mean_freqs + prior)
    )


def _score_words(texts: list[str], model: LanguageModel, alphabet: Alphabet) -> tuple:
    """Return (scores, known-script mask, starts, ends, count per text) for words with a letter."""
    words = alphabet.split(texts)
    trigrams, buckets, scripts = _extract_features(words, alphabet)
    scores = np.stack(
        [
            np.add.reduceat(w.take(trigrams), words.starts - 1) + w[buckets]
            for w in model.weights
        ]
    )
    alpha_indices = np.flatnonzero(scripts)
    is_candidate = model.written_in.take(scripts[alpha_indices], axis=1)
    has_known_script = is_candidate.any(axis=0)
    is_candidate |= ~has_known_script
    scores = np.where(
        is_candidate, scores.take(alpha_indices, axis=1) * has_known_script, -np.inf
    )
    scores = np.where(
        is_candidate, np.maximum(scores - scores.max(axis=0), -_MAX_EVIDENCE), -np.inf
    )
    text_ids = bounds_to_segment_ids(words.bounds)[alpha_indices]
    starts, ends = (
        offsets[alpha_indices] - words.origins[text_ids]
        for offsets in (words.starts, words.ends)
    )
    return (
        scores,
        has_known_script,
        starts,
        ends,
        np.bincount(text_ids, minlength=len(texts)),
    )


def _label_texts(
    texts: list[str], model: LanguageModel, alphabet: Alphabet, penalty: float
) -> pa.Array:
    parts = zip(*(_score_words(batch, model, alphabet) for batch in batch_texts(texts)))
    scores, has_known_script, starts, ends, lengths = (
        np.concatenate(part, axis=-1) for part in parts
    )
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    labels = viterbi_decode(scores, bounds, penalty)
    text_ids = bounds_to_segment_ids(bounds)

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts))

    word_counts = np.stack(
        [
            sum_by_text(has_known_script & (labels == label))
            for label in range(len(scores))
        ]
    )
    top_labels = word_counts.argmax(axis=0)
    columns = np.arange(len(texts))
    has_top_label = labels == top_labels[text_ids]
    logits = np.stack([sum_by_text(np.where(has_top_label, row, 0)) for row in scores])
    odds = np.exp(logits - logits.max(axis=0))
    confidence = (
        word_counts[top_labels, columns]
        / np.maximum(lengths, 1)
        * odds[top_labels, columns]
        / odds.sum(axis=0)
    )

    label_names = pa.array([*model.languages, UNDETERMINED])
    first_words = find_run_starts(text_ids, labels)
    last_words = np.append(first_words, len(text_ids))[1:] - 1
    spans = pa.StructArray.from_arrays(
        [starts[first_words], ends[last_words], label_names.take(labels[first_words])],
        ["start", "end", "lang"],
    )
    return pa.StructArray.from_arrays(
        [
            label_names.take(np.where(lengths > 0, top_labels, len(model.languages))),
            confidence,
            pa.ListArray.from_arrays(
                np.searchsorted(first_words, bounds).astype(np.int32), spans
            ),
        ],
        ["lang_pred", "score", "spans"],
    )
