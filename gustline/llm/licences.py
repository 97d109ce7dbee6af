"""Licence notice detection.

A logistic regression over word unigrams and bigrams classifies each paragraph as a licence family,
``unknown`` (a notice for some other licence) or ``none``. A predicted family is confirmed only if
the paragraph also contains most of one of that family's templates.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct, xxhash64

from gustline.llm import licence_templates as wording
from gustline.llm.frames import sample_by_stratum, with_struct_fields
from gustline.llm.logistic import (
    SparseBinaryMatrix,
    calibrate_weights,
    fit_weights,
    predict_probabilities,
)
from gustline.llm.words import (
    Alphabet,
    find_sorted,
    hash_ngrams,
    bounds_to_segment_ids,
    batch_texts,
    find_run_starts,
    iter_strings,
    unicode_alphabet,
)

NONE, UNKNOWN = "none", "unknown"
CLASSES = (NONE, UNKNOWN, *wording.NAMES, wording.PROPRIETARY)

# Match a newline after a sentence or before a blank line. Other newlines are just line wrapping.
_PARAGRAPH_END_PATTERN = re.compile(r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))")
_FILTER_BITS = 18
_EXAMPLES_PER_CLASS = 300
_CALIBRATION_SHARE = 0.25

_NOTICE_SCHEMA = "struct<family: string, probability: double, similarity: double, start: long, end: long>"
_NOTICE_ARROW_TYPE = pa.struct(
    {
        "family": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the feature n-grams, with a bitmap of their low bits to prefilter lookups."""

    hashes: np.ndarray
    occupied: np.ndarray
    alphabet: Alphabet

    def features(self, paragraphs: list[str]) -> SparseBinaryMatrix:
        row_ids, hashes = _extract_ngrams(paragraphs, self.alphabet)
        candidates = np.flatnonzero(
            self.occupied.take(hashes.view(np.int64) & len(self.occupied) - 1)
        )
        matched, feature_ids = find_sorted(hashes[candidates], self.hashes)
        cells = np.sort(row_ids[candidates[matched]] * len(self.hashes) + feature_ids)
        return SparseBinaryMatrix(
            len(paragraphs), *np.divmod(cells[find_run_starts(cells)], len(self.hashes))
        )


@dataclass(frozen=True)
class Templates:
    """Features and class of each template. Features are weighted by inverse family frequency."""

    rows: SparseBinaryMatrix
    classes: np.ndarray
    importance: np.ndarray

    def similarities(self, features: np.ndarray) -> np.ndarray:
        """Return the weighted fraction of each template covered by a paragraph's ``features``."""
        present_weights = np.zeros_like(self.importance)
        present_weights[features] = self.importance[features]
        matched_weight, total_weight = self.rows.times(
            np.stack([present_weights, self.importance])
        )
        return matched_weight / total_weight


@dataclass(frozen=True)
class LicenceModel:
    """A fitted licence classifier. Its size, about 2 MB, depends only on the templates."""

    vocabulary: Vocabulary
    templates: Templates
    weights: np.ndarray


def split_paragraphs(text: str) -> list[str]:
    """Split a text into paragraphs. Joining them with newlines restores the original."""
    return _PARAGRAPH_END_PATTERN.split(text)


def fit_licence_model(
    docs: DataFrame,
    background_docs: int = 2000,
    background_chars: int = 2000,
    seed: int = 0,
) -> LicenceModel:
    """Train a classifier to detect augmented licence templates embedded in background text.

    The background is one line of up to ``background_chars`` characters from each of up to
    ``background_docs`` documents. It also provides negative examples, and may be empty. A quarter
    of the examples is held out to calibrate the probabilities and the rate of ``unknown``.
    """
    families, texts = zip(*wording.templates())
    alphabet = unicode_alphabet()
    vocabulary_texts = [
        *texts,
        *wording.VERSION_SUFFIXES,
        *wording.OTHER_NAMES,
        *wording.HARD_NEGATIVES,
    ]
    hashes = np.unique(_extract_ngrams(vocabulary_texts, alphabet)[1])
    occupied = np.zeros(1 << _FILTER_BITS, bool)
    occupied[hashes.view(np.int64) & len(occupied) - 1] = True
    vocabulary = Vocabulary(hashes, occupied, alphabet)

    matrix = vocabulary.features(list(texts))
    classes = np.array([*map(CLASSES.index, families)])
    class_has_feature = np.zeros((len(CLASSES), len(hashes)))
    class_has_feature[classes[matrix.row], matrix.feature] = 1
    templates = Templates(
        matrix, classes, 1 / np.maximum(class_has_feature.sum(axis=0), 1)
    )

    background = [
        line
        for line in _sample_background_lines(docs, background_docs, background_chars)
        if templates.similarities(vocabulary.features([line]).feature).max() < 0.6
    ]
    rng = random.Random(seed)
    class_names, examples = zip(*_examples(background, rng))
    matrix = vocabulary.features(list(examples))
    labels = np.array([*map(CLASSES.index, class_names)])
    is_holdout = np.array([rng.random() < _CALIBRATION_SHARE for _ in examples])
    weights = fit_weights(
        matrix.take(~is_holdout), labels[~is_holdout], len(CLASSES), len(hashes)
    )
    weights = calibrate_weights(
        weights, matrix.take(is_holdout), labels[is_holdout], CLASSES.index(UNKNOWN)
    )
    return LicenceModel(vocabulary, templates, weights)


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_similarity: float = 0.75
) -> DataFrame:
    """Classify every paragraph of every ``text``, without a shuffle.

    Adds ``notices``, their confirmed ``families`` and the document's ``licence``: the first family
    that grants rights, falling back to ``proprietary``, ``unknown`` or ``none``. A paragraph is a
    notice if its probability of ``none`` is below 0.5. It gets the most likely ``family``, or
    ``unknown`` if its ``similarity`` to that family's templates is below ``min_similarity``.

    Null or empty text yields ``none`` and no notices. Duplicate rows get the same result.
    """

    @arrow_udf(f"array<{_NOTICE_SCHEMA}>")
    def scan(texts: pa.Array) -> pa.Array:
        results = (
            _find_notices(batch, model, min_similarity)
            for batch in batch_texts(iter_strings(texts))
        )
        return pa.array(
            [notices for result in results for notices in result],
            pa.list_(_NOTICE_ARROW_TYPE),
        )

    notices = scan.asNondeterministic()(col("text").cast("string"))
    summary_sql = f"""struct(
        coalesce(
            get(array_except(notices.family, array('{UNKNOWN}', '{wording.PROPRIETARY}')), 0),
            array_min(notices.family),
            '{NONE}'
        ) AS licence,
        array_except(notices.family, array('{UNKNOWN}')) AS families,
        notices
    )"""
    return with_struct_fields(
        with_struct_fields(docs, struct(notices.alias("notices"))), expr(summary_sql)
    )


def _extract_ngrams(
    texts: list[str], alphabet: Alphabet
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word unigram and bigram."""
    normalized = [
        text.replace("icence", "icense").replace("ICENCE", "ICENSE") for text in texts
    ]
    words = alphabet.split(normalized)
    text_ids = bounds_to_segment_ids(words.bounds)
    in_same_text = text_ids[:-1] == text_ids[1:]
    bigrams = hash_ngrams(words.hashes, 2)[in_same_text]
    return np.concatenate([text_ids, text_ids[1:][in_same_text]]), np.concatenate(
        [words.hashes, bigrams]
    )


def _sample_background_lines(docs: DataFrame, n_docs: int, n_chars: int) -> list[str]:
    docs = docs.selectExpr("doc_id", "string(text) AS text", "0 AS stratum")
    sampled_lines = (
        sample_by_stratum(docs, "stratum", n_docs, xxhash64("doc_id"))
        .selectExpr("xxhash64(doc_id) AS lot", "split(text, '\\n') AS lines")
        .selectExpr(f"left(lines[int(pmod(lot, size(lines)))], {n_chars:d}) AS line")
    )
    return sorted({row.line for row in sampled_lines.collect() if row.line})


def _examples(background: list[str], rng: random.Random) -> Iterator[tuple[str, str]]:
    """Yield labelled paragraphs, balanced across families. ``x`` is an out-of-vocabulary token."""
    background = [*background, *wording.HARD_NEGATIVES]

    def sample_words(max_words: int) -> list[str]:
        words = rng.choice(background).split()
        return words[rng.randint(0, len(words)) :][:max_words]

    def augment(text: str, *prefixes: str) -> str:
        words = text.split()
        if len(words) > 8 and rng.random() < 0.3:
            words.pop(rng.randrange(len(words) // 2))
        before, after = (sample_words(rng.choice([0, 0, 5, 100])) for _ in range(2))
        prefix = rng.choice(["", *prefixes])
        suffix = rng.choice(["", "", *wording.VERSION_SUFFIXES])
        return " ".join([*before, prefix, *words, suffix, *after])

    yield from ((NONE, text) for text in background)
    rights_reserved = wording.PASSAGES[wording.PROPRIETARY][0]
    for family in CLASSES[2:]:
        texts = [text for name, text in wording.templates() if name == family]
        # Oversample the few passages to roughly balance the many templates that name a licence.
        texts += wording.PASSAGES.get(family, ()) * (len(texts) // 2)
        for i in range(_EXAMPLES_PER_CLASS):
            yield family, augment(texts[i % len(texts)], "", rights_reserved)
    negative_words = " ".join(wording.HARD_NEGATIVES).split()
    template_words = " ".join(text for _, text in wording.templates()).split()
    for _ in range(2 * _EXAMPLES_PER_CLASS):
        synthetic_name = " ".join(
            [*sample_words(2), "x", rng.choice(["License", "Public License", ""])]
        )
        grant_template = rng.choice([*wording.GRANT_TEMPLATES, wording.SPDX_TAG])
        # A single word followed by an unrecognised name does not count as a notice.
        names = [
            rng.choice(wording.OTHER_NAMES),
            *[synthetic_name] * (len(grant_template.split()) > 2),
        ]
        yield UNKNOWN, augment(grant_template.format(rng.choice(names)))
        yield NONE, augment(rng.choice(["", *wording.HARD_NEGATIVES]))
        yield NONE, augment(
            " x ".join(rng.choices(template_words, k=rng.randint(1, 4)))
        )
        yield NONE, " ".join(
            [*sample_words(8), "x license x", *rng.choices(negative_words, k=4)]
        )


def _find_notices(
    texts: list[str], model: LicenceModel, min_similarity: float
) -> list[list[tuple]]:
    paragraphs_by_text = [split_paragraphs(text) for text in texts]
    paragraphs = [paragraph for parts in paragraphs_by_text for paragraph in parts]
    bounds = np.cumsum([0, *map(len, paragraphs_by_text)])
    offsets = np.cumsum([0, *(len(paragraph) + 1 for paragraph in paragraphs)])
    matrix = model.vocabulary.features(paragraphs)
    probabilities = predict_probabilities(matrix, model.weights)

    notices = [[] for _ in texts]
    text_ids = bounds_to_segment_ids(bounds)
    for row in np.flatnonzero(probabilities[CLASSES.index(NONE)] < 0.5):
        best_class = probabilities[1:, row].argmax() + 1
        features = matrix.feature[slice(*np.searchsorted(matrix.row, [row, row + 1]))]
        similarities = model.templates.similarities(features)
        similarity = similarities[model.templates.classes == best_class].max(initial=0)
        family = CLASSES[best_class] if similarity >= min_similarity else UNKNOWN
        start = offsets[row] - offsets[bounds[text_ids[row]]]
        notices[text_ids[row]].append(
            (
                family,
                probabilities[best_class, row],
                similarity,
                start,
                start + len(paragraphs[row]),
            )
        )
    return notices
