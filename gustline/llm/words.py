"""Vectorized word tokenization and hashing, for code that runs on executors.

A word is a lowercased run of letters, marks and digits. In scripts that are written without
spaces, each character is a word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import TypeVar

import numpy as np
import pyarrow as pa

Text = TypeVar("Text")

# Approximate number of characters per batch, chosen to fit in the CPU cache.
BATCH_CHARS = 1 << 17

# The Unicode blocks of widely used scripts. Letters outside them are classified as "other".
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
UNSPACED_SCRIPTS = ("Thai", "Khmer", "Kana", "Han")
SCRIPTS = ("no letter", "other", *SCRIPT_RANGES)

# There are no letters above this code point.
_MAX_CODE_POINT = 0x33FFF
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class WordBatch:
    """Words for a batch of texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are offsets into ``characters``, where text ``i`` starts at
    ``origins[i]``. ``folded`` holds the same characters lowercased, with zeros outside words.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    characters: np.ndarray
    folded: np.ndarray


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables by code point: lowercase form, ``SCRIPTS`` index, and unspaced-script flag."""

    folded: np.ndarray
    scripts: np.ndarray
    unspaced: np.ndarray

    def split(self, texts: list[str]) -> WordBatch:
        joined = "\n".join(["", *texts, ""])
        characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        folded = self.folded.take(characters, mode="clip")
        is_word_char = folded != 0
        in_same_word = is_word_char[:-1] & is_word_char[1:]
        if self.unspaced[: folded.max() + 1].any():
            is_unspaced = self.unspaced.take(folded)
            in_same_word &= ~(is_unspaced[:-1] | is_unspaced[1:])
        starts = np.flatnonzero(is_word_char[1:] & ~in_same_word) + 1
        ends = np.flatnonzero(is_word_char[:-1] & ~in_same_word) + 1
        text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        bounds = np.searchsorted(starts, text_offsets)
        hashes = _hash_words(folded, starts)
        return WordBatch(
            hashes, starts, ends, bounds, text_offsets[:-1], characters, folded
        )


@cache
def unicode_alphabet() -> Alphabet:
    """Build the lookup tables once. They ship with tasks so all executors classify letters alike."""
    characters = [chr(code_point) for code_point in range(_MAX_CODE_POINT + 1)]
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    folded = np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )
    folded[~np.isin(categories, ["L", "M", "N"])] = 0
    scripts = np.full(len(characters), SCRIPTS.index("other"), np.uint8)
    for name, ranges in SCRIPT_RANGES.items():
        for first, last in ranges:
            scripts[first : last + 1] = SCRIPTS.index(name)
    scripts[categories != "L"] = 0
    unspaced = np.isin(scripts, [SCRIPTS.index(name) for name in UNSPACED_SCRIPTS])
    return Alphabet(folded, scripts, unspaced)


def iter_strings(texts: Iterable[pa.StringScalar]) -> Iterator[str]:
    """Decode Arrow strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    for text in texts:
        yield str(text.as_buffer(), "utf-8", "replace") if text.is_valid else ""


def normalize_case_variants(texts: Iterable[str]) -> Iterator[str]:
    """Normalize sharp s and final sigma so duplicates match. Neither round-trips via uppercase."""
    return (text.replace("ß", "ss").replace("ς", "σ") for text in texts)


def batch_texts(
    texts: Iterable[Text],
    target_chars: int = BATCH_CHARS,
    length: Callable[[Text], int] = len,
) -> Iterator[list[Text]]:
    """Group consecutive whole texts, yielding each batch once it reaches ``target_chars``."""
    batch, n_chars = [], 0
    for text in texts:
        batch.append(text)
        n_chars += length(text) + 1
        if n_chars >= target_chars:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Map each element to the index ``i`` of its segment ``bounds[i]:bounds[i + 1]``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def find_sorted(
    values: np.ndarray, sorted_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_array`` and their positions in it."""
    positions = np.searchsorted(sorted_array, values)
    in_bounds = np.flatnonzero(positions < len(sorted_array))
    matched = in_bounds[sorted_array[positions[in_bounds]] == values[in_bounds]]
    return matched, positions[matched]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash arrays element-wise into order-dependent hashes."""
    hash_arrays = iter(hash_arrays)
    combined = next(hash_arrays).copy()
    for hashes in hash_arrays:
        combined *= np.uint64(_HASH_MULTIPLIER)
        combined += hashes
    return mix64(combined)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` consecutive words."""
    n_ngrams = max(len(hashes) - size + 1, 0)
    return combine_hashes(hashes[offset : offset + n_ngrams] for offset in range(size))


def _hash_words(folded: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each word, normalized to be independent of its start offset."""
    last_index = len(folded) - 1
    powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_MULTIPLIER), len(folded)))
    sums = np.add.reduceat(folded * powers, starts)
    return mix64(
        sums
        * powers[last_index - starts]
        * np.uint64(pow(_HASH_MULTIPLIER, -last_index, 1 << 64))
    )
