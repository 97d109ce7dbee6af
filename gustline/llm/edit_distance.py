"""Locality-sensitive hashing (LSH) and exact edit distance for sequences of word hashes.

The embedding is from Chakraborty, Goldenberg and Koucký, "Streaming algorithms for embedding and
computing edit distance in the low distance regime" (2016). At each step, a random walk emits the
current word and advances if a random bit for that word and step is set. Two walks that diverge at
an edit tend to realign, so a small edit distance gives a small Hamming distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import count

import numpy as np

from gustline.llm.words import combine_hashes, mix64

# Number of walk steps sampled for each key.
SAMPLED_STEPS = 3
# Number of edited copies, and walks per copy, used to estimate the key collision probability.
_TRIALS, _TRIAL_WALKS = 64, 128


def compute_window_keys(
    words: np.ndarray, starts: np.ndarray, length: int, repetitions: int, seed: int
) -> np.ndarray:
    """Compute one LSH key per repetition for the window of ``length`` words at each of ``starts``.

    Each repetition uses its own random bits and sampled steps. A walk averages two steps per word
    and emits zeros after passing the end of its window or the input.
    """
    words = np.append(words, np.zeros(length, np.uint64))
    salts = mix64(
        np.arange(1, repetitions + 1, dtype=np.uint64) + np.uint64(seed << 32)
    )
    strata = np.arange(SAMPLED_STEPS, dtype=np.uint64)[:, None]
    n_steps = np.uint64(2 * length)
    steps = (strata * n_steps + mix64(salts + strata) % n_steps) // np.uint64(
        SAMPLED_STEPS
    )

    random_bits = words ^ salts[:, None]
    row_offsets = np.arange(repetitions)[:, None] * len(words)
    positions = row_offsets + starts
    sampled_positions = np.empty((SAMPLED_STEPS, *positions.shape), np.intp)
    samples_by_step = defaultdict(list)
    for (stratum, repetition), step in np.ndenumerate(steps):
        samples_by_step[int(step)].append((stratum, repetition))
    for step in range(2 * length):
        if step % 64 == 0:
            random_bits = mix64(random_bits)
        for stratum, repetition in samples_by_step[step]:
            sampled_positions[stratum, repetition] = positions[repetition]
        # Each step uses its own bit, so fetch only the byte that contains it.
        if step % 8 == 0:
            step_bits = (random_bits >> np.uint64(step % 64)).astype(np.uint8)
        positions += step_bits.take(positions, mode="clip") & (1 << step % 8) != 0
    sampled_positions -= row_offsets
    sampled_words = words.take(sampled_positions, mode="clip") * (
        sampled_positions < starts + length
    )
    return combine_hashes(sampled_words) ^ salts[:, None]


def estimate_repetitions(recall: float, length: int, n_edits: int, seed: int) -> int:
    """Estimate the LSH repetitions needed to reach ``recall`` with ``n_edits`` random edits.

    Early edits misalign walks for longer than late ones, so the collision probability is estimated
    separately for each trial.
    """
    rng = np.random.default_rng([seed, length])
    originals, copies = rng.integers(1, 1 << 63, (2, _TRIALS, length), np.uint64)
    for original, copy in zip(originals, copies):
        words = list(original)
        positions = rng.permutation(length)[:n_edits]
        for pos, draw in zip(sorted(positions, reverse=True), rng.random(n_edits)):
            should_insert = draw < 2 / 3
            should_delete = draw > 1 / 3
            words[pos : pos + should_delete] = [~original[pos]] * int(should_insert)
        copy[: len(words)] = words[:length]
    starts = np.arange(_TRIALS) * length
    original_keys = compute_window_keys(
        originals.ravel(), starts, length, _TRIAL_WALKS, seed
    )
    edited_keys = compute_window_keys(
        copies.ravel(), starts, length, _TRIAL_WALKS, seed
    )
    miss_rates = 1 - np.maximum(
        np.mean(original_keys == edited_keys, axis=0), 1 / _TRIAL_WALKS
    )
    return next(n for n in count(1) if np.mean(miss_rates**n) <= 1 - recall)


def find_closest_passage(
    pattern: Sequence[int], words: Sequence[int]
) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the span of ``words`` closest to ``pattern``."""
    distance, end = _find_best_match_end(pattern, words)
    _, length = _find_best_match_end(pattern[::-1], words[:end][::-1])
    return distance, end - length, end


def _find_best_match_end(
    pattern: Sequence[int], words: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``words``.

    Uses Myers, "A fast bit-vector algorithm for approximate string matching" (1999).
    """
    pattern_masks: dict[int, int] = {}
    for pos, word in enumerate(pattern):
        pattern_masks[word] = pattern_masks.get(word, 0) | 1 << pos
    last_bit = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        match_mask = pattern_masks.get(word, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        best = min(best, (distance, end))
    return best
