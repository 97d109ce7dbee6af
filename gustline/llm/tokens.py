"""Tokenize texts with a pretrained vocabulary and compute each token's character offsets."""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for byte-level BPE. Whitespace is matched up to 65,536 characters at a
# time, because a lookahead after a much longer run overflows the regex engine's stack.
SPLIT_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s{1,65536}(?!\S)|\s+"
# Special token assigned the first id after the BPE ranks.
END_OF_TEXT = "<|endoftext|>"


@dataclass(frozen=True)
class TokenBatch:
    """Tokens for a batch of texts. The tokens of text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are code point offsets into the concatenated texts. A token containing
    only some of a character's bytes spans that whole character.
    """

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TiktokenEncoder:
    """Encoder backed by a ``.tiktoken`` file of BPE ranks.

    The tokens cover every byte of a text, so offsets are cumulative sums of token lengths.
    """

    def __init__(self, path: str, special_tokens: Sequence[str]) -> None:
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        special_names = dict.fromkeys([END_OF_TEXT, *special_tokens])
        special_ids = {
            name: rank
            for rank, name in enumerate(special_names, max(ranks.values()) + 1)
        }
        self.special = set(special_ids)
        self._encoding = tiktoken.Encoding(
            Path(path).stem,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )
        # Indexed by token id: how many characters start in the token, and how many it overlaps.
        self._begun, self._touched = np.zeros((2, self._encoding.n_vocab), np.int32)
        for token, rank in (
            *ranks.items(),
            *((s.encode(), n) for s, n in special_ids.items()),
        ):
            is_char_start = [byte & 0xC0 != 0x80 for byte in token]
            self._begun[rank], self._touched[rank] = sum(is_char_start), 1 + sum(
                is_char_start[1:]
            )

    def encode(self, texts: Sequence[str]) -> TokenBatch:
        encoded = [
            self._encoding.encode_to_numpy(text, allowed_special="all")
            for text in texts
        ]
        ids = np.concatenate(encoded)
        ends = np.cumsum(self._begun.take(ids))
        return TokenBatch(
            ids, ends - self._touched.take(ids), ends, compute_offsets(encoded)
        )

    def decode(self, ids: Sequence[int]) -> str:
        return self._encoding.decode(ids)


class HuggingFaceEncoder:
    """Encoder backed by any ``tokenizers`` file. That library provides offsets but is slower."""

    def __init__(self, path: str, special_tokens: Sequence[str]) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the post-processor, which may trim whitespace from the offsets.
        self._tokenizer.post_processor = None
        self._tokenizer.add_special_tokens(list(special_tokens))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.special = {token.content for token in added_tokens if token.special}

    def encode(self, texts: Sequence[str]) -> TokenBatch:
        encodings = [
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        ]
        offsets = (
            np.array(encoding.offsets, np.int64).reshape(-1, 2)
            for encoding in encodings
        )
        starts, ends = np.concatenate(
            list(map(np.add, offsets, compute_offsets(texts)))
        ).T
        ids = np.concatenate(
            [np.array(encoding.ids, np.uint32) for encoding in encodings]
        )
        return TokenBatch(ids, starts, ends, compute_offsets(encodings))

    def decode(self, ids: Sequence[int]) -> str:
        return self._tokenizer.decode(ids, skip_special_tokens=False)


Encoder = TiktokenEncoder | HuggingFaceEncoder


def load_encoder(special_tokens: Sequence[str], path: str | None = None) -> Encoder:
    """Load a vocabulary, by default from ``TOKENIZER_DIR``, and add ``special_tokens`` to it.

    The file is read on the driver and serialized with the tasks, so executors need no local copy.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return (TiktokenEncoder if path.endswith(".tiktoken") else HuggingFaceEncoder)(
        path, special_tokens
    )


def compute_offsets(sequences: Sequence[Sequence]) -> np.ndarray:
    """Return each sequence's start offset after concatenation, followed by the total length."""
    return np.cumsum([0, *map(len, sequences)])
