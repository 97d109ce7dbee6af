"""Convert conversations to token sequences with a loss mask over the assistant's text.

Each conversation is rendered and then encoded once, so its tokens match what the model will see.
Turn spans are recorded during rendering and mapped to token offsets by binary search. Template
markers are standalone tokens, so no token crosses a span boundary.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise, permutations
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.llm.tokens import Encoder, compute_offsets, load_encoder
from gustline.llm.words import batch_texts
from gustline.operators.joins import broadcast_if_small
from gustline.session import materialize

TURNS_PER_PART = 4096

_FORMATTED_SCHEMA = """part long, n_turns long, text string, input_ids array<int>,
    loss_mask array<boolean>, token_starts array<int>, token_ends array<int>"""
_DIGEST_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_tokens long, loss_tokens long"""
_DIGEST_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit a turn's role and text, plus other ``reserved`` control strings.

    Control strings in a role or text are escaped with a backslash after their first character, and
    backslashes are doubled. Content is thus never mistaken for a marker and can always be restored.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<|startoftext|>")

    def __post_init__(self) -> None:
        controls = (*self.markers, *self.reserved)
        if len(set(self.markers)) < 3 or any(
            len(text) < 2 or "\\" in text for text in controls
        ):
            raise ValueError(
                "control strings must differ, have two characters and no backslash"
            )
        if any(
            marker[0] in other[1:] for marker in self.markers for other in self.markers
        ):
            raise ValueError(
                "the first character of a marker must not occur inside any marker"
            )
        if any(
            marker.startswith(other) for marker, other in permutations(self.markers, 2)
        ):
            raise ValueError("a marker must not begin with another")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        controls = (*self.markers, *self.reserved)
        if "\\" not in text and not any(control in text for control in controls):
            return text
        start_pattern = "|".join(
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls
        )
        return re.sub(rf"\\|{start_pattern}", r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text) if "\\" in text else text

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, text)`` turns, returning the string and the span of each turn's text."""
        parts, spans, length = [], [], 0
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.text_start
            body = self.escape(text)
            parts += [header, body, self.turn_end]
            spans.append((length + len(header), length + len(header) + len(body)))
            length = spans[-1][1] + len(self.turn_end)
        return "".join(parts), spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a string produced by ``render`` back into ``(role, text)`` turns."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in rendered.split(self.turn_end)[:-1]
        )
        split_turns = (turn.partition(self.text_start) for turn in turns)
        return [
            (self.unescape(role), self.unescape(text)) for role, _, text in split_turns
        ]


@dataclass(frozen=True)
class _RenderedPart:
    """A rendered conversation part and the text spans that contribute to the loss."""

    conv_id: object
    part: int
    n_turns: int
    text: str
    learned: list[tuple[int, int]]


@dataclass(frozen=True)
class _MaskedPart:
    """A formatted part and the text spans recovered from its loss mask."""

    conv_id: object
    text: str
    learned: list[tuple[int, int]]
    n_tokens: int
    loss_tokens: int


def load_tokenizer(template: ChatTemplate, path: str | None = None) -> Encoder:
    """Load a tokenizer with the template's markers. The template must escape all special tokens."""
    encoder = load_encoder(template.markers, path)
    if unreserved := encoder.special - {*template.markers, *template.reserved}:
        raise ValueError(f"the template must reserve {sorted(unreserved)}")
    return encoder


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    loss_roles: Collection[str] = ("assistant",),
    learn_turn_end: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build one training row per conversation from ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row has ``n_turns``, the rendered ``text``, and per-token ids, ``loss_mask`` and offsets.
    The mask covers the text of ``loss_roles`` turns, plus their end markers if ``learn_turn_end``
    is set. To bound row and task size, a new row (the next ``part``) starts every
    ``turns_per_part`` turn numbers. Concatenating the parts in order gives the exact conversation.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows count as separate turns, rows with a null ``conv_id`` form one
    conversation, invalid UTF-8 is replaced with U+FFFD, and other columns are ignored.
    ``tokenizer_path`` points to a ``.tiktoken`` ranks file or a ``tokenizers`` file.
    """
    tokenizer = load_tokenizer(template, tokenizer_path)
    suffix_length = len(template.turn_end) if learn_turn_end else 0
    schema, arrow_schema = _build_keyed_schema(turns, _FORMATTED_SCHEMA)

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[_RenderedPart]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key, group in groupby(rows, itemgetter(0, 1)):
            messages = [(role, text) for *_, role, text in group]
            text, spans = template.render(messages)
            loss_spans = (
                span for span, (role, _) in zip(spans, messages) if role in loss_roles
            )
            yield _RenderedPart(
                *key,
                len(messages),
                text,
                [(a, b + suffix_length) for a, b in loss_spans],
            )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in batch_texts(
            render_parts(batches), length=lambda part: len(part.text)
        ):
            yield pa.record_batch(_encode_parts(parts, tokenizer), schema=arrow_schema)

    return (
        turns.select(
            "conv_id",
            _part_index(turns_per_part),
            "turn",
            expr("coalesce(make_valid_utf8(string(role)), '') AS role"),
            expr("coalesce(make_valid_utf8(string(text)), '') AS text"),
        )
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", "turn", "role", "text")
        .drop("turn")
        .mapInArrow(format_batches, schema)
    )


def build_span_mask(
    starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return a mask of tokens that overlap any span. Token offsets and ``spans`` must be sorted."""
    span_starts, span_ends = (
        np.array([(a, b) for a, b in spans if a < b], np.int64).reshape(-1, 2).T
    )
    mask = np.zeros(len(starts), bool)
    for first, end in zip(
        np.searchsorted(ends, span_starts, "right"), np.searchsorted(starts, span_ends)
    ):
        mask[first:end] = True
    return mask


def audit_formatting(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format and re-parse each conversation, returning digests that reveal lost or leaked text.

    ``turns_sha256`` hashes the role and text, each followed by a newline, of every turn parsed from
    the rendered text. ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the loss
    mask. Only multi-part conversations are shuffled again, and they are hashed incrementally.
    """

    def format_subset(how: str) -> DataFrame:
        subset = turns.join(
            broadcast_if_small(multipart_ids), expr("conv_id <=> long_id"), how
        )
        return format_conversations(
            subset, template, tokenizer_path, turns_per_part=turns_per_part
        )

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masked_parts = (part for batch in batches for part in _iter_masked_parts(batch))
        conversations = groupby(masked_parts, attrgetter("conv_id"))
        results = (
            (conv_id, *_compute_digests(parts, template))
            for conv_id, parts in conversations
        )
        while chunk := list(islice(results, _DIGEST_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    schema, arrow_schema = _build_keyed_schema(turns, _DIGEST_SCHEMA)
    turns = turns.select("conv_id", "turn", "role", "text")
    part = _part_index(turns_per_part)
    multipart_flags = turns.groupBy(col("conv_id").alias("long_id")).agg(
        (F.min(part) < F.max(part)).alias("is_long")
    )
    multipart_ids = materialize(multipart_flags.where("is_long"))
    parts = format_subset("left_anti")
    if not multipart_ids.isEmpty():
        repartitioned = format_subset("left_semi").repartition("conv_id")
        parts = parts.union(repartitioned.sortWithinPartitions("conv_id", "part"))
    return parts.drop("input_ids").mapInArrow(digest_batches, schema)


def _part_index(turns_per_part: int) -> Column:
    return expr(f"coalesce(bigint(turn) div {turns_per_part:d}, {2**63 - 1})").alias(
        "part"
    )


def _build_keyed_schema(
    turns: DataFrame, columns_ddl: str
) -> tuple[StructType, pa.Schema]:
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(columns_ddl)])
    return schema, to_arrow_schema(schema)


def _encode_parts(parts: list[_RenderedPart], tokenizer: Encoder) -> list:
    """Tokenize the rendered parts and return the output columns."""
    *keys, texts = zip(*map(attrgetter("conv_id", "part", "n_turns", "text"), parts))
    tokens = tokenizer.encode(texts)
    part_offsets = compute_offsets(texts)[:-1].tolist()
    spans = [
        (offset + a, offset + b)
        for offset, part in zip(part_offsets, parts)
        for a, b in part.learned
    ]
    mask = build_span_mask(tokens.starts, tokens.ends, spans)
    base_offsets = np.repeat(part_offsets, np.diff(tokens.bounds))
    ids, starts, ends = map(
        np.int32, (tokens.ids, tokens.starts - base_offsets, tokens.ends - base_offsets)
    )
    bounds = np.int32(tokens.bounds)
    return [
        *keys,
        texts,
        *(pa.ListArray.from_arrays(bounds, v) for v in (ids, mask, starts, ends)),
    ]


def _iter_masked_parts(batch: pa.RecordBatch) -> Iterator[_MaskedPart]:
    """Yield each row with the text spans covered by its loss mask.

    Every row starts with a marker excluded from the loss, so no run of the mask spans two rows.
    """
    mask, starts, ends = (
        batch[name].flatten().to_numpy(zero_copy_only=False)
        for name in ("loss_mask", "token_starts", "token_ends")
    )
    n_tokens = batch["loss_mask"].value_lengths().to_pylist()
    run_starts, run_ends = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    spans = list(zip(starts[run_starts].tolist(), ends[run_ends - 1].tolist()))
    run_lengths = (run_ends - run_starts).tolist()
    run_ranges = pairwise(
        np.searchsorted(run_starts, np.cumsum([0, *n_tokens])).tolist()
    )
    rows = zip(
        batch["conv_id"].to_pylist(), batch["text"].to_pylist(), n_tokens, run_ranges
    )
    for conv_id, text, count, (a, b) in rows:
        yield _MaskedPart(conv_id, text, spans[a:b], count, sum(run_lengths[a:b]))


def _compute_digests(parts: Iterable[_MaskedPart], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = n_tokens = loss_tokens = 0
    for part in parts:
        for role, text in template.parse(part.text):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for start, end in part.learned:
            loss_text = template.unescape(part.text[start:end])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        n_chars += len(part.text)
        n_tokens += part.n_tokens
        loss_tokens += part.loss_tokens
    sizes = n_chars, n_tokens, loss_tokens
    return n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), *sizes
