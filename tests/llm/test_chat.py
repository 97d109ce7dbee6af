"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gustline.llm.chat import (
    ChatTemplate,
    audit_formatting,
    format_conversations,
    load_tokenizer,
    build_span_mask,
)
from tests.llm.corpus import TextGenerator
from tests.support import assert_same_rows, to_sorted_tuples

TEMPLATE = ChatTemplate()
ADVERSARIAL_FRAGMENTS = [
    *TEMPLATE.markers,
    "<|endoftext|>",
    "<",
    "\\",
    "turn>",
    "/",
    "\n",
    " ",
    "😀",
    "é",
    "a",
]
TEXTS = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=8).map("".join)
VOCABULARIES = [
    "byte_bpe_50k.tiktoken",
    "byte_bpe_multi_50k.tiktoken",
    "byte_bpe_50k.json",
]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def create_turns_df(spark, records):
    return spark.createDataFrame(
        records, "conv_id long, turn long, role string, text string"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=4))
def test_turns_round_trip_without_marker_injection(turns):
    text, spans = TEMPLATE.render(turns)
    assert TEMPLATE.parse(text) == turns
    assert [TEMPLATE.unescape(text[start:end]) for start, end in spans] == [
        content for _, content in turns
    ]
    assert all(text.count(marker) == len(turns) for marker in TEMPLATE.markers)
    assert "<|endoftext|>" not in text


def test_span_mask_includes_all_overlapping_tokens():
    # The third and fourth tokens are bytes of the same character.
    starts = np.array([0, 2, 5, 5, 6, 9])
    ends = np.array([2, 5, 6, 6, 9, 12])
    assert build_span_mask(starts, ends, [(1, 1), (5, 6), (10, 11)]).tolist() == [
        0,
        0,
        1,
        1,
        0,
        1,
    ]


def test_offsets_from_token_lengths_match_tokenizer_offsets():
    generator = TextGenerator(24)
    fragments = [
        *ADVERSARIAL_FRAGMENTS,
        "漢字",
        "  ",
        "\n\n",
        "it's",
        "12",
        "\u00a0",
        "\0",
    ]
    texts = ["".join(generator.choices(fragments, k=n % 40)) for n in range(400)]
    actual = load_tokenizer(TEMPLATE).encode(texts)
    expected = load_tokenizer(TEMPLATE, vocabulary("byte_bpe_50k.json")).encode(texts)
    for name, column in vars(actual).items():
        assert column.tolist() == getattr(expected, name).tolist()


@pytest.mark.parametrize("character", [" ", "a", "=", "漢"])
def test_encodes_long_character_runs_without_truncation(character):
    text = character * 1_200_000 + "1"
    tokenizer = load_tokenizer(TEMPLATE)
    tokens = tokenizer.encode([text])
    assert tokens.ends[-1] == len(text)
    assert sha256(tokenizer.decode(tokens.ids.tolist())) == sha256(text)


@pytest.mark.parametrize("learn_turn_end", [False, True])
@pytest.mark.parametrize("name", VOCABULARIES)
def test_loss_mask_selects_only_assistant_responses(spark, name, learn_turn_end):
    generator = TextGenerator(25)
    tokenizer = load_tokenizer(TEMPLATE, vocabulary(name))
    turns = [
        (
            generator.choice(["system", "user", "assistant"]),
            "".join(generator.choices(ADVERSARIAL_FRAGMENTS, k=n % 9)),
        )
        for n in range(200)
    ]
    records = [(n // 10, n, *turn) for n, turn in enumerate(turns)]
    shuffled_df = create_turns_df(spark, generator.sample(records, len(records)))
    rows = format_conversations(
        shuffled_df, tokenizer_path=vocabulary(name), learn_turn_end=learn_turn_end
    ).collect()
    assert len(rows) == 20
    for row in rows:
        conversation = turns[row.conv_id * 10 :][:10]
        assert TEMPLATE.parse(tokenizer.decode(row.input_ids)) == conversation
        loss_tokens = [
            token for token, in_loss in zip(row.input_ids, row.loss_mask) if in_loss
        ]
        suffix = TEMPLATE.turn_end * learn_turn_end
        responses = [
            TEMPLATE.escape(text) + suffix
            for role, text in conversation
            if role == "assistant"
        ]
        assert tokenizer.decode(loss_tokens) == "".join(responses)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = TextGenerator(26).text(60_000)
    records = [
        (1, None, "assistant", "last"),
        (1, 0, "user", None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (2, 0, "assistant", long_text),
        (None, 0, None, "who"),
    ]
    responses = "".join(f"assistant\n{text}\n" for text in ["a", "a", "b", "last"])
    audit_df = audit_formatting(
        create_turns_df(spark, records).withColumn("part", lit("mine"))
    )
    assert to_sorted_tuples(
        audit_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ) == [
        (1, 5, sha256(f"user\n\n{responses}"), 7, sha256("aablast")),
        (2, 1, sha256(f"assistant\n{long_text}\n"), len(long_text), sha256(long_text)),
        (None, 1, sha256("\nwho\n"), 0, sha256("")),
    ]
    assert audit_formatting(create_turns_df(spark, [])).isEmpty()


def test_replaces_invalid_utf8_bytes(spark):
    turns_df = spark.sql(
        "SELECT 'a' AS conv_id, 0 AS turn, 'assistant' AS role, string(X'6FFF') text"
    )
    assert to_sorted_tuples(audit_formatting(turns_df), "conv_id", "loss_sha256") == [
        ("a", sha256("o\ufffd"))
    ]


def test_splits_large_conversation_into_parts_without_data_loss(spark):
    records = [
        (n % 3 and n, n, ["user", "assistant"][n % 2], f"turn {n} ") for n in range(600)
    ]
    turns_df = create_turns_df(spark, records)
    parts_df = format_conversations(turns_df, turns_per_part=60).filter("conv_id = 0")
    assert to_sorted_tuples(parts_df, "part", "n_turns") == [
        (part, 20) for part in range(10)
    ]
    assert_same_rows(
        audit_formatting(turns_df, turns_per_part=60), audit_formatting(turns_df)
    )


def test_rejects_templates_vulnerable_to_marker_injection():
    unsafe_settings = [
        {"turn_start": "###"},
        {"turn_end": "<turn>"},
        {"text_start": "\n"},
    ]
    for settings in (*unsafe_settings, {"turn_end": "<turn>end"}):
        with pytest.raises(ValueError):
            ChatTemplate(**settings)
    with pytest.raises(ValueError, match="endoftext"):
        load_tokenizer(ChatTemplate(reserved=()))
