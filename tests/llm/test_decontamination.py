"""Test benchmark decontamination against a reference edit distance, using synthetic data."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gustline.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from gustline.llm.edit_distance import find_closest_passage, estimate_repetitions
from tests.llm.corpus import (
    TextGenerator,
    collect_sorted_by_id,
    make_numbered_documents,
)
from tests.support import get_physical_plan, values


def edit_distance(pattern, words, anywhere=False):
    row = [0 if anywhere else column for column in range(len(words) + 1)]
    for row_index, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [row_index]
        for column, word in enumerate(words):
            row.append(
                min(
                    prev_row[column] + (word != pattern_word),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def create_benchmark_df(spark, texts):
    return make_numbered_documents(spark, texts).selectExpr("doc_id AS item_id", "text")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_closest_passage_matches_dynamic_programming_reference(pattern, words):
    distance, start, end = find_closest_passage(pattern, words)
    assert distance == edit_distance(pattern, words, anywhere=True)
    assert distance == edit_distance(pattern, words[start:end])


def test_meets_target_recall_at_max_edits_without_false_positives(spark):
    generator = TextGenerator(5)
    items = [generator.words(length) for length in (8, 14, 25, 40, 63, 64, 150)]
    texts, expected = [], {}
    for doc_id in range(700):
        item = items[doc_id % len(items)]
        edited_item = generator.edited(item, len(item) // 5 + (doc_id % 5 == 0))
        words = (
            generator.words(generator.choice([0, 30]))
            + edited_item
            + generator.words(generator.choice([0, 30]))
        )
        texts.append(" ".join(words))
        if (distance := edit_distance(item, words, anywhere=True)) <= len(item) // 5:
            expected[doc_id, doc_id % len(items)] = distance
    result_df = find_contamination(
        make_numbered_documents(spark, texts),
        create_benchmark_df(spark, map(" ".join, items)),
    )
    actual = {
        (row.doc_id, m.item_id): m.distance
        for row in result_df.collect()
        for m in row.matches
    }
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.99 * len(expected) > 500


@pytest.mark.parametrize("shard_chars", [1 << 20, 150])
def test_locates_matches_regardless_of_case_spacing_or_position(spark, shard_chars):
    generator = TextGenerator(6)
    first = "Maße " + generator.text(15)
    second = generator.text(20)
    first_upper = first.upper().replace(" ", ",\n")
    second_words = second.split()
    texts = [
        f"ß 😀 {generator.text(90_000)} {first_upper}",
        f"{second}. {first}! {second}",
        " ".join(second_words[:10]),
        " ".join(second_words[10:]),
        "too short to count",
        None,
    ]
    benchmark_df = create_benchmark_df(
        spark, [first, second, "too short to count", "", None]
    )
    result_df = find_contamination(
        make_numbered_documents(spark, texts),
        benchmark_df.union(benchmark_df),
        MatchSettings(),
        shard_chars,
    )
    actual = [
        [(m.item_id, r.text[m.start : m.end]) for m in r.matches]
        for r in collect_sorted_by_id(result_df)
    ]
    assert actual == [
        [(0, first_upper)],
        [(0, first), (1, second)],
        [],
        [],
        [(2, texts[4])],
        [],
    ]


def test_short_items_require_exact_match_within_one_document(spark):
    items = [
        " ".join(f"w{length}x{n}" for n in range(length)) for length in range(1, 8)
    ]
    texts, expected = [], []
    for item_id, item in enumerate(items):
        prefix, _, last_word = item.rpartition(" ")
        texts += [f"so, {item.upper()}? {item}", item, f"{item}s"]
        expected += [[(item_id, 0, 4, 4 + len(item))], [(item_id, 0, 0, len(item))], []]
        if prefix:
            texts += [prefix, last_word, f"{prefix} not {last_word}"]
            expected += [[], [], []]
    docs = make_numbered_documents(spark, texts)
    rows = collect_sorted_by_id(
        find_contamination(docs, create_benchmark_df(spark, items))
    )
    assert [list(map(tuple, row.matches)) for row in rows] == expected
    duplicate_item_rows = collect_sorted_by_id(
        find_contamination(docs, create_benchmark_df(spark, items * 2))
    )
    assert [row.n_items for row in duplicate_item_rows] == [
        2 * len(matches) for matches in expected
    ]
    clean_ids = values(
        drop_contaminated(docs, create_benchmark_df(spark, items)), "doc_id"
    )
    assert clean_ids == [
        doc_id for doc_id, matches in enumerate(expected) if not matches
    ]


def test_filter_avoids_shuffle_and_keeps_all_rows_for_empty_benchmark(spark):
    texts = [TextGenerator(7).text(30), TextGenerator(8).text(30)]
    clean_df = drop_contaminated(
        make_numbered_documents(spark, texts), create_benchmark_df(spark, texts[:1])
    )
    assert "Exchange" not in get_physical_plan(clean_df)
    assert values(clean_df, "doc_id") == [1]
    assert (
        drop_contaminated(
            make_numbered_documents(spark, texts), create_benchmark_df(spark, [])
        ).count()
        == 2
    )


def test_repetitions_increase_with_recall_and_edit_count():
    assert estimate_repetitions(0.99, 40, 0, seed=0) == 1
    assert estimate_repetitions(0.9, 40, 4, 0) < estimate_repetitions(0.99, 40, 4, 0)
    assert estimate_repetitions(0.99, 40, 4, 0) < estimate_repetitions(0.99, 40, 8, 0)
