"""Test suffix array construction and line deduplication against pure Python references."""

import os
from collections import Counter
from itertools import pairwise

import pytest

from gustline.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from gustline.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    TextGenerator,
    collect_sorted_by_id,
    make_documents,
    make_numbered_documents,
)
from tests.support import to_sorted_tuples


def reference_deduplicate_lines(texts, min_chars, min_lines, min_occurrences=3):
    def iter_runs(lines):
        for start in range(len(lines)):
            for end in range(start + min_lines, len(lines) + 1):
                yield start, tuple(lines[start:end])

    run_counts = Counter(
        run for text in texts for _, run in iter_runs(text.split("\n"))
    )
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        for start, run in iter_runs(lines):
            is_long = sum(len(line) + 1 for line in run) >= min_chars
            is_boilerplate = (
                run_counts[run] >= min_occurrences and len(" ".join(run).split()) > 1
            )
            if run in seen and (is_long or is_boilerplate):
                removed.update(range(start, start + len(run)))
            seen.add(run)
        results.append(
            "\n".join(line for n, line in enumerate(lines) if n not in removed)
        )
    return results


def test_suffix_and_lcp_arrays_match_reference(spark):
    generator = TextGenerator(9)
    sequences = [
        generator.choices([0, 1], k=generator.randint(1, 25)) for _ in range(12)
    ] + [[1] * 21]
    suffixes = [
        sequence[start:] for sequence in sequences for start in range(len(sequence))
    ]
    symbols = [
        (position, suffix[0], len(suffix)) for position, suffix in enumerate(suffixes)
    ]
    suffix_array_df = build_suffix_array(
        spark.createDataFrame(symbols, "place long, symbol long, remaining long")
    )
    expected_order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    assert to_sorted_tuples(suffix_array_df, "slot", "place") == list(
        enumerate(expected_order)
    )
    lcp_lengths = (
        len(os.path.commonprefix([suffixes[a], suffixes[b]]))
        for a, b in pairwise(expected_order)
    )
    expected_lcp = [
        (rank, length) for rank, length in enumerate(lcp_lengths, 1) if length
    ]
    assert (
        to_sorted_tuples(build_lcp_array(suffix_array_df), "slot", "common")
        == expected_lcp
    )


@pytest.mark.parametrize("min_chars, min_lines", [(50, 1), (1, 3)])
def test_removes_only_later_occurrences_of_repeated_runs(spark, min_chars, min_lines):
    generator = TextGenerator(10)
    common_lines = ["", "ok", *(generator.text(count) for count in (1, 2, 3, 5, 12))]

    def generate_line():
        return (
            generator.choice(common_lines)
            if generator.random() < 0.85
            else generator.text(9)
        )

    texts = [
        "\n".join(generate_line() for _ in range(generator.randint(1, 14)))
        for _ in range(80)
    ]
    texts += [texts[3], "ok\n" * 60]
    rows = collect_sorted_by_id(
        remove_repeated_lines(
            make_numbered_documents(spark, texts), min_chars, min_lines
        )
    )
    assert [row.text for row in rows] == reference_deduplicate_lines(
        texts, min_chars, min_lines
    )
    for row, text in zip(rows, texts):
        assert row.n_removed_lines == sum(run.n_lines for run in row.removed_runs)
        assert not row.text or row.n_removed_lines == text.count("\n") - row.text.count(
            "\n"
        )


@pytest.mark.parametrize("deduplicate", [remove_repeated_lines, drop_repeated_lines])
def test_keeps_short_boilerplate_footer_only_in_first_document(spark, deduplicate):
    # Map each synthetic footer to the number of documents that contain it.
    boilerplate = {
        "All rights reserved.": 40,
        "Read on": 3,
        "Home\n\nHelp": 5,
        "版权所有": 5,
    }
    non_boilerplate = {"": 40, " \t": 40, "Yes.": 40, "\nNo.\n": 40, "So it goes.": 2}
    generator = TextGenerator(12)
    texts = []
    expected = []
    for footer, count in (boilerplate | non_boilerplate).items():
        for copy_index in range(count):
            body = generator.text(9)
            texts.append(f"{body}\n{footer}")
            expected.append(body if copy_index and footer in boilerplate else texts[-1])
    assert [
        row.text
        for row in collect_sorted_by_id(
            deduplicate(make_numbered_documents(spark, texts))
        )
    ] == expected


def test_drops_only_documents_emptied_by_deduplication(spark):
    long_line = TextGenerator(11).text(20)
    records = [
        (None, f"own\n{long_line}"),
        (1, long_line),
        (1, long_line),
        (2, f"{long_line}\n "),
        (3, None),
        (4, ""),
    ]
    assert to_sorted_tuples(
        drop_repeated_lines(make_documents(spark, records)), "doc_id", "text"
    ) == [
        (1, long_line),
        (1, long_line),
        (3, None),
        (4, ""),
        (None, "own"),
    ]


def test_removes_full_duplicate_when_prefix_doubling_stops_after_one_pass(spark):
    lines = [letter * 7 for letter in "abcdefgh"]
    full_text = "\n".join(lines)
    suffix = "\n".join(lines[1:])
    result_df = remove_repeated_lines(
        make_numbered_documents(spark, [full_text, suffix, full_text])
    )
    expected = [(0, full_text, 8), (1, "", 7), (2, "", 8)]
    assert to_sorted_tuples(result_df, "doc_id", "text", "longest_repeat") == expected
