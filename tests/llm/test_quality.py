"""Test quality metrics against reference SQL, and each rule on synthetic text that violates it."""

import re

import duckdb
import pyarrow.parquet as pq
import pytest

from gustline.llm.quality import (
    BASE_MEASURES_SQL,
    COUNT_METRICS,
    QualityRule,
    assess_quality,
)
from gustline.llm.queries import document_quality
from tests.llm.corpus import (
    TextGenerator,
    collect_sorted_by_id,
    make_numbered_documents,
    table,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    to_sorted_tuples,
)

BASE_COLUMNS = ["doc_id", *COUNT_METRICS, "base_failed"]


def compute_base_metrics(documents):
    with duckdb.connect() as connection:
        return (
            connection.register("documents", documents)
            .sql(BASE_MEASURES_SQL)
            .to_arrow_table()
        )


def generate_prose(generator, n_words):
    return " ".join(
        word if n % 6 else "the" for n, word in enumerate(generator.words(n_words))
    )


def test_document_quality_matches_reference_sql(spark):
    result_df = document_quality(spark, data_dir("sf0.01"))
    assert not re.search("Exchange|Python|Generate", get_physical_plan(result_df))
    expected = compute_base_metrics(
        pq.read_table(f"{data_dir('sf0.01')}/documents.parquet")
    )
    assert_same_rows(result_df.select(BASE_COLUMNS), expected)


def test_metrics_match_reference_sql_for_special_characters(spark):
    generator, fragments = TextGenerator(18), [
        "a",
        "b",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "#",
        "😀",
        "\x0b",
    ]
    texts = [
        None,
        "",
        *("".join(generator.choices(fragments, k=size)) for size in range(300)),
    ]
    result_df = assess_quality(make_numbered_documents(spark, texts)).select(
        BASE_COLUMNS
    )
    assert_same_rows(result_df, compute_base_metrics(table(enumerate(texts))))


def test_count_metrics_match_hand_computed_values(spark):
    result_df = assess_quality(
        make_numbered_documents(spark, ["a b c\n \n \na b c\n#d <e>", "x x x x", None])
    )
    assert to_sorted_tuples(result_df, "doc_id", *COUNT_METRICS, "kept") == [
        (0, 8, 11, 3, 1, 6, False),
        (1, 4, 4, 0, 0, 4, False),
        (2, 0, 0, 0, 0, 0, False),
    ]


def test_reports_failed_rule_for_each_violation(spark):
    generator = TextGenerator(19)
    texts = {
        "": generate_prose(generator, 50),
        "n_words": generate_prose(generator, 49),
        "repeat_word_ratio": (generate_prose(generator, 30) + " ") * 2,
        "symbol_ratio": generate_prose(generator, 60).replace("the", "the #"),
        "upper_case_ratio": generate_prose(generator, 60).upper(),
        "stop_word_ratio": generator.text(60),
        "bullet_line_ratio": "\n".join(
            f"- {generate_prose(generator, 12)}" for _ in range(6)
        ),
        "ellipsis_line_ratio": "\n".join(
            f"{generate_prose(generator, 12)}..." for _ in range(6)
        ),
    }
    rows = collect_sorted_by_id(
        assess_quality(make_numbered_documents(spark, texts.values()))
    )
    assert [(row.failed_rules, row.kept) for row in rows] == [
        (name, not name) for name in texts
    ]


def test_custom_rules_replace_default_thresholds(spark):
    docs = make_numbered_documents(
        spark, [TextGenerator(20).text(60), TextGenerator(20).text(61)]
    )
    assert [
        row.kept
        for row in collect_sorted_by_id(
            assess_quality(docs, [QualityRule("n_words", most=60)])
        )
    ] == [1, 0]
    with pytest.raises(ValueError, match="unknown measure"):
        QualityRule("beauty", least=1)
