"""Test every document operator with empty input, edge-case rows and conflicting column names."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from gustline.llm.decontamination import drop_contaminated, find_contamination
from gustline.llm.language import fit_language_model, identify_languages, keep_languages
from gustline.llm.licences import fit_licence_model, scan_licences
from gustline.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from gustline.llm.mixing import MixTarget, mix_sources
from gustline.llm.near_dedup import drop_near_duplicates
from gustline.llm.quality import assess_quality
from tests.llm.corpus import TextGenerator, make_documents
from tests.support import values

WRITER = TextGenerator(1)
DUPLICATE_ROW = (3, WRITER.text(60), "aa", "web")
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "aa", "web"),
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    (4, WRITER.text(150_000), "aa", None),
    (5, WRITER.text(60), None, "web"),
    (5, WRITER.text(60) + " \x00 😀", "aa", "web"),
    (None, WRITER.text(60), "aa", "web"),
]
ALL_IDS = [1, 2, 3, 3, 4, 5, 5, None]
NON_EMPTY_TEXT_IDS = [3, 3, 4, 5, 5, None]
# Names that the operators use for intermediate columns, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row result document key salt lot block runs repeat line stratum a.b x`y".split()
)


def create_benchmark_df(docs):
    return docs.sparkSession.createDataFrame(
        [(1, "a b c d e f g h")], "item_id long, text string"
    )


OPERATORS = {
    "identify_languages": (
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        ALL_IDS,
    ),
    "keep_languages": (
        lambda docs: keep_languages(docs, fit_language_model(docs)),
        NON_EMPTY_TEXT_IDS,
    ),
    "scan_licences": (
        lambda docs: scan_licences(docs, fit_licence_model(docs)),
        ALL_IDS,
    ),
    "assess_quality": (assess_quality, ALL_IDS),
    "find_contamination": (
        lambda docs: find_contamination(docs, create_benchmark_df(docs)),
        ALL_IDS,
    ),
    "drop_contaminated": (
        lambda docs: drop_contaminated(docs, create_benchmark_df(docs)),
        ALL_IDS,
    ),
    "remove_repeated_lines": (remove_repeated_lines, ALL_IDS),
    "drop_repeated_lines": (drop_repeated_lines, ALL_IDS),
    "drop_near_duplicates": (drop_near_duplicates, [1, 3, 4, 5, 5, None]),
    "mix_sources": (
        lambda docs: mix_sources(docs, MixTarget(0, corpus_share=1)),
        NON_EMPTY_TEXT_IDS,
    ),
}


@pytest.fixture(scope="module")
def results(spark):
    edge_case_df = make_documents(spark, EDGE_CASE_ROWS).select(
        "*", *(lit("mine").alias(c) for c in CONFLICTING_COLUMN_NAMES)
    )
    inputs = {"odd": edge_case_df, "empty": make_documents(spark, [])}
    with ThreadPoolExecutor(6) as pool:
        return {
            (name, kind): pool.submit(
                lambda operator=operator, docs=docs: operator(docs).toArrow()
            )
            for name, (operator, _) in OPERATORS.items()
            for kind, docs in inputs.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_cases_return_expected_ids_and_preserve_extra_columns(results, name):
    result = results[name, "odd"].result()
    assert values(result, "doc_id") == OPERATORS[name][1]
    assert all(
        set(result[column].to_pylist()) == {"mine"}
        for column in CONFLICTING_COLUMN_NAMES
    )
    assert len(set(result.column_names)) == result.num_columns


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows_and_same_columns(results, name):
    empty_result, edge_case_result = (
        results[name, kind].result() for kind in ("empty", "odd")
    )
    assert empty_result.num_rows == 0
    assert empty_result.column_names == [
        column
        for column in edge_case_result.column_names
        if column not in CONFLICTING_COLUMN_NAMES
    ]


@pytest.mark.parametrize(
    "name", ["assess_quality", "find_contamination", "identify_languages"]
)
def test_overwrites_existing_output_columns(spark, results, name):
    baseline = results[name, "empty"].result()
    stale_columns = [
        lit("stale").alias(column.upper()) for column in baseline.column_names[5:]
    ]
    result_df = OPERATORS[name][0](
        make_documents(spark, [DUPLICATE_ROW]).select("*", *stale_columns)
    )
    assert result_df.columns == baseline.column_names
    assert "stale" not in result_df.first()
