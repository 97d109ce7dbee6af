"""Rule-based quality filtering: a table of thresholds, compiled into built-in expressions.

The rules follow Rae et al., "Scaling language models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gustline.llm.frames import WORD_PATTERN, with_struct_fields

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it was for on with as be at by this are from have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas au sur
    el y los se del las por con no una su para es al lo
    """.split())

COUNT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each ratio to its (numerator, denominator) counts. A zero denominator yields null.
RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "non_letter_ratio": ("n_non_letters", "word_chars"),
    "upper_case_ratio": ("n_upper_case", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "dup_line_char_ratio": ("dup_line_chars", "line_chars"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds for one of the ``COUNT_METRICS`` or ``RATIO_METRICS``."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in (*COUNT_METRICS, *RATIO_METRICS):
            raise ValueError(f"unknown measure: {self.measure}")


BASE_RULES = (
    QualityRule("n_words", least=50),
    QualityRule("repeat_word_ratio", most=0.5),
)
PROSE_RULES = (
    QualityRule("mean_word_length", least=3, most=12),
    QualityRule("symbol_ratio", most=0.1),
    QualityRule("non_letter_ratio", most=0.3),
    QualityRule("upper_case_ratio", most=0.4),
    QualityRule("stop_word_ratio", least=0.04),
    QualityRule("dup_line_ratio", most=0.5),
    QualityRule("dup_line_char_ratio", most=0.3),
    QualityRule("bullet_line_ratio", most=0.9),
    QualityRule("ellipsis_line_ratio", most=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Compute quality metrics for each full ``text`` and apply the rules, without a shuffle or UDF.

    Adds ``COUNT_METRICS``, ``base_failed`` (any of ``BASE_RULES`` fails), ``kept`` (all of
    ``BASE_RULES`` and ``rules`` pass), the names of the ``failed_rules``, and ``RATIO_METRICS``.

    Words are delimited by spaces, tabs and line breaks, and blank lines are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words`` counts words
    covered by a trigram that occurs more than once in the text. A null or empty text has zero
    counts and null ratios, and fails only the length rule. Duplicate rows are evaluated
    independently.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    tokenized = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts_expr = _evaluate_once(
        tokenized,
        lambda parts: _counts(text, parts["words"], parts["lines"], stop_words),
    )
    return with_struct_fields(
        docs, _evaluate_once(counts_expr, lambda counts: _evaluate_rules(counts, rules))
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Catalyst may inline a named column in a per-word loop."""
    return transform(array(value), func)[0]


def _named_struct(fields: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_chars(strings: Column) -> Column:
        return length(concat_ws("", strings))

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": count_chars(words),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
        "n_upper_case": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(*stop_words))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "line_chars": count_chars(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "dup_line_chars": count_chars(lines) - count_chars(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"\A\s*+[-*•‣◦▪]\s"),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: right(line, lit(8)).rlike(r"(\.\.\.|…)\s*\z"))
        ),
    }
    return _named_struct({name: count.cast("long") for name, count in counts.items()})


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting by hash makes duplicates adjacent in O(n log n)."""

    def build_ngram(start: Column) -> Column:
        key = xxhash64(*(words[start + offset] for offset in range(REPEAT_WINDOW)))
        return _named_struct({"key": key, "start": start})

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_key, next_key = (
                get(sorted_ngrams, index + offset)["key"] for offset in (-1, 1)
            )
            return (ngram["key"] == prev_key) | (ngram["key"] == next_key)

        positions = transform(
            F.filter(sorted_ngrams, is_duplicate),
            lambda ngram: sequence(
                ngram["start"], ngram["start"] + (REPEAT_WINDOW - 1)
            ),
        )
        return size(array_distinct(flatten(positions)))

    ngrams = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_ngram)
    return when(
        size(words) > REPEAT_WINDOW,
        _evaluate_once(sort_array(ngrams), count_covered_words),
    ).otherwise(0)


def _evaluate_rules(counts_struct: Column, rules: Sequence[QualityRule]) -> Column:
    counts = {name: counts_struct[name] for name in COUNT_METRICS}
    ratios = {
        name: try_divide(counts_struct[num], counts_struct[den])
        for name, (num, den) in RATIO_METRICS.items()
    }
    metrics = counts | ratios

    def find_failed_rules(rule_set: Sequence[QualityRule]) -> Column:
        names = (
            when(~metrics[r.measure].between(r.least, r.most), r.measure)
            for r in rule_set
        )
        return array_compact(array(*names))

    failed_rules = find_failed_rules([*BASE_RULES, *rules])
    rule_results = {
        "base_failed": size(find_failed_rules(BASE_RULES)) > 0,
        "kept": size(failed_rules) == 0,
        "failed_rules": array_join(failed_rules, ","),
    }
    return _named_struct(counts | rule_results | ratios)


# Equivalent DuckDB SQL for the base metrics, run against a ``documents`` table.
BASE_MEASURES_SQL = r"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS whole,
            regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
            [line FOR line IN string_split(whole, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), placed AS (
        SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
    ), windows AS (
        SELECT doc_id, place,
            word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    ), repeated AS (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
        FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1)
    )
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN (
        SELECT doc_id, count(DISTINCT place) AS covered FROM repeated GROUP BY doc_id
    ) USING (doc_id)
"""
