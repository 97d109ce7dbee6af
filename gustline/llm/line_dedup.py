"""Deleting runs of lines that the corpus has had before, with built-in functions only.

Every line that occurs more than once gets an id. Other lines cannot be part of a repeat, so they
only cut the documents into sequences of ids. In the suffix array of those sequences, all places
where the same run begins form an interval, within which the common prefix is at least as long as
the run. Every place of an interval but the earliest is a later copy. The size of its interval
tells a short piece of boilerplate from a run that recurs by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from gustline.llm.frames import (
    WORD_PATTERN,
    with_row_index,
    pack_row,
    with_monotonic_id,
    with_group_totals,
)
from gustline.llm.suffix_array import build_lcp_array, build_suffix_array
from gustline.llm.words import SCRIPT_RANGES, UNSPACED_SCRIPTS
from gustline.session import materialize

LINE_DEDUP_COLUMNS = ("n_removed_lines", "longest_repeat", "removed_runs")

# Blank lines and a single word are no boilerplate, however often they occur.
_MIN_WORDS = 2
# In scripts that are written without spaces, each character is a word.
_UNSPACED_CHAR_RANGES = "".join(
    f"{chr(first)}-{chr(last)}"
    for name in UNSPACED_SCRIPTS
    for first, last in SCRIPT_RANGES[name]
)
_WORD_PATTERN = rf"[^\s{_UNSPACED_CHAR_RANGES}]+|[{_UNSPACED_CHAR_RANGES}]"

# The lines before, between and after the removed runs.
_DEDUPLICATED_TEXT_SQL = """
    transform(array(split(row.text, '\\n')), lines -> array_join(flatten(zip_with(
        array_prepend(transform(runs, run -> run.first_line + run.n_lines), 0),
        array_append(runs.first_line, size(lines)),
        (start, end) -> slice(lines, start + 1, end - start)
    )), '\\n'))[0]
"""


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 50, min_lines: int = 1, min_places: int = 3
) -> DataFrame:
    """Take out of each ``text`` every run of lines that also begins at an earlier place.

    Places are ordered by ``doc_id`` and line, so a run may also repeat within one document. A run
    counts if it has ``min_lines`` lines and ``min_chars`` characters, one per line end included.
    One with fewer characters counts too, if it has more than one word and begins at ``min_places``
    places or more. Lines end at a line feed and are compared as they are. The first occurrence of
    any line always stays.

    Every row is returned, with ``n_removed_lines``, the maximal ``removed_runs`` as lines from 0,
    and ``longest_repeat``, the most lines that it has in a row in common with any other place.
    A text that loses all its lines becomes empty, and a null text stays null. Rows with the same
    id and text are one document and get the same result. Null ids come last, and texts that share
    an id are ordered by their hash.
    """
    if min_chars < 1 or min_lines < 1 or min_places < 2:
        raise ValueError(
            "min_chars and min_lines must be at least 1, and min_places at least 2"
        )
    docs = docs.withColumn("text", col("text").cast("string"))
    lines = _find_repeated_lines(docs, min_chars, min_lines)
    neighbours = build_lcp_array(build_suffix_array(lines))
    changes = _merge_duplicate_runs(
        _find_lcp_interval_members(neighbours, lines, min_places), lines
    )
    kept_text = when(size("runs") > 0, expr(_DEDUPLICATED_TEXT_SQL)).otherwise(
        col("row.text")
    )
    return (
        docs.select(pack_row(docs, LINE_DEDUP_COLUMNS), _document_key())
        .join(materialize(changes), "document", "left")
        .withColumn("row", col("row").withField("text", kept_text))
        .selectExpr(
            "row.*",
            "coalesce(aggregate(runs, 0L, (n, run) -> n + run.n_lines), 0) AS n_removed_lines",
            "coalesce(longest_repeat, 0) AS longest_repeat",
            "coalesce(runs, array()) AS removed_runs",
        )
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 50, min_lines: int = 1, min_places: int = 3
) -> DataFrame:
    """``remove_repeated_lines`` as a filter: no new columns, and no rows that lost all their words.

    Texts that were null or blank to begin with stay.
    """
    rows = docs.select(
        pack_row(docs).withField("text", lit("")).alias("row"), "doc_id", "text"
    )
    return (
        remove_repeated_lines(rows, min_chars, min_lines, min_places)
        .filter((col("n_removed_lines") == 0) | col("text").rlike(WORD_PATTERN))
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def _document_key() -> Column:
    """What identifies and orders documents, also where ids repeat or are null."""
    return expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS hash) AS document"
    )


def _find_repeated_lines(docs: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """The lines that occur more than once, as sequences of symbols in corpus order.

    A run that counts is a union of tight runs: those that would not count without their first
    line, or not without their last. The tight runs that begin at a line have from ``shortest`` to
    ``longest`` lines, and there are at most about twice as many of them as lines. Both bounds are
    given ``by_chars`` and ``by_words``, or are null where the sequence has too little left.
    """
    chars = length("line") + 1
    # Any run with a long line has enough characters, so its words need no counting.
    words = when(chars < min_chars, regexp_count("line", lit(_WORD_PATTERN))).otherwise(
        _MIN_WORDS
    )
    lines = materialize(
        docs.select(_document_key(), "text")
        .selectExpr("document", "posexplode(split(text, '\\n')) AS (line_no, line)")
        .select(
            "document",
            "line_no",
            chars.alias("chars"),
            words.alias("words"),
            expr("xxhash64(line) AS high"),
            expr("xxhash64(1, line) AS low"),
        )
    )
    digest = ["high", "low"]
    repeated = lines.groupBy(digest).count().filter("count > 1").select(digest)
    in_order = Window.partitionBy("document").orderBy("line_no")
    sequence = Window.partitionBy("document", "sequence")

    def lines_within_reach(offset: Column, needed: int) -> Column:
        # Blank lines share their offset in words. A frame that only grows takes each of them once.
        reach = sequence.orderBy(offset).rangeBetween(
            Window.unboundedPreceding, needed - 1
        )
        return greatest(
            F.max("line_no").over(reach) - col("line_no") + 1, lit(min_lines)
        )

    def tight_runs(unit: str, needed: int) -> Column:
        start = col(f"{unit}_start")
        end = col(f"{unit}_end")
        shortest = lines_within_reach(start, needed)
        longest = greatest(shortest, lines_within_reach(end, needed))
        has_room = F.max(end).over(sequence) - start >= needed
        return when(
            has_room, struct(shortest.alias("shortest"), longest.alias("longest"))
        )

    units = ["chars", "words"]
    described = (
        lines.join(with_monotonic_id(repeated, digest, "symbol"), digest)
        .drop(*digest)
        .repartition("document")
        .distinct()
        .withColumn("sequence", col("line_no") - row_number().over(in_order))
        .withColumns({f"{unit}_end": F.sum(unit).over(in_order) for unit in units})
        .withColumns(
            {f"{unit}_start": col(f"{unit}_end") - col(unit) for unit in units}
        )
        .select(
            "document",
            "line_no",
            "symbol",
            (F.max("line_no").over(sequence) - col("line_no") + 1).alias("remaining"),
            tight_runs("chars", min_chars).alias("by_chars"),
            tight_runs("words", _MIN_WORDS).alias("by_words"),
        )
    )
    return with_row_index(described, ["document", "line_no"], "place")


def _find_lcp_interval_members(
    neighbours: DataFrame, lines: DataFrame, min_places: int
) -> DataFrame:
    """Each ``place`` where a repeated tight run of ``depth`` lines begins, and if it is a copy."""

    def depths(runs: str, limit: str) -> Column:
        first = col(f"{runs}.shortest")
        last = least(f"{runs}.longest", expr(limit))
        return when(first <= last, F.sequence(first, last)).otherwise(array())

    long = depths("by_chars", "common")
    short = depths("by_words", "least(common, by_chars.shortest - 1)")
    links = (
        neighbours.join(lines.select("place", "by_chars", "by_words"), "place")
        .withColumn("depth", explode(concat(short, long)))
        .selectExpr(
            *neighbours.columns,
            "depth",
            "coalesce(depth >= by_chars.shortest, false) AS is_long",
        )
    )
    # The links of an interval have consecutive slots, which keep their distance to a row number.
    intervals = with_row_index(links, ["depth", "slot"], "index").withColumn(
        "island", col("slot") - col("index")
    )
    totals = {"earliest": ("min", "least(place, other)"), "n_links": ("sum", "1")}
    return (
        with_group_totals(intervals, ["depth", "island"], "slot", **totals)
        .filter(col("is_long") | (col("n_links") + 1 >= min_places))
        .selectExpr(
            "explode(array(place, other)) AS place", "depth", "common", "earliest"
        )
        .selectExpr("place", "depth", "common", "place > earliest AS is_copy")
    )


def _merge_duplicate_runs(members: DataFrame, lines: DataFrame) -> DataFrame:
    """For each document with a repeat: its copied runs, merged where they touch or overlap."""
    in_order = Window.partitionBy("document").orderBy("line_no")
    covered = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = col("end").isNotNull() & (col("line_no") > coalesce(covered, lit(-1)))
    run = expr("struct(first_line, int(end - first_line) AS n_lines)")
    return (
        members.groupBy("place")
        .agg(
            expr("max(if(is_copy, depth, NULL)) AS copied"),
            F.max("common").alias("common"),
        )
        .join(lines.select("place", "document", "line_no"), "place")
        .withColumn("end", col("line_no") + col("copied"))
        .withColumn("first_line", when(begins, col("line_no")))
        .withColumn("first_line", F.max("first_line").over(in_order))
        .groupBy("document", "first_line")
        .agg(F.max("end").alias("end"), F.max("common").alias("common"))
        .groupBy("document")
        .agg(
            sort_array(collect_list(when(col("end").isNotNull(), run))).alias("runs"),
            F.max("common").alias("longest_repeat"),
        )
    )
