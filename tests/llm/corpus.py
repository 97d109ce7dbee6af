"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ka lo mi ta ne ru sa vo pe di".split(),
    "bb": "sch ung ber zeit ach lich eit pf ög wür".split(),
    "cc": "да но ми ра зо ве ку ли жу пе".split(),
}


class TextGenerator(random.Random):
    """Generates text in synthetic languages. Output is deterministic for a given seed."""

    def words(self, count: int, language: str = "aa") -> list[str]:
        syllables = SYLLABLES[language]
        return [
            "".join(self.choices(syllables, k=self.randint(2, 4))) for _ in range(count)
        ]

    def text(self, count: int, language: str = "aa") -> str:
        return " ".join(self.words(count, language))

    def edited(self, words: list[str], num_edits: int) -> list[str]:
        """Return a copy with ``num_edits`` random word substitutions, deletions or insertions."""
        words = list(words)
        for index in sorted(self.sample(range(len(words)), num_edits), reverse=True):
            new_words = self.words(1, "bb")
            words[index : index + 1] = self.choice(
                [new_words, [], [*new_words, words[index]]]
            )
        return words


def table(records: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from tuples. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in records], DOCUMENTS
    )


def make_documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(records))


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list:
    """Collect all rows sorted by ``id_column``, nulls last."""
    return sorted(
        df.collect(), key=lambda row: (row[id_column] is None, row[id_column])
    )
