"""Build a training mix from raw documents: language filter, dedup, decontamination and mixing.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gustline.llm.decontamination import drop_contaminated
from gustline.llm.language import fit_language_model, keep_languages
from gustline.llm.line_dedup import drop_repeated_lines
from gustline.llm.mixing import mix_sources
from gustline.llm.near_dedup import drop_near_duplicates
from gustline.llm.queries import read_table
from gustline.session import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text matches one of the languages labelled in the ``lang`` column.

    Null texts and texts with no letters are dropped. A null ``lang`` does not exclude a document.
    """
    return keep_languages(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with its position. Skip empty texts."""
    return mix_sources(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
