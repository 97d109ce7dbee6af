"""Queries that run the corpus operators with default settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from gustline.llm.decontamination import find_contamination
from gustline.llm.language import fit_language_model, identify_languages
from gustline.llm.licences import fit_licence_model, scan_licences
from gustline.llm.line_dedup import remove_repeated_lines
from gustline.llm.main_text import extract_main_text
from gustline.llm.mixing import mix_sources
from gustline.llm.near_dedup import cluster_near_duplicates
from gustline.llm.quality import assess_quality
from gustline.session import prepare_session


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by temperature sampling, returning the selected documents, repeats and order."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs.select("doc_id", "source", "text")).drop("text")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family and the notices that identify it."""
    docs = _read_document_texts(spark, data_dir)
    return scan_licences(docs, fit_licence_model(docs)).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language. A third is ``held_out`` of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", crc32(col("doc_id").cast("string")) % 3 == 1)
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the prose rules."""
    return assess_quality(_read_document_texts(spark, data_dir)).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report where it occurs."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_document_texts(spark, data_dir), benchmark).drop(
        "text"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(_read_document_texts(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that already occur earlier in the corpus from each document."""
    return remove_repeated_lines(_read_document_texts(spark, data_dir))


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
