"""Audits of the raw archive, run on its mirror in the table ``archive_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import archive, archive_audit
from gustline.plans.dataset import Dataset
from gustline.sources.archive import (
    blocks_from_table,
    file_blocks_from_table,
    manifest_from_table,
)


def _read_archive_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks_from_table(Dataset(spark, data_dir).table("archive_files"))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the path and size of every CSV file, sorted by path."""
    return manifest_from_table(Dataset(spark, data_dir).table("archive_files")).orderBy(
        "file_path"
    )


def manifest_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the years found in the file paths, in sorted order."""
    return archive_audit.get_manifest_years(file_manifest(spark, data_dir))


def archive_year_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize files, stations, bytes and header layouts for each year of the archive."""
    files = file_blocks_from_table(Dataset(spark, data_dir).table("archive_files"))
    return archive_audit.build_year_inventory(archive_audit.audit_headers(files))


def archive_column_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each optional column, to decide which are worth decoding."""
    return archive_audit.column_sparsity(_read_archive_blocks(spark, data_dir))


def archive_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file contains well-formed reports for the station and year in its path."""
    return archive_audit.file_validation(_read_archive_blocks(spark, data_dir))


def archive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files and lines that ingestion would quarantine, with their rejection reasons."""
    return archive.filter_rejected_lines(
        archive.sort_lines(_read_archive_blocks(spark, data_dir))
    )


def archive_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize present, empty and missing station files per state and year."""
    data = Dataset(spark, data_dir)
    return archive_audit.summarize_missing_files(
        manifest_from_table(data.table("archive_files")), data.master
    )
