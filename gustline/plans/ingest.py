"""Discovery of archive files and their ingestion into a landing table of raw reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.config import Years
from gustline.functions.sql import assign
from gustline.operators import archive
from gustline.operators.archive_audit import PATH_YEAR_SQL, SAMPLE_LINES, audit_headers
from gustline.session import map_concurrently, run_concurrently
from gustline.sources.archive import ArchiveFolder
from gustline.sources.warehouse import Warehouse

_PATH_YEAR_EXPR = f"coalesce(int({PATH_YEAR_SQL}), 0)"


def discover_archive(
    spark: SparkSession, root: str, sample_lines: int = SAMPLE_LINES
) -> DataFrame:
    """List every CSV file under ``root`` and audit its header, reading only the first lines."""
    source = ArchiveFolder(spark, root)
    return audit_headers(source.heads(source.manifest(), sample_lines), sample_lines)


def ingest_archive(warehouse: Warehouse, root: str) -> DataFrame:
    """Ingest every CSV file under ``root`` and return the accepted reports."""
    source = ArchiveFolder(warehouse.spark, root)
    return sync_landing_table(warehouse, source, source.manifest())


def ingest_scope(
    warehouse: Warehouse, root: str, stations: DataFrame, years: Years
) -> DataFrame:
    """Ingest the matching ``<year>/<station_id>.csv`` files without listing or opening others."""
    source = ArchiveFolder(warehouse.spark, root)
    return sync_landing_table(
        warehouse,
        source,
        source.find(archive.build_station_year_paths(stations, years)),
    )


def sync_landing_table(
    warehouse: Warehouse, source: ArchiveFolder, manifest: DataFrame
) -> DataFrame:
    """Sync the landing and quarantine tables with ``manifest`` and return the accepted reports.

    Lines are partitioned by the year in their file path. A year is reloaded only if one of its
    files was added, removed, or changed in size or modification time. The list of landed files is
    overwritten last, so an interrupted ingest is redone on the next run.
    """

    def read_lines(files: DataFrame) -> DataFrame:
        outcome_expr = "IF(reason IS NULL, 'accepted', 'rejected')"
        return assign(
            archive.sort_lines(source.blocks(files)),
            path_year=_PATH_YEAR_EXPR,
            outcome=outcome_expr,
        )

    landing = warehouse.landing
    landed_files = warehouse.landed_files
    if landing.location.exists() and landed_files.location.exists():
        changed_files_df = manifest.exceptAll(landed_files.read()).union(
            landed_files.read().exceptAll(manifest)
        )
        map_concurrently(
            warehouse.spark,
            lambda year: landing.overwrite_partition(
                year, read_lines(manifest.filter(f"{_PATH_YEAR_EXPR} = {year:d}"))
            ),
            [
                row[0]
                for row in changed_files_df.selectExpr(_PATH_YEAR_EXPR)
                .distinct()
                .collect()
            ],
        )
    else:
        landing.overwrite(read_lines(manifest))
    rejected_df = archive.filter_rejected_lines(
        landing.read_partitions(["rejected"], "outcome")
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.archive_quarantine.overwrite(rejected_df),
        lambda: landed_files.overwrite(manifest),
    )
    return read_landed_reports(warehouse)


def read_landed_reports(warehouse: Warehouse) -> DataFrame:
    return archive.filter_accepted_reports(
        warehouse.landing.read_partitions(["accepted"], "outcome")
    )
