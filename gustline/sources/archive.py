"""Read the raw archive from a directory of CSV files or from a table that mirrors one.

Both sources produce the same two DataFrame layouts for the archive operators:

* a *manifest*: one row per CSV file, with ``file_path`` relative to the root and ``size_bytes``;
* *blocks*: the manifest's columns, the block's ``start`` byte offset, the file's ``header`` line
  (null if missing) and the block's data ``lines``.

Spark's built-in file sources hold the entire listing on the driver, skip empty files, and do not
expose the header to tasks that start mid-file. This module keeps the listing in a DataFrame.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from gustline.functions.csv_text import lines_of, without_byte_order_mark
from gustline.functions.sql import assign
from gustline.schemas import Schema, create_small_dataframe
from gustline.session import materialize
from gustline.sources import archive_io
from gustline.sources.object_store import s3_options
from gustline.sources.storage import Location

BLOCK_BYTES = 4 * 1024 * 1024
TASK_BYTES = 256 * 1024 * 1024
FILES_PER_TASK = 2000
MANIFEST: Schema = {
    "file_path": "string",
    "size_bytes": "bigint",
    "modified_ns": "bigint",
}

_LISTING_DEPTH_PER_JOB = 3
_IS_CSV = "endswith(file_path, '.csv')"
_ENTRIES_SCHEMA = from_arrow_schema(archive_io.ENTRIES)
_TEXTS_SCHEMA = from_arrow_schema(archive_io.TEXTS)


class ArchiveFolder:
    """Reader for CSV files under a root directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root).require("the archive folder").qualified()
        self._files = archive_io.Root(self.root, s3_options(spark, self.root))

    def manifest(self) -> DataFrame:
        """Recursively list the current CSV files, including their ``modified_ns``.

        Directories are repartitioned at each level, so no task has to traverse a whole subtree.
        The listing is materialized so that retried tasks read the same files.
        """
        list_dirs = partial(archive_io.list_folders, root=self._files)
        entries_df = create_small_dataframe(self.spark, MANIFEST, [{"file_path": ""}])
        manifest_dfs = []
        while not entries_df.isEmpty():
            for _ in range(_LISTING_DEPTH_PER_JOB):
                entries_df = entries_df.repartition(self._core_count, "file_path")
                entries_df = entries_df.mapInArrow(list_dirs, _ENTRIES_SCHEMA)
            entries_df = materialize(
                entries_df.where(f"size_bytes IS NULL OR {_IS_CSV}")
            )
            manifest_dfs.append(entries_df.where("size_bytes IS NOT NULL"))
            entries_df = entries_df.where("size_bytes IS NULL")
        return reduce(DataFrame.unionByName, manifest_dfs)

    def find(self, paths_df: DataFrame) -> DataFrame:
        """Return a manifest of existing ``file_path`` values, without listing or opening files."""
        return materialize(
            paths_df.select("file_path")
            .repartition(self._core_count, "file_path")
            .distinct()
            .mapInArrow(partial(archive_io.look_up, root=self._files), _ENTRIES_SCHEMA)
            .where("size_bytes IS NOT NULL")
        )

    def blocks(
        self, manifest_df: DataFrame, block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Read the manifest's files in full as blocks, splitting large files across tasks.

        Range partitioning gives each task adjacent paths, which usually belong to the same year
        and therefore the same output partition.
        """
        manifest_df = manifest_df.selectExpr(
            "*", f"size_bytes > {block_bytes:d} AS is_cut"
        )
        bytes_by_group = {False: 0} | dict(
            manifest_df.groupBy("is_cut").sum("size_bytes").collect()
        )
        offsets_expr = f"sequence(0L, greatest(size_bytes - 1, 0), {block_bytes:d})"
        ranges_df = manifest_df.selectExpr(
            "*", f"explode({offsets_expr}) AS start"
        ).selectExpr("*", f"start + {block_bytes:d} AS end")
        # Tasks are balanced by row count, so partition split and small files separately to avoid skew.
        partitioned_dfs = (
            ranges_df.where(f"is_cut = {is_split}").repartitionByRange(
                self._tasks(total_bytes // TASK_BYTES), "file_path", "start"
            )
            for is_split, total_bytes in bytes_by_group.items()
        )
        return self._read(
            reduce(DataFrame.unionByName, partitioned_dfs), max_lines=None
        )

    def heads(self, manifest_df: DataFrame, max_lines: int) -> DataFrame:
        """Read up to ``max_lines`` lines of each file as one block, without fetching the rest."""
        partitioned_df = manifest_df.repartition(
            self._tasks(manifest_df.count() // FILES_PER_TASK), "file_path"
        )
        return self._read(partitioned_df.selectExpr("*", "0L AS start"), max_lines)

    def _read(self, ranges_df: DataFrame, max_lines: int | None) -> DataFrame:
        read_ranges = partial(
            archive_io.read_ranges, root=self._files, max_lines=max_lines
        )
        return ranges_df.mapInArrow(read_ranges, _TEXTS_SCHEMA).selectExpr(
            "file_path",
            "size_bytes",
            "start",
            f"get({lines_of('header')}, 0) AS header",
            f"{lines_of('body')} AS lines",
        )

    @property
    def _core_count(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    def _tasks(self, requested_tasks: int) -> int:
        return max(requested_tasks, self._core_count)


def manifest_from_table(files_df: DataFrame) -> DataFrame:
    """Build a manifest from an archive table with one ``file_path`` and ``file_text`` per row."""
    return file_blocks_from_table(files_df).select("file_path", "size_bytes")


def file_blocks_from_table(files_df: DataFrame) -> DataFrame:
    """Return one block per CSV file in an archive table, for jobs that only inspect headers."""
    return (
        files_df.where(_IS_CSV)
        .selectExpr(
            "*", f"{lines_of(without_byte_order_mark('file_text'))} AS all_lines"
        )
        .selectExpr(
            "file_path",
            "bigint(octet_length(file_text)) AS size_bytes",
            "0L AS start",
            "get(all_lines, 0) AS header",
            "slice(all_lines, 2, size(all_lines)) AS lines",
        )
    )


def blocks_from_table(files_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read an archive table as blocks in a single scan, splitting large files across tasks."""
    file_blocks_df = file_blocks_from_table(files_df)
    chunks_expr = "transform(sequence(1, greatest(size(lines), 1), step), i -> slice(lines, i, step))"
    return (
        assign(
            file_blocks_df,
            step=f"1 + int(size(lines) / greatest(size_bytes, 1) * {block_bytes:d})",
        )
        .selectExpr("*", f"posexplode_outer({chunks_expr}) AS (number, part)")
        .transform(assign, start=f"number * {block_bytes:d}L", lines="part")
        .select(file_blocks_df.columns)
        .repartition("file_path", "start")
    )
