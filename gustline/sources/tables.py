"""Partitioned Parquet tables with a declared schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from gustline.functions.sql import assign, literal, is_in
from gustline.operators.joins import broadcast_if_small, fits_broadcast
from gustline.operators.ordering import in_time_ranges
from gustline.schemas import (
    Schema,
    SchemaError,
    as_ddl,
    require_schema,
    schema_of,
    create_small_dataframe,
)
from gustline.session import cached, materialize
from gustline.sources.storage import Location

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

MONTH = "month"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Marker files for a staged merge. Spark's readers skip names that start with an underscore.
_STAGED = "_STAGED"
_PUBLISHED = "_PUBLISHED"
_DATA_ENTRY_GLOB = "[^_.]*"


@dataclass(frozen=True)
class Table:
    """A Snappy Parquet table that any Parquet reader can open. Supports one writer at a time.

    Every write validates the rows against ``schema`` and stores only the declared columns.
    With ``rebalance``, rows are shuffled into evenly sized files per partition, and skewed
    partitions are split. Tables with one row per report disable it to avoid that shuffle.
    Partition values must be integers or plain words.

    Merge targets include ``MONTH`` in their partition columns. It is derived from the time column
    ``month_of`` and is not part of the schema. Leaf partitions ("leaves") are the directories at
    the month level, or at the first level if there is none. A merge reads and overwrites only the
    leaf partitions present in its input.
    """

    location: Location
    schema: Schema
    partition_by: tuple[str, ...] = ()
    rebalance: bool = True
    month_of: str | None = None

    def without_rebalancing(self) -> Table:
        """Return a copy that skips rebalancing, for input already clustered by table partition."""
        return replace(self, rebalance=False)

    def create(self) -> Table:
        """Create an empty, readable table if none exists."""
        self.location.make_folder()
        return self

    def read(self) -> DataFrame:
        """Read the table, including the staged result of a merge interrupted while publishing."""
        staged = self._unpublished_merge()
        if staged is None:
            return self._scan()
        if not self.partition_by:
            return staged._scan()
        is_replaced = is_in(self._leaf, (staged.location / _STAGED).read_json())
        return self._scan().filter(f"NOT {is_replaced}").unionByName(staged._scan())

    def read_partitions(
        self, values: Iterable[Any], column: str | None = None
    ) -> DataFrame:
        """Read the rows whose partition ``column`` (by default the first) is in ``values``.

        Unlike a filter on ``read()``, this avoids listing the files of other partitions.
        """
        column = column or self.partition_by[0]
        if self._unpublished_merge():
            return self.read().filter(_null_safe_in_predicate(column, values))
        glob_values = ",".join(
            _NULL_PARTITION if value is None else str(value) for value in values
        )
        parent_globs = [
            f"{name}=*" for name in self.partition_by[: self.partition_by.index(column)]
        ]
        pattern = "/".join([*parent_globs, f"{column}={{{glob_values}}}"])
        return self._scan_only(
            list((self.location.require("table") / pattern).matches())
        )

    def leaves_of(self, rows: DataFrame) -> list[str]:
        """Return the leaf partition paths for ``rows``, relative to the table root."""
        return sorted(
            row[0] for row in rows.selectExpr(self._leaf).distinct().collect()
        )

    def read_leaves(self, leaf_paths: Sequence[str]) -> DataFrame:
        """Read the given leaf partitions without listing others. Missing ones are skipped."""
        if self._unpublished_merge():
            return self.read().filter(is_in(self._leaf, leaf_paths))
        folders = (self.location / leaf_path for leaf_path in leaf_paths)
        return self._scan_only([folder.uri for folder in folders if folder.exists()])

    def read_checked(self) -> DataFrame:
        self.check()
        return self.read()

    def check(self, partition: int | None = None) -> None:
        """Raise ``SchemaError`` on a schema mismatch in ``partition``, or in any if omitted.

        All files in a directory come from one job, so checking one Parquet footer is enough.
        """
        levels = [f"{name}=*" for name in self.partition_by]
        if partition is not None:
            levels[0] = f"{self.partition_by[0]}={partition:d}"
        self.check_layout()
        folders = (self.location / "/".join(levels)).matches() if levels else ()
        files = filter(None, (self._first_entry(folder) for folder in folders))
        for file in {file.parquet_schema(): file for file in files}.values():
            self._check_files(file)

    def check_layout(self) -> None:
        """Validate only the first partition, which is enough to detect a different table layout."""
        if entry := self._first_entry(self.location.uri):
            self._check_files(entry)

    def overwrite(self, rows: DataFrame) -> Table:
        """Overwrite the whole table."""
        self._finish_stopped_merge()
        self._write(self._arrange(rows), "static")
        return self

    def overwrite_partitions(self, rows: DataFrame) -> Table:
        """Overwrite the partitions present in ``rows``. This is idempotent."""
        self._finish_stopped_merge()
        self._write(self._arrange(rows), "dynamic")
        return self.create()

    def overwrite_partition(self, value: int, rows: DataFrame) -> Table:
        """Overwrite one partition with the matching ``rows``, clearing it if there are none."""
        self._finish_stopped_merge()
        column, *subpartition_columns = self.partition_by
        partition = replace(
            self,
            location=self.location / f"{column}={value:d}",
            schema={
                name: dtype for name, dtype in self.schema.items() if name != column
            },
            partition_by=tuple(subpartition_columns),
        )
        partition._write(
            partition._arrange(rows.filter(f"{column} = {value:d}")), "static"
        )
        return self

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> Table:
        """Insert ``rows``, replacing existing rows with the same non-null key.

        Existing rows are copied without a shuffle if the new or the matched keys can be broadcast.
        """

        def replace_matches(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            keys_df = new_df.select(*key)
            if not fits_broadcast(keys_df):
                keys_df = materialize(
                    existing_df.select(*key).join(keys_df, list(key), "left_semi")
                )
            unmatched_df = existing_df.join(
                broadcast_if_small(keys_df), list(key), "left_anti"
            )
            return unmatched_df.unionByName(self._arrange(new_df))

        return self._revise(rows, replace_matches)

    def merge(
        self, rows: DataFrame, key: Sequence[str], merge_fn: MergeFunction
    ) -> Table:
        """Merge ``rows`` into the table. Rows with no existing match must be ready to store as is.

        ``merge_fn(existing_df, new_df)`` returns the rows that replace both inputs. It may combine
        only rows with the same non-null ``key``, and should be idempotent so that a merge can be
        retried. If the new keys can be broadcast, unmatched existing rows skip the shuffle.
        """

        def merge_matches(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            keys_df = new_df.select(*key)
            if not fits_broadcast(keys_df):
                return self._arrange(merge_fn(existing_df, new_df))
            matched_df = existing_df.join(
                keys_df.hint("broadcast"), list(key), "left_semi"
            )
            unmatched_df = existing_df.join(
                keys_df.hint("broadcast"), list(key), "left_anti"
            )
            return unmatched_df.unionByName(self._arrange(merge_fn(matched_df, new_df)))

        return self._revise(rows, merge_matches)

    def merge_by_time(
        self, rows: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> Table:
        """Merge ``rows``, partitioned by ``in_time_ranges``, on ``station_id`` and ``month_of``.

        ``reduce_fn`` receives the union of existing and new rows, flagged by ``is_new``. If all its
        groupings and windows include both key columns, they share one shuffle with the write. When
        few station-days have both existing and new rows, all other rows skip that shuffle.
        """
        key = ["station_id", self.month_of]
        day_key = ["station_id", "day"]
        day_expr = f"to_date({self.month_of})"

        def union_and_reduce(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            combined_df = assign(existing_df, is_new="false").unionByName(
                assign(new_df, is_new="true")
            )
            return self._conform(reduce_fn(in_time_ranges(combined_df, self.month_of)))

        def join_station_days(
            rows: DataFrame, days_df: DataFrame, how: str
        ) -> DataFrame:
            return assign(rows, day=day_expr).join(
                broadcast_if_small(days_df), day_key, how
            )

        def get_station_days(rows: DataFrame) -> DataFrame:
            return assign(rows, day=day_expr).select(*day_key).distinct()

        def merge_overlapping_days(
            existing_df: DataFrame, new_df: DataFrame
        ) -> DataFrame:
            if fits_broadcast(new_df.select(*key)):
                # The keys can be broadcast, so ``merge`` has already filtered out unmatched rows.
                return union_and_reduce(existing_df, new_df)
            overlap_df = materialize(
                get_station_days(existing_df).intersectAll(get_station_days(new_df)),
                "zstd",
            )
            if not fits_broadcast(overlap_df):
                return union_and_reduce(existing_df, new_df)
            unmatched_df = self._conform(
                join_station_days(
                    existing_df.unionByName(new_df), overlap_df, "left_anti"
                )
            )
            matched_dfs = (
                join_station_days(df, overlap_df, "left_semi").drop("day")
                for df in (existing_df, new_df)
            )
            return union_and_reduce(*matched_dfs).unionByName(unmatched_df)

        return self.without_rebalancing().merge(rows, key, merge_overlapping_days)

    def _revise(self, rows: DataFrame, merge_fn: MergeFunction) -> Table:
        """Overwrite the leaf partitions present in ``rows`` with ``merge_fn(existing_df, rows)``.

        The result is fully staged before any existing file is replaced. A failure before that point
        leaves the table unchanged; after it, ``read`` sees the result and the next write
        finishes publishing it.
        """
        self._finish_stopped_merge()
        if not self._first_entry(self.location.uri):
            return self.overwrite_partitions(rows)
        staging_folder = self._staging.new_folder("merge")
        staged = replace(self, location=staging_folder)
        with cached(self._conform(rows)) as new_df:
            leaf_paths = self.leaves_of(new_df) if self.partition_by else None
            existing_df = (
                self._scan() if leaf_paths is None else self.read_leaves(leaf_paths)
            )
            staged._write(
                self._conform(merge_fn(existing_df, new_df)),
                "static",
                compression="zstd",
            )
        marker = staging_folder / _STAGED
        marker.write_json(leaf_paths)
        self._publish(staged)
        marker.remove()
        staging_folder.remove()
        return self

    @property
    def _staging(self) -> Location:
        return Location(self.location.spark, f"{self.location.uri.rstrip('/')}.staging")

    @property
    def _partition_values(self) -> dict[str, str]:
        return {
            n: f"month({self.month_of})" if n == MONTH else n for n in self.partition_by
        }

    @property
    def _leaf(self) -> str:
        depth = self.partition_by.index(MONTH) + 1 if self.month_of else 1
        levels = (
            f"'{name}=' || coalesce(string({value}), '{_NULL_PARTITION}')"
            for name, value in list(self._partition_values.items())[:depth]
        )
        return f"concat_ws('/', {', '.join(levels)})"

    def _publish(self, staged: Table) -> None:
        self._write(staged._scan(), "dynamic")

    def _unpublished_merge(self) -> Table | None:
        for name in self._staging.names():
            folder = self._staging / name
            if (folder / _STAGED).exists() and not (folder / _PUBLISHED).exists():
                return replace(self, location=folder)
        return None

    def _finish_stopped_merge(self) -> None:
        if staged := self._unpublished_merge():
            self._publish(staged)
            (staged.location / _PUBLISHED).claim()

    def _first_entry(self, folder: str) -> Location | None:
        entry = next(
            (Location(self.location.spark, folder) / _DATA_ENTRY_GLOB).matches(), None
        )
        return entry and Location(self.location.spark, entry)

    def _check_files(self, path: Location) -> None:
        existing_df = self.location.spark.read.option(
            "basePath", self.location.uri
        ).parquet(path.uri)
        file_schema = {
            n: dtype for n, dtype in self.schema.items() if n not in self.partition_by
        }
        require_schema(existing_df, file_schema, path.uri)
        if mismatched_columns := sorted(
            set(existing_df.columns) ^ {*self.schema, *self.partition_by}
        ):
            raise SchemaError(
                f"{path.uri} differs in columns: {', '.join(mismatched_columns)}"
            )

    def _scan_only(self, folders: Sequence[str]) -> DataFrame:
        return (
            self._scan(folders)
            if folders
            else create_small_dataframe(self.location.spark, self.schema)
        )

    def _scan(self, folders: Sequence[str] = ()) -> DataFrame:
        reader = self.location.spark.read.schema(as_ddl(self.schema))
        paths = folders or [self.location.require("table").uri]
        df = reader.option("basePath", self.location.uri).parquet(*paths)
        return df.selectExpr(*self.schema)

    def _conform(self, rows: DataFrame) -> DataFrame:
        require_schema(rows, self.schema, f"the input of {self.location.uri}")
        return rows.selectExpr(*self.schema)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        rows = self._conform(rows)
        if not self.rebalance:
            return rows
        return (
            self._with_month(rows)
            .hint("rebalance", *self.partition_by)
            .select(*self.schema)
        )

    def _with_month(self, rows: DataFrame) -> DataFrame:
        return (
            assign(rows, month=self._partition_values[MONTH]) if self.month_of else rows
        )

    def _write(
        self, rows: DataFrame, overwrite_mode: str, compression: str = "snappy"
    ) -> None:
        if overwrite_mode == "static":
            self.location.require_replaceable()
        writer = (
            self._with_month(rows)
            .write.mode("overwrite")
            .partitionBy(*self.partition_by)
        )
        writer.options(partitionOverwriteMode=overwrite_mode, compression=compression)
        writer.parquet(self.location.uri)


def save(
    rows: DataFrame, location: Location, *partition_by: str, rebalance: bool = True
) -> DataFrame:
    """Write an output with no downstream jobs using its own schema, and read it back."""
    return (
        Table(location, schema_of(rows), partition_by, rebalance).overwrite(rows).read()
    )


def _null_safe_in_predicate(column: str, values: Iterable[Any]) -> str:
    values = list(values)
    in_predicate = is_in(column, [value for value in values if value is not None])
    return f"IF({column} IS NULL, {literal(None in values)}, {in_predicate})"
