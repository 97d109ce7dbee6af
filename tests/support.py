"""Test helpers for comparing results against DuckDB and against each other."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.rows import INPUT_SCHEMAS

TableLike = DataFrame | duckdb.DuckDBPyRelation | pa.Table


class Stopped(Exception):
    """Raised to simulate a crash."""


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def open_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def run_sql(folder: str, statement: str) -> pa.Table:
    with open_duckdb(folder) as connection:
        return to_arrow_table(connection.sql(statement))


def submit_selected_queries(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    queries: Mapping[str, Callable],
    folder: str,
) -> dict[str, Future]:
    """Concurrently run queries matching the ``name`` parameter of the module's selected tests."""
    tests = (
        t
        for t in request.session.items
        if t.path == request.path and hasattr(t, "callspec")
    )
    selected_names = {test.callspec.params.get("name") for test in tests}
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda query=query: to_arrow_table(query(spark, folder)))
            for name, query in queries.items()
            if name in selected_names
        }


def to_arrow_table(data: TableLike) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps."""
    if isinstance(data, DataFrame):
        data = data.toArrow()
    elif not isinstance(data, pa.Table):
        data = data.to_arrow_table()
    normalized_columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in data.columns
    ]
    return pa.table(normalized_columns, names=data.column_names)


def sort_rows(data: TableLike) -> pa.Table:
    """Sort by all columns, nulls last. Floats are the final sort keys, rounded to ignore noise."""
    table = to_arrow_table(data)
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        f'"{name}"' for name in table.column_names if name not in float_columns
    ]
    sort_keys += [f'round("{name}", 7)' for name in float_columns]
    return duckdb.from_arrow(table).order(", ".join(sort_keys)).to_arrow_table()


def to_sorted_tuples(data: TableLike, *column_names: str) -> list[tuple]:
    """Return the given columns (all by default) as row tuples ordered by ``sort_rows``."""
    table = sort_rows(data.select(list(column_names)) if column_names else data)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def values(data: TableLike, column_name: str, by: str | None = None) -> list:
    """Return a column's values, sorted by the ``by`` column if given, then by value."""
    return [row[-1] for row in to_sorted_tuples(data, *filter(None, [by, column_name]))]


def assert_same_rows(
    actual: TableLike, expected: TableLike, tolerance: float = 1e-9
) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats may differ by ``tolerance``."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert actual.schema == expected.schema, (actual.schema, expected.schema)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.is_null() == expected_col.is_null(), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, tolerance, err_msg=name
            )
        elif actual_col != expected_col:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(
                f"{name} differs: {next(p for p in pairs if p[0] != p[1])}"
            )


def get_parquet_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time of each Parquet part file under ``folder``, by relative path."""
    files = Path(folder).rglob("part-*.parquet")
    return {str(file.relative_to(folder)): file.stat().st_mtime_ns for file in files}


@contextmanager
def other_months_unread(folder: str, month: int) -> Iterator[None]:
    """Fail if files in any other month partition are read or overwritten within the context."""
    files = (
        file for file in Path(folder).rglob("part-*.parquet") if "/month=" in str(file)
    )
    backups = {
        file: file.read_bytes() for file in files if f"month={month}" not in file.parts
    }
    assert backups
    # Deliberately corrupt the files so that any read raises.
    corrupt_bytes = b"no Parquet file" * 10
    for file in backups:
        file.write_bytes(corrupt_bytes)
    yield
    for file, content in backups.items():
        assert file.read_bytes() == corrupt_bytes
        file.write_bytes(content)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def inject_failure_once(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    method_name: str,
    predicate: Callable[..., bool] = lambda *args: True,
    after: bool = False,
) -> list:
    """Raise ``Stopped`` on the first matching call, either before or ``after`` it executes.

    Return a list that records the positional arguments of the failed call.
    """
    original = getattr(target, method_name)
    failed_calls = []

    def fail_once(*args, **kwargs):
        if failed_calls or not predicate(*args):
            return original(*args, **kwargs)
        failed_calls.append(args)
        if after:
            original(*args, **kwargs)
        raise Stopped

    monkeypatch.setattr(target, method_name, fail_once)
    return failed_calls


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
