"""Helpers for building Spark SQL expressions from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

LiteralValue = str | bool | int | float | date | None


def literal(value: LiteralValue) -> str:
    """Format a value as a SQL literal, escaped to prevent SQL injection from config values."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"double('{float(value)!r}')"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case datetime():
            return f"TIMESTAMP '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
    raise TypeError(f"no SQL literal for {value!r}")


def array_of(values: Iterable[LiteralValue]) -> str:
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable[LiteralValue]) -> str:
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def between(
    expression: str, lower_bound: LiteralValue, upper_bound: LiteralValue
) -> str:
    return f"({expression} >= {literal(lower_bound)} AND {expression} <= {literal(upper_bound)})"


def all_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def case_by_horizon(values: Mapping[int, str], data_type: str = "double") -> str:
    """Build a CASE expression on ``horizon_h`` that returns null for unmapped horizons."""
    otherwise = f"CAST(NULL AS {data_type})"
    when_clauses = " ".join(
        f"WHEN {horizon:d} THEN {value}" for horizon, value in values.items()
    )
    return (
        f"CASE horizon_h {when_clauses} ELSE {otherwise} END" if values else otherwise
    )


def explode_rows(rows: Iterable[dict[str, str]]) -> str:
    """Build SQL that explodes each input row into ``rows``, given as name -> expression dicts."""
    structs = (
        ", ".join(f"'{name}', {value}" for name, value in row.items()) for row in rows
    )
    return (
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))"
    )


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def assign(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Like ``withColumns``, but takes SQL strings. Both new and replaced columns come last."""
    replaced_cols = ", ".join(
        f"`{name}`" for name in rows.columns if name in expressions
    )
    return rows.selectExpr(
        f"* EXCEPT ({replaced_cols})" if replaced_cols else "*",
        *(f"{expression} AS `{name}`" for name, expression in expressions.items()),
    )
