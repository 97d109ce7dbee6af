"""Reference implementations of the queries in plain DuckDB SQL, used to validate their results.

Each file under ``sql/`` is one ``SELECT`` that references input tables and other files by name.
A comment line ``-- reading A as B`` redirects every reference to definition A to B. The SQL is
written to be easy to verify on small data, not to scale.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_TABLE_REDIRECT_PATTERN = re.compile(r"^-- reading (\w+) as (\w+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).with_name("sql").rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_definition(name: str) -> bool:
    return name in _load_statements()


def resolve_definition(name: str) -> str:
    """Return the named definition as a single statement that depends only on the input tables."""
    return with_definitions(_load_statements()[name])


def with_definitions(statement: str, **overrides: str) -> str:
    """Prepend the statement's dependencies as CTEs. ``overrides`` replaces definitions by name."""
    redirects = {
        old: f"SELECT * FROM {new}"
        for old, new in _TABLE_REDIRECT_PATTERN.findall(statement)
    }
    definitions = _load_statements() | redirects | overrides
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in definitions and name not in ctes:
                collect_dependencies(definitions[name])
                ctes[name] = f"{name} AS (\n{definitions[name]}\n)"

    collect_dependencies(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement}\n)"
