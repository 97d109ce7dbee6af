"""Parse archive text blocks into raw reports. Fields are resolved by header name, not position."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline.config import Years
from gustline.functions.csv_text import field_count, field_text, fields_of, header_names
from gustline.functions.sql import array_of, assign
from gustline.functions.text import to_decimal
from gustline.operators.barrier import computed_once
from gustline.schemas import ARCHIVE_HEADER, RAW_REPORTS, Schema

CORE_COLUMNS_SQL = array_of(ARCHIVE_HEADER)
QUARANTINED_LINES_SCHEMA: Schema = {
    "file_path": "string",
    "reason": "string",
    "line": "string",
}


def build_station_year_paths(stations: DataFrame, years: Years) -> DataFrame:
    """Return one row per station and ``year``, with the expected ``file_path`` of its reports."""
    return stations.selectExpr(
        "*", f"explode(sequence({years.first:d}, {years.last:d})) AS year"
    ).selectExpr("*", "concat(year, '/', station_id, '.csv') AS file_path")


def with_header(blocks: DataFrame) -> DataFrame:
    """Add ``header_columns``, the ``missing_core`` names and the ``file_fault``, if any."""
    return blocks.selectExpr(
        "*",
        f"coalesce({header_names('header')}, array()) AS header_columns",
        f"array_except({CORE_COLUMNS_SQL}, header_columns) AS missing_core",
        """CASE
            WHEN header IS NULL THEN 'empty'
            WHEN size(missing_core) > 0 THEN 'bad_header'
        END AS file_fault""",
    )


def parse_lines(blocks_with_header: DataFrame) -> DataFrame:
    """Return one row per ``line``, with its ``fields``, ``line_fault`` and the core columns.

    An empty block produces one row with a null line. Header names are looked up once per
    block, not once per line.
    """
    positions_sql = f"transform({CORE_COLUMNS_SQL}, name -> int(array_position(header_columns, name)) - 1)"
    line_fault = f"""CASE
        WHEN line IS NULL THEN NULL
        WHEN {field_count('fields')} IS NULL THEN 'bad_quotes'
        WHEN {field_count('fields')} != header_width THEN 'wrong_field_count'
    END"""
    string_exprs = {
        name: f"nullif({field_text('fields', f'places[{index}]')}, '')"
        for index, name in enumerate(ARCHIVE_HEADER.values())
    }
    numeric_exprs = {
        name: to_decimal(name)
        for name, dtype in RAW_REPORTS.items()
        if dtype == "double"
    }
    return (
        blocks_with_header.selectExpr(
            "*", f"{positions_sql} AS places", "size(header_columns) AS header_width"
        )
        .selectExpr("*", "posexplode_outer(lines) AS (line_no, line)")
        .selectExpr("*", f"{fields_of('line')} AS fields")
        .transform(computed_once, "fields")
        .transform(assign, line_fault=line_fault, **string_exprs)
        .transform(assign, **numeric_exprs)
    )


def sort_lines(blocks: DataFrame) -> DataFrame:
    """Classify lines as accepted or rejected in a single pass. Rejected rows have a ``reason``.

    A file without a valid header yields one rejected row, with the header as its ``line``. In other
    files, a line is rejected if it has an unclosed quote or a different field count from the header.
    """
    blocks_with_header = with_header(blocks).transform(
        assign, lines="IF(file_fault IS NULL, lines, NULL)"
    )
    return (
        parse_lines(blocks_with_header)
        .filter("line IS NOT NULL OR (file_fault IS NOT NULL AND start = 0)")
        .selectExpr(
            "file_path",
            *RAW_REPORTS,
            "coalesce(file_fault, line_fault) AS reason",
            "IF(reason IS NULL, NULL, coalesce(line, header)) AS line",
        )
    )


def filter_accepted_reports(classified_lines: DataFrame) -> DataFrame:
    """Return the well-formed lines of accepted files, as ``file_path`` and the 15 core columns."""
    return classified_lines.filter("reason IS NULL").selectExpr(
        "file_path", *RAW_REPORTS
    )


def filter_rejected_lines(classified_lines: DataFrame) -> DataFrame:
    return classified_lines.filter("reason IS NOT NULL").selectExpr(
        *QUARANTINED_LINES_SCHEMA
    )
