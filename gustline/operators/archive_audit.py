"""Archive audits: file inventory, header and line validation, and missing files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from gustline.config import STUDY_YEARS, Years
from gustline.functions.sql import to_aliased_columns
from gustline.functions.text import to_report_time
from gustline.operators.archive import (
    CORE_COLUMNS_SQL,
    parse_lines,
    build_station_year_paths,
    with_header,
)
from gustline.session import materialize

SAMPLE_LINES = 20

# Match the first 19xx or 20xx in the relative path, so a year in the root's name is ignored.
PATH_YEAR_SQL = r"nullif(regexp_extract(file_path, r'(19|20)\d{2}', 0), '')"
_FILE_NAME_SQL = "substring_index(file_path, '/', -1)"


def get_manifest_years(manifest: DataFrame) -> DataFrame:
    """Return the distinct years in the manifest's file paths, as sorted strings."""
    return (
        manifest.select(*to_aliased_columns(path_year=PATH_YEAR_SQL))
        .dropna()
        .distinct()
        .orderBy("path_year")
    )


def audit_headers(blocks: DataFrame, sample_lines: int = SAMPLE_LINES) -> DataFrame:
    """Return each file's year, size, header, missing core columns and extra columns."""
    return with_header(blocks.filter("start = 0")).selectExpr(
        "file_path",
        f"{PATH_YEAR_SQL} AS path_year",
        "size_bytes",
        "header_columns",
        "missing_core",
        f"filter(header_columns, name -> NOT array_contains({CORE_COLUMNS_SQL}, name)) AS extra_columns",
        f"least(size(lines), {sample_lines:d}) AS sample_row_count",
    )


def build_year_inventory(audit: DataFrame) -> DataFrame:
    """Count files, stations, bytes and header layouts per year from ``audit_headers`` output."""
    return (
        audit.filter("path_year IS NOT NULL")
        .groupBy("path_year")
        .agg(
            *to_aliased_columns(
                file_count="count(*)",
                station_count=f"count(DISTINCT {_FILE_NAME_SQL})",
                total_bytes="sum(size_bytes)",
                layout_count="count(DISTINCT IF(size(header_columns) > 0, header_columns, NULL))",
            )
        )
    )


def column_sparsity(blocks: DataFrame) -> DataFrame:
    """Count how often each optional column is present and populated in the accepted files.

    The ``fill_rate`` denominator is all well-formed lines, with or without the column. That total
    is computed in the same pass, under a null column name.
    """
    optional_columns_sql = f"""transform(
        array_append(array_except(header_columns, {CORE_COLUMNS_SQL}), string(NULL)),
        name -> named_struct('column_name', name, 'place', array_position(header_columns, name))
    )"""
    annotated_blocks = with_header(blocks).selectExpr(
        "*", f"IF(file_fault IS NULL, {optional_columns_sql}, NULL) AS optional"
    )
    counts = materialize(
        parse_lines(annotated_blocks)
        .selectExpr(
            "start = 0 AND coalesce(line_no, 0) = 0 AS opens_file",
            "line IS NOT NULL AND line_fault IS NULL AS well_formed",
            "fields",
            "optional",
        )
        .selectExpr("*", "inline(optional)")
        .groupBy("column_name")
        .agg(
            *to_aliased_columns(
                file_count="count_if(opens_file)",
                present_count="count_if(well_formed)",
                filled_count="count_if(well_formed AND get(fields, int(place) - 1) != '')",
            )
        )
    )
    line_count = (
        counts.filter("column_name IS NULL").selectExpr("sum(present_count)").scalar()
    )
    return counts.filter("column_name IS NOT NULL").withColumn(
        "fill_rate", try_divide("filled_count", line_count)
    )


def file_validation(blocks: DataFrame) -> DataFrame:
    """Return each file's validation ``status`` and its invalid line counts by error type.

    Error counts are null when the header is too malformed to map fields to columns.
    """
    error_conditions = {
        "malformed_count": "NOT well_formed",
        "bad_date_count": "well_formed AND year IS NULL",
        "wrong_year_count": "well_formed AND year != path_year",
        "wrong_station_count": "well_formed AND NOT concat(station, '.csv') <=> file_name",
    }
    annotated_blocks = with_header(blocks).selectExpr(
        "*", f"int({PATH_YEAR_SQL}) AS path_year", f"{_FILE_NAME_SQL} AS file_name"
    )
    counts = (
        parse_lines(annotated_blocks)
        .selectExpr(
            "*",
            "IF(line IS NULL, NULL, line_fault IS NULL) AS well_formed",
            f"year({to_report_time('date_text')}) AS year",
        )
        .groupBy("file_path", "file_fault")
        .agg(
            *to_aliased_columns(
                line_count="count(line)",
                **{
                    name: f"count_if({condition})"
                    for name, condition in error_conditions.items()
                },
            )
        )
    )
    return counts.selectExpr(
        "file_path",
        f"""CASE
            WHEN file_fault IS NOT NULL THEN file_fault
            WHEN line_count = 0 THEN 'no_rows'
            WHEN {' + '.join(error_conditions)} > 0 THEN 'faulty'
            ELSE 'ok'
        END AS status""",
        "line_count",
        *(
            f"IF(file_fault IS NULL, {name}, NULL) AS {name}"
            for name in error_conditions
        ),
    )


def summarize_missing_files(
    manifest: DataFrame, master: DataFrame, years: Years = STUDY_YEARS
) -> DataFrame:
    """Count expected, present, empty and missing files per state and year.

    A file is expected for each year in a station's listed period of record.
    """
    expected = build_station_year_paths(master, years).filter(
        "year BETWEEN begin_year AND end_year"
    )
    return (
        expected.join(manifest, "file_path", "left")
        .groupBy("state", "year")
        .agg(
            *to_aliased_columns(
                expected_count="count(*)",
                present_count="count_if(size_bytes > 0)",
                empty_count="count_if(size_bytes = 0)",
                missing_count="count_if(size_bytes IS NULL)",
            )
        )
    )
