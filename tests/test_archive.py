"""Archive ingestion from files on disk. Some files are intentionally malformed."""

import os
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gustline.config import Years
from gustline.operators import archive, archive_audit
from gustline.plans import ingest
from gustline.queries.definitions import resolve_definition
from gustline.sources.archive import (
    ArchiveFolder,
    blocks_from_table,
    file_blocks_from_table,
)
from tests import awkward, rows
from tests.rows import A, B, C, format_csv_text, report
from tests.support import assert_same_rows, run_sql, to_sorted_tuples, values


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return rows.write_files(tmp_path_factory.mktemp("archive of 1999"), awkward.ARCHIVE)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return awkward.write(tmp_path_factory.mktemp("tables"))


def test_discovery_lists_empty_and_unusually_named_files(spark, root, tables):
    discovered = ingest.discover_archive(spark, root).toArrow()
    assert_same_rows(discovered, run_sql(tables, resolve_definition("archive_headers")))
    metadata_by_path = {
        path: rest
        for path, *rest in to_sorted_tuples(
            discovered, "file_path", "path_year", "missing_core"
        )
    }
    assert metadata_by_path[f"2020/{B}.csv"] == ["2020", awkward.CORE_HEADER]
    assert metadata_by_path[f"2020/{C}.csv"] == ["2020", ["WND"]]
    assert metadata_by_path["unsorted/81992099999.csv"] == ["1992", []]
    assert metadata_by_path["odd folder/_100% [new].csv"] == [None, []]


def test_ingest_maps_columns_by_name_and_quarantines_invalid_input(
    warehouse, root, tables
):
    reports_df = ingest.ingest_archive(warehouse, root)
    assert_same_rows(reports_df, run_sql(tables, resolve_definition("archive_reports")))
    reordered_df = reports_df.filter(f"file_path = '2020/{A}.csv'")
    assert to_sorted_tuples(reordered_df, "wnd", "latitude") == [
        ("180,1,N,0050,1", 31.0),
        ("180,1,N,0050,1", None),
    ]
    assert to_sorted_tuples(
        warehouse.archive_quarantine.read(), "file_path", "reason"
    ) == [
        (f"2018/{B}.csv", "empty"),
        (f"2019/{B}.csv", "bad_quotes"),
        *[(f"2019/{B}.csv", "wrong_field_count")] * 2,
        (f"2020/{B}.csv", "empty"),
        (f"2020/{C}.csv", "bad_header"),
        ("unsorted/stray quotes.csv", "wrong_field_count"),
    ]


def test_stray_quotes_and_byte_order_marks_do_not_drop_columns_or_rows(
    spark, warehouse, root
):
    path_filter = "file_path IN ('_resent/.hidden.csv', 'unsorted/stray quotes.csv')"
    discovered_df = ingest.discover_archive(spark, root).filter(path_filter)
    assert values(discovered_df, "missing_core") == [[], []]
    assert values(discovered_df, "extra_columns") == [[], ['A"B"C', 'D"', "REM"]]
    timestamps = values(
        ingest.ingest_archive(warehouse, root).filter(path_filter), "date_text"
    )
    assert timestamps == ["2019-12-31T01:00:00", "2019-12-31T05:00:00"]


def test_directory_listing_is_parallelized_at_any_depth(spark, tmp_path):
    paths = [
        f"{prefix}/{year}/{A}.csv"
        for prefix in ("isd", "a/b/c/d")
        for year in range(1995, 2026)
    ]
    manifest_df = ArchiveFolder(
        spark, rows.write_files(tmp_path, dict.fromkeys(paths, ""))
    ).manifest()
    assert values(manifest_df, "file_path") == sorted(paths)
    # Each task writes its listing to a separate part file.
    paths_per_task = [
        pq.read_table(uri)["file_path"].to_pylist() for uri in manifest_df.inputFiles()
    ]
    assert (
        max(
            sum(path.startswith("isd/") for path in task_paths)
            for task_paths in paths_per_task
        )
        < 31
    )


@pytest.mark.parametrize("block_bytes", [1, 97])
def test_results_are_independent_of_block_size(spark, root, tables, block_bytes):
    source = ArchiveFolder(spark, root)
    size_filter = "size_bytes < 5000"
    blocks_df = source.blocks(source.manifest().filter(size_filter), block_bytes)
    archive_files_df = spark.read.parquet(f"{tables}/archive_files.parquet")
    for transform in (
        archive.sort_lines,
        archive_audit.file_validation,
        archive_audit.column_sparsity,
    ):
        expected = transform(
            file_blocks_from_table(archive_files_df).filter(size_filter)
        ).toArrow()
        assert_same_rows(transform(blocks_df), expected)
        assert_same_rows(
            transform(
                blocks_from_table(archive_files_df, block_bytes).filter(size_filter)
            ),
            expected,
        )


def test_skewed_file_sizes_are_balanced_across_tasks(spark, tmp_path):
    contents_by_path = {
        f"2019/{index}.csv": format_csv_text([report(0)]) for index in range(200)
    }
    contents_by_path["2019/huge.csv"] = format_csv_text([report(0)] * 2000)
    source = ArchiveFolder(spark, rows.write_files(tmp_path, contents_by_path))
    blocks_df = source.blocks(source.manifest(), block_bytes=20_000)
    lines_by_task = blocks_df.selectExpr(
        "spark_partition_id() AS task", "explode(lines)"
    ).groupBy("task")
    ideal_lines_per_task = 2200 / min(spark.sparkContext.defaultParallelism, 16)
    assert max(values(lines_by_task.count(), "count")) <= 2 * ideal_lines_per_task


def test_special_characters_round_trip_through_csv_fields(warehouse, tmp_path):
    names = [
        '"',
        '""',
        ",",
        '","',
        " padded ",
        "\\",
        'a\\"b',
        "a\rb",
        " ",
        '"x' * 50_000,
    ]
    text = format_csv_text(
        [report(hour, station_name=name) for hour, name in enumerate(names)]
    )
    root = rows.write_files(tmp_path / "archive", {"all.csv": text})
    assert (
        values(ingest.ingest_archive(warehouse, root), "station_name", by="date_text")
        == names
    )


def test_scoped_ingest_prunes_by_path_without_opening_other_files(
    warehouse, master, tmp_path
):
    in_scope_files = {f"2019/{A}.csv": format_csv_text([report(30, station=B)])}
    out_of_scope_paths = [f"2020/{A}.csv", f"2019/{C}.csv", f"resent/2019/{A}.csv"]
    root = tmp_path / "archive"
    rows.write_files(
        root,
        in_scope_files
        | dict.fromkeys(out_of_scope_paths, "would be quarantined if it were read"),
    )
    for path in out_of_scope_paths:
        os.utime(root / path, (0, 0))

    texas_stations_df = master.filter("state = 'TX'")
    reports_df = ingest.ingest_scope(
        warehouse, str(root), texas_stations_df, Years(2018, 2019)
    )
    assert to_sorted_tuples(reports_df, "file_path", "station") == [
        (f"2019/{A}.csv", B)
    ]
    assert warehouse.archive_quarantine.read().isEmpty()
    assert all((root / path).stat().st_atime == 0 for path in out_of_scope_paths)


def test_empty_directory_yields_no_reports_and_missing_directory_raises(
    warehouse, tmp_path
):
    assert ingest.ingest_archive(
        warehouse, rows.write_files(tmp_path / "empty", {})
    ).isEmpty()
    with pytest.raises(FileNotFoundError, match="absent"):
        ingest.ingest_archive(warehouse, str(tmp_path / "absent"))
