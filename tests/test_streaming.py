"""Streaming tests. The recovery fixture feeds a stream three batches and fails it after the second
is written but before Spark commits it. The output table must still match the batch result.
"""

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from gustline.plans.dataset import Dataset
from gustline.queries.definitions import with_definitions
from gustline.session import materialize
from gustline.sources.warehouse import Warehouse
from gustline.streaming.hourly import HourlyWindFeed
from gustline.streaming.latest import LatestWindFeed
from gustline.streaming.silver import SilverFeed
from tests import awkward, rows
from tests.rows import timestamp_at_hour, report
from tests.support import (
    Stopped,
    assert_same_rows,
    other_months_unread,
    run_sql,
    inject_failure_once,
    to_sorted_tuples,
    values,
)

NUM_BATCHES = 3


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return Dataset(spark, awkward.write(tmp_path_factory.mktemp("tables")))


@pytest.fixture(scope="module")
def stations(data):
    return materialize(data.master)


@pytest.fixture
def follow(monkeypatch, data):
    def assert_stream_recovers(
        job, write_batch, read_stream, expected_sql, **overrides
    ):
        inject_failure_once(
            monkeypatch,
            job,
            "apply_batch",
            lambda _, batch_id: batch_id == 1,
            after=True,
        )
        write_batch(0)
        job.catch_up(read_stream())
        write_batch(1)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job.catch_up(read_stream())
        write_batch(2)
        job.catch_up(read_stream())
        assert_same_rows(
            job.read(),
            run_sql(data.folder, with_definitions(expected_sql, **overrides)),
        )

    return assert_stream_recovers


def write_input_batch(input_dir, schema, records):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        rows.create_arrow_table(schema, records),
        input_dir / f"{uuid.uuid4().hex}.parquet",
    )


@pytest.mark.parametrize("feed", [SilverFeed, HourlyWindFeed])
def test_single_report_batch_skips_other_month_partitions(
    spark, warehouse, master, config, feed
):
    job = feed(warehouse, master, config)
    job.apply_batch(
        rows.reports(spark, [report(-24 * days) for days in (0, 40, 80)]), 0
    )
    with other_months_unread(config.output_root, month=12):
        job.apply_batch(rows.reports(spark, [report(1)]), 1)
    assert job.read().count() == 4


def test_latest_wind_keeps_issue_time_on_late_data_and_retains_24_hours(
    spark, warehouse, master, config
):
    job = LatestWindFeed(warehouse, master, config)
    job.apply_batch(rows.reports(spark, [report(100, 8)]), 0)
    job.apply_batch(
        rows.reports(spark, [report(hour, hour / 10) for hour in range(100)]), 1
    )
    columns = ["issue_time", "speed_ms", "lag_1", "lag_24", "hours_24"]
    assert to_sorted_tuples(job.read(), *columns) == [
        (timestamp_at_hour(100), 8.0, 9.9, 7.6, 24)
    ]
    assert len(job.table.read().first().recent) == 25


@pytest.mark.parametrize(
    "feed, state", [(HourlyWindFeed, "TX"), (LatestWindFeed, "OK")]
)
def test_restart_with_refreshed_master_does_not_duplicate_rows(
    spark, master, config, feed, state
):
    for batch_id, master_df in enumerate([master, master.replace("TX", "OK")]):
        job = feed(Warehouse(spark, config.output_root), master_df, config)
        job.apply_batch(rows.reports(spark, [report(0)]), batch_id)
    assert values(job.read(), "state") == [state]
