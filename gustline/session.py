"""Spark session configuration, shared scratch storage, caching and concurrent job execution."""

from __future__ import annotations

import sys
import tempfile
import threading
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gustline.sources.storage import Location, ScratchPath

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 9

_RESERVATION_CONDITION = threading.Condition()
_reserved_bytes: list[int] = []

# Required for correct results. Unlike Spark's default INT96, microsecond timestamps have Parquet
# statistics, which let timestamp filters skip row groups.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Defaults, applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Reports compress to a few bytes each but are costly to decode, so split small files too.
    "spark.sql.files.openCostInBytes": "512k",
    # Reports also expand 20x in memory, so larger splits would cause tasks to spill.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Avoid launching one listing task per file in a streaming micro-batch.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Allow generated classes to be reused across jobs.
    "spark.sql.codegen.useIdInClassName": "false",
    # Arrow batches use off-heap memory in both the executor and each Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Allow adaptive query execution to resize the partitions of a cached batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Static configs that must be set at session startup. Both speed up runs with many small jobs.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, defer to ``spark-submit``."""
    merged_settings = STARTUP_SETTINGS | dict(settings or {})
    builder = SparkSession.builder.appName("gustline").config(map=merged_settings)
    if master:
        builder = builder.master(master)
    return prepare_session(builder.getOrCreate())


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the scratch directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory that is
    deleted on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="gustline-")
        sc.setCheckpointDir(shared_dir)
        ScratchPath(spark, shared_dir).remove_at_exit()
    return Location(spark, shared_dir)


def new_scratch_path(spark: SparkSession, purpose: str) -> ScratchPath:
    """Return a unique path in the shared scratch directory."""
    return get_shared_folder(spark).new_folder(f"gustline-{purpose}")


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared scratch directory and read it back.

    The result survives executor loss, has truncated lineage, and gives the optimizer accurate
    size statistics. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "rows")
    rows.write.parquet(scratch_path.uri, compression=compression)
    scratch_path.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(scratch_path.uri)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost blocks are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def cache_capacity(spark: SparkSession) -> int:
    """Return the executor storage memory, in bytes, protected from eviction by sorts and joins."""
    sc = spark.sparkContext
    executor_infos = sc._jsc.sc().statusTracker().getExecutorInfos()
    memory_sizes = sorted(info.totalOnHeapStorageMemory() for info in executor_infos)
    storage_fraction = float(sc.getConf().get("spark.memory.storageFraction", "0.5"))
    # On a cluster, exclude the driver, which runs no tasks. Assume it is the largest entry.
    return int(storage_fraction * sum(memory_sizes[:-1] or memory_sizes))


@contextmanager
def cache_reserved(spark: SparkSession, size: int) -> Iterator[None]:
    """Reserve ``size`` bytes of cache, blocking until they fit or no other reservations remain."""
    capacity = cache_capacity(spark)
    with _RESERVATION_CONDITION:
        _RESERVATION_CONDITION.wait_for(
            lambda: not _reserved_bytes or sum(_reserved_bytes) + size <= capacity
        )
        _reserved_bytes.append(size)
    try:
        yield
    finally:
        with _RESERVATION_CONDITION:
            _reserved_bytes.remove(size)
            _RESERVATION_CONDITION.notify_all()


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` for each item in a thread pool so that short stages can share the cluster.

    Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    map_concurrently(spark, lambda job: job(), jobs)


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
