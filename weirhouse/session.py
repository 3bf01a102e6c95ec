"""Spark session configuration and helpers for running jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if it introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cells and pages are parsed after a shuffle, so even small partitions are CPU-intensive.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A build compiles several hundred small stages; cache the generated code for reuse across batches.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of each column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 16

# Spark sizes tasks by compressed bytes, but rows of short values expand about 20x when sorted.
_TASK_SIZE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
}
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
TABLE_BYTES_PER_PARTITION = 2 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it comes from spark-submit.

    Results do not depend on these settings, so any existing session works as well.
    """
    builder = SparkSession.builder.appName("weirhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_partitioning(spark: SparkSession, table_bytes: int) -> None:
    """Scale the partition count with table size to keep tasks small. Existing task size settings are preserved.

    Adaptive query execution coalesces small shuffle partitions but does not split large ones for sorts
    or aggregations, so the initial partition count must be high enough.
    """
    for name, size in _TASK_SIZE_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, size)
    num_partitions = table_bytes // TABLE_BYTES_PER_PARTITION
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS_SETTING, num_partitions)


def map_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``func(item)`` for each item in a thread pool and return the results keyed by item.

    A layer has a few large tables and many small ones, so processing them sequentially would
    underutilize the cluster. All calls finish before the first exception is raised.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_all(steps: Mapping[Item, Callable[[], Result]]) -> dict[Item, Result]:
    """Run independent steps with ``map_concurrently`` and return the results keyed by step name."""
    return map_concurrently(lambda name: steps[name](), steps)
