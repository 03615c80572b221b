"""Spark session configuration and helpers for concurrency, repartitioning and caching."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE choose a cached batch's partition count from its size instead of using a fixed number.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cap listing parallelism: listing one date partition is too cheap to justify its own task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Sketches are small, so a task can hold this many before using sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Parquet keeps min/max statistics for this encoding, but not for INT96.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use the last value of a duplicate JSON key instead of failing to parse the line.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These must be set at session startup, so only `build_session` applies them.
_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query runs in a cloned session. With isolation, each clone recompiles its code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A daily run generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Opt-in settings for a few gigabytes on a single machine. Callers must pass them explicitly.
SMALL_DATA_SETTINGS = {
    # A small batch can span hundreds of dates; avoid writing all of its files in one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Well-compressed files of a few megabytes hold enough rows for several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # On local disk, listing a year of date partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
}


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply `RUNTIME_DEFAULTS` to a session without overriding explicitly set values."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. If `master` is omitted, `spark-submit` determines it."""
    conf = {**_STARTUP_DEFAULTS, **(settings or {})}
    builder = SparkSession.builder.appName("tillhouse").config(map=conf)
    if master:
        builder = builder.master(master)
    return apply_runtime_defaults(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs at the same time and return their results in order.

    Every job gets to finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step with high fan-out.

    AQE coalesces by byte size, so it would otherwise pack these rows into a few long-running tasks.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, *rows.columns)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the context, delete each query's shuffle files as soon as the query finishes.

    Queries that write out their results would otherwise hold that disk space until the next
    garbage collection. An explicitly configured value is not overridden.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if is_unset := spark.conf.get(key, None) is None:
        spark.conf.set(key, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
