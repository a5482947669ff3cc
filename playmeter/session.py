"""SparkSession setup for the CLI, plus concurrency and caching helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 8

# Performance tuning only. Results do not depend on these settings, so jobs also run in externally created sessions.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The legacy INT96 encoding has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use concurrent writers to avoid sorting large rows when writing to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Small writes still create one file per day, which is faster across all cores than in one coalesced task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Listing a few weeks of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Streams and recurring cycles reuse a few hundred generated classes; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site for every column makes building a plan four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``SETTINGS``. Master, memory and partition counts are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("playmeter")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    Every step runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
