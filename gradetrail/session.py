"""SparkSession setup and concurrent execution of independent job branches."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Static configuration that can only be set at application startup.
STARTUP_CONF = {
    # A run generates more classes than the default codegen cache holds, and batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults that apply unless the cluster or the caller overrides them.
DEFAULT_CONF = {
    # Split skewed partitions at runtime, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The tables compress tenfold and are costly to parse, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming state never expires, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Results do not depend on any of them."""
    builder = SparkSession.builder.appName("gradetrail")
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_CONF, **(settings or {})}).getOrCreate()
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *branches: Callable[[], Any]) -> list[Any]:
    """Run independent branches concurrently and return their results in order.

    This lets the many small jobs of a graph traversal use task slots that a long scan leaves idle.
    Each branch inherits the caller's job group and tags, so cancelling the caller cancels them all.
    """
    with ThreadPoolExecutor(len(branches) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(branch))
            for branch in branches
        ]
        return [future.result() for future in futures]
