"""Spark session setup, tuning settings, and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.hallscope.maxGroupRows"
MAX_BATCH_BYTES = "spark.hallscope.maxBatchBytes"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by a very large hall, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Results compress to a few bytes per row, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # For the same reason, file size greatly underestimates the in-memory size of a broadcast table.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Jobs share many stages, and Spark's codegen cache holds only 100 entries by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The live rates accept arbitrarily late data, so their state is unbounded and must stay off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. On a cluster, let spark-submit set ``master``."""
    builder = SparkSession.builder.appName("hallscope")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group per task; operators split larger groups."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "500000"))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per batch of a live table; a batch always includes at least one file."""
    return int(spark.conf.get(MAX_BATCH_BYTES, str(16 << 30)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which the user is expected to tune to the data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that small stages can use otherwise idle cores."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
