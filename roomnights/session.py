"""SparkSession configuration and helpers for running jobs."""

from __future__ import annotations

import contextvars
import math
import os
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
_ROWS_PER_TASK = 1_000_000

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state never expires here, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Incremental runs and micro-batches repeat the same query plans, so let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, small memory pages are enough and listing files on the driver is faster than a distributed listing.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    "spark.buffer.pageSize": "4m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    local_conf = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("roomnights").config(
        map={**DEFAULT_SETTINGS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def session_with_new_catalog(spark: SparkSession) -> SparkSession:
    """Create a session on the same SparkContext with an empty in-memory catalog, for reloading a warehouse.

    An existing catalog does not see later writes by other processes, and ``newSession`` would share that catalog.
    """
    session = SparkSession(
        spark.sparkContext,
        spark._jvm.org.apache.spark.sql.classic.SparkSession(spark._jsc.sc()),
    )
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate how many tasks are needed to use every core and to sort or aggregate narrow rows without spilling."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _ROWS_PER_TASK)
    )


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def to_sql_literal(value: object) -> str:
    """Escape a value as a SQL string literal, for statements that do not support parameters."""
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so that small jobs don't underutilize the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(job),
                item,
            )
            for item in items
        ]
    return [future.result() for future in futures]
