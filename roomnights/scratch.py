"""Shared scratch storage for intermediate tables."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from roomnights.session import to_sql_literal, unique_name


@dataclass(frozen=True)
class _Scope:
    folder: str
    namespaces: list[str]


_scope: ContextVar[_Scope | None] = ContextVar("scratch_scope", default=None)


def to_absolute_path(path: str) -> str:
    """Resolve a local path against the working directory, since the catalog would use its own directory instead."""
    return path if urlparse(path).scheme else os.path.abspath(path)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long as
    the process.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return to_absolute_path(configured_dir).rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="roomnights-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    scope = _scope.get()
    return f"{scope.folder if scope else get_shared_dir(spark)}/{unique_name(label)}"


def new_scratch_namespace(label: str) -> str:
    """Return a unique catalog namespace name, registering it for cleanup if a scope is active."""
    name = unique_name(label)
    if scope := _scope.get():
        scope.namespaces.append(name)
    return name


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the scratch paths and namespaces allocated within the block when it exits.

    Outside a scope they are retained, because a returned DataFrame may still read them. The scope's
    directory is registered as a new catalog namespace so the catalog can delete it on any file system.
    """
    scope = _Scope(new_scratch_path(spark, "scope"), [unique_name("scratch")])
    spark.sql(
        f"CREATE NAMESPACE {scope.namespaces[0]} LOCATION {to_sql_literal(scope.folder)}"
    )
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)
        for namespace in reversed(scope.namespaces):
            spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    This truncates the lineage, tolerates executor loss and, unlike an RDD checkpoint, gives
    the optimizer accurate size statistics and column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
