"""Persist table and view definitions next to their data, so that later processes can register them again.

Spark's default in-memory catalog is lost when the process exits. These files let a warehouse run without a metastore.
Like the table data, they are accessed through the Hadoop FileSystem API.
"""

from __future__ import annotations

import json
from contextlib import closing, suppress

from pyspark.sql import SparkSession

# Two copies are written sequentially, so that an interrupted write leaves one intact. Table readers
# ignore files whose names start with an underscore.
_DEFINITION_FILES = ("_definition.json", "_definition.copy.json")


def save_definition(spark: SparkSession, table_dir: str, definition: dict) -> None:
    for file_name in _DEFINITION_FILES:
        fs, path = _get_fs_and_path(spark, f"{table_dir}/{file_name}")
        with closing(fs.create(path, True)) as file:
            file.write(json.dumps(definition).encode())


def load_definitions(spark: SparkSession, namespace_dir: str) -> dict[str, dict | None]:
    """Map each subdirectory of a namespace to its saved definition, or to None if it has no valid one."""
    fs, path = _get_fs_and_path(spark, namespace_dir)
    entries = fs.listStatus(path) if fs.exists(path) else []
    names = sorted(
        entry.getPath().getName() for entry in entries if entry.isDirectory()
    )
    return {name: _definition(spark, f"{namespace_dir}/{name}") for name in names}


def _definition(spark: SparkSession, table_dir: str) -> dict | None:
    for file_name in _DEFINITION_FILES:
        fs, path = _get_fs_and_path(spark, f"{table_dir}/{file_name}")
        if fs.exists(path):
            with closing(fs.open(path)) as file, suppress(json.JSONDecodeError):
                return json.loads(file.readAllBytes())
    return None


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
