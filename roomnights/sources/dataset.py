"""Readers for a data directory, which holds one Parquet file or directory per table, named ``<table>.parquet``.

Batch jobs also accept ``namespace:<name>`` in place of a data directory, to read from a catalog namespace.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomnights.sources.schemas import EXPORT_LINE_SCHEMA, REPORTED_TOTAL_SCHEMA, Entity

NAMESPACE_PREFIX = "namespace:"

# Export date of the raw tables in a data directory. Nights after this date are advance bookings.
EXPORT_DATE = date(2026, 1, 1)


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def parse_namespace(data_dir: str) -> str | None:
    """Return the catalog namespace from a ``namespace:<name>`` value, or None for a regular path."""
    return (
        data_dir.removeprefix(NAMESPACE_PREFIX)
        if str(data_dir).startswith(NAMESPACE_PREFIX)
        else None
    )


def read_raw(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's full export, with all columns as strings."""
    return _read(spark, data_dir, entity.raw_table, entity.raw_schema)


def read_changes(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's change feed. Each row is one change event containing the full document."""
    return _read(spark, data_dir, entity.feed, entity.feed_schema)


def stream_changes(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Stream an entity's change feed as files land in its directory."""
    return spark.readStream.schema(entity.feed_schema).parquet(
        table_path(data_dir, entity.feed)
    )


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unparsed JSONL export lines with their file name, line number and batch ID."""
    return _read(spark, data_dir, "export_lines", EXPORT_LINE_SCHEMA)


def read_reported_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document and night counts reported by the booking application."""
    return _read(spark, data_dir, "reported_totals", REPORTED_TOTAL_SCHEMA)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    if namespace := parse_namespace(data_dir):
        return spark.table(f"{namespace}.{table_name}").select(*schema.names)
    return spark.read.schema(schema).parquet(table_path(data_dir, table_name))
