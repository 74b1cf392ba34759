"""Ingestion jobs, each exposed as a query over the export lines in a data directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from roomnights.ingest import drift, load, quarantine, records, replay
from roomnights.ingest.archive import ExportArchive
from roomnights.sources.dataset import read_export_lines
from roomnights.sources.warehouse import Warehouse

# Fields added by the booking application since the schema was declared, mapped to the entities that have them.
NEW_FIELDS = {
    "managed": ("properties",),
    "floor": ("rooms",),
    "channel": ("tenancies",),
    "remarks": ("properties", "rooms", "tenancies"),
}


def load_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export line that violates the strict load schema, with its source location and reason."""
    return records.find_schema_violations(read_export_lines(spark, data_dir))


def load_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch under the strict schema and report which exports were loaded, refused or skipped."""
    return load.load_every_batch(
        Warehouse.scratch(spark), read_export_lines(spark, data_dir)
    )


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records of all exports, quarantine invalid lines and return the accepted records."""
    warehouse = Warehouse.scratch(spark)
    quarantine.route_lines(warehouse, read_export_lines(spark, data_dir))
    return quarantine.read_accepted_records(warehouse)


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    new_fields: Mapping[str, Sequence[str]] = NEW_FIELDS,
) -> DataFrame:
    """Load all exports, add new fields to the schema and report which quarantined lines are released on replay."""
    warehouse = Warehouse.scratch(spark)
    quarantine.route_lines(warehouse, read_export_lines(spark, data_dir))
    replay.replay_quarantine(warehouse, new_fields)
    return replay.build_replay_report(warehouse, list(new_fields))


def append_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every batch and return the file ledger. The last batch is submitted twice to simulate a retry."""
    archive = ExportArchive(Warehouse.scratch(spark))
    lines = read_export_lines(spark, data_dir)
    if batch_ids := archive.append(lines):
        archive.append_batch(lines, batch_ids[-1])
    return archive.ledger.read()


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in each export, flagging those that are new or undeclared."""
    return drift.profile_field_usage(read_export_lines(spark, data_dir))


def export_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records that each full reload would add, change or remove relative to the previous export."""
    return drift.diff_snapshots(read_export_lines(spark, data_dir))
