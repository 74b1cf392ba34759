"""Lenient load: ingest the valid records of every export and quarantine the rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from roomnights.ingest.records import (
    ALL_RAW_COLUMNS,
    PROVENANCE_COLUMNS,
    collect_batch_ids,
    decode,
    validate_records,
)
from roomnights.operators.joins import union_all
from roomnights.scratch import materialize, scratch_scope
from roomnights.session import run_concurrently
from roomnights.sources.schemas import ENTITIES, Entity
from roomnights.sources.tables import Table
from roomnights.sources.warehouse import Warehouse

LINE_KEY = ["batch_id", "file_name", "line_no"]


def accepted_table(warehouse: Warehouse, entity: Entity) -> Table:
    return warehouse.raw_table(f"accepted_{entity.name}", partition_by="batch_id")


def quarantine_table(warehouse: Warehouse) -> Table:
    return warehouse.raw_table("quarantine", partition_by="batch_id")


def get_declared_entities(warehouse: Warehouse) -> list[Entity]:
    """Return the entities, including any fields added to their tables by schema evolution."""

    def get_stored_fields(table: Table) -> list[str]:
        return table.read().drop(*PROVENANCE_COLUMNS).columns if table.exists() else []

    return [
        entity.with_fields(get_stored_fields(accepted_table(warehouse, entity)))
        for entity in ENTITIES
    ]


def route_lines(
    warehouse: Warehouse, lines: DataFrame, may_repeat: bool = False
) -> None:
    """Validate each line once, appending valid records to their entity's table and quarantining the rest unchanged.

    Writes are idempotent: lines already in a table are skipped, so a rerun adds only what is missing,
    even after a failure between table writes. Set ``may_repeat`` to deduplicate ``lines`` first.
    """
    entities = get_declared_entities(warehouse)
    with scratch_scope(warehouse.spark):
        validated_lines = materialize(
            validate_records(
                lines.dropDuplicates(LINE_KEY) if may_repeat else lines, entities
            ),
            "verdicts",
        )
        routes = [
            (
                quarantine_table(warehouse),
                validated_lines.filter(col("reason").isNotNull()),
            )
        ]
        routes += [
            (
                accepted_table(warehouse, entity),
                decode_valid_records(validated_lines, entity),
            )
            for entity in entities
        ]
        batch_ids = collect_batch_ids(validated_lines)
        run_concurrently(
            warehouse.spark,
            lambda route: Table.append_missing(*route, LINE_KEY, batch_ids),
            routes,
        )


def decode_valid_records(validated_lines: DataFrame, entity: Entity) -> DataFrame:
    """Decode the entity's lines that passed validation."""
    valid_lines = validated_lines.filter(
        col("reason").isNull() & (col("entity") == entity.name)
    )
    return decode(valid_lines, entity.raw_columns, PROVENANCE_COLUMNS)


def read_accepted_records(warehouse: Warehouse) -> DataFrame:
    """Return the union of all entities' accepted records, with nulls for fields an entity does not have."""
    timestamp_columns = ("updatedAt", "deletedAt")
    columns = [
        *PROVENANCE_COLUMNS,
        *[name for name in ALL_RAW_COLUMNS if name not in timestamp_columns],
        *timestamp_columns,
    ]
    tables = [accepted_table(warehouse, entity).read() for entity in ENTITIES]
    return union_all(tables, allow_missing_columns=True).select(*columns)


def count_outcomes(warehouse: Warehouse) -> DataFrame:
    """Count stored lines and distinct files by batch, entity and outcome."""
    accepted = read_accepted_records(warehouse).select(
        *PROVENANCE_COLUMNS, lit("accepted").alias("outcome")
    )
    rejected = (
        quarantine_table(warehouse)
        .read()
        .select(*PROVENANCE_COLUMNS, col("reason").alias("outcome"))
    )
    return (
        accepted.unionByName(rejected)
        .groupBy("batch_id", "entity", "outcome")
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_name").alias("file_count"),
        )
    )
