"""Schema evolution: add new fields and release the quarantined lines that conform to the updated schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roomnights.ingest import quarantine
from roomnights.ingest.quarantine import LINE_KEY
from roomnights.ingest.records import PROVENANCE_COLUMNS, validate_records
from roomnights.operators.joins import union_all
from roomnights.scratch import materialize, scratch_scope
from roomnights.sources.schemas import ENTITIES, RAW_ID
from roomnights.sources.tables import Table
from roomnights.sources.warehouse import Warehouse


def replay_quarantine(
    warehouse: Warehouse, new_fields: Mapping[str, Sequence[str]]
) -> None:
    """Add each new field to its entities as a nullable string column, then revalidate the quarantined lines.

    Released lines are appended to their tables before being removed from quarantine, so an interrupted
    or repeated replay neither loses nor duplicates records. Later loads also accept the new fields.
    """
    if unknown_entities := set().union(*new_fields.values()) - {
        entity.name for entity in ENTITIES
    }:
        raise ValueError(f"There is no entity named {min(unknown_entities)}.")
    for entity in quarantine.get_declared_entities(warehouse):
        evolved_entity = entity.with_fields(
            field
            for field, entity_names in new_fields.items()
            if entity.name in entity_names
        )
        quarantine.accepted_table(warehouse, entity).add_text_columns(
            evolved_entity.raw_columns[len(entity.fields) :]
        )

    quarantine_table = quarantine.quarantine_table(warehouse)
    entities = quarantine.get_declared_entities(warehouse)
    first_reasons = quarantine_table.read().select(
        *PROVENANCE_COLUMNS, col("reason").alias("first_reason")
    )
    _replayed_lines_table(warehouse).append_missing(first_reasons, LINE_KEY)
    with scratch_scope(warehouse.spark):
        validated_lines = materialize(
            validate_records(quarantine_table.read(), entities), "verdicts"
        )
        for entity in entities:
            released = quarantine.decode_valid_records(validated_lines, entity)
            quarantine.accepted_table(warehouse, entity).append_missing(
                released, LINE_KEY, quarantine_table.partitions()
            )
        quarantine_table.replace(validated_lines.filter(col("reason").isNotNull()))


def build_replay_report(warehouse: Warehouse, fields: Sequence[str]) -> DataFrame:
    """Report every replayed line with its current rejection reason or, if released, its stored id and ``fields``."""
    quarantined_lines = (
        quarantine.quarantine_table(warehouse)
        .read()
        .select(*LINE_KEY, "reason", "field")
    )
    records = union_all(
        [quarantine.accepted_table(warehouse, entity).read() for entity in ENTITIES],
        True,
    )
    return (
        _replayed_lines_table(warehouse)
        .read()
        .join(quarantined_lines, LINE_KEY, "left")
        .join(
            records.select(*LINE_KEY, col(RAW_ID).alias("record_id"), *fields),
            LINE_KEY,
            "left",
        )
        .withColumn("released", col("reason").isNull())
        .select(
            *PROVENANCE_COLUMNS,
            "first_reason",
            "released",
            "reason",
            "field",
            "record_id",
            *fields,
        )
    )


def _replayed_lines_table(warehouse: Warehouse) -> Table:
    return warehouse.raw_table("replayed_lines")
