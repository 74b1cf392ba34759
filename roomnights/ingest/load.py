"""Strict load: each export overwrites its raw table, and a single invalid line rejects the entire export."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_if, when

from roomnights.ingest.records import violates_schema, decode, is_record
from roomnights.sources.schemas import ENTITIES, Entity
from roomnights.sources.tables import Replacement, replace_in_order, create_report_df
from roomnights.sources.warehouse import Warehouse

_REPORT_SCHEMA = "batch_id bigint, entity string, status string, line_count bigint, violation_count bigint, stored_rows bigint"

_log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """An export was not published because its written row count differs from its validated line count."""


class Export(NamedTuple):
    """The load status and validation counts for one entity in one batch."""

    batch_id: int
    entity: Entity
    status: Literal["loaded", "refused", "skipped"]
    line_count: int
    violation_count: int

    @property
    def accepted(self) -> bool:
        return self.status == "loaded"


def validate_batches(lines: DataFrame) -> list[list[Export]]:
    """Validate all lines in one pass and return the load status of each batch's three exports, oldest batch first."""
    entity_name = when(
        col("entity").isin([entity.name for entity in ENTITIES]), col("entity")
    )
    export_counts = (
        lines.select(
            "batch_id",
            entity_name.alias("name"),
            when(is_record(), violates_schema()).alias("is_rejected"),
        )
        .groupBy("batch_id", "name")
        .agg(
            count("is_rejected").alias("line_count"),
            count_if("is_rejected").alias("violation_count"),
        )
    )
    counts_by_batch: dict[int, dict[str, Row]] = {}
    for row in export_counts.collect():
        counts_by_batch.setdefault(row.batch_id, {})[row.name] = row
    return [
        _plan_batch_load(batch_id, counts_by_batch[batch_id])
        for batch_id in sorted(counts_by_batch)
    ]


def load_exports(
    warehouse: Warehouse, lines: DataFrame, exports: Iterable[Export]
) -> None:
    """Write accepted exports concurrently and publish them in order. Other raw tables are created empty if missing."""
    replacements = {
        export.entity: _build_replacement(warehouse, lines, export)
        for export in exports
        if export.accepted
    }
    for entity in ENTITIES:
        if entity not in replacements:
            warehouse.raw_table(entity.raw_table).create_if_absent(entity.raw_schema)
    replace_in_order(list(replacements.values()))


def load_every_batch(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Run the strict load once per batch, then store and return a report of each export's load status.

    All raw tables exist afterwards, even if there are no batches.
    """
    batches = validate_batches(lines)
    report_rows = []
    stored_rows = {}
    if not batches:
        load_exports(warehouse, lines, [])
    for exports in batches:
        load_exports(warehouse, lines, exports)
        for batch_id, entity, status, line_count, violation_count in exports:
            # A newly loaded table needs no recount: its row count was verified before publishing.
            if status == "loaded" or entity not in stored_rows:
                stored_rows[entity] = (
                    line_count
                    if status == "loaded"
                    else warehouse.read_raw(entity).count()
                )
            report_rows.append(
                (
                    batch_id,
                    entity.name,
                    status,
                    line_count,
                    violation_count,
                    stored_rows[entity],
                )
            )
    report = warehouse.raw_table("load_report")
    report.replace(create_report_df(warehouse.spark, report_rows, _REPORT_SCHEMA))
    return report.read()


def load_latest(warehouse: Warehouse, lines: DataFrame) -> list[Export]:
    """Load only the latest accepted export per entity, producing the same raw tables as ``load_every_batch``.

    Returns the load status of every export, oldest first.
    """
    exports = [export for batch in validate_batches(lines) for export in batch]
    load_exports(
        warehouse,
        lines,
        {export.entity: export for export in exports if export.accepted}.values(),
    )
    return exports


def _plan_batch_load(
    batch_id: int, counts_by_entity: Mapping[str, Row]
) -> list[Export]:
    """Assign each export a load status, skipping incomplete batches and entities downstream of a refused export."""
    blocked = any(entity.name not in counts_by_entity for entity in ENTITIES)
    exports = []
    for entity in ENTITIES:
        counts = counts_by_entity.get(entity.name, Row(line_count=0, violation_count=0))
        status = (
            "skipped" if blocked else "refused" if counts.violation_count else "loaded"
        )
        blocked = status != "loaded"
        if blocked:
            _log.warning(
                "Batch %d: %s %s, with %d bad lines.",
                batch_id,
                entity.name,
                status,
                counts.violation_count,
            )
        exports.append(
            Export(batch_id, entity, status, counts.line_count, counts.violation_count)
        )
    return exports


def _build_replacement(
    warehouse: Warehouse, lines: DataFrame, export: Export
) -> Replacement:
    table = warehouse.raw_table(export.entity.raw_table)
    export_lines = lines.filter(
        (col("batch_id") == export.batch_id) & (col("entity") == export.entity.name)
    )

    def verify_row_count(written_df: DataFrame) -> None:
        if (row_count := written_df.count()) != export.line_count:
            raise LoadError(
                f"Batch {export.batch_id} gave {table.name} {row_count} rows instead of {export.line_count}."
            )
        _log.info(
            "Batch %d: wrote %d rows for %s.", export.batch_id, row_count, table.name
        )

    return Replacement(
        table,
        decode(export_lines.filter(is_record()), export.entity.raw_columns),
        verify_row_count,
    )
