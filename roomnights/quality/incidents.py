"""Track staging test failures across exports, with one incident per record and run of consecutive failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from roomnights.ingest.records import parse_accepted_records, collect_batch_ids
from roomnights.models.staging import Portfolio, stage
from roomnights.operators.joins import union_all
from roomnights.operators.versions import latest
from roomnights.quality.staging_checks import find_failing_records, relation_name
from roomnights.scratch import materialize, scratch_scope
from roomnights.sources.change_log import BASE_STEP, ChangeLog
from roomnights.sources.schemas import ENTITIES
from roomnights.sources.tables import create_report_df
from roomnights.sources.warehouse import Warehouse

_FAILURE_KEY = ["relation_name", "check_name", "column_name", "record_id"]
_SCHEMA = (
    "relation_name string, check_name string, column_name string, record_id string, "
    "opened_batch_id bigint, closed_batch_id bigint, batch_count bigint, occurrence int, state string"
)


class IncidentLog:
    """An incident opens when a record starts to fail a test, and closes as ``fixed`` or ``vanished``."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.log = ChangeLog.in_warehouse(
            warehouse, "quality_incidents", [*_FAILURE_KEY, "opened_batch_id"]
        )
        if not self.log.table.exists():
            self.log.reset(create_report_df(warehouse.spark, [], _SCHEMA))

    def follow(self, lines: DataFrame) -> None:
        """Process the export batches oldest first, skipping any at or before the last processed batch."""
        for batch_id in collect_batch_ids(lines):
            checkpoint = self.log.table.stored_properties()
            if "last_batch_id" not in checkpoint or batch_id > int(
                checkpoint["last_batch_id"]
            ):
                step = int(checkpoint.get("last_step", BASE_STEP)) + 1
                with scratch_scope(lines.sparkSession):
                    self._take_in(
                        _stage_accepted_records(
                            lines.filter(col("batch_id") == batch_id)
                        ),
                        batch_id,
                        step,
                    )
                self.log.table.set_properties(last_batch_id=batch_id, last_step=step)

    def read(self) -> DataFrame:
        return self.log.current()

    def _take_in(self, portfolio: Portfolio, batch_id: int, step: int) -> None:
        self.log.compact_if_due(step)
        latest_incidents = latest(
            self.log.current(before=step), _FAILURE_KEY, ["occurrence"]
        )
        failing_records = find_failing_records(portfolio).withColumn("fails", lit(True))
        present_ids = union_all(
            portfolio.of(entity).select(
                relation_name(entity), col(entity.key).alias("record_id")
            )
            for entity in ENTITIES
        )
        was_open = col("state").eqNullSafe("open")
        is_failing = col("fails").isNotNull()
        current_batch_id = lit(batch_id).cast("bigint")
        column_updates = {
            "opened_batch_id": when(was_open, col("opened_batch_id")).otherwise(
                current_batch_id
            ),
            "closed_batch_id": when(~is_failing, current_batch_id),
            "batch_count": when(was_open, col("batch_count")).otherwise(0)
            + is_failing.cast("int"),
            "occurrence": coalesce("occurrence", lit(0)) + (~was_open).cast("int"),
            "state": when(is_failing, "open")
            .when(col("is_present"), "fixed")
            .otherwise("vanished"),
        }
        affected_incidents = (
            latest_incidents.join(failing_records, _FAILURE_KEY, "full")
            .filter(was_open | is_failing)
            .join(
                present_ids.distinct().withColumn("is_present", lit(True)),
                ["relation_name", "record_id"],
                "left",
            )
        )
        self.log.write(
            step,
            affected_incidents.withColumns(column_updates).select(
                *latest_incidents.columns
            ),
        )


def _stage_accepted_records(lines: DataFrame) -> Portfolio:
    """Stage the accepted records of one batch. Rejected lines are dropped, so they cannot satisfy a foreign key."""
    records = materialize(parse_accepted_records(lines), "records")
    return Portfolio(
        *[
            stage(records.filter(col("entity") == entity.name), entity)
            for entity in ENTITIES
        ]
    )
