"""Stateful streaming jobs over the tenancy change feed, backed by Spark's state store.

No job uses a watermark, because redeliveries and corrections must be processed however late they arrive.
The keyed jobs are streaming aggregations, so events for a hot key are partially aggregated before they
reach the state store, and each micro-batch writes only the keys it updated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from roomnights.functions.dates import is_later_by, utc_date
from roomnights.history.current import PRECEDENCE
from roomnights.models.occupancy import ACTIVE, CANCELLED
from roomnights.models.staging import stage_changes
from roomnights.sources.change_log import ChangeLog, with_step
from roomnights.sources.schemas import TENANCIES
from roomnights.sources.warehouse import Warehouse
from roomnights.streaming.job import StreamJob


class DistinctVersions(StreamJob):
    """Deduplicate change events into an append-only log with one row per document version."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.log = warehouse.raw_table("tenancy_versions", partition_by="step")

    def transform(self, changes: DataFrame) -> DataFrame:
        return changes.select(*TENANCIES.raw_columns).dropDuplicates()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.overwrite_partitions(with_step(batch_df, batch_id))

    def read(self) -> DataFrame:
        return self.log.read().drop("step")


class _KeyedSummary(StreamJob):
    def __init__(self, warehouse: Warehouse, name: str, key: Sequence[str]) -> None:
        self.log = ChangeLog.in_warehouse(warehouse, name, key)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.compact_if_due(batch_id)
        self.log.write(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.log.current()


class TenancyState(_KeyedSummary):
    """Track each tenancy's latest version, its delivery count and whether it was ever cancelled."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse, "tenancy_state", ["tenancy_id"])

    def transform(self, changes: DataFrame) -> DataFrame:
        value_columns = [*TENANCIES.staged_columns[1:], "change_id"]
        return (
            stage_changes(changes, TENANCIES)
            .groupBy("tenancy_id")
            .agg(
                max_by(struct(*value_columns), struct(*PRECEDENCE)).alias("winner"),
                count("*").alias("delivery_count"),
                bool_or(col("status").eqNullSafe(CANCELLED)).alias("ever_cancelled"),
            )
            .select("tenancy_id", "winner.*", "delivery_count", "ever_cancelled")
        )


class DailyActivity(_KeyedSummary):
    """Count change events by event date and status. Late events are counted separately rather than dropped."""

    def __init__(
        self, warehouse: Warehouse, late_after: timedelta = timedelta(hours=48)
    ) -> None:
        super().__init__(warehouse, "daily_activity", ["event_date", "status_group"])
        self.late_after = late_after

    def transform(self, changes: DataFrame) -> DataFrame:
        status_group = when(
            col("status").isin(ACTIVE, CANCELLED), col("status")
        ).otherwise("other")
        is_late = coalesce(
            is_later_by("ingested_at", "updated_at", self.late_after), lit(True)
        )
        return (
            stage_changes(changes, TENANCIES)
            .groupBy(
                utc_date("updated_at").alias("event_date"),
                status_group.alias("status_group"),
            )
            .agg(
                count_if(~is_late).alias("on_time_count"),
                count_if(is_late).alias("late_count"),
            )
        )
