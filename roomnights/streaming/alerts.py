"""Streaming alerts on the tenancy change feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
)

from roomnights.conflicts.double_bookings import BOOKING_COLUMNS, overlap_pair_columns
from roomnights.functions.dates import is_later_by
from roomnights.history.current import StayLog
from roomnights.models.occupancy import get_valid_stays
from roomnights.operators.joins import skew_join, union_all
from roomnights.operators.overlaps import find_overlapping_pairs
from roomnights.operators.versions import latest
from roomnights.scratch import materialize
from roomnights.sources.change_log import ChangeLog, with_step
from roomnights.sources.schemas import RAW_ID
from roomnights.sources.warehouse import Warehouse
from roomnights.streaming.job import StreamJob

_PAIR_KEY_COLUMNS = ("tenancy_id_a", "tenancy_id_b")


class DoubleBookingAlerts(StreamJob):
    """Open an alert when an incoming booking overlaps another stay in the same room, and close it once resolved.

    A booking can move to another room, so there is no stable key for streaming state. Current tenancies
    are stored in a table instead, and each micro-batch re-evaluates only the ones it changed.
    """

    def __init__(self, warehouse: Warehouse, raw_tenancies: DataFrame) -> None:
        self.tenancies = StayLog(warehouse, "alerted")
        self.alerts = ChangeLog.in_warehouse(
            warehouse, "double_booking_alerts", _PAIR_KEY_COLUMNS
        )
        if not self.tenancies.exists():
            self.tenancies.initialize(raw_tenancies)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df = self.tenancies.merge(batch_id + 1, batch_df).select("new.*")
        updates = [
            self._collisions(changed_df, batch_id + 1).withColumn("is_open", lit(True))
        ]
        if batch_id > 0:
            self.alerts.compact_if_due(batch_id)
            prior_alerts = (
                self.alerts.current(before=batch_id)
                .filter("is_open")
                .withColumn("is_open", lit(False))
            )
            by_tenancy = prior_alerts.withColumn(
                "tenancy_id", explode(array(*_PAIR_KEY_COLUMNS))
            )
            updates.append(
                skew_join(
                    by_tenancy, changed_df.select("tenancy_id"), ["tenancy_id"]
                ).drop("tenancy_id")
            )
        self.alerts.write(
            batch_id, latest(union_all(updates), _PAIR_KEY_COLUMNS, ["is_open"])
        )

    def read(self) -> DataFrame:
        return self.alerts.current().filter("is_open").drop("is_open")

    def _collisions(self, changed_df: DataFrame, step: int) -> DataFrame:
        is_changed = (col("step") == step) & col("tenancy_id").isNotNull()
        candidates = get_valid_stays(
            self.tenancies.touching(get_valid_stays(changed_df))
        )
        candidates = candidates.select(*BOOKING_COLUMNS, is_changed.alias("is_changed"))
        pairs = find_overlapping_pairs(
            materialize(candidates, "nearby_stays"),
            ["room_id"],
            involving=col("is_changed"),
        )
        return pairs.select(*overlap_pair_columns())


class OrphanAlerts(StreamJob):
    """Alert on tenancy events whose room is neither in the export nor seen in the room feed within the grace period.

    The room feed must land in ingestion order, but may lag by any amount: an event stays pending until
    that feed advances past its deadline. A watermarked join could neither retain room state
    indefinitely nor flush the events still pending when the feeds end.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        raw_rooms: DataFrame,
        grace: timedelta = timedelta(hours=1),
    ) -> None:
        self.exported_rooms = raw_rooms.select(col(RAW_ID).alias("room_id")).distinct()
        self.grace = grace
        self.sightings = ChangeLog.in_warehouse(
            warehouse, "room_sightings", ["room_id"]
        )
        self.waiting = warehouse.mart_table(
            "deliveries_awaiting_room", partition_by="step"
        )
        self.alerts = warehouse.mart_table("orphan_alerts", partition_by="step")

    def transform(
        self, tenancy_changes: DataFrame, room_changes: DataFrame
    ) -> DataFrame:
        tenancy_events = tenancy_changes.filter(col("roomId").isNotNull()).select(
            "change_id",
            "ingested_at",
            col(RAW_ID).alias("tenancy_id"),
            col("roomId").alias("room_id"),
        )
        room_events = room_changes.select("ingested_at", col(RAW_ID).alias("room_id"))
        return tenancy_events.unionByName(room_events, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_room_event = col("change_id").isNull()
        self._record_sightings(batch_df.filter(is_room_event), batch_id)
        seen_rooms = self.sightings.history().drop("step")
        room_watermark = timestamp_micros(
            lit(seen_rooms.agg(unix_micros(F.max("last_seen"))).first()[0])
        )

        candidates = skew_join(
            batch_df.filter(~is_room_event),
            self.exported_rooms,
            ["room_id"],
            "left_anti",
        )
        if batch_id > 0:
            candidates = candidates.unionByName(self._waiting_after(batch_id - 1))
        is_on_time = ~is_later_by("first_seen", "ingested_at", self.grace)
        unmatched_df = materialize(
            skew_join(candidates, seen_rooms, ["room_id"], "left_anti", is_on_time),
            "unknown_rooms",
        )
        is_overdue = coalesce(
            is_later_by(room_watermark, "ingested_at", self.grace), lit(False)
        )
        self.alerts.overwrite_partitions(
            with_step(unmatched_df.filter(is_overdue), batch_id)
        )
        self.waiting.overwrite_partitions(
            with_step(unmatched_df.filter(~is_overdue), batch_id)
        )
        self.waiting.set_properties(last_step=batch_id)
        # Retain the previous step's partition in case this micro-batch is retried.
        self.waiting.drop_partitions([batch_id - 2])

    def close(self) -> None:
        if not self.waiting.exists():
            return
        last_step = int(self.waiting.stored_properties()["last_step"])
        self.alerts.append_missing(
            with_step(self._waiting_after(last_step), last_step),
            ["change_id"],
            [last_step],
        )
        self.waiting.drop_partitions([last_step])

    def read(self) -> DataFrame:
        return self.alerts.read().drop("step")

    def _record_sightings(self, rooms: DataFrame, step: int) -> None:
        seen_df = rooms.select(
            "room_id",
            *[col("ingested_at").alias(name) for name in ("first_seen", "last_seen")],
        )
        if step > 0:
            self.sightings.compact_if_due(step)
            history_df = self.sightings.history(before=step).drop("step")
            seen_df = seen_df.unionByName(
                history_df.join(
                    rooms.select("room_id").distinct(), "room_id", "left_semi"
                )
            )
        agg_exprs = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
            "last_seen"
        )
        self.sightings.write(step, seen_df.groupBy("room_id").agg(*agg_exprs))

    def _waiting_after(self, step: int) -> DataFrame:
        return self.waiting.read_partitions([step]).drop("step")
