"""Resolve current document versions from a full export and a feed with late, duplicate and out-of-order changes.

The latest ``updated_at`` takes precedence, with nulls treated as oldest. Ties prefer changes over exported
rows, then later arrivals, then the greatest raw text among exported rows. This is a total order,
so merges are idempotent and independent of how changes are batched.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from roomnights.functions.dates import utc_midnight
from roomnights.functions.parsing import timestamp_sql
from roomnights.models.occupancy import (
    ACTIVE,
    has_nights,
    compute_room_spans,
    overlaps_room_span,
)
from roomnights.models.staging import ARRIVAL_ORDER, stage_changes
from roomnights.operators.joins import skew_join
from roomnights.operators.versions import deduplicate_mostly_unique
from roomnights.scratch import materialize, scratch_scope
from roomnights.session import run_concurrently
from roomnights.sources.change_log import BASE_STEP, ChangeLog
from roomnights.sources.schemas import RAW_ID, TENANCIES, Entity
from roomnights.sources.warehouse import Warehouse

PRECEDENCE = ("updated_at", *ARRIVAL_ORDER)


def union_versions(raw: DataFrame, changes: DataFrame | None = None) -> DataFrame:
    """Union the export and changes as raw text, with the precedence columns first."""
    versions = raw.withColumns(
        {
            "ingested_at": lit(None).cast("timestamp"),
            "change_id": lit(None).cast("bigint"),
        }
    )
    if changes is not None:
        versions = versions.unionByName(changes)
    return versions.select(
        expr(timestamp_sql("updatedAt")).alias("updated_at"),
        *ARRIVAL_ORDER,
        *raw.columns,
    )


def get_current_versions(
    entity: Entity, raw: DataFrame, changes: DataFrame | None = None
) -> DataFrame:
    """Return the latest staged version of each id, with ingestion metadata for rows from the feed."""
    return stage_changes(
        deduplicate_mostly_unique(union_versions(raw, changes), [RAW_ID], PRECEDENCE),
        entity,
    )


def replacements(
    entity: Entity, existing_versions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return one row per inserted or updated id, with its ``new`` version and ``old`` version (null for inserts)."""
    key = entity.key
    incoming = stage_changes(changes, entity)
    version = struct(
        *PRECEDENCE, *[name for name in incoming.columns if name not in PRECEDENCE]
    )
    return (
        incoming.select(key, version.alias("new"))
        .unionByName(
            existing_versions.select(key, version.alias("old")),
            allowMissingColumns=True,
        )
        .groupBy(key)
        .agg(F.max("new").alias("new"), F.max("old").alias("old"))
        .filter(col("old").isNull() | (col("new") > col("old")))
        .drop(key)
    )


def split_into_increments(
    changes: DataFrame, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split a feed by ingestion time into one batch before each ascending UTC cutoff date, plus the remainder."""
    batches = []
    for since, until in pairwise([None, *cutoffs, None]):
        batch = (
            changes.filter(col("ingested_at") >= utc_midnight(since))
            if since
            else changes
        )
        batches.append(
            batch.filter(col("ingested_at") < utc_midnight(until)) if until else batch
        )
    return batches


class VersionLog:
    """Current versions stored as a base plus numbered increments, bucketed by id so only increments are shuffled.

    Each increment writes only its upserts, and superseded versions remain readable. This lets
    downstream tables determine what to recompute, even when a step is retried.
    """

    def __init__(self, warehouse: Warehouse, entity: Entity, table_prefix: str) -> None:
        self.entity = entity
        self.log = ChangeLog.in_warehouse(
            warehouse, f"{table_prefix}_{entity.name}", [entity.key], entity.key
        )

    def exists(self) -> bool:
        return self.log.table.exists()

    def initialize(self, raw: DataFrame, changes: DataFrame | None = None) -> None:
        self.log.reset(
            get_current_versions(self.entity, raw, changes),
            sized_like=union_versions(raw, changes),
        )

    def merge(self, step: int, changes: DataFrame) -> DataFrame:
        """Upsert one increment and return its old/new version pairs (see ``replacements``)."""
        if step <= BASE_STEP:
            raise ValueError(f"Increments are numbered from {BASE_STEP + 1}.")
        self.log.compact_if_due(step)
        existing_versions = self.log.look_up(
            stage_changes(changes, self.entity), before=step
        )
        upserts = materialize(
            replacements(self.entity, existing_versions, changes), "replacements"
        )
        self._write(step, upserts)
        return upserts

    def read(self) -> DataFrame:
        return self.log.current()

    def _write(self, step: int, upserts: DataFrame) -> None:
        self.log.write(step, upserts.select("new.*"))


class StayLog(VersionLog):
    """A tenancy version log with a narrow copy of the stays, bucketed by room.

    When a tenancy changes rooms, a tombstone (a row with null dates) is written for the old room. All of a
    room's data is therefore in one bucket, so its nights can be computed without shuffling stays.
    """

    _KEY = ("room_id", "tenancy_id")
    _STAY = (*_KEY, "check_in_date", "check_out_date", "status")

    def __init__(self, warehouse: Warehouse, table_prefix: str) -> None:
        super().__init__(warehouse, TENANCIES, table_prefix)
        self.by_room = ChangeLog.in_warehouse(
            warehouse, f"{table_prefix}_stays_per_room", self._KEY, "room_id"
        )

    def initialize(self, raw: DataFrame, changes: DataFrame | None = None) -> None:
        super().initialize(raw, changes)
        self._copy_by_room(self.log.history())

    def initial_stays(self) -> DataFrame:
        """Return the stays written by ``initialize``. Use only before the first merge."""
        return self.by_room.history(before=BASE_STEP + 1).drop("step")

    def touching(self, room_intervals: DataFrame) -> DataFrame:
        """Return the current tenancies that may overlap their room's intervals, with their ``step``."""
        spans = self.by_room.table.into_buckets(compute_room_spans(room_intervals))
        room_stays = self.by_room.history(near=room_intervals).join(spans, "room_id")
        candidates = room_stays.filter(overlaps_room_span() | (col("step") > BASE_STEP))
        return (
            self.by_room.last_steps(candidates)
            .filter(overlaps_room_span())
            .select(*self._STAY, "step")
        )

    def _copy_by_room(self, tenancies: DataFrame) -> None:
        self.by_room.reset(
            _filter_occupying_tenancies(tenancies).select(*self._STAY),
            sized_like=self.log.history(),
        )

    def _write(self, step: int, upserts: DataFrame) -> None:
        if not self.by_room.table.exists():
            self._copy_by_room(self.log.current(before=step))
        self.by_room.compact_if_due(step, only=_filter_occupying_tenancies)
        new_versions = upserts.select("new.*")
        stays = new_versions.select(*self._STAY).unionByName(
            self._rooms_left(step, upserts), allowMissingColumns=True
        )
        writes = [(self.log, new_versions), (self.by_room, stays)]
        run_concurrently(
            self.log.table.spark, lambda write: write[0].write(step, write[1]), writes
        )

    def _rooms_left(self, step: int, upserts: DataFrame) -> DataFrame:
        """Return vacated room keys. A null-id tenancy has no ``old`` version but supersedes earlier null-id rows."""
        new_room = col("new.room_id").alias("new_room_id")
        has_null_id = col("tenancy_id").isNull()
        stored_null_ids = (
            self.by_room.history(before=step).select(*self._KEY).filter(has_null_id)
        )
        incoming_null_ids = upserts.select("new.tenancy_id", new_room).filter(
            has_null_id
        )
        return (
            upserts.select("old.room_id", "old.tenancy_id", new_room)
            .unionByName(
                skew_join(
                    stored_null_ids, incoming_null_ids, ["tenancy_id"], null_safe=True
                )
            )
            .filter(
                col("room_id").isNotNull()
                & ~col("room_id").eqNullSafe(col("new_room_id"))
            )
            .select(*self._KEY)
        )


def _filter_occupying_tenancies(tenancies: DataFrame) -> DataFrame:
    return tenancies.filter(
        (col("status") == ACTIVE) & has_nights() & col("room_id").isNotNull()
    )


class CurrentTable:
    """Current versions for a feed with unnumbered increments, exposed as the SQL view ``current_<entity>``.

    Merges are append-only and idempotent: they write only versions that supersede all stored ones.
    Retrying an interrupted merge adds the missing rows, and rerunning a completed merge adds none.
    """

    def __init__(self, warehouse: Warehouse, entity: Entity) -> None:
        self.warehouse = warehouse
        self.versions = VersionLog(warehouse, entity, "merged")

    def exists(self) -> bool:
        return self.versions.exists()

    def initialize(self, raw: DataFrame) -> None:
        self.versions.initialize(raw)

    def merge(self, changes: DataFrame) -> None:
        with scratch_scope(self.warehouse.spark):
            self.versions.merge(
                max(self.versions.log.next_step(), BASE_STEP + 1), changes
            )
        self.versions.log.publish_view(
            self.warehouse, f"current_{self.versions.entity.name}"
        )

    def read(self) -> DataFrame:
        return self.versions.read()
