"""Type 2 slowly changing dimensions (SCD) for properties and rooms, built from their change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roomnights.models.staging import ARRIVAL_ORDER, stage_changes
from roomnights.operators.joins import skew_join
from roomnights.operators.versions import latest, build_version_history
from roomnights.sources.change_log import ChangeLog
from roomnights.sources.schemas import Entity
from roomnights.sources.warehouse import Warehouse


def get_timestamped_edits(changes: DataFrame, entity: Entity) -> DataFrame:
    """Return the staged changes with a non-null ``updated_at``."""
    return stage_changes(changes, entity).filter(col("updated_at").isNotNull())


def build_dimension_rows(edits: DataFrame, entity: Entity) -> DataFrame:
    """Build one row per version of each id, breaking ``updated_at`` ties by latest arrival."""
    attributes = [
        name for name in entity.staged_columns if name not in (entity.key, "updated_at")
    ]
    return build_version_history(
        latest(edits, [entity.key, "updated_at"], ARRIVAL_ORDER),
        entity.key,
        "updated_at",
        attributes,
    )


class SlowlyChangingDimension:
    """An incrementally maintained SCD Type 2 table.

    All edits are stored alongside it, because a late-arriving older edit can turn a no-op edit into
    a new version. Each increment rebuilds the history of only the ids it contains and appends
    the result as a change log step. The dimension is exposed as the SQL view ``<entity>_history``.
    """

    def __init__(self, warehouse: Warehouse, entity: Entity) -> None:
        self.warehouse, self.entity = warehouse, entity
        self.edits = warehouse.mart_table(f"{entity.singular}_edits")
        self.versions = ChangeLog.in_warehouse(
            warehouse, f"{entity.singular}_versions", [entity.key]
        )

    def merge(self, changes: DataFrame) -> None:
        edits = get_timestamped_edits(changes, self.entity)
        key = self.entity.key
        self.edits.append_missing(edits, ["change_id"])
        affected_edits = skew_join(
            self.edits.read(), edits.select(key).distinct(), [key], "left_semi"
        )
        step = self.versions.next_step()
        self.versions.compact_if_due(step)
        self.versions.write(step, build_dimension_rows(affected_edits, self.entity))
        self.versions.publish_view(self.warehouse, f"{self.entity.singular}_history")

    def read(self) -> DataFrame:
        return self.versions.current()
