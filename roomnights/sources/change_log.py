"""Merge-on-read storage for frequently updated rows. An upsert writes only the changes, not the whole table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, lit, pmod

from roomnights.operators.joins import skew_join
from roomnights.session import estimate_task_count
from roomnights.sources.tables import Table
from roomnights.sources.warehouse import Warehouse

BASE_STEP = 0

_BUCKET, _BUCKETS = "lookup_bucket", 2**14

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ChangeLog:
    """A table partitioned by step: step 0 is the base snapshot, and each later step is a delta of upserted keys.

    Each step writes only its own partition, so retrying an interrupted step is idempotent: it reads
    the same prior state and overwrites any partial output.

    If ``looked_up_by`` is set, rows are bucketed by that column and sorted by a finer-grained hash of it.
    Small lookups benefit from data skipping, and large lookups avoid shuffling the stored rows.
    """

    table: Table
    key: Sequence[str]
    looked_up_by: str | None = None
    compact_after: int = 64

    @classmethod
    def in_warehouse(
        cls,
        warehouse: Warehouse,
        name: str,
        key: Sequence[str],
        looked_up_by: str | None = None,
    ) -> Self:
        layout = {}
        if looked_up_by:
            layout = {
                "bucket_by": looked_up_by,
                "cluster_by": [_BUCKET],
                "properties": _compute_bucket_layout(warehouse.spark, 0),
            }
        return cls(
            warehouse.mart_table(name, partition_by="step", **layout), key, looked_up_by
        )

    def reset(self, df: DataFrame, sized_like: DataFrame | None = None) -> None:
        """Replace the whole log with ``df`` as the base snapshot.

        The bucket count is derived from the row count of ``df``. Pass ``sized_like`` to count a cheaper
        DataFrame of similar size instead.
        """
        table = self.table
        if self.looked_up_by:
            row_count = (df if sized_like is None else sized_like).count()
            table = replace(
                table, properties=_compute_bucket_layout(table.spark, row_count)
            )
        table.replace(self._stored(df, BASE_STEP))

    def write(self, step: int, df: DataFrame) -> None:
        """Upsert the rows of one step. They supersede all earlier rows with the same key."""
        self.table.overwrite_partitions(self._stored(df, step))

    def next_step(self) -> int:
        """Return the step after the latest stored one, for jobs that don't track their own step numbers."""
        steps = self.table.partitions() if self.table.exists() else []
        return max(map(int, steps), default=BASE_STEP - 1) + 1

    def compact_if_due(self, step: int, only: RowFilter = lambda df: df) -> None:
        """Periodically compact earlier steps into the base, filtered by ``only``. Call at the start of each step."""
        if step > BASE_STEP and step % self.compact_after == 0:
            self.reset(
                self.current(before=step, only=only),
                sized_like=self.history(before=step),
            )

    def history(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return all stored row versions with their ``step``, optionally limited to steps earlier than ``before``.

        ``near`` enables data skipping: rows whose ``looked_up_by`` value does not appear in it may be omitted.
        """
        df = (
            self.table.read()
            if before is None
            else self.table.read().filter(col("step") < before)
        )
        if near is not None:
            bucket_ids = near.agg(array_join(collect_set(self._bucket()), ",")).first()[
                0
            ]
            df = df.filter(f"{_BUCKET} IN ({bucket_ids or 'NULL'})")
        return df.drop(_BUCKET)

    def look_up(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the ``history`` rows whose ``looked_up_by`` value appears in ``keys_df``."""
        bucketed_keys = self.table.into_buckets(
            keys_df.select(self.looked_up_by).distinct()
        )
        return self.history(before, near=keys_df).join(
            bucketed_keys, self.looked_up_by, "left_semi"
        )

    def last_steps(self, df: DataFrame) -> DataFrame:
        """Filter ``history`` rows to the latest step per key. Rows bucketed by a key column need no shuffle."""
        last_step = F.max("step").over(Window.partitionBy(*self.key))
        return (
            df.withColumn("last_step", last_step)
            .filter("step = last_step")
            .drop("last_step")
        )

    def current(
        self,
        before: int | None = None,
        only: RowFilter = lambda df: df,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Return the ``history`` rows from each key's latest step, filtered by ``only``.

        If the bucket column is part of the key, no shuffle is needed. Otherwise only the delta keys are aggregated.
        The base, which holds nearly all rows, is filtered first and then anti-joined to remove superseded rows.
        """
        if self.looked_up_by in self.key:
            return only(self.last_steps(self.history(before, near))).drop("step")
        updates = self.history(before).filter(col("step") > BASE_STEP)
        last_steps = updates.groupBy(*self.key).agg(F.max("step").alias("last_step"))
        df = only(self.history(before, near))
        is_superseded = col("step") < col("last_step")
        return skew_join(
            df, last_steps, self.key, "left_anti", is_superseded, null_safe=True
        ).drop("step")

    def publish_view(self, warehouse: Warehouse, name: str) -> None:
        """Publish the ``current`` rows as a SQL view in the marts namespace."""
        columns = ", ".join(self.history().drop("step").columns)
        key_condition = " AND ".join(
            f"later.{column} <=> stored.{column}" for column in self.key
        )
        later_sql = f"{self.table.name} later WHERE later.step > {BASE_STEP} AND later.step > stored.step"
        current_sql = f"{self.table.name} stored WHERE NOT EXISTS (SELECT 1 FROM {later_sql} AND {key_condition})"
        warehouse.publish_view(
            warehouse.marts, name, f"SELECT {columns} FROM {current_sql}"
        )

    def _stored(self, df: DataFrame, step: int) -> DataFrame:
        return with_step(
            df.withColumn(_BUCKET, self._bucket()) if self.looked_up_by else df, step
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(self.looked_up_by), lit(_BUCKETS))


def with_step(df: DataFrame, step: int) -> DataFrame:
    return df.withColumn("step", lit(step).cast("bigint"))


def _compute_bucket_layout(spark: SparkSession, row_count: int) -> dict[str, int]:
    """Choose a power-of-two bucket count, so that each ``lookup_bucket`` value maps to exactly one table bucket."""
    return {
        "buckets": min(
            2 ** max(1, (estimate_task_count(spark, row_count) - 1).bit_length()),
            _BUCKETS,
        )
    }
