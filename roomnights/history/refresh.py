"""Backfill and incrementally refresh the mart, rewriting only the affected partitions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    col,
    count,
    count_if,
    date_sub,
    explode,
    inline,
    lit,
    struct,
    trunc,
)

from roomnights.functions.dates import month_literal, utc_date
from roomnights.history.current import StayLog, VersionLog
from roomnights.models.availability import (
    BY_LISTING,
    BY_PROPERTY,
    get_lease_intervals,
    compute_room_availability,
    get_room_listings,
)
from roomnights.models.mart import (
    MART_KEY,
    first_kept_month,
    mart_rows,
    mart_table,
    publish_mart,
    read_mart,
    list_month_partitions,
)
from roomnights.models.occupancy import compute_spells_in_windows, get_valid_stays
from roomnights.models.staging import Portfolio
from roomnights.operators import intervals
from roomnights.operators.intervals import END, START
from roomnights.operators.joins import sift, skew_join, union_all
from roomnights.scratch import materialize, scratch_scope
from roomnights.session import run_concurrently
from roomnights.sources.change_log import BASE_STEP
from roomnights.sources.schemas import ENTITIES, PROPERTIES, ROOMS, TENANCIES, Entity
from roomnights.sources.tables import create_report_df
from roomnights.sources.warehouse import Warehouse

CHANGED_ROWS_SCHEMA = "month date, changed_rows bigint"

ChangeCallback = Callable[[DataFrame], None]

_log = logging.getLogger(__name__)


def backfill(
    warehouse: Warehouse, portfolio: Portfolio, first_month: date, last_month: date
) -> None:
    """Recompute ``first_month`` through ``last_month`` from ``portfolio``, skipping expired months."""
    first_month = first_month.replace(day=1)
    if first_month > last_month:
        raise ValueError(
            f"The first month of a backfill, {first_month}, lies after its last, {last_month}."
        )
    first_month = max(first_month, first_kept_month(warehouse))
    start = month_literal(first_month)
    end = add_months(month_literal(last_month), 1)
    windows = intervals.clip(
        compute_room_availability(portfolio.properties, portfolio.rooms, BY_LISTING),
        start,
        end,
    )
    tenancies = portfolio.tenancies.filter(
        (col("check_in_date") < end) & (col("check_out_date") > start)
    )
    table = mart_table(warehouse)
    spans = intervals.widen_to_months(windows).select(START, END).distinct()
    stored_months = {
        month
        for month in list_month_partitions(warehouse)
        if first_month <= month <= last_month
    }
    empty_months = stored_months - set(
        table.partitions_of(intervals.split_by_period(spans, "month"))
    )
    table.overwrite_partitions(mart_rows(compute_spells_in_windows(windows, tenancies)))
    table.drop_partitions(empty_months)


def count_changes_by_month(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the new row count and the number of changed rows for each month in either set of mart rows."""
    metrics = ("available_room_nights", "occupied_room_nights")
    sides = [
        df.select(*MART_KEY, struct(*metrics).alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    ]
    return (
        union_all(sides, allow_missing_columns=True)
        .groupBy(*MART_KEY)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .groupBy("month")
        .agg(
            count("new").alias("row_count"),
            count_if(~col("old").eqNullSafe(col("new"))).alias("changed_rows"),
        )
    )


class IncrementalMart:
    """A mart table refreshed from change feeds by recomputing only the affected property-months.

    ``fixed`` holds the staged rows of properties or rooms that have no feed. Progress is checkpointed in
    the mart's table properties, so both interrupted and completed increments are safe to retry.
    """

    def __init__(
        self, warehouse: Warehouse, fixed: Mapping[Entity, DataFrame] | None = None
    ) -> None:
        self.warehouse = warehouse
        self.table = mart_table(warehouse)
        self.fixed = dict(fixed or {})
        self.stays = StayLog(warehouse, "mart")
        tracked = [entity for entity in (PROPERTIES, ROOMS) if entity not in self.fixed]
        self.documents = {
            entity: VersionLog(warehouse, entity, "mart") for entity in tracked
        } | {TENANCIES: self.stays}

    def is_initialized(self) -> bool:
        return (
            self.table.exists()
            and "finished_increment" in self.table.stored_properties()
        )

    def initialize(
        self,
        raw_tables: Mapping[Entity, DataFrame],
        changes: Mapping[Entity, DataFrame] | None = None,
    ) -> None:
        """Load the current documents from a full export and any initial ``changes``, then publish the mart."""

        def initialize_log(entity: Entity) -> None:
            self.documents[entity].initialize(
                raw_tables[entity], (changes or {}).get(entity)
            )

        run_concurrently(self.warehouse.spark, initialize_log, self.documents)
        publish_mart(
            self.warehouse, self._portfolio().with_tenancies(self.stays.initial_stays())
        )
        self.table.set_properties(
            started_increment=BASE_STEP,
            rewriting_increment=BASE_STEP,
            finished_increment=BASE_STEP,
        )

    def apply(
        self,
        increment: int,
        changes: Mapping[Entity, DataFrame],
        announce: ChangeCallback | None = None,
    ) -> None:
        """Merge one increment, numbered from 1, and refresh the mart.

        If any row changes, ``announce`` is called with ``CHANGED_ROWS_SCHEMA`` rows before any partition is modified.
        """
        spark = self.warehouse.spark
        progress = self.table.stored_properties()
        started = int(progress["started_increment"])
        finished = int(progress["finished_increment"])
        if increment <= finished:
            _log.info(
                "Skipped increment %d: the mart is at increment %d.",
                increment,
                finished,
            )
            return
        if finished < started != increment:
            raise ValueError(
                f"Increment {started} was stopped and must be run again first."
            )
        was_rewriting = int(progress.get("rewriting_increment", started)) == increment
        self.table.set_properties(started_increment=increment)

        def begin_rewrite(changed_rows: Mapping[date, int]) -> None:
            if announce:
                announce(
                    create_report_df(spark, changed_rows.items(), CHANGED_ROWS_SCHEMA)
                )
            self.table.set_properties(rewriting_increment=increment)

        with scratch_scope(spark):
            upserts = run_concurrently(
                spark, lambda e: self.documents[e].merge(increment, changes[e]), changes
            )
            self._refresh(
                dict(zip(changes, upserts, strict=True)), was_rewriting, begin_rewrite
            )
        self.table.set_properties(finished_increment=increment)
        _log.info("The mart is at increment %d.", increment)

    def read(self) -> DataFrame:
        return read_mart(self.warehouse)

    def _refresh(
        self,
        upserts: Mapping[Entity, DataFrame],
        was_rewriting: bool,
        begin_rewrite: Callable,
    ) -> None:
        properties = self._current(PROPERTIES)
        rooms = self._current(ROOMS)
        spans = intervals.widen_to_months(_find_affected_intervals(upserts, rooms))
        spans = intervals.clip(spans, month_literal(first_kept_month(self.warehouse)))
        affected = materialize(intervals.merge(spans, BY_PROPERTY), "affected")
        if not (month_ranges := _collect_month_ranges(affected)):
            return
        if was_rewriting:
            # The previous attempt may have failed during a partition swap, so the stored rows cannot be trusted.
            backfill(
                self.warehouse,
                self._portfolio(),
                min(month_ranges),
                max(month_ranges.values()),
            )
            return
        inventory = [
            skew_join(df, affected, BY_PROPERTY, "left_semi")
            for df in (properties, rooms)
        ]
        windows = intervals.intersect(
            compute_room_availability(*inventory, BY_LISTING), affected, BY_PROPERTY
        )
        windows = materialize(windows, "windows")
        recomputed = mart_rows(
            compute_spells_in_windows(windows, self.stays.touching(windows))
        )
        stored_months = list_month_partitions(self.warehouse)
        partitions = [
            m
            for m in stored_months
            if any(first <= m <= last for first, last in month_ranges.items())
        ]
        self._patch(
            partitions, affected, materialize(recomputed, "recomputed"), begin_rewrite
        )

    def _patch(
        self,
        partitions: Sequence[date],
        affected: DataFrame,
        recomputed: DataFrame,
        begin_rewrite: Callable,
    ) -> None:
        """Replace the affected rows with recomputed ones, rewriting only the partitions whose data changes."""
        key = [*BY_PROPERTY, "month"]
        exploded = affected.withColumn(
            "month", explode(lit([*map(str, partitions)]).cast("array<date>"))
        )
        stale_keys = exploded.filter(
            (col("month") >= col(START)) & (col("month") < col(END))
        ).select(*key)
        candidates, unaffected = sift(
            self.table.read_partitions(partitions), stale_keys, key
        )
        candidates = materialize(
            skew_join(
                candidates, stale_keys.withColumn("is_stale", lit(True)), key, "left"
            ),
            "stale",
        )
        stale = candidates.filter("is_stale")
        unmatched = candidates.filter(col("is_stale").isNull()).drop("is_stale")
        changes = (
            count_changes_by_month(stale, recomputed)
            .filter("changed_rows > 0")
            .collect()
        )
        months = [row.month for row in changes]
        delete_only = [row.month for row in changes if not row.row_count]
        remaining = unaffected.unionByName(unmatched).filter(
            col("month").isin([str(month) for month in delete_only])
        )
        empty_months = (
            set(delete_only) - set(self.table.partitions_of(remaining))
            if delete_only
            else set()
        )
        if months:
            begin_rewrite({row.month: row.changed_rows for row in changes})
            self.table.rewrite_partitions(
                months, kept=unaffected, added=unmatched.unionByName(recomputed)
            )
        self.table.drop_partitions(empty_months)
        _log.info(
            "Replaced %d months of the mart and dropped %d.",
            len(months) - len(empty_months),
            len(empty_months),
        )

    def _current(self, entity: Entity) -> DataFrame:
        return (
            self.fixed[entity]
            if entity in self.fixed
            else self.documents[entity].read()
        )

    def _portfolio(self) -> Portfolio:
        return Portfolio(*map(self._current, ENTITIES))


def _find_affected_intervals(
    upserts: Mapping[Entity, DataFrame], rooms: DataFrame
) -> DataFrame:
    """Return the symmetric difference of each document's old and new date intervals, per property."""
    signed_versions = array(
        col("new").withField("sign", lit(1)), col("old").withField("sign", lit(-1))
    )
    interval_dfs = []
    for entity, version_pairs in upserts.items():
        versions = version_pairs.select(inline(array_compact(signed_versions)))
        if entity is PROPERTIES:
            spans = get_lease_intervals(versions, keep=["sign"])
            key_cols = ["property_name", "city"]
        elif entity is ROOMS:
            unbounded_spans = versions.withColumns(intervals.unbounded_interval())
            spans = intervals.clip(unbounded_spans, end=utc_date("deleted_at"))
            key_cols = ["room_id"]
        else:
            stays = get_valid_stays(versions)
            spans = skew_join(stays, get_room_listings(rooms), ["room_id"])
            key_cols = ["room_id", "tenancy_id"]
        document_key = array(lit(entity.name), *key_cols).alias("document")
        interval_dfs.append(
            spans.select("property_id", document_key, START, END, "sign")
        )
    balances = intervals.sum_interval_weights(
        union_all(interval_dfs), ["property_id", "document"], balance=col("sign")
    )
    return balances.filter("balance != 0").select("property_id", START, END)


def _collect_month_ranges(spans: DataFrame) -> dict[date, date]:
    """Map each start month to the last month covered by any span starting in it."""
    ranges = spans.groupBy(START).agg(
        trunc(date_sub(F.max(END), 1), "month").alias("last")
    )
    iso_ranges = ranges.selectExpr(f"string({START})", "string(last)").collect()
    return {
        date.fromisoformat(first): date.fromisoformat(last)
        for first, last in iso_ranges
    }
