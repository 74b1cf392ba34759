"""Reconcile warehouse records and room-night totals with source systems."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    inline,
    lit,
    stack,
    struct,
    when,
)

from roomnights.functions.parsing import normalize_text_sql
from roomnights.models.availability import (
    BY_LISTING,
    compute_room_availability,
    get_room_listings,
)
from roomnights.models.occupancy import (
    count_nights,
    split_spells_by_month,
    spells,
    get_valid_stays,
)
from roomnights.models.staging import Portfolio
from roomnights.operators import intervals
from roomnights.operators.joins import skew_join, union_all
from roomnights.operators.versions import deduplicate_mostly_unique
from roomnights.scratch import materialize
from roomnights.session import run_concurrently, estimate_task_count
from roomnights.sources.schemas import ENTITIES, Entity

AVAILABLE_NIGHTS = "available_nights"
BOOKED_NIGHTS = "booked_nights"

_PROPERTY_MONTH_KEY = ("property_id", "month")


def reconcile_snapshot_with_feed(
    snapshot: DataFrame, feed: DataFrame, entity: Entity, cutoff: datetime
) -> DataFrame:
    """Return ids whose latest update before ``cutoff`` differs between the staged snapshot and change feed."""
    source_updates = [
        df.filter(col("updated_at") < cutoff).select(
            entity.key, col("updated_at").alias(source)
        )
        for source, df in (("export", snapshot), ("feed", feed))
    ]
    export_updated_at = col("export_updated_at")
    feed_updated_at = col("feed_updated_at")
    finding = (
        when(export_updated_at.isNull(), "missing_in_export")
        .when(feed_updated_at.isNull(), "missing_in_feed")
        .when(export_updated_at < feed_updated_at, "export_behind")
        .when(feed_updated_at < export_updated_at, "feed_behind")
    )
    return (
        union_all(source_updates, allow_missing_columns=True)
        .groupBy(
            lit(entity.singular).alias("entity_type"),
            col(entity.key).alias("entity_id"),
        )
        .agg(
            F.max("export").alias("export_updated_at"),
            F.max("feed").alias("feed_updated_at"),
        )
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
    )


def reconcile_reported_totals(
    portfolio: Portfolio, mart: DataFrame, reported: DataFrame
) -> DataFrame:
    """Reconcile booking application totals with warehouse totals.

    ``reported`` follows ``REPORTED_TOTAL_SCHEMA``, and its rows are additive. A measure is either an entity
    name, for its record count, or ``available_nights`` or ``booked_nights`` per property and month.

    Some differences are expected. ``repeated`` counts duplicate warehouse records, and duplicate nights where
    a property is listed under two names. The warehouse includes nights from ``superseded`` record versions,
    while the application keeps only the latest. It also excludes booked nights ``outside_availability`` and
    counts ``overlapping`` bookings once. Any remaining variance is ``unexplained`` and classified in ``finding``.
    Exported stay nights that neither system counts, e.g. from placeholder dates, yield ``stay_dates_in_doubt``.
    """
    reported = reported.select(
        expr(normalize_text_sql("measure")).alias("measure"),
        "property_id",
        "month",
        "reported_total",
    )
    stack_args = (
        lit(AVAILABLE_NIGHTS),
        "available_room_nights",
        lit(BOOKED_NIGHTS),
        "occupied_room_nights",
    )
    mart_totals = mart.select(
        "property_id",
        "month",
        stack(lit(2), *stack_args).alias("measure", "warehouse_total"),
    )
    mart_totals = mart_totals.filter("warehouse_total != 0")
    sum_columns = (
        "reported_total",
        "warehouse_total",
        "repeated",
        "superseded",
        "outside_availability",
        "overlapping",
    )
    adjusted_total = expr(
        "warehouse_total - repeated - superseded + outside_availability + overlapping"
    )
    is_known_measure = col("measure").isin(
        AVAILABLE_NIGHTS, BOOKED_NIGHTS, *[entity.name for entity in ENTITIES]
    )
    finding = (
        when(col("unexplained") == 0, None)
        .when(~coalesce(is_known_measure, lit(False)), "unknown_measure")
        .when(
            (col("reported_total") == 0) & (col("warehouse_total") == 0),
            "stay_dates_in_doubt",
        )
        .when(col("reported_total") == 0, "not_reported")
        .when(adjusted_total == 0, "not_in_warehouse")
        .when(col("unexplained") > 0, "warehouse_lower")
        .otherwise("warehouse_higher")
    )
    step_counts = _count_nights_by_step(portfolio)
    num_partitions = estimate_task_count(
        mart.sparkSession, step_counts.count() + reported.count()
    )
    reported = reported.groupBy("measure", *_PROPERTY_MONTH_KEY).agg(
        F.sum("reported_total").alias("reported_total")
    )
    totals = _materialize_each(
        [reported, mart_totals, _count_loaded_records(portfolio)]
    )
    return (
        union_all(
            [*totals, _compute_night_adjustments(step_counts, num_partitions)], True
        )
        .repartition(num_partitions, "measure", *_PROPERTY_MONTH_KEY)
        .groupBy("measure", *_PROPERTY_MONTH_KEY)
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in sum_columns])
        .withColumn("unexplained", col("reported_total") - adjusted_total)
        .withColumns({"reconciled": col("unexplained") == 0, "finding": finding})
    )


def _count_loaded_records(portfolio: Portfolio) -> DataFrame:
    return union_all(
        portfolio.of(entity).agg(
            lit(entity.name).alias("measure"),
            count("*").alias("warehouse_total"),
            (count("*") - count_distinct(entity.key)).alias("repeated"),
        )
        for entity in ENTITIES
    )


def _materialize_each(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Materialize each DataFrame in its own job. As branches of one union, each would get only a few large tasks."""
    return run_concurrently(
        dfs[0].sparkSession, lambda df: materialize(df, "reconciliation"), dfs
    )


def _count_nights_by_step(portfolio: Portfolio) -> DataFrame:
    """Count nights per property and month at each reconciliation ``step``, from the latest records to the mart."""
    latest_dfs = [
        deduplicate_mostly_unique(portfolio.of(entity), [entity.key], ["updated_at"])
        for entity in ENTITIES
    ]
    current = Portfolio(
        *_materialize_each(
            [df.drop("tenancy_id", "tenant_id", "updated_at") for df in latest_dfs]
        )
    )
    stays = get_valid_stays(current.tenancies).withColumn("is_occupied", lit(True))
    availability = compute_room_availability(current.properties, current.rooms)
    steps = {
        "booked": skew_join(stays, get_room_listings(current.rooms), ["room_id"]),
        "within_availability": intervals.intersect(stays, availability, ["room_id"]),
        "latest_copies": spells(current),
        "all_copies": spells(portfolio),
        "all_names": spells(portfolio, BY_LISTING),
    }
    monthly_counts = [
        count_nights(split_spells_by_month(df), _PROPERTY_MONTH_KEY).drop(
            "occupancy_rate"
        )
        for df in steps.values()
    ]
    materialized_counts = _materialize_each(monthly_counts)
    return union_all(
        df.withColumn("step", lit(step))
        for step, df in zip(steps, materialized_counts, strict=True)
    )


def _compute_night_adjustments(
    step_counts: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute the differences between consecutive steps for each measure with a nonzero count in any step."""

    def sum_step_nights(step: str, nights_column: str) -> Column:
        return F.sum(when(col("step") == step, col(nights_column)).otherwise(0))

    def build_adjustments(
        measure: str, nights_column: str, first_steps: Sequence[str]
    ) -> Column:
        steps = (*first_steps, "latest_copies", "all_copies", "all_names")
        booked, within_availability, latest_copies, all_copies, all_names = counts = [
            sum_step_nights(s, nights_column) for s in steps
        ]
        return struct(
            lit(measure).alias("measure"),
            (greatest(*counts) > 0).alias("has_nights"),
            (booked - within_availability).alias("outside_availability"),
            (within_availability - latest_copies).alias("overlapping"),
            (all_copies - latest_copies).alias("superseded"),
            (all_names - all_copies).alias("repeated"),
        )

    # Available nights do not depend on bookings, so their first two adjustments are zero.
    measures = array(
        build_adjustments(
            AVAILABLE_NIGHTS,
            "available_room_nights",
            ["latest_copies", "latest_copies"],
        ),
        build_adjustments(
            BOOKED_NIGHTS, "occupied_room_nights", ["booked", "within_availability"]
        ),
    )
    return (
        step_counts.repartition(num_partitions, *_PROPERTY_MONTH_KEY)
        .groupBy(*_PROPERTY_MONTH_KEY)
        .agg(measures.alias("measures"))
        .select(*_PROPERTY_MONTH_KEY, inline("measures"))
        .filter("has_nights")
        .drop("has_nights")
    )
