"""Change data capture (CDC) jobs, each exposed as a query over a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roomnights.history import as_of
from roomnights.history.current import (
    CurrentTable,
    get_current_versions,
    split_into_increments,
)
from roomnights.history.dimensions import SlowlyChangingDimension, get_timestamped_edits
from roomnights.history.refresh import IncrementalMart, backfill
from roomnights.history.schedule import run_until
from roomnights.models.mart import PARTITION_RETENTION_DAYS, read_mart
from roomnights.models.staging import read_portfolio
from roomnights.operators.joins import skew_join
from roomnights.plans.build import build_from_folder
from roomnights.session import run_concurrently
from roomnights.sources.dataset import EXPORT_DATE, read_changes, read_raw
from roomnights.sources.schemas import ENTITIES, PROPERTIES, ROOMS, TENANCIES, Entity
from roomnights.sources.warehouse import Warehouse

# Ingestion dates used to split a stored feed into increments. Results do not depend on them.
MERGE_CUTOFFS = (date(2026, 3, 1), date(2026, 5, 1))
DIMENSION_CUTOFFS = (date(2021, 1, 1), date(2026, 1, 1))

PACE_DATES = tuple(date(2026, month, 1) for month in range(1, 8))


def tenancy_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = MERGE_CUTOFFS
) -> DataFrame:
    """Upsert the tenancy feed into a current table, replaying the last increment to simulate a retry."""
    table = CurrentTable(Warehouse.scratch(spark), TENANCIES)
    table.initialize(read_raw(spark, data_dir, TENANCIES))
    batches = split_into_increments(read_changes(spark, data_dir, TENANCIES), cutoffs)
    for changes in batches + batches[-1:]:
        table.merge(changes)
    return table.read().drop("ingested_at")


def inventory_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = MERGE_CUTOFFS
) -> DataFrame:
    """Upsert the property and room feeds into current tables, and return each room with its property."""
    warehouse = Warehouse.scratch(spark)

    def upsert_entity(entity: Entity) -> DataFrame:
        table = CurrentTable(warehouse, entity)
        table.initialize(read_raw(spark, data_dir, entity))
        for changes in split_into_increments(
            read_changes(spark, data_dir, entity), cutoffs
        ):
            table.merge(changes)
        columns = [name for name in entity.staged_columns if name != "updated_at"]
        return (
            table.read()
            .select(*columns)
            .withColumnRenamed("deleted_at", f"{entity.singular}_deleted_at")
        )

    properties, rooms = run_concurrently(spark, upsert_entity, [PROPERTIES, ROOMS])
    inventory = skew_join(
        rooms,
        properties.select(lit(True).alias("property_known"), "*"),
        ["property_id"],
        "left",
    )
    return inventory.fillna({"property_known": False})


def property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table tracking each property's name, city, lease and deletion."""
    dimension = SlowlyChangingDimension(Warehouse.scratch(spark), PROPERTIES)
    dimension.merge(read_changes(spark, data_dir, PROPERTIES))
    return dimension.read()


def room_history(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DIMENSION_CUTOFFS
) -> DataFrame:
    """Build the SCD Type 2 room table incrementally, correcting its history for late-arriving edits."""
    dimension = SlowlyChangingDimension(Warehouse.scratch(spark), ROOMS)
    for changes in split_into_increments(read_changes(spark, data_dir, ROOMS), cutoffs):
        dimension.merge(changes)
    return dimension.read()


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = MERGE_CUTOFFS
) -> DataFrame:
    """Build the mart, then refresh it from all three feeds, overwriting only the affected month partitions."""
    mart = IncrementalMart(Warehouse.scratch(spark))
    mart.initialize({entity: read_raw(spark, data_dir, entity) for entity in ENTITIES})
    feeds = [
        split_into_increments(read_changes(spark, data_dir, entity), cutoffs)
        for entity in ENTITIES
    ]
    for increment, changes in enumerate(zip(*feeds, strict=True), start=1):
        mart.apply(increment, dict(zip(ENTITIES, changes, strict=True)))
    return mart.read()


def scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    until: date = date(2026, 7, 1),
    retention_days: int = PARTITION_RETENTION_DAYS,
) -> DataFrame:
    """Catch up on the monthly runs since the export, and return the ledger of outcomes per run and month."""
    raw_tables = {entity: read_raw(spark, data_dir, entity) for entity in ENTITIES}
    feeds = {entity: read_changes(spark, data_dir, entity) for entity in ENTITIES}
    return run_until(
        Warehouse.scratch(spark), raw_tables, feeds, EXPORT_DATE, until, retention_days
    )


def mart_backfill(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 7, 1),
    last_month: date = date(2025, 12, 1),
) -> DataFrame:
    """Build the mart, then backfill a range of months from the corrected tenancies."""
    warehouse = build_from_folder(spark, data_dir)
    corrected = read_portfolio(spark, data_dir).with_tenancies(
        _read_current_tenancies(spark, data_dir)
    )
    backfill(warehouse, corrected, first_month, last_month)
    return read_mart(warehouse).withColumn(
        "backfilled", col("month").between(first_month.replace(day=1), last_month)
    )


def mart_restatements(
    spark: SparkSession, data_dir: str, export_date: date = EXPORT_DATE
) -> DataFrame:
    """Report which published months are restated by late tenancy corrections, and by how much."""
    published = read_portfolio(spark, data_dir)
    return as_of.find_restatements(
        published, _read_current_tenancies(spark, data_dir), export_date.replace(day=1)
    )


def occupancy_from_room_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly occupancy with each room available only from its first appearance in the room feed."""
    return as_of.compute_occupancy_since_activation(
        read_portfolio(spark, data_dir), _read_room_edits(spark, data_dir)
    )


def occupancy_by_historic_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly occupancy by the room type in effect on each night, rather than the current type."""
    return as_of.compute_occupancy_by_historic_room_type(
        read_portfolio(spark, data_dir), _read_room_edits(spark, data_dir)
    )


def booking_pace(
    spark: SparkSession,
    data_dir: str,
    as_of_dates: Sequence[date] = PACE_DATES,
    year: int = EXPORT_DATE.year,
) -> DataFrame:
    """Compute monthly booked occupancy and pickup for ``year`` from the data ingested before each as-of date."""
    properties, rooms, _ = read_portfolio(spark, data_dir)
    tenancies = read_raw(spark, data_dir, TENANCIES)
    changes = read_changes(spark, data_dir, TENANCIES)
    return as_of.compute_booked_nights_as_of(
        properties, rooms, tenancies, changes, as_of_dates, year
    )


def _read_current_tenancies(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_versions(
        TENANCIES,
        read_raw(spark, data_dir, TENANCIES),
        read_changes(spark, data_dir, TENANCIES),
    )


def _read_room_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_timestamped_edits(read_changes(spark, data_dir, ROOMS), ROOMS)
