"""Compute and publish the monthly occupancy mart, and apply its retention policy."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, coalesce, col, count, date_add, lit

from roomnights.functions.dates import month_literal
from roomnights.models.availability import BY_LISTING
from roomnights.models.occupancy import count_nights, split_spells_by_month, spells
from roomnights.models.staging import Portfolio
from roomnights.scratch import materialize
from roomnights.sources.tables import Table
from roomnights.sources.warehouse import Warehouse

MART_NAME = "monthly_occupancy"
MART_KEY = ("month", *BY_LISTING)
NIGHT_COUNTS = ("available_room_nights", "occupied_room_nights", "vacant_room_nights")
MART_COLUMNS = (*MART_KEY, *NIGHT_COUNTS, "occupancy_rate")

# Ten-year retention, for each monthly partition and for the table as a whole.
PARTITION_RETENTION_DAYS = 3650
TABLE_LIFETIME_HOURS = 87600


def mart_rows(listing_spells: DataFrame) -> DataFrame:
    """Aggregate listing-grain spells to one row per month, property, name and city."""
    return (
        count_nights(split_spells_by_month(listing_spells), MART_KEY)
        .withColumn(
            "vacant_room_nights",
            col("available_room_nights") - col("occupied_room_nights"),
        )
        .select(*MART_COLUMNS)
    )


def compute_mart(portfolio: Portfolio) -> DataFrame:
    return mart_rows(spells(portfolio, BY_LISTING))


def mart_table(warehouse: Warehouse) -> Table:
    return warehouse.mart_table(
        MART_NAME,
        partition_by="month",
        cluster_by=["property_id"],
        properties={
            "clustered_by": "property_id",
            "partition_retention_days": PARTITION_RETENTION_DAYS,
            "table_lifetime_hours": TABLE_LIFETIME_HOURS,
        },
    )


def read_mart(warehouse: Warehouse) -> DataFrame:
    return mart_table(warehouse).read().select(*MART_COLUMNS)


def list_month_partitions(warehouse: Warehouse) -> list[date]:
    return [date.fromisoformat(value) for value in mart_table(warehouse).partitions()]


def publish_mart(
    warehouse: Warehouse, portfolio: Portfolio, restore_expired: bool = False
) -> DataFrame:
    """Overwrite the entire mart so no stale partitions remain, and return its rows.

    Expired months are excluded unless ``restore_expired`` is set.
    """
    table = mart_table(warehouse)
    mart_df = compute_mart(portfolio)
    if not restore_expired and (cutoff_month := first_kept_month(warehouse)) > date.min:
        table = replace(
            table, properties={**table.properties, "first_kept_month": cutoff_month}
        )
        mart_df = mart_df.filter(col("month") >= month_literal(cutoff_month))
    table.replace(mart_df)
    return read_mart(warehouse)


def first_kept_month(warehouse: Warehouse) -> date:
    """Return the retention cutoff. Earlier months have expired and are never written by a refresh or backfill."""
    table = mart_table(warehouse)
    stored_cutoff = table.exists() and table.stored_properties().get("first_kept_month")
    return date.fromisoformat(stored_cutoff) if stored_cutoff else date.min


def drop_expired_months(
    warehouse: Warehouse, as_of: date, retention_days: int = PARTITION_RETENTION_DAYS
) -> None:
    table = mart_table(warehouse)
    cutoff_month = max(
        (as_of - timedelta(days=retention_days)).replace(day=1),
        first_kept_month(warehouse),
    )
    table.set_properties(first_kept_month=cutoff_month)
    table.drop_partitions(
        month for month in list_month_partitions(warehouse) if month < cutoff_month
    )


def expire_months(
    warehouse: Warehouse, as_of: date, retention_days: int = PARTITION_RETENTION_DAYS
) -> DataFrame:
    """Drop months that ended at least ``retention_days`` before ``as_of`` and return a per-month report.

    ``as_of`` is never read from the system clock, so a rerun or delayed run cannot drop more than intended.
    """
    table = mart_table(warehouse)
    counts_before = materialize(_count_rows_per_month(table, "rows_before"), "months")
    drop_expired_months(warehouse, as_of, retention_days)
    expires_on = date_add(add_months("month", 1), retention_days)
    return counts_before.join(
        _count_rows_per_month(table, "rows_after"), "month", "left"
    ).select(
        "month",
        expires_on.alias("expires_on"),
        (expires_on > as_of).alias("retained"),
        "rows_before",
        coalesce("rows_after", lit(0)).alias("rows_after"),
    )


def _count_rows_per_month(table: Table, count_col: str) -> DataFrame:
    return table.read().groupBy("month").agg(count("*").alias(count_col))
