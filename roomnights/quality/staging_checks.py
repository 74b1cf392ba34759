"""Data quality constraints for the staging relations, and checks that return the violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from roomnights.models.occupancy import ACTIVE, CANCELLED
from roomnights.models.staging import Portfolio
from roomnights.operators.joins import union_all
from roomnights.quality import checks
from roomnights.session import run_concurrently
from roomnights.sources.schemas import ENTITIES, PROPERTIES, ROOMS, TENANCIES, Entity

REQUIRED_COLUMNS = {
    PROPERTIES: ("property_id", "lease_start_date", "lease_end_date"),
    ROOMS: ("room_id", "property_id"),
    TENANCIES: ("tenancy_id", "room_id", "status"),
}
PARENT_OF = {ROOMS: PROPERTIES, TENANCIES: ROOMS}
ACCEPTED_STATUSES = (ACTIVE, CANCELLED)


def find_missing_required_values(portfolio: Portfolio) -> DataFrame:
    return union_all(
        checks.find_missing_values(portfolio.of(entity), columns).select(
            relation_name(entity), "column_name", col(entity.key).alias("record_id")
        )
        for entity, columns in REQUIRED_COLUMNS.items()
    )


def find_duplicate_ids(portfolio: Portfolio) -> DataFrame:
    return union_all(
        checks.find_duplicate_values(portfolio.of(entity), entity.key).select(
            relation_name(entity),
            lit(entity.key).alias("column_name"),
            col(entity.key).alias("id_value"),
            "n_records",
        )
        for entity in ENTITIES
    )


def find_orphaned_references(portfolio: Portfolio) -> DataFrame:
    """Return rooms and tenancies whose foreign key matches no parent. Soft-deleted parents still count as matches."""

    def find_entity_orphans(child: Entity) -> DataFrame:
        foreign_key = PARENT_OF[child].key
        return checks.orphans(
            portfolio.of(child), portfolio.of(PARENT_OF[child]), foreign_key
        ).select(
            relation_name(child),
            lit(foreign_key).alias("column_name"),
            col(child.key).alias("record_id"),
            col(foreign_key).alias("missing_key"),
        )

    return union_all(
        run_concurrently(portfolio.rooms.sparkSession, find_entity_orphans, PARENT_OF)
    )


def find_unknown_statuses(tenancies: DataFrame) -> DataFrame:
    return checks.find_unaccepted_values(tenancies, "status", ACCEPTED_STATUSES)


def has_unknown_status() -> Column:
    return ~col("status").isin(*ACCEPTED_STATUSES)


def find_failing_records(portfolio: Portfolio) -> DataFrame:
    """Return one row per staging test and failing record id."""
    status_failures = portfolio.tenancies.filter(has_unknown_status()).select(
        relation_name(TENANCIES),
        lit("status").alias("column_name"),
        col("tenancy_id").alias("record_id"),
    )
    failures = {
        "not_null": find_missing_required_values(portfolio),
        "unique": find_duplicate_ids(portfolio).withColumnRenamed(
            "id_value", "record_id"
        ),
        "relationships": find_orphaned_references(portfolio),
        "accepted_values": status_failures,
    }
    return union_all(
        df.select(
            "relation_name", lit(check).alias("check_name"), "column_name", "record_id"
        )
        for check, df in failures.items()
    ).distinct()


def relation_name(entity: Entity) -> Column:
    return lit(entity.staging_view).alias("relation_name")
