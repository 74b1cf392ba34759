"""Audit reports for manually reviewing which records the mart includes and excludes."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    greatest,
    least,
    lit,
    row_number,
    size,
    struct,
    when,
)

from roomnights.conflicts.double_bookings import find_overlapping_bookings
from roomnights.models.availability import WHOLE_PORTFOLIO, compute_room_availability
from roomnights.models.mart import MART_KEY, read_mart
from roomnights.models.occupancy import (
    CANCELLED,
    intervals_to_stay_dates,
    get_distinct_stays,
)
from roomnights.models.staging import Portfolio, published_portfolio
from roomnights.operators import intervals
from roomnights.operators.intervals import END, START
from roomnights.operators.joins import skew_join, union_all
from roomnights.operators.ordering import sorted_by, with_rank
from roomnights.quality import mart_checks, staging_checks
from roomnights.session import run_concurrently
from roomnights.sources.schemas import ENTITIES, PROPERTIES, ROOMS
from roomnights.sources.warehouse import Warehouse

REPORT_ORDER = ("month", "property_name")


def row_counts(relations: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.agg(lit(name).alias("relation_name"), count("*").alias("row_count"))
        for name, df in relations.items()
    )


def count_rows_by_layer(warehouse: Warehouse) -> DataFrame:
    """Return the row counts of the raw tables and their staging views, which should match."""
    staged = published_portfolio(warehouse)
    return row_counts(
        {entity.raw_table: warehouse.read_raw(entity) for entity in ENTITIES}
        | {entity.staging_view: staged.of(entity) for entity in ENTITIES}
    )


def find_soft_deletions(portfolio: Portfolio) -> DataFrame:
    return union_all(
        portfolio.of(entity)
        .filter(col("deleted_at").isNotNull())
        .select(
            lit(entity.singular).alias("entity_type"),
            col(entity.key).alias("entity_id"),
            "deleted_at",
        )
        for entity in (PROPERTIES, ROOMS)
    )


def cancellations(tenancies: DataFrame) -> DataFrame:
    return sorted_by(tenancies.filter(col("status") == CANCELLED), "check_in_date")


def find_stays_outside_availability(portfolio: Portfolio) -> DataFrame:
    """Return valid stays with nights excluded from occupancy because the room was unavailable, with the reason."""
    # A room's merged windows are disjoint, so the array size is bounded by the number of calendar days.
    windows = compute_room_availability(
        portfolio.properties, portfolio.rooms, WHOLE_PORTFOLIO
    )
    rooms = (
        union_all(
            [windows, portfolio.rooms.select("room_id")], allow_missing_columns=True
        )
        .groupBy("room_id")
        .agg(
            collect_list(when(col(START).isNotNull(), struct(START, END))).alias(
                "windows"
            )
        )
    )

    def subtract_overlap(nights: Column, window: Column) -> Column:
        overlap_nights = datediff(
            least(END, window[END]), greatest(START, window[START])
        )
        return nights - greatest(overlap_nights, lit(0))

    outside_nights = coalesce(
        aggregate("windows", intervals.nights(), subtract_overlap), intervals.nights()
    )
    reason = (
        when(col("windows").isNull(), "unknown_room")
        .when(size("windows") == 0, "never_available")
        .when(col("outside_nights") == col("stay_nights"), "fully_outside")
        .otherwise("partly_outside")
    )
    return intervals_to_stay_dates(
        skew_join(
            get_distinct_stays(portfolio.tenancies, "tenancy_id"),
            rooms,
            ["room_id"],
            "left",
        )
        .withColumns(
            {"stay_nights": intervals.nights(), "outside_nights": outside_nights}
        )
        .filter(col("outside_nights") > 0)
        .withColumn("reason", reason)
        .drop("windows")
    )


def build_ranked_report(mart: DataFrame) -> DataFrame:
    """Return the full mart in report order, with a rank column that preserves the ordering downstream."""
    return sorted_by(with_rank(mart, REPORT_ORDER, "report_rank"), *REPORT_ORDER)


def preview(mart: DataFrame, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` rows of a stored mart in key order, with row numbers and the total row count."""
    row_no = row_number().over(Window.partitionBy(lit(0)).orderBy(*MART_KEY))
    mart_rows = lit(mart.count()).cast("bigint")
    return (
        mart.orderBy(*MART_KEY)
        .limit(limit)
        .select(row_no.alias("row_no"), "*", mart_rows.alias("mart_rows"))
    )


def store_validation_report(warehouse: Warehouse) -> DataFrame:
    """Write the seven full audits to ``validation_<section>`` tables and return their row counts."""
    portfolio = published_portfolio(warehouse)
    mart = read_mart(warehouse)
    sections = {
        "row_counts": lambda: count_rows_by_layer(warehouse),
        "soft_deleted": lambda: find_soft_deletions(portfolio),
        "cancelled": lambda: cancellations(portfolio.tenancies),
        "overlaps": lambda: find_overlapping_bookings(portfolio.tenancies),
        "monthly_report": lambda: sorted_by(mart, *REPORT_ORDER),
        "over_capacity": lambda: mart.filter(mart_checks.over_capacity()),
        "rate_out_of_range": lambda: mart.filter(mart_checks.rate_out_of_range()),
    }
    return _store_sections(warehouse, "validation", sections)


def store_failing_records(warehouse: Warehouse) -> DataFrame:
    """Write the failing records for each check type to ``failing_<section>`` tables and return their row counts."""
    portfolio = published_portfolio(warehouse)
    mart = read_mart(warehouse)
    sections = {
        "not_null": lambda: staging_checks.find_missing_required_values(portfolio),
        "unique": lambda: staging_checks.find_duplicate_ids(portfolio),
        "relationships": lambda: staging_checks.find_orphaned_references(portfolio),
        "accepted_values": lambda: staging_checks.find_unknown_statuses(
            portfolio.tenancies
        ),
        "mart_rows": lambda: mart_checks.find_invalid_rows(mart),
        "accounting_identity": lambda: mart_checks.find_inconsistent_rows(mart),
        "mart_completeness": lambda: mart_checks.find_completeness_violations(
            portfolio.properties, portfolio.rooms, mart
        ),
    }
    return _store_sections(warehouse, "failing", sections)


def _store_sections(
    warehouse: Warehouse, prefix: str, sections: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Build and write each section in its own thread, since building one can itself trigger Spark jobs."""
    tables = {
        section: warehouse.mart_table(f"{prefix}_{section}") for section in sections
    }
    run_concurrently(
        warehouse.spark,
        lambda section: tables[section].replace(sections[section]()),
        sections,
    )
    return row_counts(
        {section: table.read() for section, table in tables.items()}
    ).select(
        array_position(lit(list(sections)), col("relation_name"))
        .cast("int")
        .alias("section_no"),
        col("relation_name").alias("section"),
        "row_count",
    )
