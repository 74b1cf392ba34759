"""Data quality tests, audits and monitors, exposed as queries over a data directory."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roomnights.functions.dates import utc_midnight
from roomnights.models.availability import BY_CITY
from roomnights.models.mart import compute_mart, read_mart
from roomnights.models.occupancy import property_months, spells
from roomnights.models.staging import (
    publish_staging,
    read_portfolio,
    read_staged,
    read_staged_changes,
)
from roomnights.operators.joins import union_all
from roomnights.operators.sampling import sample_days
from roomnights.plans.build import build_from_folder
from roomnights.quality import (
    audits,
    diagnosis,
    monitoring,
    profiling,
    reconciliation,
    staging_checks,
    suite,
)
from roomnights.quality.incidents import IncidentLog
from roomnights.quality.lineage import compute_tenancy_shares
from roomnights.sources.dataset import (
    EXPORT_DATE,
    read_changes,
    read_export_lines,
    read_raw,
    read_reported_totals,
)
from roomnights.sources.schemas import ENTITIES, PROPERTIES, ROOMS, TENANCIES
from roomnights.sources.warehouse import Warehouse


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per null value in a required staging column."""
    return staging_checks.find_missing_required_values(read_portfolio(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate property, room and tenancy ids."""
    return staging_checks.find_duplicate_ids(read_portfolio(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rooms that reference a missing property and tenancies that reference a missing room."""
    return staging_checks.find_orphaned_references(read_portfolio(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tenancy statuses outside the accepted set, with their record counts."""
    return staging_checks.find_unknown_statuses(read_staged(spark, data_dir, TENANCIES))


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, run all 22 declared data tests and report the outcome of each."""
    return suite.run_suite(build_from_folder(spark, data_dir)).report


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids with conflicting values, by column. These duplicates can affect the mart."""
    return union_all(
        diagnosis.find_conflicting_duplicates(
            read_staged(spark, data_dir, entity), entity.key
        ).select(staging_checks.relation_name(entity), "*")
        for entity in ENTITIES
    )


def repairable_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a parent id for each orphaned foreign key that differs from it only in padding or case."""
    portfolio = read_portfolio(spark, data_dir)
    return union_all(
        diagnosis.find_repairable_references(
            portfolio.of(child), portfolio.of(parent), parent.key
        ).select(
            staging_checks.relation_name(child),
            lit(parent.key).alias("column_name"),
            "*",
        )
        for child, parent in staging_checks.PARENT_OF.items()
    )


def mart_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return properties and rooms that contribute no nights to the mart, with the exclusion reason."""
    return diagnosis.never_available(
        read_staged(spark, data_dir, PROPERTIES), read_staged(spark, data_dir, ROOMS)
    )


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the raw tables and their staging views."""
    warehouse = Warehouse.over_folder(spark, data_dir)
    publish_staging(warehouse)
    return audits.count_rows_by_layer(warehouse)


def soft_deleted_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return soft-deleted properties and rooms, with their deletion timestamps."""
    return audits.find_soft_deletions(read_portfolio(spark, data_dir))


def cancelled_tenancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancelled tenancies excluded from occupancy, ordered by check-in date."""
    return audits.cancellations(read_staged(spark, data_dir, TENANCIES))


def stays_outside_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active stays with nights excluded because the room was unknown, not yet leased, expired or deleted."""
    return audits.find_stays_outside_availability(read_portfolio(spark, data_dir))


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full stored mart, ordered and ranked by month and property name."""
    return audits.build_ranked_report(read_mart(build_from_folder(spark, data_dir)))


def monthly_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored mart's first 100 rows and total row count to verify a build."""
    return audits.preview(read_mart(build_from_folder(spark, data_dir)))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, store the full results of the seven audits and return their row counts."""
    return audits.store_validation_report(build_from_folder(spark, data_dir))


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable dates and timestamps, which staging silently converts to null."""
    return union_all(
        profiling.find_unparseable_values(read_raw(spark, data_dir, entity), entity)
        for entity in ENTITIES
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, empty and distinct counts, maximum length and most frequent value."""
    return union_all(
        profiling.profile_columns(read_raw(spark, data_dir, entity), entity.raw_table)
        for entity in ENTITIES
    )


def approx_dominant_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter tenant and room ids in bookings, such as company accounts, shared rooms and placeholders."""
    return profiling.find_heavy_hitters(
        read_raw(spark, data_dir, TENANCIES), ["tenant_id", "roomId"]
    )


def room_night_audit_sample(
    spark: SparkSession, data_dir: str, nights_per_city: int = 400, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of room-nights for manual audit, stratified by city, with sampling weights."""
    city_spells = spells(read_portfolio(spark, data_dir), BY_CITY).drop(
        "window_start", "window_end"
    )
    sample = sample_days(city_spells, BY_CITY, nights_per_city, seed)
    return sample.select(
        "city", "room_id", col("day").alias("calendar_date"), "is_occupied", "weight"
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Report freshness and late-arriving record counts for each change feed."""
    return union_all(
        monitoring.compute_freshness(
            read_staged_changes(spark, data_dir, entity), entity.feed, as_of
        )
        for entity in ENTITIES
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily delivery counts per feed, flagging days with unusually high or low volume."""
    deliveries = union_all(
        read_changes(spark, data_dir, entity).select(
            lit(entity.feed).alias("feed"), "ingested_at"
        )
        for entity in ENTITIES
    )
    return monitoring.detect_volume_anomalies(deliveries)


def occupancy_anomalies(
    spark: SparkSession, data_dir: str, export_date: date = EXPORT_DATE
) -> DataFrame:
    """Return past months in which a property's occupancy rate is an outlier relative to its own median."""
    return monitoring.detect_occupancy_anomalies(
        property_months(read_portfolio(spark, data_dir)), export_date.replace(day=1)
    )


def quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive exports in which a record failed a staging test, as open, fixed or vanished."""
    incidents = IncidentLog(Warehouse.scratch(spark))
    incidents.follow(read_export_lines(spark, data_dir))
    return incidents.read()


def occupancy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each mart row to its tenancies, splitting double-booked nights so the shares sum to the row's total."""
    return compute_tenancy_shares(read_portfolio(spark, data_dir))


def operational_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile booking application totals with warehouse totals and report any unexplained variance."""
    portfolio = read_portfolio(spark, data_dir)
    reported = read_reported_totals(spark, data_dir)
    return reconciliation.reconcile_reported_totals(
        portfolio, compute_mart(portfolio), reported
    )


def snapshot_feed_reconciliation(
    spark: SparkSession, data_dir: str, export_date: date = EXPORT_DATE
) -> DataFrame:
    """Compare the full export with the change feed to find missing or stale property and room records."""
    return union_all(
        reconciliation.reconcile_snapshot_with_feed(
            read_staged(spark, data_dir, entity),
            read_staged_changes(spark, data_dir, entity),
            entity,
            utc_midnight(export_date),
        )
        for entity in (PROPERTIES, ROOMS)
    )
