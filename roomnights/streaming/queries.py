"""Queries that replay a data directory's feeds through each streaming job, with one checkpoint restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomnights.models.staging import read_portfolio
from roomnights.sources.dataset import read_changes, read_export_lines, read_raw
from roomnights.sources.schemas import ROOMS, TENANCIES
from roomnights.sources.warehouse import Warehouse
from roomnights.streaming.alerts import DoubleBookingAlerts, OrphanAlerts
from roomnights.streaming.job import replay
from roomnights.streaming.live_tables import ExportIngest, LiveMart
from roomnights.streaming.tenancy_feed import (
    DailyActivity,
    DistinctVersions,
    TenancyState,
)


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export files as they arrive, and count the stored lines by batch, entity and outcome."""
    return replay(
        ExportIngest(Warehouse.scratch(spark)),
        read_export_lines(spark, data_dir),
        arrival="received_at",
    )


def stream_deduplicate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once tenancy feed into a log with one row per document version."""
    return replay(
        DistinctVersions(Warehouse.scratch(spark)),
        read_changes(spark, data_dir, TENANCIES),
    )


def stream_tenancy_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of each tenancy from an out-of-order change stream."""
    return replay(
        TenancyState(Warehouse.scratch(spark)), read_changes(spark, data_dir, TENANCIES)
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booking activity by event date, reporting late-arriving events separately."""
    return replay(
        DailyActivity(Warehouse.scratch(spark)),
        read_changes(spark, data_dir, TENANCIES),
    )


def stream_monthly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly mart from streamed bookings, cancellations and corrections."""
    properties, rooms, _ = read_portfolio(spark, data_dir)
    job = LiveMart(
        Warehouse.scratch(spark),
        properties,
        rooms,
        read_raw(spark, data_dir, TENANCIES),
    )
    return replay(job, read_changes(spark, data_dir, TENANCIES))


def stream_double_booking_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unresolved overlaps between a streamed booking and another stay in the same room."""
    job = DoubleBookingAlerts(
        Warehouse.scratch(spark), read_raw(spark, data_dir, TENANCIES)
    )
    return replay(job, read_changes(spark, data_dir, TENANCIES))


def stream_orphan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed tenancies whose room is not in the export and did not reach the room stream within an hour."""
    job = OrphanAlerts(Warehouse.scratch(spark), read_raw(spark, data_dir, ROOMS))
    return replay(
        job,
        read_changes(spark, data_dir, TENANCIES),
        read_changes(spark, data_dir, ROOMS),
    )
