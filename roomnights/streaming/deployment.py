"""Run the streaming jobs against a loaded warehouse, reading new files from landing directories."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomnights.models.staging import publish_staging
from roomnights.sources.dataset import stream_changes
from roomnights.sources.export_files import stream_export_text
from roomnights.sources.schemas import ROOMS, TENANCIES
from roomnights.sources.warehouse import Warehouse
from roomnights.streaming.alerts import DoubleBookingAlerts, OrphanAlerts
from roomnights.streaming.job import StreamJob
from roomnights.streaming.live_tables import ExportFileIngest, LiveMart
from roomnights.streaming.tenancy_feed import (
    DailyActivity,
    DistinctVersions,
    TenancyState,
)


def _create_live_mart(warehouse: Warehouse) -> LiveMart:
    properties, rooms, _ = publish_staging(warehouse)
    return LiveMart(warehouse, properties, rooms, warehouse.read_raw(TENANCIES))


FEED_JOBS: dict[str, Callable[[Warehouse], StreamJob]] = {
    "versions": DistinctVersions,
    "state": TenancyState,
    "activity": DailyActivity,
    "mart": _create_live_mart,
    "double-bookings": lambda warehouse: DoubleBookingAlerts(
        warehouse, warehouse.read_raw(TENANCIES)
    ),
    "orphans": lambda warehouse: OrphanAlerts(warehouse, warehouse.read_raw(ROOMS)),
}


def start_feed_stream(
    job: StreamJob,
    spark: SparkSession,
    data_dir: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume one of ``FEED_JOBS`` on the change feeds in a data directory."""
    entities = (TENANCIES, ROOMS) if isinstance(job, OrphanAlerts) else (TENANCIES,)
    feeds = [stream_changes(spark, data_dir, entity) for entity in entities]
    return job.start(*feeds, checkpoint=checkpoint, every=trigger_interval)


def start_export_stream(
    warehouse: Warehouse,
    landing_dir: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume ingestion of JSONL files from a landing directory, quarantining invalid lines."""
    text_stream = stream_export_text(warehouse.spark, landing_dir)
    return ExportFileIngest(warehouse).start(
        text_stream, checkpoint=checkpoint, every=trigger_interval
    )
