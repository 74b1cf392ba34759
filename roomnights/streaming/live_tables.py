"""Streaming versions of the quarantine-based export ingestion and the incremental mart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roomnights.history.refresh import IncrementalMart
from roomnights.ingest import quarantine
from roomnights.sources.export_files import to_export_lines
from roomnights.sources.schemas import PROPERTIES, ROOMS, TENANCIES
from roomnights.sources.warehouse import Warehouse
from roomnights.streaming.job import StreamJob


class ExportIngest(StreamJob):
    """Route each incoming export line to its raw table or to quarantine, deduplicating redelivered files."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        quarantine.route_lines(self.warehouse, batch_df, may_repeat=True)

    def read(self) -> DataFrame:
        return quarantine.count_outcomes(self.warehouse)


class ExportFileIngest(ExportIngest):
    """Ingest export lines directly from raw JSONL text. A micro-batch always contains whole files."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        quarantine.route_lines(self.warehouse, to_export_lines(batch_df))


class LiveMart(StreamJob):
    """Incrementally update the monthly mart from tenancy changes, treating staged properties and rooms as static."""

    def __init__(
        self,
        warehouse: Warehouse,
        properties: DataFrame,
        rooms: DataFrame,
        raw_tenancies: DataFrame,
    ) -> None:
        self.mart = IncrementalMart(
            warehouse, fixed={PROPERTIES: properties, ROOMS: rooms}
        )
        if not self.mart.is_initialized():
            self.mart.initialize({TENANCIES: raw_tenancies})

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.mart.apply(batch_id + 1, {TENANCIES: batch_df})

    def read(self) -> DataFrame:
        return self.mart.read()
