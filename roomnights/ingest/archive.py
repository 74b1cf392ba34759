"""An immutable archive of every export line, with a ledger of files and their checksums."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from roomnights.ingest.records import collect_batch_ids
from roomnights.operators.joins import skew_join
from roomnights.sources.warehouse import Warehouse

FILE_KEY = ["batch_id", "entity", "file_name"]

_LEDGER_SCHEMA = (
    "batch_id bigint, entity string, file_name string, "
    "received_at {instant}, line_count bigint, byte_count bigint, checksum string"
)


class ExportArchive:
    """Append-only archive of export batches. A file counts as archived once it is recorded in the ledger."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.lines = warehouse.raw_table("archived_lines", partition_by="batch_id")
        self.ledger = warehouse.raw_table("archived_files")
        self.ledger.create_if_absent(
            StructType.fromDDL(_LEDGER_SCHEMA.format(instant="timestamp"))
        )

    def append(self, lines: DataFrame) -> list[int]:
        """Archive all batches, oldest first, and return their ids."""
        batch_ids = collect_batch_ids(lines)
        for batch_id in batch_ids:
            self.append_batch(lines, batch_id)
        return batch_ids

    def append_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Archive the new files of one batch and compute their ledger entries from the stored lines."""
        in_batch = col("batch_id") == batch_id
        archived_files = self.ledger.read().where(in_batch).select(*FILE_KEY)
        is_new_batch = archived_files.isEmpty()

        def filter_unarchived(df: DataFrame) -> DataFrame:
            df = df.where(in_batch)
            return (
                df
                if is_new_batch
                else skew_join(df, archived_files, FILE_KEY, "left_anti")
            )

        if (
            is_new_batch
            or not filter_unarchived(lines.select(*FILE_KEY).distinct()).isEmpty()
        ):
            self.lines.append_missing(
                filter_unarchived(lines), [*FILE_KEY, "line_no"], [batch_id]
            )
            self.ledger.append(
                compute_file_checksums(filter_unarchived(self.lines.read()))
            )


def compute_file_checksums(lines: DataFrame) -> DataFrame:
    """Return each file's latest arrival time, line count, size in bytes and SHA-256 checksum.

    Partial SHA-256 digests cannot be merged, so files are hashed in parallel but each by a single task.
    Lines are streamed in order from a sort that can spill to disk, so no file has to fit in memory.
    """

    def hash_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks = (
            chunk for batch in batches for chunk in batch.groupby(FILE_KEY, sort=False)
        )
        for file_key, file_chunks in itertools.groupby(
            chunks, key=lambda chunk: chunk[0]
        ):
            digest = hashlib.sha256()
            arrival_times = []
            line_count = 0
            byte_count = 0
            for _, chunk in file_chunks:
                content = b"\n".join(chunk["line"]) + b"\n"
                digest.update(content)
                arrival_times.append(chunk["received_at"].max())
                line_count += len(chunk)
                byte_count += len(content)
            yield pd.DataFrame(
                [
                    (
                        *file_key,
                        max(arrival_times),
                        line_count,
                        byte_count,
                        digest.hexdigest(),
                    )
                ]
            )

    return (
        lines.repartition(*FILE_KEY)
        .sortWithinPartitions(*FILE_KEY, "line_no")
        .select(
            *FILE_KEY,
            unix_micros("received_at").alias("received_at"),
            col("line").cast("binary"),
        )
        .mapInPandas(hash_files, _LEDGER_SCHEMA.format(instant="bigint"))
        .withColumn("received_at", timestamp_micros("received_at"))
    )
