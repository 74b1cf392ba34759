"""Refresh the mart on a monthly schedule, recording each run's outcome per month in a ledger."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from roomnights.history.current import split_into_increments
from roomnights.history.refresh import IncrementalMart
from roomnights.models.mart import (
    PARTITION_RETENTION_DAYS,
    drop_expired_months,
    first_kept_month,
)
from roomnights.operators.joins import union_all
from roomnights.sources.schemas import Entity
from roomnights.sources.tables import Table
from roomnights.sources.warehouse import Warehouse

# Per-month counts checkpointed before a run modifies the mart: existing rows and rows about to change.
_CHECKPOINT_TABLES = ("rows_before_run", "rows_changed_by_run")


def run_ledger(warehouse: Warehouse) -> Table:
    return warehouse.mart_table("run_ledger", partition_by="run_date")


def run_until(
    warehouse: Warehouse,
    raw_tables: Mapping[Entity, DataFrame],
    feeds: Mapping[Entity, DataFrame],
    first_run: date,
    until: date,
    retention_days: int = PARTITION_RETENTION_DAYS,
) -> DataFrame:
    """Execute all unfinished runs due by ``until`` in order, and return the full ledger.

    Runs are due on the first of each month, starting with the month of ``first_run``. Each applies the changes
    ingested before its run date and enforces retention as of that date, so a delayed run gives the same result.
    """
    run_dates = list(_iter_month_starts(first_run, until))
    if not run_dates:
        raise ValueError(
            f"No run is due by {until}, since the first is on {first_run}."
        )
    ledger = run_ledger(warehouse)
    mart = IncrementalMart(warehouse)
    finished_runs = (
        int(ledger.stored_properties().get("finished_runs", 0))
        if ledger.exists()
        else 0
    )
    batches_by_entity = {
        entity: split_into_increments(feed, run_dates) for entity, feed in feeds.items()
    }
    for run_index, run_date in list(enumerate(run_dates))[finished_runs:]:
        changes = {
            entity: batches[run_index] for entity, batches in batches_by_entity.items()
        }
        if run_index == 0:
            mart.initialize(raw_tables, changes)
        rows_before, rows_changed = [
            warehouse.mart_table(name, properties={"run": run_index})
            for name in _CHECKPOINT_TABLES
        ]
        if run_index > 0 and not _is_current_checkpoint(rows_before):
            rows_before.replace(
                mart.read().groupBy("month").agg(count("*").alias("rows_before"))
            )
        drop_expired_months(warehouse, run_date, retention_days)
        mart.apply(run_index, changes, announce=rows_changed.replace)
        checkpoints = [
            table.read()
            for table in (rows_before, rows_changed)
            if _is_current_checkpoint(table)
        ]
        ledger.overwrite_partitions(
            _ledger_rows(
                run_date, checkpoints, mart.read(), first_kept_month(warehouse)
            )
        )
        ledger.set_properties(finished_runs=run_index + 1)
    return ledger.read().select("run_date", *ledger.read().drop("run_date").columns)


def _iter_month_starts(start_date: date, end_date: date) -> Iterator[date]:
    month_start = start_date.replace(day=1)
    while month_start <= end_date:
        yield month_start
        month_start = (month_start + timedelta(days=31)).replace(day=1)


def _is_current_checkpoint(table: Table) -> bool:
    """Return whether the stored checkpoint belongs to this run. A retry reuses it to produce the same ledger rows."""
    return table.exists() and table.stored_properties()["run"] == str(
        table.properties["run"]
    )


def _ledger_rows(
    run_date: date,
    checkpoints: Sequence[DataFrame],
    mart: DataFrame,
    retention_start: date,
) -> DataFrame:
    metrics = ("available_room_nights", "occupied_room_nights")
    counts = {"row_count": lit(1), "changed_rows": lit(0), "rows_before": lit(0)}
    is_expired = col("month") < retention_start
    all_rows_changed = is_expired | (col("rows_before") == 0)
    changed_rows = when(
        all_rows_changed, col("rows_before") + col("row_count")
    ).otherwise(col("changed_rows"))
    monthly_stats = (
        union_all(
            [mart.select("month", *metrics).withColumns(counts), *checkpoints],
            allow_missing_columns=True,
        )
        .groupBy("month")
        .agg(
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in (*counts, *metrics)]
        )
        .withColumn("changed_rows", changed_rows)
    )
    outcome = (
        when(is_expired, "expired")
        .when(col("row_count") == 0, "emptied")
        .when(col("rows_before") == 0, "created")
        .when(col("changed_rows") > 0, "changed")
        .otherwise("unchanged")
    )
    run_date_col = lit(run_date).alias("run_date")
    return monthly_stats.select(
        run_date_col,
        "month",
        outcome.alias("outcome"),
        "row_count",
        "changed_rows",
        *metrics,
    )
