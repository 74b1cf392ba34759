"""Load exports, build, test and refresh the occupancy mart, and run analytical queries.

A command exits with 1 if an export was not loaded, a data test failed or totals don't reconcile.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomnights.history.current import CurrentTable
from roomnights.history.dimensions import SlowlyChangingDimension
from roomnights.history.refresh import IncrementalMart, backfill
from roomnights.history.schedule import run_until
from roomnights.ingest import quarantine, replay
from roomnights.ingest.archive import ExportArchive
from roomnights.ingest.load import load_every_batch
from roomnights.models.mart import PARTITION_RETENTION_DAYS, expire_months, read_mart
from roomnights.models.staging import published_portfolio
from roomnights.plans import build
from roomnights.plans.status import get_warehouse_stats
from roomnights.quality import audits, reconciliation, suite
from roomnights.quality.incidents import IncidentLog
from roomnights.registry import get_all_queries
from roomnights.scratch import scratch_scope
from roomnights.session import create_session
from roomnights.sources.dataset import NAMESPACE_PREFIX, read_changes
from roomnights.sources.export_files import read_export_files
from roomnights.sources.schemas import (
    ENTITIES,
    PROPERTIES,
    REPORTED_TOTAL_SCHEMA,
    ROOMS,
)
from roomnights.sources.warehouse import Warehouse
from roomnights.streaming.deployment import (
    FEED_JOBS,
    start_export_stream,
    start_feed_stream,
)

_MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, argparse.Namespace], bool]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roomnights").setLevel(logging.INFO)
    spark = spark or SparkSession.getActiveSession() or create_session()
    with scratch_scope(spark):
        return 0 if options.command(spark, options) else 1


def _run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load the exports, build the models and test them."""
    result = build.load_build_and_test(options.exports, _get_warehouse(spark, options))
    _show(result.tests.report)
    return result.is_current and result.tests.passed


def _load(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Overwrite the raw tables from JSONL exports, with strict schema validation."""
    report = load_every_batch(
        _get_warehouse(spark, options), read_export_files(spark, options.exports)
    )
    _show(report)
    return {row.status for row in report.collect()} == {"loaded"}


def _quarantine(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load valid records from JSONL exports and quarantine the rejected lines."""
    warehouse = _get_warehouse(spark, options)
    quarantine.route_lines(warehouse, read_export_files(spark, options.exports))
    _show(quarantine.count_outcomes(warehouse).orderBy("batch_id", "entity", "outcome"))
    return True


def _replay(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Add fields to the schema and release the quarantined lines that now pass validation."""
    warehouse = _get_warehouse(spark, options)
    new_fields = {field: entities for field, *entities in options.field}
    replay.replay_quarantine(warehouse, new_fields)
    _show(
        replay.build_replay_report(warehouse, [])
        .groupBy("entity", "first_reason", "released")
        .count()
    )
    return True


def _incidents(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Track records that fail staging tests across successive JSONL exports."""
    incidents = IncidentLog(_get_warehouse(spark, options))
    incidents.follow(read_export_files(spark, options.exports))
    _show(
        incidents.read()
        .groupBy("relation_name", "check_name", "column_name", "state")
        .count()
    )
    return True


def _archive(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Archive JSONL exports unchanged, with a checksum for each file."""
    archive = ExportArchive(_get_warehouse(spark, options))
    archive.append(read_export_files(spark, options.exports))
    _show(archive.ledger.read())
    return True


def _build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Publish the staging views and rebuild the mart."""
    if not options.gate:
        build.build_models(_get_warehouse(spark, options), options.restore_expired)
        return True
    steps = build.build_behind_gate(_get_warehouse(spark, options))
    for step in steps:
        print(*[value for value in step if value is not None])
    return all(step.status != "failed" for step in steps)


def _test(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run the declared data tests."""
    warehouse = _get_warehouse(spark, options)
    result = suite.run_suite(warehouse)
    _show(result.report)
    if options.store_failures:
        _show(audits.store_failing_records(warehouse))
    return result.passed


def _validate(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Write the audit tables and show their row counts."""
    _show(audits.store_validation_report(_get_warehouse(spark, options)))
    return True


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Reconcile the booking application's totals with the warehouse and show unexplained differences."""
    warehouse = _get_warehouse(spark, options)
    reported_totals = spark.read.csv(
        options.totals, REPORTED_TOTAL_SCHEMA, header=True, mode="FAILFAST"
    )
    table = warehouse.mart_table("totals_reconciliation")
    portfolio = published_portfolio(warehouse)
    mart = read_mart(warehouse)
    table.replace(
        reconciliation.reconcile_reported_totals(portfolio, mart, reported_totals)
    )
    unreconciled = table.read().filter("NOT reconciled")
    _show(unreconciled)
    return unreconciled.isEmpty()


def _preview(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Show the first rows of the mart and its size."""
    _show(audits.preview(read_mart(_get_warehouse(spark, options)), _MAX_DISPLAY_ROWS))
    return True


def _status(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Show how many rows, nights, test failures and audit findings are stored."""
    _show(get_warehouse_stats(_get_warehouse(spark, options)))
    return True


def _merge(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Merge changes into the current-state tables and the property and room SCD tables."""
    warehouse = _get_warehouse(spark, options)
    changes = {
        entity: read_changes(spark, options.changes, entity) for entity in ENTITIES
    }
    for entity in ENTITIES:
        current_table = CurrentTable(warehouse, entity)
        if not current_table.exists():
            current_table.initialize(warehouse.read_raw(entity))
        current_table.merge(changes[entity])
    for entity in (PROPERTIES, ROOMS):
        SlowlyChangingDimension(warehouse, entity).merge(changes[entity])
    return True


def _refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Merge one increment of the three change feeds and overwrite the affected months of the mart."""
    warehouse = _get_warehouse(spark, options)
    changes = {
        entity: read_changes(spark, options.changes, entity) for entity in ENTITIES
    }
    mart = IncrementalMart(warehouse)
    if not mart.is_initialized():
        mart.initialize({entity: warehouse.read_raw(entity) for entity in ENTITIES})
    mart.apply(options.increment, changes)
    return True


def _schedule(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Execute the monthly runs that are due: ingest changes, refresh the mart and expire old partitions."""
    warehouse = _get_warehouse(spark, options)
    raw_tables = {entity: warehouse.read_raw(entity) for entity in ENTITIES}
    feeds = {
        entity: read_changes(spark, options.changes, entity) for entity in ENTITIES
    }
    run_log = run_until(
        warehouse,
        raw_tables,
        feeds,
        options.first_run,
        options.until,
        options.retention_days,
    )
    _show(run_log.groupBy("run_date", "outcome").count().orderBy("run_date", "outcome"))
    return True


def _backfill(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Recompute a range of the mart's months from the current raw tables."""
    warehouse = _get_warehouse(spark, options)
    backfill(
        warehouse,
        published_portfolio(warehouse),
        options.first_month,
        options.last_month,
    )
    return True


def _expire(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Drop the mart's expired monthly partitions."""
    _show(
        expire_months(
            _get_warehouse(spark, options), options.as_of, options.retention_days
        ).orderBy("month")
    )
    return True


def _stream_exports(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run the lenient load on JSONL files as they arrive."""
    start_export_stream(
        _get_warehouse(spark, options),
        options.exports,
        options.checkpoint,
        options.every,
    ).awaitTermination()
    return True


def _stream_changes(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a streaming job on the change feeds."""
    job = FEED_JOBS[options.job](_get_warehouse(spark, options))
    start_feed_stream(
        job, spark, options.changes, options.checkpoint, options.every
    ).awaitTermination()
    if options.final:
        job.close()
    return True


def _query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run one query over a folder of Parquet tables, or over the raw tables of a warehouse."""
    source = options.data or NAMESPACE_PREFIX + _get_warehouse(spark, options).raw
    result = get_all_queries()[options.query](spark, source)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roomnights", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    location_args, export_args, change_args, stream_args = [
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    ]
    location_args.add_argument(
        "--raw-namespace", help="the namespace of the raw tables, instead of NAME_raw"
    )
    location_args.add_argument(
        "--location",
        help="the folder that holds the namespaces, instead of the catalog's",
    )
    warehouse_args = argparse.ArgumentParser(add_help=False, parents=[location_args])
    warehouse_args.add_argument(
        "--warehouse",
        required=True,
        help="NAME, for NAME_raw, NAME_staging and NAME_marts",
    )
    export_args.add_argument(
        "--exports", required=True, help="a folder of JSONL export files"
    )
    change_args.add_argument(
        "--changes",
        required=True,
        help="a folder with an <entity>_changes.parquet for each feed",
    )
    stream_args.add_argument(
        "--checkpoint",
        required=True,
        help="the shared folder that holds this job's progress",
    )
    stream_args.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it the job stops once caught up",
    )

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=parents,
            **kwargs,
        )
        subparser.set_defaults(command=handler)
        return subparser

    date_kwargs = {
        "type": date.fromisoformat,
        "required": True,
        "metavar": "YYYY-MM-DD",
    }
    add_command("run", _run, warehouse_args, export_args)
    add_command("load", _load, warehouse_args, export_args)
    add_command("quarantine", _quarantine, warehouse_args, export_args)
    replay_parser = add_command("replay", _replay, warehouse_args)
    replay_parser.add_argument(
        "--field", nargs="+", action="append", required=True, metavar=("NAME", "ENTITY")
    )
    add_command("incidents", _incidents, warehouse_args, export_args)
    add_command("archive", _archive, warehouse_args, export_args)
    build_group = add_command(
        "build", _build, warehouse_args
    ).add_mutually_exclusive_group()
    build_group.add_argument(
        "--gate", action="store_true", help="only if staging passes its tests"
    )
    build_group.add_argument(
        "--restore-expired",
        action="store_true",
        help="also build the months that have expired",
    )
    test_parser = add_command("test", _test, warehouse_args)
    test_parser.add_argument(
        "--store-failures",
        action="store_true",
        help="also store the offending records as tables",
    )
    add_command("validate", _validate, warehouse_args)
    reconcile_parser = add_command("reconcile", _reconcile, warehouse_args)
    reconcile_parser.add_argument(
        "--totals",
        required=True,
        help=f"CSV with a header: {','.join(REPORTED_TOTAL_SCHEMA.names)}",
    )
    add_command("preview", _preview, warehouse_args)
    add_command("status", _status, warehouse_args)
    add_command("merge", _merge, warehouse_args, change_args)
    refresh_parser = add_command("refresh", _refresh, warehouse_args, change_args)
    refresh_parser.add_argument(
        "--increment",
        type=int,
        required=True,
        help="its number, from 1; a finished one is skipped",
    )
    schedule_parser = add_command("schedule", _schedule, warehouse_args, change_args)
    schedule_parser.add_argument("--first-run", **date_kwargs)
    schedule_parser.add_argument("--until", **date_kwargs)
    schedule_parser.add_argument(
        "--retention-days", type=int, default=PARTITION_RETENTION_DAYS
    )
    backfill_parser = add_command("backfill", _backfill, warehouse_args)
    backfill_parser.add_argument("--first-month", **date_kwargs)
    backfill_parser.add_argument("--last-month", **date_kwargs)
    expire_parser = add_command("expire", _expire, warehouse_args)
    expire_parser.add_argument("--as-of", **date_kwargs)
    expire_parser.add_argument(
        "--retention-days", type=int, default=PARTITION_RETENTION_DAYS
    )
    add_command(
        "stream-exports", _stream_exports, warehouse_args, export_args, stream_args
    )
    stream_changes_parser = add_command(
        "stream-changes", _stream_changes, warehouse_args, change_args, stream_args
    )
    stream_changes_parser.add_argument("job", choices=FEED_JOBS)
    stream_changes_parser.add_argument(
        "--final",
        action="store_true",
        help="the feeds have ended: settle whatever still waits",
    )

    query_help = "\n".join(
        f"  {name:36}{query_func.__doc__}"
        for name, query_func in get_all_queries().items()
    )
    help_kwargs = {
        "epilog": f"queries:\n{query_help}",
        "formatter_class": argparse.RawTextHelpFormatter,
    }
    query_parser = add_command("query", _query, location_args, **help_kwargs)
    query_parser.add_argument(
        "query",
        choices=get_all_queries(),
        metavar="NAME",
        help="one of the queries below",
    )
    source_group = query_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="a folder of <table>.parquet files")
    source_group.add_argument(
        "--warehouse", help="NAME, to read the tables of NAME_raw"
    )
    query_parser.add_argument(
        "--output", help="a new Parquet folder for the result, which is otherwise shown"
    )
    return parser


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse.named(
        spark, options.warehouse, options.location, options.raw_namespace
    )


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=40)
