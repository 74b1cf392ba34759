"""Pipeline that loads the exports, builds the mart and runs the data tests.

Every step overwrites its output atomically, so an interrupted job can be rerun without any
cleanup.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roomnights.ingest import load
from roomnights.models.mart import MART_NAME, publish_mart
from roomnights.models.staging import publish_staging
from roomnights.quality import suite
from roomnights.sources.export_files import read_export_files
from roomnights.sources.schemas import ENTITIES
from roomnights.sources.tables import Table, create_report_df
from roomnights.sources.warehouse import Warehouse

_RUN_SCHEMA = "job string, started_at timestamp, finished_at timestamp, status string, error string"
_BUILD_SCHEMA = "batch_id bigint, relation_name string, check_name string, column_name string, status string, failures bigint"


class BuildOutcome(NamedTuple):
    exports: list[load.Export]
    mart: DataFrame
    tests: suite.SuiteOutcome

    @property
    def is_current(self) -> bool:
        """Whether the latest batch was fully loaded. If not, the mart is based at least partly on older data."""
        return bool(self.exports) and self.exports[-1].accepted


class BuildStep(NamedTuple):
    """The result of one model or test in a gated build."""

    relation_name: str
    check_name: str
    column_name: str | None
    status: str
    failures: int | None = None


def build_models(warehouse: Warehouse, restore_expired: bool = False) -> DataFrame:
    """Publish the staging views over the raw tables, replace the mart and return its stored rows."""
    return publish_mart(warehouse, publish_staging(warehouse), restore_expired)


def build_from_folder(spark: SparkSession, data_dir: str) -> Warehouse:
    """Return a scratch warehouse with the models built from the raw tables in a data folder."""
    warehouse = Warehouse.over_folder(spark, data_dir)
    build_models(warehouse)
    return warehouse


def load_build_and_test(exports: str | DataFrame, warehouse: Warehouse) -> BuildOutcome:
    """Run the full pipeline. ``exports`` is a folder of JSONL files or a DataFrame of their lines.

    Test failures are reported but do not block publishing the mart; use ``build_behind_gate`` for that.
    """
    if not isinstance(exports, DataFrame):
        if not exports:
            raise ValueError("The location of the exports is missing.")
        exports = read_export_files(warehouse.spark, exports)
    with _track_run(warehouse, "load_build_and_test"):
        return BuildOutcome(
            load.load_latest(warehouse, exports),
            build_models(warehouse),
            suite.run_suite(warehouse),
        )


def build_behind_gate(warehouse: Warehouse) -> list[BuildStep]:
    """Build and test the models in dependency order, skipping the mart if any staging test fails."""
    portfolio = publish_staging(warehouse)
    steps = [
        BuildStep(entity.staging_view, "build", None, "built") for entity in ENTITIES
    ]
    steps += _report_to_build_steps(suite.run_staging_tests(portfolio))
    if any(step.status == "failed" for step in steps):
        return steps + [
            BuildStep(MART_NAME, *test, "skipped")
            for test in [("build", None), *suite.list_mart_tests()]
        ]
    mart = publish_mart(warehouse, portfolio)
    steps.append(BuildStep(MART_NAME, "build", None, "built"))
    return steps + _report_to_build_steps(
        suite.run_mart_tests(portfolio.properties, mart)
    )


def run_gated_builds(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load and build each fully accepted batch in order, then store and return the steps of all builds."""
    steps = []
    with _track_run(warehouse, "build_behind_gate"):
        for exports in load.validate_batches(lines):
            if all(export.accepted for export in exports):
                load.load_exports(warehouse, lines, exports)
                steps += [
                    (exports[0].batch_id, *step)
                    for step in build_behind_gate(warehouse)
                ]
    report = warehouse.mart_table("build_report")
    report.replace(create_report_df(warehouse.spark, steps, _BUILD_SCHEMA))
    return report.read()


def get_run_log_table(warehouse: Warehouse) -> Table:
    """Return the run log table, with one row per successful or failed run of an end-to-end job."""
    return warehouse.mart_table("job_runs")


@contextmanager
def _track_run(warehouse: Warehouse, job: str) -> Iterator[None]:
    started_at = datetime.now(UTC)

    def log_run(status: str, error: str | None = None) -> None:
        run = (job, started_at, datetime.now(UTC), status, error)
        get_run_log_table(warehouse).append(
            create_report_df(warehouse.spark, [run], _RUN_SCHEMA)
        )

    try:
        yield
    except Exception as error:
        log_run("failed", str(error))
        raise
    log_run("succeeded")


def _report_to_build_steps(report: DataFrame) -> list[BuildStep]:
    return [
        BuildStep(relation, check, column, "passed" if passed else "failed", failures)
        for relation, check, column, failures, passed in report.collect()
    ]
