"""Run the declared data tests and combine them into one report: 14 on the staging views and 8 on the mart.

Tests return failure counts instead of raising exceptions, so one failing test cannot block the others.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from roomnights.models.mart import MART_NAME, read_mart
from roomnights.models.staging import Portfolio, published_portfolio
from roomnights.operators.joins import skew_join, union_all
from roomnights.quality import mart_checks, staging_checks
from roomnights.sources.schemas import ENTITIES, TENANCIES, Entity
from roomnights.sources.warehouse import Warehouse

# Identifies a test within a relation: (check name, optional column name).
CheckKey = tuple[str, str | None]

_COVERAGE_TEST = ("period_coverage", None)


class SuiteOutcome(NamedTuple):
    report: DataFrame
    passed: bool


def run_staging_tests(portfolio: Portfolio) -> DataFrame:
    """Run the staging tests, aggregating each relation once by id and, if applicable, by foreign key and status."""
    id_results = [_run_id_tests(portfolio.of(entity), entity) for entity in ENTITIES]
    return union_all(
        [
            *id_results,
            *[
                _run_reference_tests(portfolio, child)
                for child in staging_checks.PARENT_OF
            ],
        ]
    )


def run_mart_tests(properties: DataFrame, mart: DataFrame) -> DataFrame:
    coverage = mart_checks.period_coverage(properties, mart)
    return _aggregate_test_results(MART_NAME, mart, _mart_row_tests()).unionByName(
        _aggregate_test_results(
            MART_NAME, coverage, {_COVERAGE_TEST: count_if("failed")}
        )
    )


def list_mart_tests() -> list[CheckKey]:
    """Return the keys of the tests that ``run_mart_tests`` runs."""
    return [*_mart_row_tests(), _COVERAGE_TEST]


def run_suite(warehouse: Warehouse) -> SuiteOutcome:
    """Test the published staging views and the stored mart, and write the report table alongside the mart."""
    portfolio = published_portfolio(warehouse)
    table = warehouse.mart_table("test_report")
    table.replace(
        run_staging_tests(portfolio).unionByName(
            run_mart_tests(portfolio.properties, read_mart(warehouse))
        )
    )
    return SuiteOutcome(
        table.read(), passed=table.read().filter(~col("passed")).isEmpty()
    )


def _run_id_tests(df: DataFrame, entity: Entity) -> DataFrame:
    required_columns = staging_checks.REQUIRED_COLUMNS[entity]
    null_counts = [
        count_if(col(name).isNull()).alias(f"null_{name}") for name in required_columns
    ]
    tests = {("not_null", name): F.sum(f"null_{name}") for name in required_columns}
    tests["unique", entity.key] = count_if("is_repeated")
    stats_by_id = df.groupBy(entity.key).agg(
        (count(entity.key) > 1).alias("is_repeated"), *null_counts
    )
    return _aggregate_test_results(entity.staging_view, stats_by_id, tests)


def _run_reference_tests(portfolio: Portfolio, child: Entity) -> DataFrame:
    parent = staging_checks.PARENT_OF[child]
    is_orphan = col(parent.key).isNotNull() & col("has_parent").isNull()
    group_keys = [parent.key]
    tests = {("relationships", parent.key): F.sum(when(is_orphan, col("count")))}
    if child is TENANCIES:
        group_keys.append("status")
        unknown_status = when(staging_checks.has_unknown_status(), col("status"))
        tests["accepted_values", "status"] = count_distinct(unknown_status)
    parent_keys = (
        portfolio.of(parent)
        .select(parent.key)
        .distinct()
        .withColumn("has_parent", lit(True))
    )
    references = skew_join(
        portfolio.of(child).groupBy(*group_keys).count(),
        parent_keys,
        [parent.key],
        "left",
    )
    return _aggregate_test_results(child.staging_view, references, tests)


def _mart_row_tests() -> dict[CheckKey, Column]:
    value_tests = {
        (name, None): count_if(condition)
        for name, condition in mart_checks.value_rules().items()
    }
    return _null_counts(mart_checks.REQUIRED_COLUMNS) | value_tests


def _null_counts(columns: tuple[str, ...]) -> dict[CheckKey, Column]:
    return {("not_null", name): count_if(col(name).isNull()) for name in columns}


def _aggregate_test_results(
    relation: str, df: DataFrame, tests: Mapping[CheckKey, Column]
) -> DataFrame:
    """Return one report row per check and column, computing all aggregates in a single pass over ``df``."""
    outcomes = [
        struct(
            lit(relation).alias("relation_name"),
            lit(check).alias("check_name"),
            lit(column).cast("string").alias("column_name"),
            coalesce(failure_count, lit(0)).alias("failures"),
        )
        for (check, column), failure_count in tests.items()
    ]
    return (
        df.agg(array(*outcomes).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("passed", col("failures") == 0)
    )
