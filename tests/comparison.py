"""Compare Spark results with each other, or with DuckDB queries over the same data directory."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roomnights.sources.dataset import table_path
from roomnights.sources.tables import create_report_df
from tests.datasets import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        return connection.sql(statement).to_arrow_table()


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with the rows spread across three partitions."""
    return create_report_df(spark, rows, schema).repartition(3)


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in ascending order, nulls last, with timestamps as naive UTC datetimes."""
    return _to_tuples(_normalise_result(result))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = _normalise_result(actual)
    expected = _normalise_result(expected)
    assert actual.column_names == expected.column_names
    if actual.equals(expected):
        return
    for found, wanted in zip(_to_tuples(actual), _to_tuples(expected), strict=False):
        assert found == wanted or all(
            map(_is_close, found, wanted)
        ), f"found {found}, wanted {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"found {actual.num_rows} rows, wanted {expected.num_rows}"


def _normalise_result(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pa.table(columns, names=table.column_names).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
