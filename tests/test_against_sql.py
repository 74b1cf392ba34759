"""Compare each query expressible in SQL with its reference SQL, run by DuckDB on the same dataset.

Comparing two empty results proves little, so each statement must return rows for at least one dataset.
"""

import importlib.util

import pytest

from roomnights.registry import QUERY_PACKAGES, discover_queries
from tests.comparison import assert_same_rows, run_sql

DATA_DIR_FIXTURES = ["awkward_dir", "small_dir"]


def find_queries_with_sql():
    """Yield a test case for each query ``name`` whose package defines a ``NAME_SQL`` statement."""
    for package in QUERY_PACKAGES:
        if importlib.util.find_spec(f"roomnights.{package}.sql"):
            statements = vars(importlib.import_module(f"roomnights.{package}.sql"))
            for name, query in discover_queries(package).items():
                if f"{name.upper()}_SQL" in statements:
                    yield pytest.param(
                        query, statements[f"{name.upper()}_SQL"], id=name
                    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize(("query", "statement"), list(find_queries_with_sql()))
def test_query_matches_reference_sql(spark, request, folder, query, statement):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(statement, data_dir)
    if not expected.num_rows:
        assert any(
            run_sql(statement, request.getfixturevalue(fixture_name)).num_rows
            for fixture_name in DATA_DIR_FIXTURES
        ), "It has no rows."
    assert_same_rows(query(spark, data_dir), expected)
