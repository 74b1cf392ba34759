from collections import Counter

import pytest

from roomnights.llm import exact_dedup
from roomnights.llm.corpus import read_documents
from roomnights.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from roomnights.llm.queries import exact_duplicates
from roomnights.llm.sql import EXACT_DUPLICATES_SQL
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python,
    create_documents_df,
    capture_plan,
    run_sql,
    with_conflicting_columns,
)

HOT_KEY_ROWS = [(100 + n, "hot" + " " * (n % 3) + "text") for n in range(60)] + [
    (102, "hot  text")
] * 20
ROWS = [
    *EDGE_CASE_ROWS,
    *HOT_KEY_ROWS,
    *[(300 + n, f"pair {n // 2}") for n in range(120)],
    (None, "pair 0"),
]


def test_query_matches_reference_sql_without_python_udfs(spark, small_dir, capsys):
    result = exact_duplicates(spark, small_dir)
    assert_same_rows(
        result, run_sql(EXACT_DUPLICATES_SQL, read_documents(spark, small_dir))
    )
    assert_no_python(capture_plan(result, capsys))


@pytest.mark.parametrize("counters", [1, 5, 4096])
def test_result_is_independent_of_heavy_hitter_counters(spark, counters):
    documents = with_conflicting_columns(
        create_documents_df(spark, ROWS), ["digest", "row", "winner", "kept", "place"]
    )
    expected = run_sql(EXACT_DUPLICATES_SQL, documents)
    assert_same_rows(find_exact_duplicates(documents, counters), expected)
    deduped_df = drop_exact_duplicates(documents, counters)
    assert deduped_df.columns == documents.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        row["doc_id"] for row in expected.to_pylist() if row["kept"]
    )


def test_only_verified_heavy_hitters_are_broadcast(spark):
    fingerprints = exact_dedup._materialize_fingerprints(
        create_documents_df(spark, ROWS)
    )
    heavy_hitters = exact_dedup._aggregate_heavy_hitters(
        fingerprints, counters=5
    ).collect()
    assert [(row.group_size, row.winner.document.doc_id) for row in heavy_hitters] == [
        (80, 102)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()
