import zlib
from collections import Counter
from random import Random

from roomnights.llm.queries import balanced_shards
from roomnights.llm.sharding import assign_shards
from tests.comparison import create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python,
    create_documents_df,
    capture_plan,
    with_conflicting_columns,
)

SIZES = "doc_id long, size long"
LINKS = "doc_id long, neighbour_id long"


def assert_contiguous_slots(assignments_pdf):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments_pdf.groupby("shard").slot
    )


def test_query_balances_shard_sizes_and_colocates_duplicate_texts(
    spark, medium_dir, capsys
):
    result_df = balanced_shards(spark, medium_dir)
    assert_no_python(capture_plan(result_df, capsys))
    assignments_pdf = result_df.toPandas()
    shard_sizes = assignments_pdf.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(8))
        and (shard_sizes - shard_sizes.mean()).abs().max()
        <= assignments_pdf["size"].max()
    )
    assert assignments_pdf.groupby("text_crc32").shard.nunique().max() == 1
    assert_contiguous_slots(assignments_pdf)


def test_label_propagation_reduces_edge_cut(spark):
    rng = Random(0)
    edges = [(n, n - n % 6 + rng.randrange(6)) for n in range(360) for _ in range(4)]
    sizes_df = create_df(spark, [(n, 10) for n in range(360)], SIZES)

    def count_cut_edges(steps):
        assignments_pdf = assign_shards(
            sizes_df, create_df(spark, edges, LINKS), 4, slack=0.05, max_steps=steps
        ).toPandas()
        assert assignments_pdf.groupby("shard")["size"].sum().max() <= 1.05 * 900 + 30
        shard_by_doc_id = dict(
            zip(assignments_pdf.doc_id, assignments_pdf.shard, strict=True)
        )
        return sum(shard_by_doc_id[src] != shard_by_doc_id[dst] for src, dst in edges)

    assert count_cut_edges(5) < 0.25 * count_cut_edges(0)


def test_skewed_group_is_split_to_respect_shard_capacity(spark):
    sizes_df = create_df(spark, [(n, 5) for n in range(1200)] + [(None, None)], SIZES)
    edges_df = create_df(
        spark, [(n, 0) for n in range(400)] + [(1, None), (2, 9999)], LINKS
    )
    assignments_pdf = assign_shards(
        with_conflicting_columns(sizes_df, ["shard", "row", "lot"]), edges_df, 8
    ).toPandas()
    assert len(assignments_pdf) == 1201 and set(assignments_pdf.lot) == {"mine"}
    assert assignments_pdf.groupby("shard")["size"].sum().max() <= 1.01 * 750 + 5
    assert (
        assignments_pdf[assignments_pdf.doc_id < 400].shard.value_counts().max() >= 145
    )


def test_assigns_all_edge_case_rows_to_shards(spark, tmp_path):
    with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), ["size", "digest"]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = balanced_shards(spark, str(tmp_path))
    contents = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    )
    assert Counter(row[:3] for row in result_df.collect()) == expected
    assert_contiguous_slots(result_df.toPandas())


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(
        create_df(spark, [], SIZES), create_df(spark, [], LINKS), 8
    ).isEmpty()
