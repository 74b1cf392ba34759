from collections import Counter
from itertools import groupby, pairwise
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from roomnights.llm import line_dedup
from roomnights.llm.line_dedup import remove_repeated_chunks
from roomnights.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python,
    create_documents_df,
    capture_plan,
    generate_text,
    with_conflicting_columns,
)

SPARK_HASH_SEED = 42


def spark_hash(text):
    return xxhash.xxh64_intdigest(text.encode(), SPARK_HASH_SEED)


def split_into_chunks(text):
    chunks, prev_hash, prev_is_anchor = [[]], 0, True
    for line, group in groupby(text.split("\n")):
        run_length = len(list(group))
        is_run = run_length > 1 and bool(line.encode().strip())
        for position in range(run_length):
            if is_run and position % 2 == 0:
                chunks.append([])
            is_anchor = (spark_hash(line) ^ prev_hash >> 63) % 2 == 0
            chunks[-1].append(line)
            if (
                (position == run_length - 1)
                if is_run
                else (is_anchor and not prev_is_anchor)
            ):
                chunks.append([])
            prev_hash = spark_hash(line)
            prev_is_anchor = is_anchor
    return ["\n".join(chunk) for chunk in chunks if chunk]


def brute_force(rows):
    seen_chunks = set()
    first_pair_locations = {}
    cleaned_texts = {}
    for doc_id, text in sorted(
        set(rows),
        key=lambda row: (row[0] is None, row[0], spark_hash(row[1] or "") ^ 1 << 63),
    ):
        lines, removal_mask = (text or "").split("\n"), []
        for chunk in split_into_chunks(text or ""):
            keep_chunk = (
                chunk not in seen_chunks
                or "\n" not in chunk
                or not chunk.encode().strip()
            )
            removal_mask += [not keep_chunk] * len(chunk.split("\n"))
            seen_chunks.add(chunk)
        for start, pair in enumerate(pairwise(lines)):
            if "".join(pair).encode().strip():
                locations = {(doc_id, text, start), (doc_id, text, start + 1)}
                for *_, line_index in locations - first_pair_locations.setdefault(
                    pair, locations
                ):
                    removal_mask[line_index] = True
        retained_lines = [
            line
            for line, is_removed in zip(lines, removal_mask, strict=True)
            if not is_removed
        ]
        cleaned_texts[doc_id, text] = (
            None if text is None else "\n".join(retained_lines)
        )
    return Counter((doc_id, cleaned_texts[doc_id, text]) for doc_id, text in rows)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_matches_brute_force_with_and_without_hash_collisions(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            line_dedup, "_chunk_hash", lambda content: F.length(content) % 2
        )
    rng = Random(1)
    rows = EDGE_CASE_ROWS + [
        (100 + n, "\n".join(rng.choices(["a", "b", "c", "d", "", " "], k=n)))
        for n in range(60)
    ]
    documents = with_conflicting_columns(
        create_documents_df(spark, rows), ["document", "row", "chunks", "n_lines"]
    )
    result = remove_repeated_chunks(documents).collect()
    assert Counter((row.doc_id, row.text) for row in result) == brute_force(rows)
    assert sum(row.removed_chunks for row in result) > 50 and {
        row.chunks for row in result
    } == {"mine"}
    assert all(
        row.n_lines - row.removed_lines == row.text.count("\n") + 1
        for row in result
        if row.text
    )


def test_detects_duplicate_passage_at_any_offset_and_keeps_first_occurrence(spark):
    passage = generate_text(600, seed=9)
    rows = [
        (
            n,
            f"{generate_text(12 * n + 12, seed=20 + n)}\n{passage}\n{generate_text(24, seed=40 + n)}",
        )
        for n in range(8)
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_chunks(create_documents_df(spark, rows)).collect()
    }
    assert result[0].text == rows[0][1]
    for doc_id, text in rows[1:]:
        removed_lines = set(text.split("\n")) - set(result[doc_id].text.split("\n"))
        assert removed_lines <= set(passage.split("\n")) and len(removed_lines) >= 35


@pytest.mark.parametrize("length", [2, 3, 4, 5])
def test_fully_removes_short_duplicate_passage_in_any_context(spark, length):
    rows, expected = [], {}
    for n in range(90):
        passage_id, copy_index = divmod(n, 9)
        prefix = [f"before {n} {line}" for line in range(copy_index % 3)]
        passage = [f"shared {passage_id} {line}" for line in range(length)]
        suffix = [f"after {n} {line}" for line in range(2 - copy_index // 3)]
        rows.append((n, "\n".join(prefix + passage + suffix)))
        expected[n] = (
            ("\n".join(prefix + suffix), length) if copy_index else (rows[n][1], 0)
        )
    result = remove_repeated_chunks(create_documents_df(spark, rows)).collect()
    assert {row.doc_id: (row.text, row.removed_lines) for row in result} == expected


def test_removes_duplicates_within_document_but_keeps_single_lines_and_whitespace(
    spark,
):
    rows = [
        (1, "a\nb\nc\na\nb\nd"),
        (2, "x\ny\n" * 5 + "x"),
        (3, "b\na\ne\n\n \nf"),
        (4, "c\n\n \nd"),
    ]
    result = remove_repeated_chunks(create_documents_df(spark, rows)).collect()
    assert {row.doc_id: row.text for row in result} == dict(rows) | {
        1: "a\nb\nc\nd",
        2: "x\ny",
    }


@pytest.mark.parametrize("length", [100, 101])
def test_splits_consecutive_duplicate_lines_into_equal_chunks_and_keeps_first(
    spark, length
):
    def make_text(n, num_repeats):
        prefix = [f"before {n} {line}" for line in range(n // 2)]
        suffix = [f"after {n}"] * (n % 2)
        return "\n".join(prefix + [f"again {n}"] * num_repeats + suffix)

    result = remove_repeated_chunks(
        create_documents_df(spark, [(n, make_text(n, length)) for n in range(12)])
    ).collect()
    expected = {n: (make_text(n, 2), length - 2, 49) for n in range(12)}
    assert {
        row.doc_id: (row.text, row.removed_lines, row.removed_chunks) for row in result
    } == expected


def test_query_returns_all_documents_without_python_udfs(spark, small_dir, capsys):
    result = deduplicated_lines(spark, small_dir)
    assert_no_python(capture_plan(result, capsys))
    rows = [
        tuple(row)
        for row in spark.read.parquet(f"{small_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    ]
    assert Counter((row.doc_id, row.text) for row in result.collect()) == brute_force(
        rows
    )


def test_documents_are_shuffled_once(spark, small_dir, capsys, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    (result := deduplicated_lines(spark, small_dir)).collect()
    assert "ReusedExchange [document" in capture_plan(result, capsys)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(create_documents_df(spark, [])).isEmpty()
