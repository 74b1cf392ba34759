import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roomnights.llm.corpus import read_documents
from roomnights.llm.packing import (
    assemble_sequences,
    pack_best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from roomnights.llm.queries import packed_sequences, build_packing_plan
from roomnights.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(
                piece_ids := ids[start : start + capacity]
            ), zlib.crc32(piece_ids)


def assert_contiguous_within_capacity(packed_pdf, capacity):
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == sorted_pdf.offset + sorted_pdf.length
    ).all() and end_offsets.max() <= capacity


def test_best_two_fit_swaps_shortest_piece_for_pair_to_beat_greedy_packing():
    lengths = [5, 4, 3, 3, 3, 2]
    assert [
        [lengths[piece] for piece in sequence]
        for sequence in pack_best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 3, 3]]


@given(st.lists(st.integers(0, 20), max_size=60))
def test_packs_each_piece_once_within_capacity(lengths):
    sequences = list(pack_best_two_fit(lengths, 20))
    assert sorted(piece for sequence in sequences for piece in sequence) == list(
        range(len(lengths))
    )
    sequence_lengths = [
        sum(lengths[piece] for piece in sequence) for sequence in sequences
    ]
    assert (
        max(sequence_lengths, default=0) <= 20
        and sum(length <= 10 for length in sequence_lengths) <= 1
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError):
        list(pack_best_two_fit([21], 20))


def test_query_packs_within_one_sequence_of_lower_bound(spark, small_dir):
    packed_pdf = packed_sequences(spark, small_dir).toPandas()
    expected = expected_pieces(
        read_documents(spark, small_dir)["doc_id", "text"].collect(), 4096
    )
    assert Counter(
        packed_pdf.iloc[:, :5].itertuples(index=False, name=None)
    ) == Counter(expected)
    assert_contiguous_within_capacity(packed_pdf, 4096)
    assert (
        packed_pdf.sequence_id.nunique()
        <= math.ceil(packed_pdf.length.sum() / 4096) + 1
    )


def test_packs_and_assembles_edge_case_rows_across_multiple_pools(spark):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), ["length", "ids"]
    )
    pieces_df = tokenize_and_split(
        documents_df,
        resolve_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
        capacity=512,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, ["row", "row_id", "pool", "offset"]),
        512,
        pool_size=60,
    )
    rows = packed_df.collect()
    assert Counter((*row[:4], zlib.crc32(row.ids)) for row in rows) == Counter(
        expected_pieces(EDGE_CASE_ROWS, 512)
    )
    assert_contiguous_within_capacity(packed_df.toPandas(), 512)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert build_packing_plan(create_documents_df(spark, [])).isEmpty()
