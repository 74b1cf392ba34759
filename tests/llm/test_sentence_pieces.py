import struct
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from roomnights.llm.piece_model import PieceType, PieceModel
from roomnights.llm.queries import sentence_piece_ids
from roomnights.llm.sentence_pieces import (
    PieceCodec,
    decode_documents,
    encode_documents,
)
from roomnights.llm.tokenizing import TokenIds, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_tokenizing import TEXTS, as_lists


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(number, value):
    if isinstance(value, float):
        return encode_varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value
    return encode_varint(number << 3) + encode_varint(value)


def build_unigram_model(byte_fallback, normalize, extra_pieces=()):
    """Build a serialized SentencePiece unigram model with synthetic scores."""
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
        *extra_pieces,
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    texts = ["▁The", "▁a", "▁", "'s", "he", "12", *"aThes'<>0x412.,é"]
    pieces += [
        (text, -1 - rank**0.5, PieceType.NORMAL) for rank, text in enumerate(texts)
    ]
    charsmap = (
        Path(sentencepiece.__file__).parent / "package_data" / "nmt_nfkc.bin"
    ).read_bytes() * normalize
    serialized_pieces = [
        field(1, field(1, text.encode()) + field(2, score) + field(3, kind))
        for text, score, kind in pieces
    ]
    return (
        b"".join(serialized_pieces)
        + field(2, field(35, byte_fallback))
        + field(3, field(2, charsmap) + field(4, normalize))
    )


@cache
def both_libraries(kind):
    model = (
        Path(resolve_tokenizer_path("piece_bpe_32k.model")).read_bytes()
        if kind == "bpe"
        else build_unigram_model(*kind)
    )
    return PieceCodec(model, threads=2), sentencepiece.SentencePieceProcessor(
        model_proto=model
    )


@pytest.mark.parametrize(
    "kind",
    ["bpe", (True, False), (False, False)],
    ids=["bpe", "unigram", "no_fallback"],
)
@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_codec_encoding_and_decoding_match_sentencepiece(kind, texts):
    codec, reference = both_libraries(kind)
    tokens, parity = codec.encode(pa.array(texts))
    assert as_lists(tokens) == reference.encode(texts) and parity.all()
    assert codec.decode(tokens).to_pylist() == [
        reference.decode(ids) for ids in as_lists(tokens)
    ]


def test_normalizer_is_rebuilt_from_model():
    codec, reference = both_libraries((True, True))
    texts = ["  Ｔhe\t\ta  é ①2 ", " ", "", "a\n\na 中"]
    tokens, parity = codec.encode(pa.array(texts))
    assert as_lists(tokens) == reference.encode(texts) and parity.all()
    assert codec.decode(tokens).to_pylist() == ["The a é 12", "", "", "a a 中"]


@settings(deadline=None)
@given(st.lists(st.integers(0, 400), max_size=12))
def test_decoding_arbitrary_ids_matches_sentencepiece(ids):
    codec, reference = both_libraries("bpe")
    ids = reference.encode("a") + ids
    assert codec.decode(
        TokenIds(np.array(ids), np.array([0, len(ids)]))
    ).to_pylist() == [reference.decode(ids)]


def test_parity_mismatch_is_flagged_only_for_affected_texts(monkeypatch):
    model = build_unigram_model(True, False)
    parse = PieceModel.parse
    monkeypatch.setattr(
        PieceModel, "parse", lambda _: parse(model.replace(b"\x0212", b"\x0221"))
    )
    assert PieceCodec(model).encode(pa.array(["a 12", "a a", "The 12"]))[
        1
    ].tolist() == [False, True, False]


def test_rejects_invalid_or_unsupported_models():
    for model in (
        b"",
        b"\xff" * 20,
        build_unigram_model(True, False, [("<tag>", 0.0, PieceType.USER_DEFINED)]),
    ):
        with pytest.raises(ValueError):
            PieceModel.parse(model)


def test_edge_case_rows_round_trip(spark):
    path, (_, reference) = resolve_tokenizer_path(
        "piece_bpe_32k.model"
    ), both_libraries("bpe")
    encoded_df = encode_documents(
        with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_ROWS), ["ids", "parity"]
        ),
        path,
    )
    rows = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, tuple(reference.encode(text)), True, "▁" not in text)
        for doc_id, text in rows
    )
    assert (
        Counter(
            (row.doc_id, tuple(row.ids), row.parity, row.round_trip)
            for row in encoded_df.collect()
        )
        == expected
    )
    decoded_rows = decode_documents(
        encoded_df["doc_id", "ids"].union(spark.sql("SELECT 9, NULL")), path
    ).collect()
    assert Counter(decoded_rows) == Counter(
        (doc_id, text.replace("▁", " ")) for doc_id, text in [*rows, (9, "")]
    )
    assert decode_documents(
        encode_documents(create_documents_df(spark, []), path), path
    ).isEmpty()


def test_query_has_parity_on_all_documents(spark, small_dir):
    assert {row[3:] for row in sentence_piece_ids(spark, small_dir).collect()} == {
        (True, True)
    }
