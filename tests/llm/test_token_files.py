import io
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from roomnights.llm.corpus import read_documents
from roomnights.llm.queries import token_file_index
from roomnights.llm.seekable import CorruptTokenFile, TokenFileReader, TokenFileWriter
from roomnights.llm.token_files import read_token_files, write_token_files
from roomnights.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def encode_token_bytes(tokenizer_path, texts, end_id=0):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


def test_token_file_index_matches_tokenizer_output(spark, small_dir, vocabulary):
    documents_pdf = read_documents(spark, small_dir).orderBy("doc_id").toPandas()
    token_bytes = encode_token_bytes(vocabulary, documents_pdf.text)
    lengths = [len(packed_ids) // 4 for packed_ids in token_bytes]
    expected = zip(
        documents_pdf.doc_id,
        accumulate([0, *lengths[:-1]]),
        lengths,
        map(zlib.crc32, token_bytes),
        strict=True,
    )
    assert sorted(token_file_index(spark, small_dir).collect()) == list(expected)


def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path, vocabulary):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), ["origin", "text_hash"]
    )
    output_dir = f"{tmp_path}/a b"
    manifest_df = write_token_files(
        documents_df,
        output_dir,
        vocabulary,
        end_id=70_000,
        tokens_per_file=50,
        documents_per_file=3,
    )
    assert manifest_df.count() > 4
    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    doc_ids, texts = zip(*EDGE_CASE_ROWS, strict=True)
    expected = zip(doc_ids, encode_token_bytes(vocabulary, texts, 70_000), strict=True)
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored_rows) == Counter(
        expected
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(filter(None, doc_ids)),
    ]
    assert [row.start for row in stored_rows[1:]] == list(
        accumulate(row.n_tokens for row in stored_rows[:-1])
    )


def test_decompresses_only_requested_frames_and_ignores_orphan_files(
    spark, tmp_path, vocabulary
):
    rows = [(n, generate_text(100, seed=n)) for n in range(6)]
    manifest_df = write_token_files(
        create_documents_df(spark, rows), str(tmp_path), vocabulary, end_id=0
    )
    (tmp_path / "tokens-000000-0000-lost.zst").write_bytes(b"half a file")
    # Deliberately corrupt the first document's frame.
    first_file = tmp_path / manifest_df.orderBy("start").first().file
    first_file.write_bytes(
        first_file.read_bytes()[:40] + b"damage" + first_file.read_bytes()[46:]
    )
    (row,) = read_token_files(spark, str(tmp_path), doc_ids=[3, 99]).collect()
    assert [row.ids] == encode_token_bytes(vocabulary, [rows[3][1]])
    with pytest.raises(PythonException, match="Frame 0"):
        read_token_files(spark, str(tmp_path)).collect()


def test_token_file_is_valid_zstandard_and_corruption_is_detected():
    writer = TokenFileWriter(sink := io.BytesIO(), id_bytes=2)
    writer.add(7, np.array([1, 2, 3]))
    writer.add(None, np.array([65_535]))
    writer.finish()
    content = sink.getvalue()
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [1, 2, 3, 65_535]
    # Simulate a truncated file, a modified token and a modified document ID.
    modified_contents = [
        content.replace(b"\x02\x00\x03", b"\x02\x00\x04"),
        content.replace(b"\x02\x07", b"\x02\x08"),
    ]
    for corrupted in (content[:-1], *modified_contents):
        with pytest.raises(CorruptTokenFile):
            TokenFileReader(io.BytesIO(corrupted), len(corrupted)).ids(0)


def test_empty_input_writes_no_token_files(spark, tmp_path, vocabulary):
    assert write_token_files(
        create_documents_df(spark, []), str(tmp_path), vocabulary, end_id=0
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
