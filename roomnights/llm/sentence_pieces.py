"""Encode and decode a corpus with a SentencePiece model, using the tokenizers library.

All output from the rebuilt tokenizer is checked for parity against the sentencepiece library. When the model
allows it, each word is encoded and checked once, and documents are assembled from the cached results.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from roomnights.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    kept_between_tasks,
    map_batches,
    runs,
    slice_by_text_size,
)
from roomnights.llm.corpus import select_id_and_text
from roomnights.llm.piece_model import PieceModel, disable_dummy_prefix
from roomnights.llm.tokenizing import (
    Encode,
    TokenIds,
    WordEncoder,
    make_batch_encoder,
    broadcast_file,
)

# Bit set on a word's token ids when the two libraries disagree, so the mismatch is cached with the ids.
_MISMATCH_FLAG = 1 << 31
_IDS_PER_SLICE = 1 << 20
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_documents(
    documents: DataFrame, model_path: str, threads: int = 2
) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``ids``, ``n_tokens``, ``parity`` and ``round_trip``.

    ``parity`` is true if the sentencepiece library produces the same ids. ``round_trip`` is true if they decode to
    the exact input text, which a normalising model does not guarantee. Each task uses ``threads`` threads.

    Texts are never truncated; a null or empty text yields no ids. Duplicate rows and null ids are encoded
    normally, other columns are ignored, and empty input returns an empty result.
    """
    broadcast_model = broadcast_file(documents.sparkSession, model_path)
    PieceModel.parse(broadcast_model.value)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches):
            codec = _load_codec(broadcast_model.value, threads)
            tokens, parity = codec.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": pa.ListArray.from_arrays(
                        tokens.bounds.astype(np.int32), tokens.ids.astype(np.int32)
                    ),
                    "n_tokens": np.diff(tokens.bounds),
                    "parity": parity,
                    "round_trip": pc.equal(codec.decode(tokens), batch["text"]),
                }
            )

    schema = (
        "doc_id long, ids array<int>, n_tokens long, parity boolean, round_trip boolean"
    )
    return map_batches(select_id_and_text(documents), encode_batches, schema)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` to ``text``. Null ids are skipped, and an out-of-vocabulary id fails the job."""
    broadcast_model = broadcast_file(encoded.sparkSession, model_path)

    def decode_batches(batches: Batches) -> Batches:
        decoder = PieceDecoder(PieceModel.parse(broadcast_model.value))
        for batch in batches:
            lengths = batch["ids"].value_lengths().to_numpy()
            for start, end in runs(lengths_to_offsets(lengths)[:-1] // _IDS_PER_SLICE):
                tokens = TokenIds(
                    batch["ids"][start:end].flatten().to_numpy(),
                    lengths_to_offsets(lengths[start:end]),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:end], "text": decoder(tokens)}
                )

    ids = coalesce(array_compact("ids"), array()).alias("ids")
    return map_batches(
        encoded.select(col("doc_id").cast("long"), ids),
        decode_batches,
        "doc_id long, text string",
    )


class PieceDecoder:
    """Decodes token ids by concatenating their bytes. Each invalid UTF-8 byte is replaced with U+FFFD."""

    def __init__(self, model: PieceModel) -> None:
        self._surfaces = pa.array(model.surfaces(), pa.large_binary())
        self._lead = re.compile(
            b" *" if model.collapse_spaces else b" ?" if model.dummy_prefix else b""
        )

    def __call__(self, tokens: TokenIds) -> pa.Array:
        data, offsets = to_bytes_and_offsets(self._surfaces.take(tokens.ids))
        raw_texts = to_binary_array(data, offsets[tokens.bounds]).to_pylist()
        return pa.array(
            [_decode_utf8(raw[self._lead.match(raw).end() :]) for raw in raw_texts],
            pa.string(),
        )


class PieceCodec:
    def __init__(self, model_file: bytes, threads: int = 1) -> None:
        model = PieceModel.parse(model_file)

        def make_checked_encoder(inside_text: bool) -> Encode:
            encode_batch = make_batch_encoder(model.tokenizer(inside_text), threads)
            reference = SentencePieceProcessor(
                model_proto=(
                    disable_dummy_prefix(model_file) if inside_text else model_file
                )
            )
            return lambda texts: [
                (
                    ids
                    if ids == expected
                    else [token | _MISMATCH_FLAG for token in ids or expected]
                )
                for ids, expected in zip(
                    encode_batch(texts),
                    reference.encode(texts, num_threads=threads),
                    strict=True,
                )
            ]

        self._encoder = WordEncoder(
            make_checked_encoder(False),
            make_checked_encoder(True) if model.encodes_word_by_word else None,
        )
        self.decode = PieceDecoder(model)

    def encode(self, texts: pa.Array) -> tuple[TokenIds, np.ndarray]:
        """Return the token ids and a per-text flag indicating whether both libraries produced the same ids."""
        ids, offsets = self._encoder(texts)
        mismatch_counts = np.diff(
            np.searchsorted(np.flatnonzero(ids >= _MISMATCH_FLAG), offsets)
        )
        return TokenIds(ids & (_MISMATCH_FLAG - 1), offsets), mismatch_counts == 0


@kept_between_tasks
def _load_codec(model_file: bytes, threads: int) -> PieceCodec:
    return PieceCodec(model_file, threads)


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", raw.decode(errors="surrogateescape"))
