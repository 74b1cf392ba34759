"""Write a corpus as seekable files of token ids, and read all or some of its documents back.

Each task attempt writes uniquely named files and records them in a manifest that Spark commits. Readers only
open files listed in the manifest, so partial files left by a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from roomnights.llm.batches import Batches, map_batches, runs, slice_by_text_size
from roomnights.llm.corpus import select_id_and_text
from roomnights.llm.seekable import TokenFileReader, TokenFileWriter
from roomnights.llm.tokenizing import ID_TYPE, broadcast_file, load_encoder
from roomnights.operators.joins import repartition_for_fanout
from roomnights.operators.ordering import sorted_by, with_running_total
from roomnights.scratch import to_absolute_path

_MANIFEST_SCHEMA = "file string, part long, number long, min_doc_id long, max_doc_id long, n_documents long, n_tokens long"
_TOKENS_PER_BATCH = 1 << 20
_WRITE_BUFFER_BYTES = 1 << 20


def write_token_files(
    documents: DataFrame,
    directory: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 1 << 27,
    documents_per_file: int = 1 << 18,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the tokens in ascending ``doc_id`` order and return the manifest.

    ``directory`` must not already contain a manifest and must be accessible to executors through pyarrow. Files
    roll over at ``tokens_per_file`` tokens or ``documents_per_file`` documents; a document is never split across
    files. A null or empty text is stored as ``end_id`` alone. Null ids sort first, ties are broken by text hash,
    and duplicate rows are preserved. Other columns are ignored. Empty input produces no token files.
    """
    spark, directory = documents.sparkSession, to_absolute_path(directory)
    tokenizer_broadcast = broadcast_file(spark, tokenizer_path)
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
        < 1 << 16
        else 4
    )

    def write_partition(batches: Batches) -> Batches:
        filesystem, root = _open_store(directory)
        filesystem.create_dir(root)
        partition_id = TaskContext.get().partitionId()
        encoded_docs = _encode_batches(batches, tokenizer_broadcast.value, end_id)
        for file_idx, first_doc in enumerate(encoded_docs):
            name = f"tokens-{partition_id:06}-{file_idx:04}-{uuid.uuid4().hex[:12]}.zst"
            with filesystem.open_output_stream(
                f"{root}/{name}", compression=None, buffer_size=_WRITE_BUFFER_BYTES
            ) as sink:
                writer = TokenFileWriter(sink, id_bytes)
                for doc_id, token_ids in chain([first_doc], encoded_docs):
                    writer.add(doc_id, token_ids)
                    if (
                        writer.n_tokens >= tokens_per_file
                        or len(writer.doc_ids) >= documents_per_file
                    ):
                        break
                writer.finish()
            yield _build_manifest_entry(name, partition_id, file_idx, writer)

    hashed = select_id_and_text(documents).withColumn("text_hash", xxhash64("text"))
    map_batches(
        sorted_by(hashed, "doc_id", "text_hash"), write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{directory}/manifest")
    return read_manifest(spark, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per file with its ``doc_id`` range, counts and global token offset (``start``)."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{to_absolute_path(directory)}/manifest"
    )
    with_offsets = with_running_total(manifest, [], "part", ["number"], "n_tokens")
    return with_offsets.select(*manifest.columns, col("total_before").alias("start"))


def read_token_files(
    spark: SparkSession, directory: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers) for each document.

    If ``doc_ids`` is given, files are pruned by id range and only the requested documents' frames are decompressed.
    A frame checksum mismatch fails the job.
    """
    directory = to_absolute_path(directory)
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def read_partition(batches: Batches) -> Batches:
        filesystem, root = _open_store(directory)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or _may_contain_doc_ids(entry, requested_ids):
                with filesystem.open_input_file(f"{root}/{entry['file']}") as source:
                    yield from _read_document_batches(
                        TokenFileReader(source, source.size()),
                        entry["start"],
                        requested_ids,
                    )

    manifest = repartition_for_fanout(read_manifest(spark, directory), ["file"])
    return map_batches(
        manifest, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _open_store(directory: str) -> tuple[fs.FileSystem, str]:
    """Resolve the filesystem and root path. Spark formats local paths as ``file:/path`` without URI escaping."""
    if directory.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + directory.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(directory.replace("s3a://", "s3://", 1))


def _encode_batches(
    batches: Batches, definition: bytes, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in slice_by_text_size(batches):
        token_ids, offsets = load_encoder(definition)(batch["text"]).ended_with(end_id)
        yield from zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1]), strict=True
        )


def _build_manifest_entry(
    name: str, partition_id: int, file_idx: int, writer: TokenFileWriter
) -> pa.RecordBatch:
    non_null_ids = [doc_id for doc_id in writer.doc_ids if doc_id is not None] or [None]
    stats = {
        "part": partition_id,
        "number": file_idx,
        "min_doc_id": non_null_ids[0],
        "max_doc_id": non_null_ids[-1],
        "n_documents": len(writer.doc_ids),
        "n_tokens": writer.n_tokens,
    }
    return pa.record_batch(
        {"file": [name]}
        | {key: pa.array([value], pa.int64()) for key, value in stats.items()}
    )


def _may_contain_doc_ids(entry: dict, doc_ids: np.ndarray) -> bool:
    min_id = entry["min_doc_id"]
    max_id = entry["max_doc_id"]
    return min_id is not None and np.searchsorted(doc_ids, min_id) < np.searchsorted(
        doc_ids, max_id, side="right"
    )


def _read_document_batches(
    reader: TokenFileReader, file_start: int, requested_ids: np.ndarray | None
) -> Batches:
    doc_ids = reader.documents["doc_id"]
    has_id = reader.documents["has_id"]
    offsets = reader.token_bounds
    selected = (
        np.arange(len(doc_ids))
        if requested_ids is None
        else np.flatnonzero(has_id & np.isin(doc_ids, requested_ids))
    )
    for start, end in runs(offsets[selected] // _TOKENS_PER_BATCH):
        indices = selected[start:end]
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids[indices], mask=~has_id[indices]),
                "start": file_start + offsets[indices],
                "n_tokens": offsets[indices + 1] - offsets[indices],
                "ids": pa.array(
                    [reader.ids(idx).astype(ID_TYPE).tobytes() for idx in indices],
                    pa.binary(),
                ),
            }
        )
