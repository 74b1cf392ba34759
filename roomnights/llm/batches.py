"""Helpers for operators that process Arrow batches inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roomnights.session import unique_name

SLICE_BYTES = 2 << 20
_MIN_BATCH_ROWS = 512

Batches = Iterator[pa.RecordBatch]

# State per worker process: callbacks that clear its caches, and the id of the operation it last ran.
_cleanup_callbacks: list[Callable[[], None]] = []
_last_work: str | None = None


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, adding this library's driver-side path to the workers' ``PYTHONPATH``.

    Spark reuses its workers for the whole session. To stop memory accumulating across operators, each task
    first clears caches left by other operations, and releases unused memory when it finishes.
    """
    environment = df.sparkSession.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    operation_id = unique_name("work")
    return df.mapInArrow(lambda batches: _run_task(operation_id, func, batches), schema)


def kept_between_tasks[Loaded](load: Callable[..., Loaded]) -> Callable[..., Loaded]:
    """Cache the latest result of ``load`` on the worker until it runs a different ``map_batches`` operation."""
    cached = lru_cache(maxsize=1)(load)
    _cleanup_callbacks.append(cached.cache_clear)
    return cached


def _run_task(
    operation_id: str, func: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    global _last_work
    if operation_id != _last_work:
        _last_work = operation_id
        for callback in _cleanup_callbacks:
            callback()
        _release_unused_memory()
    yield from _coalesce_batches(func(batches))
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Release freed pages that allocators retain. The system pool is the C heap, shared with numpy and tokenizers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _coalesce_batches(batches: Batches) -> Batches:
    """Combine small batches to reduce the fixed per-batch overhead of sending results from the worker."""
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += len(batch)
        if (
            max(num_rows, len(pending)) >= _MIN_BATCH_ROWS
            or batch.get_total_buffer_size() >= SLICE_BYTES // _MIN_BATCH_ROWS
        ):
            yield pa.concat_batches(pending) if len(pending) > 1 else batch
            pending, num_rows = [], 0
    if pending:
        yield pa.concat_batches(pending)


def slice_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices of about ``max_bytes`` of ``text`` to bound memory use."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in runs(offsets // max_bytes):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Regroup batches sorted by ``key`` into one batch per key value. The caller must bound the group size."""
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        for start, end in runs(batch[key].dictionary_encode().indices.to_numpy()):
            if parts and (start or parts[0][key][0] != batch[key][0]):
                yield pa.concat_batches(parts)
                parts = []
            parts.append(batch.slice(start, end - start))
    if parts:
        yield pa.concat_batches(parts)


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive items to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` of any item size in a binary array without copying it. Inverse of ``to_bytes_and_offsets``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def split_words(texts: pa.Array) -> EncodedWords:
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values. The multiplier is 2**64 divided by the golden ratio."""
    mixed = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))
