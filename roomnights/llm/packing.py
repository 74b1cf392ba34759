"""Pack tokenised documents into fixed-length sequences using best-two-fit bin packing.

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then replaced by the
best-fitting pair of unpacked pieces, if that leaves less unused capacity. The method is from Friesen and Langston,
"Analysis of a Compound Bin Packing Algorithm" (SIAM J. Discrete Math., 1991).

Pieces are hash-partitioned into pools of bounded size, each with the same length distribution as the corpus. Each
pool is packed by a task that receives piece lengths but no token ids. The overhead is about one partially filled
sequence per pool.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from roomnights.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
    slice_by_text_size,
    rebatch_by_key,
)
from roomnights.llm.corpus import select_id_and_text
from roomnights.llm.tokenizing import broadcast_file, load_encoder
from roomnights.operators.joins import repartition_for_fanout
from roomnights.scratch import materialize


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian 32-bit integers). A null or empty text yields one piece containing only ``end_id``. Duplicate
    rows and null ids are processed normally, other columns are ignored, and empty input produces an empty result.
    """
    tokenizer_broadcast = broadcast_file(documents.sparkSession, tokenizer_path)

    def split_into_pieces(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches):
            token_ids, doc_offsets = load_encoder(tokenizer_broadcast.value)(
                batch["text"]
            ).ended_with(end_id)
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            row_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = (
                np.arange(len(row_indices))
                - lengths_to_offsets(piece_counts)[row_indices]
            )
            piece_offsets = np.append(
                doc_offsets[row_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(token_ids, piece_offsets).cast(pa.binary()),
                }
            )

    return map_batches(
        select_id_and_text(documents),
        split_into_pieces,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int, pool_size: int = 50_000) -> DataFrame:
    """Pack rows contiguously by ``length``, adding ``sequence_id`` and the ``offset`` within that sequence.

    Every row, including duplicates, is assigned exactly once, and ties on length follow stored order. A null length
    counts as 0, and a length below 0 or above ``capacity`` fails the job. Other columns pass through unless a
    result column overwrites them. Sequence ids are not consecutive. Empty input produces an empty result.
    """
    length = coalesce(col("length").cast("long"), lit(0)).alias("length")
    indexed_df = pieces.select(
        struct("*").alias("row"), length, monotonically_increasing_id().alias("row_id")
    )
    materialized_df = materialize(indexed_df, "pieces")
    n_pools = max(1, math.ceil(materialized_df.count() / pool_size))

    def assign_sequences(batches: Batches) -> Batches:
        for pool in rebatch_by_key(batches, "pool"):
            row_ids = pool["row_id"].to_numpy()
            lengths = pool["length"].to_numpy()
            sequence_ids = np.empty_like(row_ids)
            offsets = np.empty_like(row_ids)
            for piece_indices in pack_best_two_fit(lengths.tolist(), capacity):
                sequence_ids[piece_indices] = row_ids[piece_indices[0]]
                offsets[piece_indices] = lengths_to_offsets(lengths[piece_indices])[:-1]
            yield pa.record_batch(
                {"row_id": row_ids, "sequence_id": sequence_ids, "offset": offsets}
            )

    pooled_df = materialized_df.select(
        pmod(xxhash64("row_id"), lit(n_pools)).alias("pool"), "row_id", "length"
    )
    pooled_df = repartition_for_fanout(pooled_df, ["pool"]).sortWithinPartitions(
        "pool", "row_id"
    )
    assignments_df = map_batches(
        pooled_df, assign_sequences, "row_id long, sequence_id long, offset long"
    )
    row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        materialized_df.join(assignments_df, "row_id")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield each packed sequence as a list of indices into ``lengths``."""
    if not all(0 <= length <= capacity for length in lengths):
        raise ValueError(f"Every length must lie between 0 and {capacity}.")
    unpacked = _UnpackedPieces(lengths)
    while unpacked.lengths:
        piece_indices, free_space = [], capacity
        while (length := unpacked.longest_within(free_space)) is not None:
            piece_indices.append(unpacked.take(length))
            free_space -= length
        shortest = lengths[piece_indices[-1]]
        # Skip single-piece sequences: the swapped-out piece would just start another sequence.
        if (
            free_space
            and len(piece_indices) > 1
            and sum(pair := unpacked.tightest_pair(free_space + shortest)) > shortest
        ):
            unpacked.put_back(piece_indices.pop(), shortest)
            piece_indices += [unpacked.take(length) for length in pair]
        yield piece_indices


class _UnpackedPieces:
    """Unpacked pieces indexed by length. ``lengths`` holds the distinct lengths in ascending order."""

    def __init__(self, lengths: Sequence[int]) -> None:
        self._pieces: dict[int, list[int]] = defaultdict(list)
        for piece_index in reversed(range(len(lengths))):
            self._pieces[lengths[piece_index]].append(piece_index)
        self.lengths = sorted(self._pieces)

    def longest_within(self, free_space: int) -> int | None:
        index = bisect_right(self.lengths, free_space)
        return self.lengths[index - 1] if index else None

    def tightest_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum that fits in ``free_space``, or ``()`` if no pair fits."""
        best_pair: tuple[int, ...] = ()
        for shorter in self.lengths:
            if 2 * shorter > free_space or sum(best_pair) == free_space:
                break
            longer = self.longest_within(free_space - shorter)
            if longer + shorter > sum(best_pair) and (
                longer > shorter or len(self._pieces[shorter]) > 1
            ):
                best_pair = (longer, shorter)
        return best_pair

    def take(self, length: int) -> int:
        if len(self._pieces[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._pieces[length].pop()

    def put_back(self, piece_index: int, length: int) -> None:
        if not self._pieces[length]:
            insort(self.lengths, length)
        self._pieces[length].append(piece_index)
