"""Assign documents to evenly sized shards, co-locating linked documents with balanced label propagation.

Linked documents are first distributed evenly. Each iteration proposes moving them to the shard with the most
neighbours, and accepts the highest-gain moves that fit the shard capacity. Adjacent documents never move in the
same iteration, so every iteration reduces the edge cut. Unlinked documents do not affect the edge cut, so they
are assigned last to balance the shard sizes.

The method follows Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs"
(WSDM 2013), with pairwise quotas in place of its linear programme.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    from_json,
    lit,
    octet_length,
    sha2,
    shiftright,
    shiftrightunsigned,
    stack,
    struct,
    unhex,
    when,
    xxhash64,
)

from roomnights.llm.corpus import text_or_empty
from roomnights.operators.joins import skew_join
from roomnights.operators.ordering import with_running_total
from roomnights.scratch import materialize
from roomnights.session import get_shuffle_partitions

_SLICES_PER_PARTITION = 8


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` (UTF-8 bytes plus a separator), ``text_crc32`` and text ``digest``."""
    text_bytes = text_or_empty().cast("binary")
    return documents.select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        unhex(sha2(text_bytes, 256)).alias("digest"),
    )


def build_group_edges(documents: DataFrame, group_col: str) -> DataFrame:
    """Link each document to the minimum id with the same ``group_col`` value, forming a star graph, not a clique."""
    group_id_ranges = documents.groupBy(group_col).agg(
        F.min("doc_id").alias("neighbour_id"), F.max("doc_id").alias("last_id")
    )
    members = skew_join(
        documents.select("doc_id", group_col),
        group_id_ranges.filter("neighbour_id < last_id"),
        [group_col],
    )
    return members.filter("doc_id != neighbour_id").select("doc_id", "neighbour_id")


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    n_shards: int,
    slack: float = 0.01,
    max_steps: int = 10,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous ``slot`` within it to rows with a ``doc_id`` and a ``size``.

    ``links`` holds undirected edges between ``doc_id`` and ``neighbour_id``. Moves fill a shard to at most ``slack``
    above the mean size, subject to document granularity, so a group that is too large for one shard is split. All
    rows are assigned regardless of ``max_steps``; more steps only reduce the edge cut. The driver collects only
    one total per shard pair.

    Duplicate links count once, and links to null or unknown ids are ignored. Rows that share a linked id move
    together; other rows, including those with null ids, are assigned individually. A null size counts as 0, and
    ties are broken by id hash. Existing ``shard`` and ``slot`` columns are overwritten and other columns pass
    through. Empty input returns an empty result.
    """
    rows = documents.select(
        "doc_id",
        coalesce(col("size").cast("long"), lit(0)).alias("size"),
        struct("*").alias("row"),
    )
    edges = materialize(_symmetrize_edges(links), "edges")
    sizes = rows.groupBy("doc_id").agg(F.sum("size").alias("size"))
    nodes = materialize(
        sizes.join(edges.select("doc_id").distinct(), "doc_id"), "nodes"
    )
    total_size = _total_size(rows)
    linked_size = _total_size(nodes)

    labels = materialize(
        _assign_by_cumulative_size(nodes, [linked_size / n_shards] * n_shards), "labels"
    )
    for step in range(max_steps):
        proposals = materialize(_propose_moves(labels, edges, step), "bids")
        moves = _select_moves_within_quota(
            proposals,
            _compute_shard_loads(labels, n_shards),
            capacity=(1 + slack) * total_size / n_shards,
        )
        if moves.isEmpty():
            break
        with_targets = labels.join(moves, "doc_id", "left")
        labels = materialize(
            with_targets.select(
                "doc_id", "size", coalesce("target", "shard").alias("shard")
            ),
            "labels",
        )

    labelled = materialize(
        skew_join(rows, labels.drop("size"), ["doc_id"], "left"), "labelled"
    )
    allocations = _allocate_by_water_filling(
        _compute_shard_loads(labels, n_shards), total_size - linked_size
    )
    assigned_unlinked = _assign_by_cumulative_size(
        labelled.filter("shard IS NULL").drop("shard"), allocations
    )
    assigned = materialize(
        labelled.filter("shard IS NOT NULL").unionByName(assigned_unlinked), "placed"
    )
    with_slots = _with_hash_ordered_total(
        assigned.withColumn("one", lit(1)), ["shard"], "one"
    )
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("total_before"))
    )
    return with_slots.select(row.alias("row")).select("row.*")


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    both_directions = stack(
        lit(2), "doc_id", "neighbour_id", "neighbour_id", "doc_id"
    ).alias("doc_id", "neighbour_id")
    return links.filter("doc_id != neighbour_id").select(both_directions).distinct()


def _propose_moves(labels: DataFrame, edges: DataFrame, step: int) -> DataFrame:
    """Return moves to a ``target`` shard that have a positive ``gain`` and outrank every neighbour's candidate move."""
    neighbour_shards = labels.select(
        col("doc_id").alias("neighbour_id"), col("shard").alias("target")
    )
    neighbour_counts = (
        skew_join(edges, neighbour_shards, ["neighbour_id"])
        .groupBy("doc_id", "target")
        .count()
    )
    tiebreaker = xxhash64("doc_id", "target", lit(step)).alias("lot")
    current_shard_count = F.sum(
        when(col("target") == col("shard"), col("count")).otherwise(0)
    )
    candidates = (
        neighbour_counts.join(labels, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.max(struct("count", tiebreaker, "target")).alias("best"),
            (F.max("count") - current_shard_count).alias("gain"),
        )
        .filter("gain > 0")
        .select(
            "doc_id",
            "size",
            "shard",
            "best.target",
            "gain",
            struct("gain", "best.lot", "doc_id").alias("bid"),
        )
    )
    candidates = materialize(candidates, "willing")
    neighbour_priorities = candidates.select(col("doc_id").alias("neighbour_id"), "bid")
    max_neighbour_priority = (
        skew_join(edges, neighbour_priorities, ["neighbour_id"])
        .groupBy("doc_id")
        .agg(F.max("bid").alias("rival"))
    )
    return (
        candidates.join(max_neighbour_priority, "doc_id", "left")
        .filter("rival IS NULL OR bid > rival")
        .drop("bid", "rival")
    )


def _select_moves_within_quota(
    proposals: DataFrame, loads: Sequence[int], capacity: float
) -> DataFrame:
    """Select the proposed moves that fit the quota for their source and target shards, highest gain first."""
    demand = {
        (shard, target): size
        for shard, target, size in proposals.groupBy("shard", "target")
        .sum("size")
        .collect()
    }
    quotas = _compute_move_quotas(demand, [capacity - load for load in loads])
    if all(quotas[shard][target] >= size for (shard, target), size in demand.items()):
        return proposals.select("doc_id", "target")
    quota = from_json(lit(str(quotas)), "array<array<long>>")[col("shard")][
        col("target")
    ]
    with_totals = _with_hash_ordered_total(
        proposals, ["shard", "target"], "size", first=[-col("gain")]
    )
    return materialize(
        with_totals.filter(col("total_before") + col("size") <= quota).select(
            "doc_id", "target"
        ),
        "moves",
    )


def _compute_move_quotas(
    demand: Mapping[tuple[int, int], int], free_capacity: Sequence[float]
) -> list[list[int]]:
    """Compute each shard pair's quota: an equal swap, adjusted by the target's free capacity or overload split by demand."""
    inbound_demand = Counter()
    for (_, target), size in demand.items():
        inbound_demand[target] += size
    quotas = [[0] * len(free_capacity) for _ in free_capacity]
    for (shard, target), size in demand.items():
        swap_size = min(size, demand.get((target, shard), 0))
        quotas[shard][target] = max(
            0,
            int(
                swap_size
                + free_capacity[target] * size / max(1, inbound_demand[target])
            ),
        )
    return quotas


def _allocate_by_water_filling(loads: Sequence[int], amount: int) -> list[float]:
    """Allocate ``amount`` by water-filling, bringing the least-loaded shards up to the same load."""
    target_load = min(
        (amount + cumulative_load) / count
        for count, cumulative_load in enumerate(accumulate(sorted(loads)), start=1)
    )
    return [max(0.0, target_load - load) for load in loads]


def _assign_by_cumulative_size(
    df: DataFrame, allocations: Sequence[float]
) -> DataFrame:
    """Assign each row to the ``shard`` whose cumulative size range contains the row's midpoint."""
    midpoint = col("total_before") + col("size") / 2
    boundaries = lit(list(accumulate(allocations))[:-1]).cast("array<double>")
    shard = F.size(F.filter(boundaries, lambda boundary: boundary <= midpoint))
    return _with_hash_ordered_total(df, [], "size").select(
        *df.columns, shard.alias("shard")
    )


def _with_hash_ordered_total(
    df: DataFrame, keys: Sequence[str], value_col: str, first: Sequence[Column] = ()
) -> DataFrame:
    """Add ``total_before``, the running total of ``value_col`` per key, computed in parallel across all tasks."""
    sort_hash = shiftrightunsigned(xxhash64("doc_id", "size"), 1)
    n_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    sliced = df.withColumns(
        {
            "lot": sort_hash,
            "slice": struct(*first, shiftright(sort_hash, 63 - n_slices.bit_length())),
        }
    )
    return with_running_total(sliced, keys, "slice", ["lot", "doc_id"], value_col)


def _compute_shard_loads(labels: DataFrame, n_shards: int) -> list[int]:
    loads = dict(labels.groupBy("shard").sum("size").collect())
    return [loads.get(shard, 0) for shard in range(n_shards)]


def _total_size(df: DataFrame) -> int:
    return df.agg(F.sum("size")).first()[0] or 0
