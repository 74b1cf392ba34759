"""Self-join a corpus on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Documents with identical shingle sets are deduplicated into one *set* with a document count.
2. Sets that match on a band of MinHash values share an LSH bucket. Each bucket is split into blocks of bounded
   size, and each pair of blocks is a *tile*, so even a bucket with a third of the corpus is spread over the cluster.
3. Within a tile, signatures are compared a few values at a time, and a pair is pruned once the posterior
   probability that it meets the threshold falls below the tolerance. Each pair is assigned to its first matching band.
4. Text is fetched only for sets with a remaining candidate pair, and those pairs are verified exactly.

Pairs are never materialized as rows. They are encoded as one bitmap per set and tile, then reduced to link counts
and a spanning forest. The pruning is BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive
Hashing for Fast Similarity Search" (VLDB 2012).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from roomnights.llm.batches import (
    Batches,
    to_bytes_and_offsets,
    map_batches,
    slice_by_text_size,
    rebatch_by_key,
)
from roomnights.llm.corpus import document_key, text_or_empty
from roomnights.llm.shingles import (
    SIGNATURE_TYPE,
    SimilarityConfig,
    prune_candidates,
    compute_shingle_sets,
    compute_minhash_signatures,
    verify_candidates,
)
from roomnights.operators.components import connected_components
from roomnights.operators.joins import (
    broadcast_if_few,
    skew_join,
    repartition_for_fanout,
)
from roomnights.scratch import materialize

DEFAULT_SIMILARITY = SimilarityConfig()
DEFAULT_BLOCK_SETS = 1024

_MAX_BLOCK_SHINGLES = 1 << 19
_BUCKET_KEY = ["band", "bucket"]
_DOCUMENT_KEY_SCHEMA = "document struct<no_id boolean, doc_id long, text_hash long>"

# Returns the edges between bucket members, given each member's block and the blocks to compare it with.
CompareFn = Callable[[DataFrame, Column, Column], DataFrame]


def find_similarity_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_sets: int = DEFAULT_BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each input row.

    Two rows are linked if their similarity meets the threshold; ``n_links`` counts a row's neighbours, including
    exact duplicates. A class is a connected component, identified by its lowest id. ``block_sets`` bounds memory
    per task and does not affect the result.

    The full text is split on whitespace, and words are compared without normalisation. A text shorter than a
    shingle is treated as one shingle, so null, empty and blank texts match only each other. Duplicate rows and
    null ids are handled like any other, but a class with only null ids has a null ``class_id``. Other columns are
    ignored, and empty input returns an empty result.
    """
    return _assign_similarity_classes(
        documents, similarity, block_sets, count_links=True
    ).select(
        col("document.doc_id").alias("doc_id"),
        col("keeper.doc_id").alias("class_id"),
        "class_size",
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_sets: int = DEFAULT_BLOCK_SETS,
) -> DataFrame:
    """Keep the row with the lowest id in each class from ``find_similarity_classes``, preserving all columns.

    Comparisons within an already connected component are skipped, so a large near-duplicate group takes linear time.
    """
    duplicates_df = _assign_similarity_classes(
        documents, similarity, block_sets, count_links=False
    ).filter("class_size > 1")
    keep_flags_df = duplicates_df.select(
        "document", (col("document") == col("keeper")).alias("stays")
    ).distinct()
    keyed_df = documents.select(
        document_key().alias("document"), struct("*").alias("row")
    )
    flagged_df = skew_join(
        keyed_df,
        broadcast_if_few(materialize(keep_flags_df, "verdicts")),
        ["document"],
        "left",
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("stays"))
    canonical_df = (
        flagged_df.filter("stays").withColumn("repeat", row_number).filter("repeat = 1")
    )
    return (
        flagged_df.filter("stays IS NULL")
        .select("row")
        .union(canonical_df.select("row"))
        .select("row.*")
    )


def _assign_similarity_classes(
    documents: DataFrame,
    similarity: SimilarityConfig,
    block_sets: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's ``document`` key, ``keeper`` (lowest key in its class), ``class_size`` and count of links found."""
    texts = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    signatures_df = materialize(_compute_signatures(texts, similarity), "sketches")
    sets_df = signatures_df.groupBy("digest", "n_shingles", "signature").agg(
        F.min("document").alias("document"), count("*").alias("copies")
    )
    sets_df = materialize(
        sets_df.withColumn("set_id", monotonically_increasing_id()), "sets"
    )

    def compare_blocks(
        members_df: DataFrame, block: Column, other_blocks: Column
    ) -> DataFrame:
        candidates_df = materialize(
            _candidates(
                _assign_tiles(members_df, sets_df, block, other_blocks), similarity
            ),
            "candidates",
        )
        return materialize(
            _verify_candidates(
                candidates_df,
                _fetch_candidate_texts(candidates_df, sets_df, texts),
                similarity,
            ),
            "links",
        )

    bucketed_df = _assign_lsh_buckets(sets_df, similarity, block_sets)
    links = (
        _find_all_edges(bucketed_df, compare_blocks)
        if count_links
        else _find_connecting_edges(bucketed_df, compare_blocks, block_sets)
    )
    roots_df = _find_component_roots(links)
    neighbour_counts_df = links.groupBy("set_id").agg(
        F.sum("partners").alias("partners")
    )
    members_df = (
        sets_df.join(
            neighbour_counts_df.join(roots_df, "set_id", "left"), "set_id", "left"
        )
        .withColumn("n_links", col("copies") - 1 + coalesce("partners", lit(0)))
        .filter("n_links > 0")
        .select(
            "digest",
            "document",
            "copies",
            "n_links",
            coalesce("root", "set_id").alias("root"),
        )
    )
    members_df = materialize(members_df, "members")
    classes_df = members_df.groupBy("root").agg(
        F.min("document").alias("keeper"), F.sum("copies").alias("class_size")
    )
    assignments_df = skew_join(members_df.drop("document"), classes_df, ["root"])
    return skew_join(signatures_df, assignments_df, ["digest"], "left").select(
        "document",
        coalesce("keeper", "document").alias("keeper"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches):
            shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "signature": [
                        row.tobytes()
                        for row in compute_minhash_signatures(
                            shingle_sets, similarity.signature_values
                        )
                    ],
                }
            )

    return map_batches(
        texts,
        compute_batch_signatures,
        f"{_DOCUMENT_KEY_SCHEMA}, digest binary, n_shingles long, signature binary",
    )


def _assign_lsh_buckets(
    sets_df: DataFrame, similarity: SimilarityConfig, block_sets: int
) -> DataFrame:
    """Return one row per set and non-singleton LSH bucket, with the bucket's block count in ``blocks``."""
    band_bytes = similarity.band_values * SIGNATURE_TYPE.itemsize
    bucket = xxhash64(
        substring("signature", col("band") * band_bytes + 1, band_bytes)
    ).alias("bucket")
    banded_df = sets_df.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    banded_df = banded_df.select("band", bucket, "set_id", "n_shingles")

    membership_key = struct(F.min("set_id"), bit_xor(xxhash64("set_id"))).alias(
        "membership"
    )
    # Deduplicate buckets: one with the same members as an earlier bucket adds no new pairs.
    buckets_df = (
        banded_df.groupBy(*_BUCKET_KEY)
        .agg(
            count("*").alias("members"),
            _required_block_count(block_sets).alias("blocks"),
            membership_key,
        )
        .filter("members > 1")
        .groupBy("membership", "blocks")
        .agg(F.min("band").alias("band"), min_by("bucket", "band").alias("bucket"))
    )
    return skew_join(
        banded_df, broadcast_if_few(materialize(buckets_df, "buckets")), _BUCKET_KEY
    ).drop("membership")


def _required_block_count(block_sets: int) -> Column:
    """Return an aggregate expression for the number of blocks needed to limit the sets and shingles per block."""
    return least(
        count("*"),
        ceil(
            greatest(count("*") / block_sets, F.sum("n_shingles") / _MAX_BLOCK_SHINGLES)
        ),
    )


def _block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("set_id"), block_count_col)


def _find_all_edges(members_df: DataFrame, compare_blocks: CompareFn) -> DataFrame:
    return compare_blocks(
        members_df, _block_id("blocks"), sequence(lit(0), col("blocks") - 1)
    )


def _find_connecting_edges(
    members_df: DataFrame, compare_blocks: CompareFn, block_sets: int
) -> DataFrame:
    """Find enough edges to produce the same connected components as ``_find_all_edges``.

    Each block is first compared only with itself and adjacent blocks, which fully covers two-block buckets and
    connects large near-duplicate groups. In larger buckets, sets outside the largest component so far
    (``is_stray``) are then compared with every set in the bucket.
    """
    block = _block_id("blocks")
    last_block = col("blocks") - 1
    links = compare_blocks(
        members_df,
        block,
        sequence(greatest(block - 1, lit(0)), least(block + 1, last_block)),
    )
    large_buckets_df = materialize(members_df.filter("blocks > 2"), "crowded")
    if large_buckets_df.isEmpty():
        return links

    components_df = large_buckets_df.join(
        _find_component_roots(links), "set_id", "left"
    ).withColumn("root", coalesce("root", "set_id"))
    component_sizes_df = components_df.groupBy(*_BUCKET_KEY, "root").count()
    largest_components_df = component_sizes_df.groupBy(*_BUCKET_KEY).agg(
        F.max(struct("count", "root")).alias("top")
    )
    flagged_df = skew_join(
        components_df, largest_components_df, _BUCKET_KEY
    ).withColumn("is_stray", col("root") != col("top.root"))
    flagged_df = materialize(flagged_df, "strays")
    block_counts_df = (
        flagged_df.filter("is_stray")
        .groupBy(*_BUCKET_KEY)
        .agg(_required_block_count(block_sets).alias("stray_blocks"))
    )
    is_disconnected = col("is_stray")
    num_disconnected_blocks = col("stray_blocks")
    assigned_block = when(is_disconnected, _block_id("stray_blocks")).otherwise(
        num_disconnected_blocks + block
    )
    other_blocks = sequence(
        lit(0),
        when(is_disconnected, num_disconnected_blocks + last_block).otherwise(
            num_disconnected_blocks - 1
        ),
    )
    return links.union(
        compare_blocks(
            skew_join(flagged_df, block_counts_df, _BUCKET_KEY),
            assigned_block,
            other_blocks,
        )
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links, "set_id", "root_id").withColumnRenamed(
        "node", "set_id"
    )


def _assign_tiles(
    members_df: DataFrame, sets_df: DataFrame, block: Column, other_blocks: Column
) -> DataFrame:
    """Return one row per member and ``tile``, with its signature and its side of the tile (left, right or both)."""
    other_block = col("other_block")
    return (
        members_df.join(sets_df.select("set_id", "signature"), "set_id")
        .withColumn("other_block", explode(other_blocks))
        .select(
            concat_ws(
                ":",
                "band",
                "bucket",
                least(block, other_block),
                greatest(block, other_block),
            ).alias("tile"),
            (block <= other_block).alias("is_left"),
            (block >= other_block).alias("is_right"),
            *["band", "set_id", "n_shingles", "signature"],
        )
    )


def _candidates(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each tile's sets with a candidate pair, with their ``slot`` index and a bitmap of later paired slots."""

    def find_tile_candidates(batches: Batches) -> Batches:
        for tile in rebatch_by_key(batches, "tile"):
            sizes, is_left, is_right = (
                np.asarray(tile[name]) for name in ("n_shingles", "is_left", "is_right")
            )
            size_mask = sizes[:, None] / sizes >= similarity.threshold
            pairs = np.triu(is_left[:, None] & is_right & size_mask & size_mask.T, 1)
            signatures = (
                to_bytes_and_offsets(tile["signature"])[0]
                .view(SIGNATURE_TYPE)
                .reshape(len(tile), -1)
            )
            pairs = (
                prune_candidates(pairs, signatures, tile["band"][0].as_py(), similarity)
                if pairs.any()
                else pairs
            )
            if len(
                paired_indices := np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))
            ):
                bitmaps = [
                    row.tobytes()
                    for row in np.packbits(
                        pairs[np.ix_(paired_indices, paired_indices)], axis=1
                    )
                ]
                columns = {"slot": np.arange(len(paired_indices)), "pairs": bitmaps}
                yield pa.record_batch(
                    {
                        name: tile[name].take(paired_indices)
                        for name in ("tile", "set_id")
                    }
                    | columns
                )

    sorted_df = repartition_for_fanout(tiles, ["tile"]).sortWithinPartitions(
        "tile", "is_right", "set_id"
    )
    return map_batches(
        sorted_df,
        find_tile_candidates,
        "tile string, set_id long, slot long, pairs binary",
    )


def _fetch_candidate_texts(
    candidates_df: DataFrame, sets_df: DataFrame, texts: DataFrame
) -> DataFrame:
    candidate_sets_df = sets_df.select("set_id", "document", "copies").join(
        candidates_df.select("set_id").distinct(), "set_id"
    )
    return skew_join(
        texts, broadcast_if_few(materialize(candidate_sets_df, "wanted")), ["document"]
    ).dropDuplicates(["set_id"])


def _verify_candidates(
    candidates_df: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity, returning one row per tile and linked set.

    ``partners`` counts the documents in neighbouring sets, and ``root_id`` is the set's component root in that tile.
    """

    def verify_tile_candidates(batches: Batches) -> Batches:
        for tile in rebatch_by_key(batches, "tile"):
            bitmaps = to_bytes_and_offsets(tile["pairs"])[0].reshape(len(tile), -1)
            pairs = np.unpackbits(bitmaps, axis=1, count=len(tile)).view(bool)
            links = verify_candidates(
                pairs,
                compute_shingle_sets(tile["text"], similarity.shingle_words),
                similarity.threshold,
            )
            links |= links.T
            set_ids, neighbour_counts = (
                tile["set_id"].to_numpy(),
                links @ tile["copies"].to_numpy(),
            )
            columns = {
                "set_id": set_ids,
                "root_id": set_ids[_label_components(links)],
                "partners": neighbour_counts,
            }
            yield pa.record_batch(
                {name: values[neighbour_counts > 0] for name, values in columns.items()}
            )

    candidate_texts_df = skew_join(candidates_df, texts.drop("document"), ["set_id"])
    sorted_df = repartition_for_fanout(
        candidate_texts_df, ["tile"]
    ).sortWithinPartitions("tile", "slot")
    return map_batches(
        sorted_df, verify_tile_candidates, "set_id long, root_id long, partners long"
    )


def _label_components(links: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest node index in its connected component."""
    roots = np.full(len(links), -1)
    for node in range(len(links)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(links[frontier].any(axis=0) & (roots < 0))
    return roots
