"""Exact deduplication that avoids shuffling the duplicates of frequent texts.

Texts are duplicates if they are identical after removing whitespace. A Misra-Gries summary finds candidate heavy
hitters, an exact count verifies them, and their canonical records are broadcast so that their duplicates are
resolved map-side. Every other digest covers at most ``1 / counters`` of the rows and is shuffled as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    first,
    length,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
)

from roomnights.llm.corpus import (
    WHITE_SPACE,
    document_key,
    text_or_empty,
    remove_characters,
)
from roomnights.scratch import materialize

DEFAULT_COUNTERS = 4096

# A single task merges the summaries, so their number must not grow with the input size.
_MAX_SUMMARIES = 1024


def find_exact_duplicates(
    documents: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are compared in full. Each duplicate group keeps the text with the most code points, breaking ties by
    lowest id, nulls last. Null, empty and blank texts are treated as equal. Exactly one row per group is ``kept``,
    even if that row is itself duplicated. Other columns are ignored, and empty input returns an empty result.

    ``counters`` (at most 10,000) bounds the size of both the summary and the broadcast.
    """
    fingerprints_df = _materialize_fingerprints(documents)
    joined_df = fingerprints_df.join(
        broadcast(_aggregate_heavy_hitters(fingerprints_df, counters)), "digest", "left"
    )
    frequent_df = joined_df.filter(col("winner").isNotNull()).withColumn(
        "kept", col("row_id") == col("winning_row")
    )

    rank_window = Window.partitionBy("digest").orderBy("standing")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    infrequent_df = joined_df.filter(col("winner").isNull()).withColumns(
        {
            "winner": first("standing").over(group_window),
            "group_size": count("*").over(group_window),
            "kept": row_number().over(rank_window) == 1,
        }
    )
    return frequent_df.unionByName(infrequent_df).select(
        col("standing.document.doc_id").alias("doc_id"),
        col("winner.document.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all input columns regardless of name."""
    heavy_hitters_df = _aggregate_heavy_hitters(
        _materialize_fingerprints(documents), counters
    )
    return (
        documents.select(struct("*").alias("row"), *_fingerprint_columns())
        .join(broadcast(heavy_hitters_df), "digest", "left")
        .filter(col("winner").isNull() | (col("standing") == col("winner")))
        .withColumn(
            "place", row_number().over(Window.partitionBy("digest").orderBy("standing"))
        )
        .filter(col("place") == 1)
        .select("row.*")
    )


def _fingerprint_columns() -> tuple[Column, Column]:
    """Return the deduplication key ``digest`` and the sort key ``standing``. The row that sorts first is kept."""
    digest = sha2(remove_characters(text_or_empty(), WHITE_SPACE), 256)
    sort_key = struct(
        (-length(text_or_empty())).alias("shortness"), document_key().alias("document")
    )
    return digest.alias("digest"), sort_key.alias("standing")


def _materialize_fingerprints(documents: DataFrame) -> DataFrame:
    return materialize(
        documents.select(
            *_fingerprint_columns(), monotonically_increasing_id().alias("row_id")
        ),
        "digests",
    )


def _aggregate_heavy_hitters(fingerprints_df: DataFrame, counters: int) -> DataFrame:
    """Return the canonical record and group size of each duplicated digest in more than ``1 / counters`` of rows.

    Spark's ``freqItems`` is a Misra-Gries summary: it has no false negatives but may return false positives.
    """
    summary_df = (
        fingerprints_df.select("digest")
        .coalesce(_MAX_SUMMARIES)
        .freqItems(["digest"], support=1 / counters)
    )
    candidates_df = summary_df.select(explode("digest_freqItems").alias("digest"))
    heavy_hitters_df = (
        fingerprints_df.join(broadcast(candidates_df), "digest", "left_semi")
        .groupBy("digest")
        .agg(
            count("*").alias("group_size"),
            F.min(struct("standing", "row_id")).alias("best"),
        )
        .filter(col("group_size") > max(1, fingerprints_df.count() // counters))
        .select("digest", "group_size", "best.*")
        .withColumnsRenamed({"standing": "winner", "row_id": "winning_row"})
    )
    return materialize(heavy_hitters_df, "frequent_digests")
