"""Select the latest version of each key, or build a slowly changing dimension (SCD Type 2) from its changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    unix_seconds,
    when,
)

from roomnights.operators.joins import sift

_SLICE_SECONDS = 3_600


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key when sorted by ``order``, with nulls first.

    Ties are broken deterministically by the greatest values in the remaining columns. This uses an
    aggregation rather than a window, so a hot key's rows are partially aggregated before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in {*keys, *order}]
    latest_records = df.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("winner")
    )
    return latest_records.select(*keys, "winner.*").select(*df.columns)


def deduplicate_mostly_unique(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply ``latest`` to materialized data with few duplicate keys, shuffling only the keys of known-unique rows."""
    duplicate_keys = (
        df.groupBy(*keys).agg(count("*").alias("versions")).filter(col("versions") > 1)
    )
    possible_duplicates, unique_rows = sift(df, duplicate_keys, keys)
    return unique_rows.unionByName(latest(possible_duplicates, keys, order))


def build_version_history(
    changes: DataFrame, key: str, timestamp_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build the SCD Type 2 history of each key, given at most one change per key and timestamp.

    A change starts a new version unless its attributes equal those of the previous change. The result has
    ``version_no``, the attributes, ``valid_from``, ``valid_to`` (exclusive) and ``is_current``.

    A hot key may account for a large share of the changes, so they are never sorted in one window partition.
    They are compared within hourly slices, and only one summary row per slice goes through a per-key window.
    """
    slice_window = Window.partitionBy(key, "slice").orderBy("valid_from")
    candidates = (
        changes.select(
            key,
            floor(unix_seconds(timestamp_col) / _SLICE_SECONDS).alias("slice"),
            col(timestamp_col).alias("valid_from"),
            struct(*attributes).alias("state"),
        )
        .withColumn(
            "differs", ~col("state").eqNullSafe(lag("state").over(slice_window))
        )
        .filter("differs")
        .withColumns(
            {
                "place": row_number().over(slice_window),
                "next_in_slice": lead("valid_from").over(slice_window),
            }
        )
    )
    valid_to = coalesce("next_in_slice", "next_after_slice")
    return (
        candidates.join(_compute_slice_boundaries(candidates, key), [key, "slice"])
        .filter(col("place") > col("carried_over"))
        .select(
            key,
            (col("versions_before") + col("place") - col("carried_over"))
            .cast("int")
            .alias("version_no"),
            "state.*",
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def _compute_slice_boundaries(candidates: DataFrame, key: str) -> DataFrame:
    """Compute the number of versions before each slice of a key and the start of the next version after it.

    ``carried_over`` is 1 if the slice's first change only repeats the last state of the previous slice.
    """
    is_first = col("place") == 1
    slices = candidates.groupBy(key, "slice").agg(
        count("*").alias("candidates"),
        min_by("state", "place").alias("first_state"),
        max_by("state", "place").alias("last_state"),
        F.min("valid_from").alias("first_at"),
        F.min(when(is_first, col("next_in_slice"))).alias("second_at"),
    )
    key_window = Window.partitionBy(key).orderBy("slice")
    carried_over = (
        col("first_state").eqNullSafe(lag("last_state").over(key_window)).cast("int")
    )
    version_count = col("candidates") - col("carried_over")
    first_version_at = when(col("carried_over") == 0, col("first_at")).otherwise(
        col("second_at")
    )
    return (
        slices.withColumn("carried_over", carried_over)
        .filter(version_count > 0)
        .select(
            key,
            "slice",
            "carried_over",
            (F.sum(version_count).over(key_window) - version_count).alias(
                "versions_before"
            ),
            lead(first_version_at).over(key_window).alias("next_after_slice"),
        )
    )
