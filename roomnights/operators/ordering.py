"""Sorts, running totals and ranks over groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from roomnights.operators.joins import skew_join
from roomnights.scratch import materialize


def sorted_by(df: DataFrame, *order: str) -> DataFrame:
    """Sort ascending with nulls first, leaving ties in arbitrary order.

    A plain sort sends all rows with the same sort key to one task. Breaking ties by input partition
    ID keeps a hot key as widely distributed as it was in the input.
    """
    return (
        df.withColumn("origin", spark_partition_id())
        .orderBy(*order, "origin")
        .drop("origin")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    slice_col: str,
    order: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add ``total_before``, the sum of ``value_col`` over a key's preceding rows, and the key's ``total``.

    Rows are ordered by ``slice_col`` and then ``order``, which must leave no ties. Each slice is
    summed in its own window partition; only the slice totals go through a per-key window.
    """
    key_window = Window.partitionBy(*keys or [lit(0)]).orderBy(slice_col)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        df.groupBy(*keys, slice_col)
        .agg(F.sum(value_col).alias("slice_total"))
        .select(
            *keys,
            slice_col,
            (F.sum("slice_total").over(key_window) - col("slice_total")).alias(
                "before_slice"
            ),
            F.sum("slice_total").over(unbounded_window).alias("total"),
        )
    )
    slice_window = (
        Window.partitionBy(*keys, slice_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = df.withColumn(
        "total_before", F.sum(value_col).over(slice_window) - col(value_col)
    )
    return (
        skew_join(partial_sums, offsets, [*keys, slice_col], null_safe=True)
        .withColumn("total_before", col("total_before") + col("before_slice"))
        .drop("before_slice")
    )


def with_rank(df: DataFrame, order: Sequence[str], rank_col: str) -> DataFrame:
    """Add each row's global rank: 1 plus the number of rows that sort strictly before it."""
    peer_counts = df.groupBy(*order).agg(count("*").alias("peers"))
    # Range partition bounds are sampled, so materialize the slices to keep both reads consistent.
    sliced = materialize(
        peer_counts.repartitionByRange(*order).withColumn(
            "slice", spark_partition_id()
        ),
        "ranks",
    )
    ranks = with_running_total(sliced, [], "slice", order, "peers").select(
        *order, (col("total_before") + 1).alias(rank_col)
    )
    return skew_join(df, ranks, order, null_safe=True)
