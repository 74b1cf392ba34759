"""Find or count overlapping intervals without an all-pairs comparison within each key.

Two intervals overlap when each starts before the other ends. An empty or reversed interval meets
that condition if another encloses both of its endpoints, so such intervals are accepted here.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    floor,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    stack,
    struct,
    transform,
    unix_date,
    when,
)

from roomnights.operators.intervals import END, START
from roomnights.operators.joins import salted_join, shuffle_join, sift, skew_join
from roomnights.scratch import materialize
from roomnights.session import get_shuffle_partitions

_BUCKET_DAYS = 128
_COPIES_PER_CHUNK = 10_000

# Dates in years 1 to 9999 fit in 22 bits. A leading sentinel bit distinguishes prefixes of different lengths.
_DATE_BITS = 22
_EPOCH_OFFSET = 2**_DATE_BITS + date(1970, 1, 1).toordinal()


def contested(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop non-overlapping intervals (usually nearly all) and deduplicate the rest, with row counts in ``copies``.

    ``run_start`` identifies each row's run, a maximal chain of overlapping intervals. An interval that
    starts exactly where a run ends begins a new run.
    """
    return _count_copies_at_starts(
        intervals, _find_overlapping_starts(intervals, keys), keys
    )


def materialize_overlapping(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``contested`` eagerly, prefiltering by start date to avoid shuffling full non-overlapping rows."""
    starts = materialize(_find_overlapping_starts(intervals, keys), "starts")
    candidates, _ = sift(intervals, starts, [*keys, START])
    return materialize(_count_copies_at_starts(candidates, starts, keys), "contested")


def _find_overlapping_starts(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    by_start = Window.partitionBy(*keys).orderBy(START)
    prev_max_end = F.max(END).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = (
        intervals.groupBy(*keys, START)
        .agg(F.max(END).alias(END), (count("*") > 1).alias("is_shared"))
        .withColumns(
            {
                "is_reached": col(START) < prev_max_end,
                "reaches_next": lead(START).over(by_start) < col(END),
            }
        )
        .filter(col("is_shared") | col("is_reached") | col("reaches_next"))
    )
    run_start = F.max(when(col("is_reached"), None).otherwise(col(START))).over(
        by_start
    )
    return starts.select(*keys, START, run_start.alias("run_start"))


def _count_copies_at_starts(
    intervals: DataFrame, starts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    row_counts = intervals.groupBy(*intervals.columns).agg(count("*").alias("copies"))
    return skew_join(row_counts, starts, [*keys, START])


def find_overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], involving: Column | None = None
) -> DataFrame:
    """Return each overlapping pair of distinct rows once, as structs ``first`` and ``second`` ordered by start.

    With ``involving``, only pairs in which at least one row meets that condition are considered.

    The second interval of a pair always starts inside the first, so each interval is exploded into the
    time buckets it covers and joined only to intervals that start in one of them.
    """
    row = struct(
        START,
        END,
        *[name for name in intervals.columns if name not in {*keys, START, END}],
    )
    covered_buckets = explode(sequence(_bucket(col(START)), _bucket(date_sub(END, 1))))
    is_involved = lit(True) if involving is None else involving
    left = intervals.filter(col(START) < col(END)).select(
        *keys,
        row.alias("first"),
        covered_buckets.alias("bucket"),
        is_involved.alias("first_is_involved"),
    )
    # A right row that does not satisfy ``involving`` joins only to left rows that do.
    join_flags = (
        lit([True])
        if involving is None
        else when(involving, lit([True, False])).otherwise(lit([True]))
    )
    right = intervals.select(
        *keys,
        row.alias("second"),
        _bucket(col(START)).alias("bucket"),
        explode(join_flags).alias("first_is_involved"),
    )
    first, second = col("first"), col("second")
    overlaps = (
        (second[START] < first[END]) & (first[START] < second[END]) & (first < second)
    )
    return salted_join(
        left, right, [*keys, "bucket", "first_is_involved"], overlaps
    ).select(*keys, first, second)


def overlap_bounds() -> list[Column]:
    """Return the overlap start and end columns for a pair from ``find_overlapping_pairs``."""
    return [
        col(f"second.{START}").alias("overlap_start"),
        least(f"first.{END}", f"second.{END}").alias("overlap_end_exclusive"),
    ]


def sum_overlap_weights(
    intervals: DataFrame, keys: Sequence[str], **weights: Column
) -> DataFrame:
    """For each distinct interval of a key, sum the weights of all intervals that overlap it, including itself.

    Pairs are never enumerated. A start precedes an end if their binary forms share a prefix followed
    by 0 in the start and 1 in the end. Each interval is therefore matched on at most 22 prefixes, and
    within a prefix the other half of the overlap condition becomes a running sum over dates.
    """
    totals = intervals.groupBy(*keys, START, END).agg(
        *[F.sum(weight).alias(name) for name, weight in weights.items()]
    )
    start_prefixes = totals.select(
        *keys,
        _explode_binary_prefixes(START, next_bit=0),
        col(END).alias("day"),
        *weights,
    )
    end_prefixes = totals.select(
        *keys, _explode_binary_prefixes(END, next_bit=1), col(START).alias("day"), END
    )
    join_keys = [*keys, "prefix", "day"]
    later_days = (
        Window.partitionBy(*keys, "prefix")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = (
        start_prefixes.unionByName(end_prefixes, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(*[F.sum(name).alias(name) for name in weights])
        .select(
            *join_keys, *[F.sum(name).over(later_days).alias(name) for name in weights]
        )
    )
    return (
        shuffle_join(end_prefixes, running_totals, join_keys)
        .groupBy(*keys, col("day").alias(START), END)
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in weights])
    )


def to_signed_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rewrite each key's intervals so that ``sign`` sums to 1 over the matches of any overlapping query interval.

    Nested intervals are dropped, and the rest get sign 1. A query's matches are always consecutive,
    so by inclusion-exclusion each consecutive pair adds an interval with sign -1, from the later
    start to the earlier end. A query overlaps that interval if and only if it overlaps both of the pair.
    """
    by_start = Window.partitionBy(*keys).orderBy(START)
    prev_max_end = F.max(END).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.groupBy(*keys, START)
        .agg(F.max(END).alias(END))
        .withColumn("reach", prev_max_end)
        .filter(col("reach").isNull() | (col("reach") < col(END)))
        .select(
            *keys,
            START,
            stack(lit(2), END, lit(1), "reach", lit(-1)).alias(END, "sign"),
        )
        .filter(col(END).isNotNull())
    )


def repeat_rows(df: DataFrame, count_col: str, order: Sequence[str] = ()) -> DataFrame:
    """Repeat each row ``count_col`` times, sorted by ``order``. Very large counts are chunked across tasks."""
    chunk_starts = sequence(lit(1), col(count_col), lit(_COPIES_PER_CHUNK))
    copy_indices = sequence(
        "first_copy", least(col("first_copy") + (_COPIES_PER_CHUNK - 1), count_col)
    )
    chunks = df.withColumn("first_copy", explode(chunk_starts))
    sort_cols = [*order, "first_copy", *df.drop(*order).columns]
    sorted_chunks = chunks.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return sorted_chunks.withColumn("copy", explode(copy_indices)).drop(
        count_col, "first_copy", "copy"
    )


def _bucket(day: Column) -> Column:
    return floor(unix_date(day) / _BUCKET_DAYS)


def _explode_binary_prefixes(date_col: str, next_bit: int) -> Column:
    """Explode a date into one row per binary prefix that is followed by ``next_bit``."""
    encoded_date = unix_date(date_col) + _EPOCH_OFFSET
    prefixes = transform(
        lit(list(range(_DATE_BITS))),
        lambda shift: call_function("shiftright", encoded_date, shift),
    )
    matching_prefixes = F.filter(prefixes, lambda prefix: prefix % 2 == next_bit)
    return explode(
        transform(matching_prefixes, lambda prefix: shiftright(prefix, 1))
    ).alias("prefix")
