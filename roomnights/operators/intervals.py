"""Set operations on keyed date intervals, without exploding them to days.

Intervals are half-open: ``START`` is inclusive and ``END`` is exclusive.

Every operator that sorts a key's intervals first aggregates them to one row per key and date.
Spark partially aggregates those rows before the shuffle, and a window partition holds at most
one row per calendar day, no matter how many intervals the key has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    last_day,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from roomnights.functions.dates import month_number
from roomnights.operators.joins import skew_join

START = "starts_on"
END = "ends_before"

_MONTHS_PER_PERIOD = {"month": 1, "year": 12}


def nights() -> Column:
    """Return the length of a row's interval in days."""
    return datediff(END, START).cast("bigint")


def sum_nights(condition: Column | None = None) -> Column:
    """Sum interval lengths in days, counting only rows that match ``condition`` if given."""
    return F.sum(
        nights() if condition is None else when(condition, nights()).otherwise(0)
    )


def unbounded_interval() -> dict[str, Column]:
    """Return the bounds of an interval that covers every date."""
    return {START: lit("0001-01-01").cast("date"), END: date_add(lit(date.max), 1)}


def clip(
    intervals: DataFrame,
    start: Column | date | None = None,
    end: Column | date | None = None,
) -> DataFrame:
    """Clip intervals to ``[start, end)`` and drop empty results. A null bound is treated as unbounded."""
    clipped_bounds = {START: greatest(START, lit(start)), END: least(END, lit(end))}
    return intervals.withColumns(clipped_bounds).filter(col(START) < col(END))


def widen_to_months(intervals: DataFrame) -> DataFrame:
    """Extend non-empty intervals outward to month boundaries."""
    return intervals.withColumns(
        {START: trunc(START, "month"), END: date_add(last_day(date_sub(END, 1)), 1)}
    )


def merge(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals into maximal contiguous runs."""
    return _merge_into_runs(intervals, keys).select(*keys, START, END)


def label_runs(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each key and start date with its contiguous run (gaps and islands).

    ``run_start`` identifies the run, and ``previous_run_end`` is the end of the key's previous run.
    """
    by_start = _window_by_start(keys)
    prev_max_end = F.max(END).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    is_run_start = col("reach").isNull() | (col(START) > col("reach"))
    return (
        _get_max_end_per_start(intervals, keys)
        .withColumn("reach", prev_max_end)
        .select(
            *keys,
            START,
            F.max(when(is_run_start, col(START)))
            .over(_cumulative_window(by_start))
            .alias("run_start"),
            F.max(when(is_run_start, col("reach")))
            .over(_cumulative_window(by_start))
            .alias("previous_run_end"),
        )
    )


def intersect(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return the intersection of each pair of overlapping intervals with the same key.

    With ``how="left"``, unmatched left intervals are kept unchanged. Merge one side by ``keys``
    first: that bounds its rows per key, and therefore the comparisons per row of the other side.
    """
    renamed_right = right.withColumnsRenamed({START: "other_start", END: "other_end"})
    overlaps = (col(START) < col("other_end")) & (col("other_start") < col(END))
    return (
        skew_join(left, renamed_right, keys, how, overlaps)
        .withColumns(
            {START: greatest(START, "other_start"), END: least(END, "other_end")}
        )
        .drop("other_start", "other_end")
    )


def tile(
    windows: DataFrame, coverage: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Split each date window into alternating segments inside and outside ``coverage``.

    Segments keep the window's other columns and add ``flag_col`` (true if covered), ``window_start``
    and ``window_end``. Each run of ``coverage`` emits itself and the following gap, and the first run
    also emits the leading gap, so one join yields every segment. Runs per key are bounded by the
    number of calendar days, so the join reuses the partitioning from the merge.
    """
    runs = _merge_into_runs(coverage, keys).select(
        *[col(key).alias(f"run_{key}") for key in keys],
        col(START).alias("run_start"),
        col(END).alias("run_end"),
        "next_start",
        "is_first",
    )
    windows = windows.withColumnsRenamed({START: "window_start", END: "window_end"})
    window_start = col("window_start")
    window_end = col("window_end")
    run_start = col("run_start")
    run_end = col("run_end")
    next_start = col("next_start")
    overlaps_window = (col("is_first") | (run_start < window_end)) & (
        next_start.isNull() | (next_start > window_start)
    )

    def build_segment(
        condition: Column, start: Column, end: Column, covered: bool
    ) -> Column:
        return struct(
            when(condition, greatest(start, window_start)).alias(START),
            least(end, window_end).alias(END),
            lit(covered).alias(flag_col),
        )

    segments = array(
        build_segment(
            run_start.isNull() | col("is_first"), window_start, run_start, covered=False
        ),
        build_segment(run_start.isNotNull(), run_start, run_end, covered=True),
        build_segment(run_start.isNotNull(), run_end, next_start, covered=False),
    )
    return (
        windows.join(
            runs,
            [*[col(key) == col(f"run_{key}") for key in keys], overlaps_window],
            "left",
        )
        .select(*windows.columns, inline(segments))
        .filter(col(START) < col(END))
    )


def bounds(intervals: DataFrame) -> DataFrame:
    """Unpivot each interval into a start row and an end row, with the date in ``day`` and an ``is_start`` flag."""
    endpoints = [
        struct(col(bound).alias("day"), lit(bound == START).alias("is_start"))
        for bound in (START, END)
    ]
    return intervals.select("*", inline(array(*endpoints))).drop(START, END)


def sum_interval_weights(
    intervals: DataFrame, keys: Sequence[str], **weights: Column
) -> DataFrame:
    """Sum the weights of the intervals that cover each date, using a sweep line.

    The result has one row per key and segment between consecutive interval bounds, with one
    sum per named weight. Uncovered segments have sums of 0.
    """
    by_start = _window_by_start(keys)
    sign = when(col("is_start"), 1).otherwise(-1)
    return (
        bounds(intervals)
        .groupBy(*keys, col("day").alias(START))
        .agg(
            *[
                F.sum(weight.cast("bigint") * sign).alias(name)
                for name, weight in weights.items()
            ]
        )
        .select(
            *keys,
            START,
            lead(START).over(by_start).alias(END),
            *[
                F.sum(name).over(_cumulative_window(by_start)).alias(name)
                for name in weights
            ],
        )
        .filter(col(END).isNotNull())
    )


def split_by_period(
    intervals: DataFrame, period: Literal["month", "year"]
) -> DataFrame:
    """Split non-empty intervals at period boundaries, adding the period start as a ``month`` or ``year`` column."""
    months = _MONTHS_PER_PERIOD[period]
    last_offset = month_number(date_sub(END, 1)) - month_number(period)
    return (
        intervals.withColumn(period, trunc(START, period))
        .withColumn("offset", explode(sequence(lit(0), last_offset, lit(months))))
        .withColumn(period, add_months(period, "offset"))
        .withColumns(
            {
                START: greatest(START, period),
                END: least(END, add_months(period, months)),
            }
        )
        .drop("offset")
    )


def explode_days(intervals: DataFrame, date_col: str) -> DataFrame:
    """Explode each non-empty interval into one row per date, for results at daily grain."""
    offsets = explode(sequence(lit(0), datediff(END, START) - 1))
    return (
        intervals.withColumn(date_col, offsets)
        .withColumn(date_col, date_add(START, date_col))
        .drop(START, END)
    )


def _merge_into_runs(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge intervals into runs, adding the start of the key's next run (``next_start``) and an ``is_first`` flag."""
    by_start = _window_by_start(keys)
    run_ends = (
        _get_max_end_per_start(intervals, keys)
        .select(
            *keys,
            START,
            F.max(END).over(_cumulative_window(by_start)).alias(END),
            F.min(START).over(_cumulative_window(by_start)).alias("first_start"),
            lead(START).over(by_start).alias("next_start"),
        )
        .filter(col("next_start").isNull() | (col("next_start") > col(END)))
    )
    return run_ends.withColumn("after_gap", lag("next_start").over(by_start)).select(
        *keys,
        coalesce("after_gap", "first_start").alias(START),
        END,
        "next_start",
        col("after_gap").isNull().alias("is_first"),
    )


def _get_max_end_per_start(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return intervals.groupBy(*keys, START).agg(F.max(END).alias(END))


def _window_by_start(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(START)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
