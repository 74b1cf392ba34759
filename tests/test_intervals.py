"""Tests that compare the interval operators against brute-force implementations over sets of days."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from roomnights.operators import intervals
from roomnights.operators.intervals import END, START
from roomnights.operators.overlaps import (
    contested,
    sum_overlap_weights,
    find_overlapping_pairs,
    repeat_rows,
    to_signed_intervals,
)
from tests.comparison import rows_of, create_df

ORIGIN = date(1969, 11, 1)
SCHEMA = f"key int, {START} date, {END} date"

few_large_examples = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def spans(min_length=1, stretch=1):
    def make_interval(key, offset, length):
        return (
            key,
            ORIGIN + timedelta(offset * stretch),
            ORIGIN + timedelta((offset + length) * stretch),
        )

    interval_strategy = st.builds(
        make_interval,
        st.integers(0, 12),
        st.integers(0, 130),
        st.integers(min_length, 25),
    )
    return st.lists(interval_strategy, min_size=60, max_size=120)


def days(start, end):
    return [start + timedelta(offset) for offset in range((end - start).days)]


def overlap(left, right):
    return left[1] < right[2] and right[1] < left[2]


def expand_to_days(rows):
    return {(key, day) for key, start, end in rows for day in days(start, end)}


def runs(keyed_days):
    merged = []
    for key, day in sorted(keyed_days):
        start = merged.pop()[1] if merged and merged[-1][::2] == (key, day) else day
        merged.append((key, start, day + timedelta(1)))
    return merged


@few_large_examples
@given(spans())
@example([])
def test_merge_returns_contiguous_ranges_of_covered_days(spark, rows):
    assert rows_of(intervals.merge(create_df(spark, rows, SCHEMA), ["key"])) == runs(
        expand_to_days(rows)
    )


@few_large_examples
@given(spans(), spans())
def test_tile_splits_windows_into_covered_and_uncovered_segments(
    spark, windows, coverage
):
    window_days = expand_to_days(windows)
    covered_days = expand_to_days(coverage)
    segments_df = intervals.tile(
        create_df(spark, runs(window_days), SCHEMA),
        create_df(spark, coverage, SCHEMA),
        ["key"],
        "taken",
    )
    expected = [(*run, True) for run in runs(window_days & covered_days)] + [
        (*run, False) for run in runs(window_days - covered_days)
    ]
    assert rows_of(segments_df.select("key", START, END, "taken")) == sorted(expected)


@few_large_examples
@given(spans(), spans())
def test_intersect_returns_days_covered_by_both_inputs(spark, left, right):
    input_dfs = [
        create_df(spark, runs(expand_to_days(rows)), SCHEMA) for rows in (left, right)
    ]
    assert rows_of(intervals.intersect(*input_dfs, ["key"])) == runs(
        expand_to_days(left) & expand_to_days(right)
    )


@few_large_examples
@given(spans())
def test_sum_interval_weights_counts_intervals_covering_each_day(spark, rows):
    depths_df = intervals.sum_interval_weights(
        create_df(spark, rows, SCHEMA), ["key"], depth=lit(1)
    ).filter("depth > 0")
    expected = Counter(
        (key, day) for key, start, end in rows for day in days(start, end)
    )
    actual_df = intervals.explode_days(depths_df, "day").select("key", "day", "depth")
    assert rows_of(actual_df) == sorted(
        (*keyed_day, depth) for keyed_day, depth in expected.items()
    )


@few_large_examples
@given(spans(stretch=31), st.sampled_from(["month", "year"]))
def test_split_by_period_assigns_each_day_to_its_period(spark, rows, period):
    period_start_fields = {"month": {"day": 1}, "year": {"month": 1, "day": 1}}[period]
    expected = Counter(
        day.replace(**period_start_fields)
        for _, start, end in rows
        for day in days(start, end)
    )
    segments_df = intervals.split_by_period(create_df(spark, rows, SCHEMA), period)
    assert (
        dict(
            rows_of(
                segments_df.groupBy(period).agg(intervals.sum_nights().alias("nights"))
            )
        )
        == expected
    )


@few_large_examples
@given(spans(min_length=-6, stretch=16))
def test_find_overlapping_pairs_matches_brute_force(spark, rows):
    intervals_by_key = defaultdict(list)
    for row_id, (key, start, end) in enumerate(rows):
        intervals_by_key[key].append((row_id, start, end))
    expected = sorted(
        (left[0], right[0])
        for group in intervals_by_key.values()
        for left, right in combinations(group, 2)
        if overlap(left, right)
    )
    numbered_df = create_df(
        spark,
        [(*row, row_id) for row_id, row in enumerate(rows)],
        f"{SCHEMA}, number int",
    )
    id_columns = "first.number", "second.number"

    def collect_pairs(condition=None):
        pairs_df = find_overlapping_pairs(numbered_df, ["key"], condition)
        return rows_of(
            pairs_df.select(
                least(*id_columns).alias("a"), greatest(*id_columns).alias("b")
            )
        )

    assert collect_pairs() == expected
    assert collect_pairs(col("number") % 3 == 0) == [
        (a, b) for a, b in expected if a % 3 == 0 or b % 3 == 0
    ]


@few_large_examples
@given(spans(min_length=-6))
@example(
    [
        (0, date.min, date.max),
        (0, date.max, date.min),
        (0, date.min, date.min),
        (0, ORIGIN, ORIGIN),
    ]
    * 2
)
def test_sum_overlap_weights_matches_brute_force(spark, rows):
    expected = [
        (*row, sum(row[0] == other[0] and overlap(row, other) for other in rows))
        for row in sorted(set(rows))
    ]
    assert (
        rows_of(
            sum_overlap_weights(
                create_df(spark, rows, SCHEMA), ["key"], overlaps=lit(1)
            )
        )
        == expected
    )


@few_large_examples
@given(spans(min_length=-6), spans(min_length=-6))
def test_signed_intervals_count_each_overlapping_key_once(spark, rows, probes):
    signed_intervals = rows_of(
        to_signed_intervals(create_df(spark, rows, SCHEMA), ["key"])
    )
    for probe in probes:
        net_counts = Counter()
        for interval in signed_intervals:
            net_counts[interval[0]] += interval[3] * overlap(interval, probe)
        assert net_counts == Counter({row[0] for row in rows if overlap(row, probe)})


@few_large_examples
@given(spans())
def test_contested_returns_exactly_the_overlapping_intervals(spark, rows):
    expected = [
        row
        for row in rows
        if sum(row[0] == other[0] and overlap(row, other) for other in rows) > 1
    ]
    actual = rows_of(
        contested(create_df(spark, rows, SCHEMA), ["key"]).drop("run_start")
    )
    assert actual == sorted((*row, count) for row, count in Counter(expected).items())


def test_adjacent_intervals_are_contiguous_but_do_not_overlap(spark):
    start = date(2024, 1, 1)
    boundary = date(2024, 1, 10)
    end = date(2024, 1, 20)
    df = create_df(spark, [(1, start, boundary), (1, boundary, end)] * 2, SCHEMA)
    assert rows_of(intervals.label_runs(df, ["key"]))[1] == (1, boundary, start, None)
    assert [row[-2:] for row in rows_of(contested(df, ["key"]))] == [
        (2, start),
        (2, boundary),
    ]


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts_df = create_df(
        spark, [("one", 1), ("many", 95_001)], "name string, times bigint"
    )
    repeated_df = repeat_rows(counts_df, "times").withColumn(
        "task", spark_partition_id()
    )
    large_group, small_group = rows_of(
        repeated_df.groupBy("name").agg(
            F.count("*").alias("n"), count_distinct("task").alias("tasks")
        )
    )
    assert small_group == ("one", 1, 1)
    assert large_group[1] == 95_001 and large_group[2] > 1
