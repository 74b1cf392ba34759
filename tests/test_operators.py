"""Check the join, versioning, ranking, sampling and connected-components operators against brute-force results."""

import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, size, spark_partition_id

from roomnights.operators.components import connected_components
from roomnights.operators.intervals import END, START
from roomnights.operators.joins import colocate_by_key, salted_join, sift, skew_join
from roomnights.operators.ordering import sorted_by, with_rank
from roomnights.operators.sampling import sample_days
from roomnights.operators.versions import (
    latest,
    deduplicate_mostly_unique,
    build_version_history,
)
from tests.comparison import rows_of, create_df


@pytest.fixture
def many_tasks(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_skew_join_lets_aqe_split_hot_key_when_other_side_is_aggregated(
    spark, set_conf, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(9_000).selectExpr("id % 900 AS key").distinct()

    def capture_final_plan(joined_df):
        result_df = joined_df.groupBy("key").agg(F.max("payload"))
        assert len(result_df.collect()) == 300
        result_df.explain()
        return capsys.readouterr().out

    assert "skew=true" not in capture_final_plan(facts_df.join(lookup_df, "key"))
    assert "skew=true" in capture_final_plan(skew_join(facts_df, lookup_df, ["key"]))


def test_salted_join_distributes_hot_key_pairs_across_partitions(spark):
    df = spark.range(900).selectExpr("if(id < 600, -1, id div 2) AS key", "id")
    left = df.withColumnRenamed("id", "low")
    right = df.withColumnRenamed("id", "high")
    pairs_df = salted_join(
        left, right, ["key"], col("low") < col("high"), rows_per_salt=10
    )
    actual = rows_of(pairs_df.select("low", "high", spark_partition_id().alias("task")))
    assert [row[:2] for row in actual] == [
        *combinations(range(600), 2),
        *[(n, n + 1) for n in range(600, 900, 2)],
    ]
    assert (
        max(Counter(partition_id for _, _, partition_id in actual).values())
        < len(actual) / 3
    )


def test_colocate_by_key_splits_hot_key_even_before_aggregation_on_that_key(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, id % 300, -1) AS key", "xxhash64(id) AS payload"
    )
    colocated_df = colocate_by_key(df, ["key"]).withColumn("task", spark_partition_id())
    task_counts_df = colocated_df.groupBy("key").agg(
        size(collect_set("task")).alias("tasks"), F.max("payload").alias("payload")
    )
    hot_key_tasks, *other_key_tasks = [row[1] for row in rows_of(task_counts_df)]
    assert hot_key_tasks >= 4 and other_key_tasks.count(1) > 0.7 * len(other_key_tasks)


def test_null_keys_match_only_in_null_safe_join(spark):
    left = create_df(spark, [(None, 1)], "key int, a int")
    right = create_df(spark, [(None, 2)], "key int, b int")
    assert rows_of(skew_join(left, right, ["key"], "left")) == [(None, 1, None)]
    assert rows_of(skew_join(left, right, ["key"], null_safe=True)) == [(None, 1, 2)]


def test_latest_returns_whole_row_and_breaks_ties(spark):
    rows = [
        ("a", None, "undated"),
        ("a", 1, "old"),
        ("a", 2, None),
        ("b", 1, "x"),
        ("b", 1, "y"),
        ("c", None, "only"),
    ]
    latest_df = latest(
        create_df(spark, rows, "key string, at int, value string"), ["key"], ["at"]
    )
    assert rows_of(latest_df) == [("a", 2, None), ("b", 1, "y"), ("c", None, "only")]


def test_version_history_is_consistent_within_and_across_time_slices(spark):
    rng = random.Random(3)
    base_time = datetime(1969, 12, 31, 20)
    updates = [
        (
            key,
            base_time + timedelta(minutes=minute),
            rng.choice(["a", "a", "a", "b", None]),
        )
        for key in range(30)
        for minute in sorted(rng.sample(range(0, 900, 10), rng.randint(1, 60)))
    ]
    expected = []
    for key, key_updates in groupby(updates, key=lambda update: update[0]):
        changes = [
            next(run) for _, run in groupby(key_updates, key=lambda update: update[2])
        ]
        for version, (change, next_change) in enumerate(
            pairwise([*changes, None]), start=1
        ):
            expected.append(
                (
                    key,
                    version,
                    change[2],
                    change[1],
                    next_change and next_change[1],
                    next_change is None,
                )
            )
    utc_updates = [
        (key, updated_at.replace(tzinfo=UTC), value)
        for key, updated_at, value in updates
    ]
    df = create_df(spark, utc_updates, "key int, at timestamp, value string")
    assert rows_of(build_version_history(df, "key", "at", ["value"])) == expected


def test_rank_counts_strictly_preceding_rows(spark, many_tasks):
    rng = random.Random(4)
    values = [rng.choice([None, 7, 7, rng.randrange(60)]) for _ in range(400)]
    sorted_values = sorted(values, key=lambda value: (value is not None, value))
    ranked_df = with_rank(
        create_df(spark, [(value,) for value in values], "value int"), ["value"], "rank"
    )
    assert Counter(rows_of(ranked_df)) == Counter(
        (value, sorted_values.index(value) + 1) for value in values
    )


def test_sort_distributes_hot_key_across_partitions(spark, many_tasks):
    sorted_df = sorted_by(
        spark.range(0, 8_000, 1, 8).selectExpr("if(id % 10 = 0, id, 5) AS value"),
        "value",
    )
    rows = sorted_df.withColumn("task", spark_partition_id()).collect()
    assert [row.value for row in rows] == sorted(row.value for row in rows)
    assert len({row.task for row in rows if row.value == 5}) >= 4


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [*pairwise(chain), *[(999, leaf) for leaf in range(700, 900)], (5000, 5000)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(create_df(spark, edges, "a int, b int"), "a", "b")
    assert rows_of(actual_df) == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def test_days_are_sampled_uniformly(spark):
    first_day = date(2024, 1, 1)
    intervals = [
        (first_day + timedelta(start), first_day + timedelta(end))
        for start, end in pairwise([0, 1, 3, 10, 23])
    ]
    rows = [
        (stratum, *interval) for stratum in range(3_000) for interval in intervals
    ] + [(None, first_day, first_day + timedelta(2))]
    sample = rows_of(
        sample_days(
            create_df(spark, rows, f"stratum int, {START} date, {END} date"),
            ["stratum"],
            size=5,
        )
    )
    assert sample[-2:] == [
        (None, first_day, 1.0),
        (None, first_day + timedelta(1), 1.0),
    ]
    assert len(set(sample)) == len(sample)
    assert Counter((stratum, weight) for stratum, _, weight in sample[:-2]) == {
        (n, 23 / 5): 5 for n in range(3_000)
    }
    frequencies = Counter(day for _, day, _ in sample[:-2])
    assert [count / 3_000 for count in frequencies.values()] == pytest.approx(
        [5 / 23] * 23, abs=0.03
    )


@pytest.mark.parametrize(("words", "most_passing"), [(1, 3_000), (2**20, 110)])
def test_sift_preserves_all_rows_and_has_no_false_negatives(
    spark, monkeypatch, words, most_passing
):
    monkeypatch.setattr("roomnights.operators.joins._SIEVE_WORDS", words)
    df = spark.range(3_000).selectExpr("nullif(id, 0) AS key", "id")
    candidates, unmatched = map(rows_of, sift(df, df.filter("id % 30 = 0"), ["key"]))
    assert sorted(row_id for _, row_id in candidates + unmatched) == list(range(3_000))
    assert (
        all(row_id % 30 for _, row_id in unmatched) and len(candidates) <= most_passing
    )


def test_deduplicate_mostly_unique_matches_latest(spark):
    df = spark.range(1_100).selectExpr(
        "nullif(id % 1000, 7) AS key", "nullif(id % 3, 0) AS edit", "id"
    )
    df = df.union(df.filter("id = 500"))
    assert rows_of(deduplicate_mostly_unique(df, ["key"], ["edit"])) == rows_of(
        latest(df, ["key"], ["edit"])
    )
