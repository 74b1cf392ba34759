"""Skew-tolerant join and repartitioning helpers, plus unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from roomnights.scratch import materialize
from roomnights.session import get_shuffle_partitions

_MAX_PARTITIONS = 2**31 - 1
_MAX_BROADCAST_ROWS = 500_000
_SIEVE_WORDS = 2**20


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allow_missing_columns), dfs
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join on ``keys`` so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark optimizes a skewed join only if both inputs come directly from a shuffle and no downstream
    step relies on the join's partitioning. An input just grouped by the join key, as lookup tables
    usually are, silently disables the optimization. Hiding the partitioning of both inputs and the
    output re-enables it. Spark still decides whether to broadcast based on size.

    Skew detection uses compressed size, which underestimates exact duplicates. Deduplicate first if possible.

    The key columns of ``left`` are kept. With ``null_safe``, null keys match each other.
    """
    right_keys = {key: f"right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) if null_safe else col(key) == col(right_key)
        for key, right_key in right_keys.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    right = right.withColumnsRenamed(right_keys)
    joined = _hide_partitioning(left).join(
        _hide_partitioning(right), join_conditions, how
    )
    return _hide_partitioning(joined).drop(*right_keys.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    rows_per_salt: int = 500,
) -> DataFrame:
    """Run a salted many-to-many inner join, whose output can be far larger than its input.

    AQE detects skew from input size, so it would not split a key with high fan-out. Instead, the hot
    keys of ``right`` are counted and salted, and matching ``left`` rows are replicated to every salt.
    The counts are materialized so that Spark can broadcast them if they are small enough.
    """
    salt_counts = right.groupBy(*keys).agg(
        ceil(count("*") / rows_per_salt).alias("salts")
    )
    hot_keys = materialize(salt_counts.filter(col("salts") > 1), "crowded_keys")
    num_salts = coalesce("salts", lit(1))
    salted_keys = [*keys, "salt"]

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return repartition_for_fanout(
            skew_join(df, hot_keys, keys, "left")
            .withColumn("salt", salt)
            .drop("salts"),
            salted_keys,
        )

    all_salts = explode(sequence(lit(0), num_salts - 1))
    hash_salt = pmod(xxhash64(*right.columns), num_salts)
    return (
        shuffle_join(add_salt(left, all_salts), add_salt(right, hash_salt), salted_keys)
        .filter(condition)
        .drop("salt")
    )


def broadcast_if_few(df: DataFrame, max_rows: int = _MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow, materialized DataFrame and broadcast it if within ``max_rows``. Otherwise its join shuffles."""
    return broadcast(df) if df.count() <= max_rows else df


def semi_join_keys(
    df: DataFrame, keys_df: DataFrame, key: str, num_salts: int = 64
) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, whose distinct keys are materialized and counted first.

    A small key set is broadcast to avoid shuffling ``df``. Otherwise rows are salted by input
    partition ID, which distributes even exact duplicates.
    """
    materialized_keys = materialize(keys_df, "keys")
    if materialized_keys.count() <= _MAX_BROADCAST_ROWS:
        return df.join(broadcast(materialized_keys), key, "left_semi").select(
            *df.columns
        )
    salted = df.withColumn("salt", pmod(spark_partition_id(), lit(num_salts)))
    replicated_keys = materialized_keys.withColumn(
        "salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return skew_join(
        salted, replicated_keys.hint("merge"), [key, "salt"], "left_semi"
    ).drop("salt")


def sift(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches for ``keys_df``.

    The keys are aggregated into a Bloom filter of bounded size, which can be broadcast regardless of
    key count. More keys only increase the false positive rate. Null keys match each other,
    and both sides must have the same key types.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(_SIEVE_WORDS))
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40, 48)
    ]
    bitmask = reduce(
        lambda left, right: left.bitwiseOR(right),
        [
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        ],
    )
    bloom_filter = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bitmask).alias("sieve_bits")
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("sieve_word"), "left")
    might_match = coalesce(col("sieve_bits").bitwiseAND(bitmask) == bitmask, lit(False))
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)


def shuffle_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Force a sort-merge inner join to avoid broadcasting exploded rows, whose size Spark estimates pre-explode."""
    return left.join(right.hint("merge"), list(keys))


def repartition_for_fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to the full shuffle partition count before a fan-out. AQE would pick too few from the input size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def colocate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Colocate rows by key so that a downstream aggregation can combine them. Hot keys are still split."""
    return _hide_partitioning(df.hint("rebalance", *keys))


def _hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner with a no-op coalesce, which moves no data."""
    return df.coalesce(_MAX_PARTITIONS)
