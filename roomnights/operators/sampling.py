"""Sample dates from intervals without exploding them to days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from roomnights.operators.intervals import END, START, nights
from roomnights.operators.ordering import with_running_total
from roomnights.scratch import materialize

_NUM_SLICES = 4096


def sample_days(
    intervals: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` dates per stratum (or all, if it has fewer) from distinct intervals, as ``day`` and ``weight``.

    Uses systematic sampling: a stratum's intervals are concatenated in hash order, and evenly spaced
    positions are selected from a random start. Dates are sampled uniformly without replacement,
    and the result depends on the seed and the rows but not on row order.
    """
    hashed = intervals.withColumn("lot", xxhash64(lit(seed), *intervals.columns))
    hashed = hashed.withColumns(
        {"slice": pmod("lot", lit(_NUM_SLICES)), "length": nights()}
    )
    cumulative = with_running_total(
        materialize(hashed, "lots"),
        strata,
        "slice",
        ["lot", *intervals.columns],
        "length",
    )

    # Sample i is at position (i * total_days + random_start) div sample_size.
    total_days = col("total")
    days_before = col("total_before")
    sample_size = least(total_days, lit(size))
    random_start = pmod(xxhash64(lit(seed), *strata), total_days)

    def get_first_sample_index(position: Column) -> Column:
        return _integer_divide(
            position * sample_size - random_start + total_days - 1, total_days
        )

    start_index = get_first_sample_index(days_before)
    end_index = get_first_sample_index(days_before + col("length"))
    offset = (
        _integer_divide(col("draw") * total_days + random_start, sample_size)
        - days_before
    )
    return (
        cumulative.filter(start_index < end_index)
        .withColumn("draw", explode(sequence(start_index, end_index - 1)))
        .select(
            *[name for name in intervals.columns if name not in (START, END)],
            date_add(START, offset.cast("int")).alias("day"),
            (total_days / sample_size).alias("weight"),
        )
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
