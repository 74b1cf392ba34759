"""Data quality checks for the mart. Run them on the stored table, as their purpose is to detect data loss there."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, trunc, when

from roomnights.models.availability import (
    BY_LISTING,
    get_lease_windows,
    compute_room_availability,
)
from roomnights.models.mart import MART_KEY
from roomnights.operators import intervals
from roomnights.operators.intervals import END, START
from roomnights.operators.joins import union_all
from roomnights.operators.ordering import sorted_by
from roomnights.quality.checks import find_rule_violations

REQUIRED_COLUMNS = (
    "month",
    "property_id",
    "available_room_nights",
    "occupied_room_nights",
    "occupancy_rate",
)


def rate_out_of_range() -> Column:
    return ~col("occupancy_rate").between(0, 1)


def over_capacity() -> Column:
    return col("occupied_room_nights") > col("available_room_nights")


def value_rules() -> dict[str, Column]:
    """Return the violation condition for each row-level metric check."""
    return {
        "rate_in_range": rate_out_of_range(),
        "occupied_within_available": over_capacity(),
    }


def find_invalid_rows(mart: DataFrame) -> DataFrame:
    """Return one row per mart row and failed check."""
    has_nulls = reduce(or_, [col(name).isNull() for name in REQUIRED_COLUMNS])
    return find_rule_violations(
        mart, {"not_null": has_nulls, **value_rules()}, "check_name"
    )


def find_inconsistent_rows(mart: DataFrame) -> DataFrame:
    """Return rows where occupied and vacant nights do not sum to available nights, or the rate is out of range."""
    balance = (
        col("available_room_nights")
        - col("occupied_room_nights")
        - col("vacant_room_nights")
    )
    violations = (
        mart.drop("city")
        .withColumn("balance", balance)
        .filter((balance != 0) | rate_out_of_range())
    )
    return sorted_by(violations, "month", "property_id")


def period_coverage(
    properties: DataFrame, mart: DataFrame, strict: bool = False
) -> DataFrame:
    """Return one row comparing the mart's first and last month with those of the leases.

    This is a cheap check for truncated history. It misses interior gaps, fails a valid mart if the
    earliest or latest lease has no rooms, and passes an empty mart unless ``strict`` is set.
    Use ``find_completeness_violations`` for an exact check.
    """
    lease_dates = get_lease_windows(properties).select(
        "lease_start_date", "last_available_date"
    )
    bounds = union_all(
        [lease_dates, mart.select("month")], allow_missing_columns=True
    ).agg(
        trunc(F.min("lease_start_date"), "month").alias("expected_min_month"),
        trunc(F.max("last_available_date"), "month").alias("expected_max_month"),
        F.min("month").alias("actual_min_month"),
        F.max("month").alias("actual_max_month"),
    )

    def is_mismatch(bound: str) -> Column:
        expected = col(f"expected_{bound}_month")
        actual = col(f"actual_{bound}_month")
        return (
            ~expected.eqNullSafe(actual)
            if strict
            else coalesce(expected != actual, lit(False))
        )

    return bounds.withColumn("failed", is_mismatch("min") | is_mismatch("max"))


def find_completeness_violations(
    properties: DataFrame, rooms: DataFrame, mart: DataFrame
) -> DataFrame:
    """Return the mart keys that are missing, duplicated or unexpected (stored without any available night)."""
    windows = (
        compute_room_availability(properties, rooms, BY_LISTING)
        .groupBy(*BY_LISTING, START)
        .agg(F.max(END).alias(END))
    )
    expected_keys = intervals.split_by_period(windows, "month").select(
        *MART_KEY, lit(False).alias("is_stored")
    )
    stored_keys = mart.select(*MART_KEY, lit(True).alias("is_stored"))
    violation_type = (
        when(~col("is_expected"), "unexpected")
        .when(col("stored_rows") == 0, "missing")
        .when(col("stored_rows") > 1, "duplicate")
    )
    return (
        expected_keys.unionByName(stored_keys)
        .groupBy(*MART_KEY)
        .agg(
            count_if("is_stored").alias("stored_rows"),
            bool_or(~col("is_stored")).alias("is_expected"),
        )
        .select(*MART_KEY, "stored_rows", violation_type.alias("problem"))
        .filter(col("problem").isNotNull())
    )
