"""Compute occupancy over available room-nights.

All metrics derive from spells: maximal intervals in which a room is available and either continuously
occupied or continuously vacant. The spell count scales with the number of stays, not the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, try_divide

from roomnights.models.availability import (
    BY_LISTING,
    BY_PROPERTY,
    compute_room_availability,
)
from roomnights.models.staging import Portfolio
from roomnights.operators import intervals
from roomnights.operators.intervals import END, START
from roomnights.operators.joins import colocate_by_key, repartition_for_fanout

ACTIVE = "active"
CANCELLED = "cancelled"


def has_nights() -> Column:
    """Check that check-out is after check-in. A null check-out means no nights, not an open-ended stay."""
    return col("check_out_date") > col("check_in_date")


def stay_dates_to_intervals(tenancies: DataFrame) -> DataFrame:
    """Convert stay dates to interval columns.

    The ``stack`` generator blocks predicate pushdown. Without it, each filter on these columns
    would be pushed below staging and parse the dates again.
    """
    dates = stack(lit(1), "check_in_date", "check_out_date").alias(START, END)
    return tenancies.select("*", dates).drop("check_in_date", "check_out_date")


def intervals_to_stay_dates(stays: DataFrame) -> DataFrame:
    return stays.withColumnsRenamed({START: "check_in_date", END: "check_out_date"})


def get_valid_stays(tenancies: DataFrame) -> DataFrame:
    """Return active tenancies of at least one night, with their dates as interval columns."""
    return stay_dates_to_intervals(tenancies.filter(col("status") == ACTIVE)).filter(
        col(START) < col(END)
    )


def get_distinct_stays(tenancies: DataFrame, *extra_cols: str) -> DataFrame:
    """Return valid stays deduplicated by room, dates and ``extra_cols``."""
    return (
        get_valid_stays(tenancies).select(*extra_cols, "room_id", START, END).distinct()
    )


def compute_room_spans(room_intervals: DataFrame) -> DataFrame:
    """Return the bounding date range of each room's intervals."""
    return room_intervals.groupBy("room_id").agg(
        F.min(START).alias("span_start"), F.max(END).alias("span_end")
    )


def overlaps_room_span() -> Column:
    """Check whether a tenancy overlaps a date range from ``compute_room_spans``."""
    return (col("check_in_date") < col("span_end")) & (
        col("check_out_date") > col("span_start")
    )


def compute_spells_in_windows(windows: DataFrame, tenancies: DataFrame) -> DataFrame:
    """Tile room windows with occupied and vacant spells. Overlapping stays count once."""
    return intervals.tile(
        windows, get_valid_stays(tenancies), ["room_id"], "is_occupied"
    )


def spells(portfolio: Portfolio, grain: Sequence[str] = BY_PROPERTY) -> DataFrame:
    """Return each room's occupied and vacant spells at the given ``grain``."""
    return compute_spells_in_windows(
        compute_room_availability(portfolio.properties, portfolio.rooms, grain),
        portfolio.tenancies,
    )


def available_nights(properties: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return one row per available room-night, the occupancy denominator at daily grain."""
    return _explode_to_nights(compute_room_availability(properties, rooms, BY_LISTING))


def compute_room_nights(portfolio: Portfolio) -> DataFrame:
    """Return one row per available room-night with its occupancy flag, for auditing."""
    return _explode_to_nights(spells(portfolio, BY_LISTING), "is_occupied")


def compute_room_counts(portfolio: Portfolio, grain: Sequence[str]) -> DataFrame:
    """Return intervals over which each group's available and occupied room counts are constant."""
    room_counts = intervals.sum_interval_weights(
        spells(portfolio, grain),
        grain,
        available_rooms=lit(1),
        occupied_rooms=col("is_occupied"),
    )
    return room_counts.filter(col("available_rooms") > 0)


def occupancy_rate() -> Column:
    """Return the canonical occupancy metric: occupied nights / available nights, never an average of rates."""
    return try_divide("occupied_room_nights", "available_room_nights")


def split_spells_by_month(room_spells: DataFrame) -> DataFrame:
    """Split spells at month boundaries for aggregation by property.

    Spells are colocated by property before splitting to avoid shuffling the much larger
    set of room-month rows.
    """
    return intervals.split_by_period(colocate_by_key(room_spells, BY_PROPERTY), "month")


def count_nights(room_spells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate spells by ``keys`` into available nights, occupied nights and occupancy rate."""
    return (
        room_spells.groupBy(*keys)
        .agg(
            intervals.sum_nights().alias("available_room_nights"),
            intervals.sum_nights(col("is_occupied")).alias("occupied_room_nights"),
        )
        .withColumn("occupancy_rate", occupancy_rate())
    )


def property_months(portfolio: Portfolio) -> DataFrame:
    """Return night counts and occupancy rate per property and month, across all its listed names and cities."""
    return count_nights(
        split_spells_by_month(spells(portfolio)), ["property_id", "month"]
    )


def _explode_to_nights(room_intervals: DataFrame, *extra_cols: str) -> DataFrame:
    days = intervals.explode_days(
        repartition_for_fanout(room_intervals, [*BY_LISTING, "room_id"]),
        "calendar_date",
    )
    return days.select("calendar_date", *BY_LISTING, "room_id", *extra_cols)
