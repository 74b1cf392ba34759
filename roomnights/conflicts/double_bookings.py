"""Detect double bookings, which the occupancy rate hides by counting each room-night once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, least, lit

from roomnights.models.availability import compute_room_availability
from roomnights.models.occupancy import ACTIVE, stay_dates_to_intervals, get_valid_stays
from roomnights.models.staging import Portfolio
from roomnights.operators import intervals
from roomnights.operators.intervals import END, START
from roomnights.operators.overlaps import (
    contested,
    find_overlapping_pairs,
    repeat_rows,
    overlap_bounds,
    materialize_overlapping,
)

BOOKING_COLUMNS = ["tenancy_id", "room_id", START, END]


def get_active_bookings(tenancies: DataFrame) -> DataFrame:
    """Return active tenancies with an id, a room and both dates. Empty and reversed intervals are kept for review."""
    return (
        stay_dates_to_intervals(tenancies.filter(col("status") == ACTIVE))
        .select(*BOOKING_COLUMNS)
        .dropna()
    )


def find_conflicting_stays(tenancies: DataFrame) -> DataFrame:
    """Return the distinct valid stays that overlap another row for the same room."""
    return contested(
        get_valid_stays(tenancies).select(*BOOKING_COLUMNS), ["room_id"]
    ).select(*BOOKING_COLUMNS)


def overlap_pair_columns() -> list[Column]:
    """Return the columns for an overlapping pair: room, both tenancy ids in lexicographic order and overlap bounds."""
    id_columns = "first.tenancy_id", "second.tenancy_id"
    sorted_ids = least(*id_columns).alias("tenancy_id_a"), greatest(*id_columns).alias(
        "tenancy_id_b"
    )
    return [col("room_id"), *sorted_ids, *overlap_bounds()]


def find_overlapping_bookings(tenancies: DataFrame) -> DataFrame:
    """Return pairs of active tenancies that overlap in the same room, ordered by room and overlap start.

    Duplicate rows produce duplicate pairs. They are deduplicated for the join and expanded afterwards.
    """
    booking_counts = materialize_overlapping(
        get_active_bookings(tenancies), ["room_id"]
    )
    pairs = (
        find_overlapping_pairs(booking_counts, ["room_id"])
        .filter(col("first.tenancy_id") != col("second.tenancy_id"))
        .select(
            *overlap_pair_columns(),
            (col("first.copies") * col("second.copies")).alias("copies"),
        )
    )
    return repeat_rows(pairs, "copies", order=["room_id", "overlap_start"])


def count_double_booked_nights(portfolio: Portfolio) -> DataFrame:
    """Count available room-nights booked by two or more distinct tenancy ids, per property and month."""
    tenancy_intervals = intervals.merge(
        find_conflicting_stays(portfolio.tenancies), ["room_id", "tenancy_id"]
    )
    double_booked = intervals.sum_interval_weights(
        tenancy_intervals, ["room_id"], depth=lit(1)
    ).filter(col("depth") >= 2)
    available = intervals.intersect(
        double_booked,
        compute_room_availability(portfolio.properties, portfolio.rooms),
        ["room_id"],
    )
    return (
        intervals.split_by_period(available, "month")
        .groupBy("month", "property_id")
        .agg(
            intervals.sum_nights().alias("double_booked_nights"),
            F.sum(intervals.nights() * (col("depth") - 1)).alias("excess_bookings"),
            count_distinct("room_id").alias("rooms_affected"),
            F.max("depth").alias("peak_depth"),
        )
    )
