"""Room availability: a room is available during its property's lease, until the room or property is soft-deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    dayofmonth,
    every,
    last_day,
    least,
    lit,
    trunc,
    weekday,
    when,
)

from roomnights.functions.dates import utc_date
from roomnights.operators import intervals
from roomnights.operators.intervals import END, START
from roomnights.operators.joins import skew_join

# Grains: the property columns within which room-nights are deduplicated. Counts differ by grain because an
# export can list one property under several names, and one room under several properties.
BY_LISTING = ("property_id", "property_name", "city")
BY_PROPERTY = ("property_id",)
BY_CITY = ("city",)
WHOLE_PORTFOLIO = ()


def get_lease_windows(properties: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one inclusive window per property row that has both lease dates, including empty windows."""
    day_before_deletion = date_sub(utc_date("deleted_at"), 1)
    return properties.filter(
        col("lease_start_date").isNotNull() & col("lease_end_date").isNotNull()
    ).select(
        *BY_LISTING,
        "lease_start_date",
        least("lease_end_date", day_before_deletion).alias("last_available_date"),
        *keep,
    )


def get_lease_intervals(properties: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return non-empty lease windows as half-open intervals, passing through the columns in ``keep``."""
    bounds = col("lease_start_date").alias(START), date_add(
        "last_available_date", 1
    ).alias(END)
    return (
        get_lease_windows(properties, keep)
        .select(*BY_LISTING, *bounds, *keep)
        .filter(col(START) < col(END))
    )


def get_calendar_bounds(properties: DataFrame) -> DataFrame:
    """Return one row with the min and max available dates across properties, or nulls if there are none."""
    return get_lease_intervals(properties).agg(
        F.min(START).alias("min_date"), date_sub(F.max(END), 1).alias("max_date")
    )


def build_reporting_calendar(properties: DataFrame) -> DataFrame:
    """Build a date spine over the calendar bounds, with each date's month start."""
    date_range = (
        get_calendar_bounds(properties)
        .filter(col("min_date").isNotNull())
        .select(col("min_date").alias(START), date_add("max_date", 1).alias(END))
    )
    return intervals.explode_days(date_range, "calendar_date").withColumn(
        "month", trunc("calendar_date", "month")
    )


def build_calendar_dimension(properties: DataFrame) -> DataFrame:
    """Build the calendar dimension with period attributes and the number of open properties per date."""
    open_leases = intervals.merge(get_lease_intervals(properties), BY_PROPERTY)
    # Count per year so every window function has a partition key. The calendar join fills in missing dates.
    counts = intervals.sum_interval_weights(
        intervals.split_by_period(open_leases, "year"), ["year"], open_properties=lit(1)
    )
    daily_counts = intervals.explode_days(counts, "calendar_date").drop("year")
    return (
        build_reporting_calendar(properties)
        .join(daily_counts, "calendar_date", "left")
        .select(
            "calendar_date",
            (weekday("calendar_date") + 1).alias("iso_weekday"),
            *[
                trunc("calendar_date", period).alias(period)
                for period in ("week", "month", "quarter", "year")
            ],
            dayofmonth(last_day("calendar_date")).alias("days_in_month"),
            coalesce("open_properties", lit(0)).alias("open_properties"),
        )
    )


def compute_room_availability(
    properties: DataFrame, rooms: DataFrame, grain: Sequence[str] = BY_PROPERTY
) -> DataFrame:
    """Return each room's maximal contiguous availability intervals at the given ``grain``.

    Date ranges of duplicate ids are unioned. Both sides are deduplicated before the join
    to avoid a many-to-many fan-out between duplicate properties and duplicate rooms.
    """
    lease_keys = list(dict.fromkeys(["property_id", *grain]))
    leases = intervals.merge(get_lease_intervals(properties), lease_keys)
    all_rows_deleted = every(col("deleted_at").isNotNull())
    deduped_rooms = rooms.groupBy("property_id", "room_id").agg(
        when(all_rows_deleted, utc_date(F.max("deleted_at"))).alias("deleted_on")
    )
    windows = intervals.clip(
        skew_join(deduped_rooms, leases, ["property_id"]), end=col("deleted_on")
    )
    if "property_id" in grain:
        return windows.select(*grain, "room_id", START, END)
    return intervals.merge(windows, [*grain, "room_id"])


def get_room_listings(rooms: DataFrame) -> DataFrame:
    """Return distinct room and property pairs, regardless of lease dates and soft deletes."""
    return (
        rooms.filter(col("property_id").isNotNull())
        .select("room_id", "property_id")
        .distinct()
    )
