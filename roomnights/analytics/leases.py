"""Lease lifecycle metrics: lease-up time, capacity lost to soft deletes and expiry exposure."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    lit,
    min_by,
    when,
    year,
)

from roomnights.models.availability import BY_PROPERTY, compute_room_availability
from roomnights.models.occupancy import (
    count_nights,
    get_distinct_stays,
    compute_room_counts,
    compute_spells_in_windows,
)
from roomnights.models.staging import Portfolio
from roomnights.operators import intervals
from roomnights.operators.intervals import END, START
from roomnights.operators.joins import skew_join, union_all
from roomnights.scratch import materialize


def compute_lease_up_time(
    portfolio: Portfolio, occupancy_threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Compute when each property opened and when its occupancy first reached ``occupancy_threshold``."""
    available = col("available_rooms")
    occupied = col("occupied_rooms")
    meets_threshold = (
        occupied * occupancy_threshold.denominator
        >= available * occupancy_threshold.numerator
    )
    lease_up_vacant_nights = (
        (available - occupied)
        * intervals.nights()
        * (col(START) < col("filled_on")).cast("int")
    )
    return (
        compute_room_counts(portfolio, BY_PROPERTY)
        .withColumn(
            "filled_on",
            F.min(when(meets_threshold, col(START))).over(
                Window.partitionBy("property_id")
            ),
        )
        .groupBy("property_id")
        .agg(
            F.min(START).alias("opened_on"),
            min_by(available, START).alias("opening_rooms"),
            F.min("filled_on").alias("filled_on"),
            datediff(F.min("filled_on"), F.min(START)).alias("days_to_fill"),
            F.sum(lease_up_vacant_nights).alias("vacant_nights_until_filled"),
        )
    )


def compute_nights_lost_to_deletion(
    properties: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Split each property's leased room-nights per year into available nights and nights lost to soft deletes.

    If both the property and the room were deleted, the night is attributed to the property deletion.
    """

    def clear_deleted_at(df: DataFrame) -> DataFrame:
        return df.withColumn("deleted_at", lit(None).cast("timestamp"))

    scenarios = {
        "leased": compute_room_availability(
            clear_deleted_at(properties), clear_deleted_at(rooms)
        ),
        "property_open": compute_room_availability(properties, clear_deleted_at(rooms)),
        "available": compute_room_availability(properties, rooms),
    }
    windows = union_all(
        df.withColumn("reading", lit(name)) for name, df in scenarios.items()
    )
    leased, property_open, available = [
        intervals.sum_nights(col("reading") == name) for name in scenarios
    ]
    return (
        intervals.split_by_period(windows, "year")
        .groupBy("property_id", year("year").alias("year"))
        .agg(
            leased.alias("leased_room_nights"),
            (leased - property_open).alias("lost_to_property_deletion"),
            (property_open - available).alias("lost_to_room_deletion"),
            available.alias("available_room_nights"),
        )
    )


def compute_expiry_exposure(
    portfolio: Portfolio, first_year: int, num_years: int = 2
) -> DataFrame:
    """Find properties whose availability ends in the given years and count the stays booked past that date.

    The last column, ``rate_<year>``, is the property's occupancy rate in the year before ``first_year``.
    """
    previous_year = (date(first_year - 1, 1, 1), date(first_year, 1, 1))
    horizon = date(first_year + num_years, 1, 1)
    all_windows = compute_room_availability(portfolio.properties, portfolio.rooms)
    closures = (
        all_windows.groupBy("property_id")
        .agg(F.max(END).alias("closed_from"))
        .filter(
            (col("closed_from") > previous_year[1]) & (col("closed_from") <= horizon)
        )
    )
    windows = materialize(
        skew_join(all_windows, closures, ["property_id"]), "closing_windows"
    )
    closing_rooms = windows.filter(col(END) == col("closed_from")).drop(START, END)
    recent_tenancies = portfolio.tenancies.filter(
        col("check_out_date") > previous_year[0]
    )
    stays = get_distinct_stays(
        recent_tenancies.filter(col("check_out_date") > previous_year[1]),
        "tenancy_id",
        "tenant_id",
    )
    exposure_counts = (
        skew_join(
            stays, closing_rooms, ["room_id"], condition=col(END) > col("closed_from")
        )
        .groupBy("property_id")
        .agg(
            count_distinct("tenancy_id").alias("stranded_tenancies"),
            count_distinct("tenant_id").alias("stranded_tenants"),
        )
    )
    rates = count_nights(
        compute_spells_in_windows(
            intervals.clip(windows, *previous_year), recent_tenancies
        ),
        ["property_id"],
    ).select("property_id", col("occupancy_rate").alias(f"rate_{first_year - 1}"))
    return (
        closing_rooms.groupBy("property_id")
        .agg(
            date_sub(F.max("closed_from"), 1).alias("last_available_date"),
            count("*").alias("closing_rooms"),
        )
        .join(exposure_counts, "property_id", "left")
        .fillna(0, ["stranded_tenancies", "stranded_tenants"])
        .join(rates, "property_id", "left")
    )
