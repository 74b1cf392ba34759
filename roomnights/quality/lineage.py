"""Trace the mart's occupied nights back to their source tenancies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, count_if, dayofmonth, lit, size

from roomnights.models.availability import BY_LISTING, compute_room_availability
from roomnights.models.mart import MART_KEY
from roomnights.models.occupancy import get_valid_stays
from roomnights.models.staging import Portfolio
from roomnights.operators import intervals
from roomnights.operators.intervals import START
from roomnights.operators.joins import skew_join
from roomnights.scratch import materialize

_ROOM_MONTH_KEY = (*MART_KEY, "room_id")


def compute_tenancy_shares(portfolio: Portfolio) -> DataFrame:
    """Return the covered, exclusively covered and credited nights per mart row and tenancy.

    Each night is split equally among the tenancies that cover it, so the shares sum to the mart's total.
    Daily tenancy counts are held in a 31-element array per room and month, which avoids a pairwise join.
    """
    stays = intervals.merge(
        get_valid_stays(portfolio.tenancies), ["room_id", "tenancy_id"]
    )
    windows = compute_room_availability(
        portfolio.properties, portfolio.rooms, BY_LISTING
    )
    stay_months = intervals.split_by_period(
        intervals.intersect(stays, windows, ["room_id"]), "month"
    ).select(
        *_ROOM_MONTH_KEY,
        "tenancy_id",
        dayofmonth(START).alias("first_day"),
        intervals.nights().alias("nights"),
    )
    stay_months = materialize(stay_months, "stay_months")
    first_day = col("first_day")
    nights = col("nights")
    daily_counts = [
        count_if(lit(day).between(first_day, first_day + nights - 1))
        for day in range(1, 32)
    ]
    room_month_counts = stay_months.groupBy(*_ROOM_MONTH_KEY).agg(
        array(*daily_counts).alias("depths")
    )
    counts_in_stay = F.slice("depths", first_day, nights.cast("int"))
    return (
        skew_join(stay_months, room_month_counts, _ROOM_MONTH_KEY, null_safe=True)
        .groupBy(*MART_KEY, "tenancy_id")
        .agg(
            F.sum(nights).alias("covered_nights"),
            F.sum(size(F.filter(counts_in_stay, lambda count: count == 1))).alias(
                "sole_nights"
            ),
            F.sum(
                aggregate(counts_in_stay, lit(0.0), lambda acc, count: acc + 1 / count)
            ).alias("credited_nights"),
        )
    )
