"""Vacancy analytics: free room search, vacancy durations and resale of cancelled nights."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    least,
    lit,
    percentile_approx,
    product,
)

from roomnights.models.availability import compute_room_availability
from roomnights.models.occupancy import (
    ACTIVE,
    CANCELLED,
    stay_dates_to_intervals,
    has_nights,
    spells,
    compute_spells_in_windows,
)
from roomnights.models.staging import Portfolio
from roomnights.operators import intervals
from roomnights.operators.intervals import END, START

_GAP_PERCENTILES = (50, 90, 99)


def find_free_rooms(portfolio: Portfolio, check_in: date, check_out: date) -> DataFrame:
    """Find rooms that are bookable for the entire requested period, with the vacant spell that covers it."""
    if check_out <= check_in:
        raise ValueError(
            f"The check-out, {check_out}, must come after the check-in, {check_in}."
        )
    covers_request = (col(START) <= check_in) & (col(END) >= check_out)
    windows = compute_room_availability(portfolio.properties, portfolio.rooms).filter(
        covers_request
    )
    return (
        compute_spells_in_windows(windows, portfolio.tenancies)
        .filter(~col("is_occupied") & covers_request)
        .select(
            "property_id",
            "room_id",
            col(START).alias("free_from"),
            col(END).alias("free_until_exclusive"),
            intervals.nights().alias("free_nights"),
        )
    )


def compute_survival_curve(portfolio: Portfolio, cutoff_date: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of how long a vacated room stays empty.

    Vacancies are censored at the end of availability or at ``cutoff_date``. The curve has one row per
    distinct duration, so the size of the single-partition window is bounded by the data's date range.
    """
    is_relet = _is_vacancy_before_stay() & (col(END) < cutoff_date)
    durations = (
        spells(portfolio)
        .filter(_is_vacancy_after_stay() & (col(START) < cutoff_date))
        .groupBy(datediff(least(END, lit(cutoff_date)), START).alias("duration_nights"))
        .agg(count_if(is_relet).alias("relet"), count_if(~is_relet).alias("censored"))
    )
    global_window = Window.partitionBy(lit(0))
    at_risk = F.sum(col("relet") + col("censored")).over(
        global_window.orderBy(desc("duration_nights"))
    )
    survival_probability = product(1 - col("relet") / col("at_risk")).over(
        global_window.orderBy("duration_nights")
    )
    return durations.select(
        "duration_nights", at_risk.alias("at_risk"), "relet", "censored"
    ).withColumn("still_vacant_share", survival_probability)


def estimate_gap_quantiles(portfolio: Portfolio, accuracy: int = 1_000) -> DataFrame:
    """Estimate quantiles of the gaps between stays, per property and overall (null ``property_id``).

    The rank error of each quantile is at most the number of gaps divided by ``accuracy``.
    """
    quantiles = percentile_approx(
        intervals.nights(), [p / 100 for p in _GAP_PERCENTILES], accuracy
    )
    return (
        spells(portfolio)
        .filter(_is_vacancy_after_stay() & _is_vacancy_before_stay())
        .rollup("property_id")
        .agg(count("*").alias("gap_count"), quantiles.alias("quantiles"))
        .select(
            "property_id",
            "gap_count",
            *[
                col("quantiles")[index].alias(f"p{p}_nights")
                for index, p in enumerate(_GAP_PERCENTILES)
            ],
        )
    )


def count_resold_cancelled_nights(portfolio: Portfolio) -> DataFrame:
    """Count the available nights that were cancelled, and how many were resold, per property and month."""
    status = col("status")
    bookings = stay_dates_to_intervals(
        portfolio.tenancies.filter(status.isin(ACTIVE, CANCELLED) & has_nights())
    )
    cancelled = intervals.sum_interval_weights(
        bookings, ["room_id"], stays=status == ACTIVE, cancellations=status == CANCELLED
    ).filter(col("cancellations") > 0)
    available = intervals.intersect(
        cancelled,
        compute_room_availability(portfolio.properties, portfolio.rooms),
        ["room_id"],
    )
    return (
        intervals.split_by_period(available, "month")
        .groupBy("month", "property_id")
        .agg(
            intervals.sum_nights().alias("cancelled_nights"),
            intervals.sum_nights(col("stays") > 0).alias("resold_nights"),
            intervals.sum_nights(col("stays") == 0).alias("lost_nights"),
        )
        .withColumn("resale_rate", col("resold_nights") / col("cancelled_nights"))
    )


def _is_vacancy_after_stay() -> Column:
    """Match vacancies that follow a stay. Spells alternate, so any vacancy starting after ``window_start`` qualifies."""
    return ~col("is_occupied") & (col(START) > col("window_start"))


def _is_vacancy_before_stay() -> Column:
    return ~col("is_occupied") & (col(END) < col("window_end"))
