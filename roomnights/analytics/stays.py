"""Turnover and length-of-stay metrics. Lease dates and soft deletes are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, trunc, when, year

from roomnights.models.availability import get_room_listings
from roomnights.models.occupancy import get_distinct_stays
from roomnights.operators import intervals
from roomnights.operators.intervals import END, START
from roomnights.operators.joins import skew_join


def compute_monthly_turnover(rooms: DataFrame, tenancies: DataFrame) -> DataFrame:
    """Count move-ins, move-outs and same-day changeovers per property and month."""
    room_days = (
        intervals.bounds(get_distinct_stays(tenancies))
        .groupBy("room_id", "day")
        .agg(
            count_if("is_start").alias("arrivals"),
            count_if(~col("is_start")).alias("departures"),
        )
    )
    arrivals = col("arrivals")
    departures = col("departures")
    return (
        skew_join(room_days, get_room_listings(rooms), ["room_id"])
        .groupBy(trunc("day", "month").alias("month"), "property_id")
        .agg(
            F.sum(arrivals).alias("move_ins"),
            F.sum(departures).alias("move_outs"),
            (F.sum(arrivals) - F.sum(departures)).alias("net_change"),
            count_if((arrivals > 0) & (departures > 0)).alias("same_day_changeovers"),
        )
    )


def compute_length_distribution(rooms: DataFrame, tenancies: DataFrame) -> DataFrame:
    """Compute the length-of-stay distribution by check-in year and room type.

    Percentiles are exact. They are derived from a histogram of lengths to avoid sorting each group's stays.
    """
    group_cols = ["check_in_year", "room_type"]
    histogram = (
        skew_join(
            get_distinct_stays(tenancies),
            rooms.select("room_id", "room_type").distinct(),
            ["room_id"],
            "left",
        )
        .groupBy(
            year(START).alias("check_in_year"),
            "room_type",
            datediff(END, START).alias("nights"),
        )
        .agg(count("*").alias("stays"))
    )
    group_window = Window.partitionBy(*group_cols)

    def percentile(percent: int) -> Column:
        reaches_percentile = col("stays_so_far") * 100 >= col("all_stays") * percent
        return F.min(when(reaches_percentile, col("nights"))).alias(
            f"p{percent}_nights"
        )

    return (
        histogram.withColumn(
            "stays_so_far", F.sum("stays").over(group_window.orderBy("nights"))
        )
        .withColumn("all_stays", F.sum("stays").over(group_window))
        .groupBy(*group_cols)
        .agg(
            F.sum("stays").alias("stay_count"),
            (F.sum(col("stays") * col("nights")) / F.sum("stays")).alias("mean_nights"),
            F.min("nights").alias("min_nights"),
            percentile(50),
            percentile(90),
            F.max("nights").alias("max_nights"),
        )
    )
