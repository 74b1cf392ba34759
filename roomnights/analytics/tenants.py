"""Tenant analytics. ``tenant_id`` can be skewed, as one corporate account may hold a large share of all stays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    first,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    struct,
    xxhash64,
    year,
)

from roomnights.functions.dates import month_number
from roomnights.models.availability import BY_CITY, compute_room_availability
from roomnights.models.occupancy import get_distinct_stays, get_valid_stays
from roomnights.models.staging import Portfolio
from roomnights.operators import intervals
from roomnights.operators.intervals import END, START
from roomnights.operators.joins import skew_join

# 2^14 registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def filter_known_tenants(tenancies: DataFrame) -> DataFrame:
    return tenancies.filter(col("tenant_id").isNotNull())


def peak_rooms(tenancies: DataFrame) -> DataFrame:
    """Return the peak concurrent room count of each tenant who held multiple rooms on the same night."""
    stays = get_valid_stays(filter_known_tenants(tenancies)).filter(
        col("room_id").isNotNull()
    )
    room_counts = intervals.sum_interval_weights(
        intervals.merge(stays, ["tenant_id", "room_id"]), ["tenant_id"], rooms=lit(1)
    )
    return (
        room_counts.filter(col("rooms") >= 2)
        .groupBy("tenant_id")
        .agg(
            F.max("rooms").alias("peak_rooms"),
            min_by(START, struct(-col("rooms"), START)).alias("first_peak_date"),
            intervals.sum_nights().alias("multi_room_nights"),
        )
    )


def build_residencies(tenancies: DataFrame) -> DataFrame:
    """Merge each tenant's overlapping and adjacent stays, across all rooms, into continuous residencies."""
    stays = get_distinct_stays(filter_known_tenants(tenancies), "tenant_id")
    return (
        skew_join(
            stays, intervals.label_runs(stays, ["tenant_id"]), ["tenant_id", START]
        )
        .groupBy(
            "tenant_id", col("run_start").alias("residency_start"), "previous_run_end"
        )
        .agg(
            F.max(END).alias("residency_end_exclusive"),
            count("*").alias("stay_count"),
            count_distinct("room_id").alias("room_count"),
        )
        .select(
            "tenant_id",
            "residency_start",
            "residency_end_exclusive",
            datediff("residency_end_exclusive", "residency_start")
            .cast("bigint")
            .alias("nights"),
            "stay_count",
            "room_count",
            datediff("residency_start", "previous_run_end").alias(
                "days_since_previous"
            ),
        )
    )


def compute_cohort_retention(tenancies: DataFrame, cutoff_date: date) -> DataFrame:
    """Compute monthly retention for tenant cohorts defined by month of first check-in."""
    past_stays = intervals.clip(
        get_valid_stays(filter_known_tenants(tenancies)), end=cutoff_date
    )
    # Merged intervals cover each tenant-month once, so a plain sum gives the distinct tenant count.
    cohort_intervals = (
        intervals.merge(intervals.widen_to_months(past_stays), ["tenant_id"])
        .withColumn("cohort_month", F.min(START).over(Window.partitionBy("tenant_id")))
        .groupBy("cohort_month", START, END)
        .agg(count("*").alias("tenants"))
    )
    cohort_size = first("resident_tenants").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        intervals.split_by_period(cohort_intervals, "month")
        .groupBy(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(F.sum("tenants").alias("resident_tenants"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "resident_tenants",
        )
        .withColumn("retention_rate", col("resident_tenants") / col("cohort_size"))
    )


def estimate_distinct_tenants(portfolio: Portfolio) -> DataFrame:
    """Estimate the distinct tenants housed per city and year, per city, per year and in total.

    Stays are aggregated in a single pass into one HyperLogLog sketch per city and year. The coarser levels are
    unions of those sketches.
    """
    windows = compute_room_availability(portfolio.properties, portfolio.rooms, BY_CITY)
    # Hash the tenant ID because the sketch ignores empty strings.
    hashed_tenancies = filter_known_tenants(portfolio.tenancies).withColumn(
        "tenant", xxhash64("tenant_id")
    )
    stays = get_distinct_stays(hashed_tenancies, "tenant")
    levels = lit(["city_year", "city", "year", "total"])
    return (
        intervals.split_by_period(
            intervals.intersect(stays, windows, ["room_id"]), "year"
        )
        .groupBy("city", year("year").alias("year"))
        .agg(hll_sketch_agg("tenant", _HLL_LG_CONFIG_K).alias("sketch"))
        .cube("city", "year")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("tenant_estimate"),
        )
        .select("level", "city", "year", "tenant_estimate")
    )
