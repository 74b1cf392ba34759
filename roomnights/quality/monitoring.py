"""Freshness and anomaly monitoring for the change feeds and the occupancy rate."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    floor,
    lead,
    lit,
    median,
    sqrt,
    try_divide,
    unix_micros,
    when,
)

from roomnights.functions.dates import is_later_by, utc_date
from roomnights.operators import intervals
from roomnights.operators.intervals import END, START

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_Z_SCORE = 0.6745


def compute_freshness(
    staged_changes: DataFrame,
    feed: str,
    as_of: datetime,
    stale_after: timedelta = timedelta(days=1),
    late_after: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return one row of freshness and late-arrival metrics for a feed at ``as_of``."""
    age_seconds = floor(
        (unix_micros(lit(as_of)) - unix_micros(F.max("ingested_at"))) / 1_000_000
    )
    return (
        staged_changes.filter(col("ingested_at") <= as_of)
        .agg(
            lit(feed).alias("feed"),
            F.count("*").alias("delivery_count"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.max("updated_at").alias("last_updated_at"),
            age_seconds.alias("age_seconds"),
            count_if(is_later_by("ingested_at", "updated_at", late_after)).alias(
                "late_count"
            ),
            count_if(col("updated_at").isNull()).alias("undated_count"),
        )
        .withColumn(
            "is_stale",
            coalesce(col("age_seconds") > stale_after.total_seconds(), lit(True)),
        )
    )


def detect_volume_anomalies(
    deliveries: DataFrame, baseline_days: int = 28, num_stddevs: int = 3
) -> DataFrame:
    """Compare each ``feed``'s daily delivery count with a trailing baseline, including days with no deliveries."""
    feed_window = Window.partitionBy("feed").orderBy(START)
    delivery_intervals = (
        deliveries.groupBy("feed", utc_date("ingested_at").alias(START))
        .count()
        .withColumns(
            {
                "delivered_on": col(START),
                END: coalesce(lead(START).over(feed_window), date_add(START, 1)),
            }
        )
    )
    daily_counts = intervals.explode_days(delivery_intervals, "ingest_date").select(
        "feed",
        "ingest_date",
        when(col("ingest_date") == col("delivered_on"), col("count"))
        .otherwise(0)
        .alias("delivery_count"),
    )

    # Use exact integer arithmetic so that rounding cannot flag a count that is exactly on the threshold.
    baseline_window = (
        Window.partitionBy("feed")
        .orderBy("ingest_date")
        .rowsBetween(-baseline_days, -1)
    )
    n = baseline_days
    count = col("delivery_count").cast("decimal(13, 0)")
    total = when(
        F.count("*").over(baseline_window) == n, F.sum(count).over(baseline_window)
    )
    scaled_variance = n * F.sum(count * count).over(baseline_window) - total * total
    scaled_deviation = n * count - total
    is_anomaly = scaled_deviation * scaled_deviation * (n - 1) > scaled_variance * (
        num_stddevs**2 * n
    )
    return daily_counts.withColumns(
        {
            "baseline_mean": total.cast("double") / n,
            "baseline_stddev": sqrt(scaled_variance.cast("double") / (n * (n - 1))),
            "anomaly": when(is_anomaly & (scaled_deviation > 0), "high")
            .when(is_anomaly, "low")
            .otherwise("none"),
        }
    )


def detect_occupancy_anomalies(
    property_months: DataFrame,
    before: date,
    min_months: int = 12,
    threshold: float = 3.5,
) -> DataFrame:
    """Return the months in which a property's rate is an outlier from its own median, by modified z-score."""
    by_property = Window.partitionBy("property_id")
    deviation = col("occupancy_rate") - col("median_rate")
    return (
        property_months.filter(col("month") < before)
        .withColumns(
            {
                "median_rate": median("occupancy_rate").over(by_property),
                "months": F.count("*").over(by_property),
            }
        )
        .withColumn("median_deviation", median(F.abs(deviation)).over(by_property))
        .withColumn(
            "score", try_divide(_MAD_TO_Z_SCORE * deviation, "median_deviation")
        )
        .filter((col("months") >= min_months) & (F.abs("score") > threshold))
        .select(
            "property_id",
            "month",
            "occupancy_rate",
            "median_rate",
            "median_deviation",
            "score",
        )
    )
