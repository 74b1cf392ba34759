"""Cluster properties by occupancy seasonality, independent of their mean occupancy."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    element_at,
    lit,
    row_number,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from roomnights.functions.binding import bind
from roomnights.operators.joins import skew_join
from roomnights.scratch import materialize

_MONTHS = range(1, 13)
_INIT_SAMPLE_SIZE = 4096
_MAX_PASSES, _SETTLED_DISTANCE = 100, 1e-3


def build_seasonal_profiles(monthly_df: DataFrame, cutoff: date) -> DataFrame:
    """Return ``peak_month`` and mean-centred monthly rates for each property with all twelve calendar months."""

    def monthly_rate(month: int) -> Column:
        occupied, available = [
            F.sum(when(F.month("month") == month, col(name)))
            for name in ("occupied_room_nights", "available_room_nights")
        ]
        return occupied / available

    rates = col("rates")
    mean = aggregate(rates, lit(0.0), lambda acc, rate: acc + rate) / len(_MONTHS)
    return (
        monthly_df.filter(col("month") < cutoff)
        .groupBy("property_id")
        .agg(array(*map(monthly_rate, _MONTHS)).alias("rates"))
        .withColumn("mean", mean)
        .filter(col("mean").isNotNull())
        .select(
            "property_id",
            array_position(rates, array_max(rates)).cast("int").alias("peak_month"),
            transform(rates, lambda rate: rate - col("mean")).alias("profile"),
        )
    )


def segment_by_seasonality(
    monthly_df: DataFrame, cutoff: date, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each property's k-means segment, numbered by lowest property id, and its distance to the centroid."""
    profiles_df = materialize(build_seasonal_profiles(monthly_df, cutoff), "profiles")
    clustered_df = _run_kmeans(profiles_df, num_segments, seed)
    centroids_df = (
        clustered_df.groupBy("cluster")
        .agg(
            F.min("property_id").alias("least_id"),
            _mean_profile().alias("mean"),
        )
        .withColumn(
            "segment",
            row_number().over(Window.partitionBy(lit(0)).orderBy("least_id")) - 1,
        )
    )
    distance = sqrt(_squared_distance(col("mean"))).alias("distance")
    return skew_join(clustered_df, centroids_df, ["cluster"]).select(
        "property_id", "peak_month", "segment", distance
    )


def _run_kmeans(profiles_df: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Run Lloyd's algorithm on all profiles, initialised by fitting k-means on a hash-based sample."""
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster", lit(0))
    sample_df = profiles_df.orderBy(
        xxhash64("property_id", lit(seed)), "property_id"
    ).limit(_INIT_SAMPLE_SIZE)
    features_df = sample_df.select(array_to_vector(col("profile")).alias("features"))
    initial_model = KMeans(
        k=num_segments, seed=seed, maxIter=_MAX_PASSES, tol=_SETTLED_DISTANCE
    ).fit(features_df)
    centroids = {
        cluster: centroid.tolist()
        for cluster, centroid in enumerate(initial_model.clusterCenters())
    }
    for _ in range(_MAX_PASSES):
        distances = array(
            *[_squared_distance(lit(centroid)) for centroid in centroids.values()]
        )
        clustered_df = profiles_df.withColumn(
            "cluster", bind(distances, lambda d: array_position(d, array_min(d)) - 1)
        )
        new_centroids = dict(
            clustered_df.groupBy("cluster").agg(_mean_profile()).collect()
        )
        if all(
            math.dist(centroid, centroids[cluster]) < _SETTLED_DISTANCE
            for cluster, centroid in new_centroids.items()
        ):
            break
        centroids |= new_centroids
    return clustered_df


def _mean_profile() -> Column:
    return array(*[avg(element_at("profile", month)) for month in _MONTHS])


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
