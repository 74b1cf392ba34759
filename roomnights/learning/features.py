"""Booking and property features for the ML models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lower, struct, trim

from roomnights.models.staging import Portfolio
from roomnights.operators.joins import skew_join
from roomnights.operators.versions import latest


def get_unambiguous_bookings(tenancies: DataFrame) -> DataFrame:
    """Deduplicate by tenancy id, dropping ids with conflicting rows because they have no reliable label."""
    value_columns = [name for name in tenancies.columns if name != "tenancy_id"]
    return (
        tenancies.groupBy("tenancy_id")
        .agg(
            F.min(struct(*value_columns)).alias("least"),
            F.max(struct(*value_columns)).alias("greatest"),
        )
        .filter(col("least") == col("greatest"))
        .select("tenancy_id", "least.*")
        .drop("updated_at")
        .withColumn("nights", datediff("check_out_date", "check_in_date"))
    )


def get_property_cities(properties: DataFrame) -> DataFrame:
    """Return the trimmed, lowercased city from each property's latest record."""
    latest_properties = latest(
        properties.select("property_id", "updated_at", "city"),
        ["property_id"],
        ["updated_at"],
    )
    return latest_properties.select("property_id", _normalize_label("city"))


def with_room_and_property_features(
    bookings: DataFrame, portfolio: Portfolio
) -> DataFrame:
    """Add ``room_type``, ``property_id`` and ``city`` to each booking, with nulls where unavailable."""
    rooms = portfolio.rooms.select("room_id", "updated_at", "property_id", "room_type")
    room_features = skew_join(
        latest(rooms, ["room_id"], ["updated_at"]).select(
            "room_id", "property_id", _normalize_label("room_type")
        ),
        get_property_cities(portfolio.properties),
        ["property_id"],
        "left",
    )
    return skew_join(bookings, room_features, ["room_id"], "left")


def _normalize_label(column_name: str) -> Column:
    return lower(trim(column_name)).alias(column_name)
