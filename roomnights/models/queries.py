"""Queries that build each layer of the data model from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roomnights.models import availability, occupancy
from roomnights.models.staging import publish_staging_view, read_portfolio, read_staged
from roomnights.operators import intervals
from roomnights.operators.intervals import END, START
from roomnights.sources.schemas import PROPERTIES, ROOMS, TENANCIES, Entity
from roomnights.sources.warehouse import Warehouse


def stg_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the properties staging view, with columns renamed and lease dates and timestamps parsed."""
    return _build_staging_view(spark, data_dir, PROPERTIES)


def stg_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rooms staging view, with columns renamed and update and deletion timestamps parsed."""
    return _build_staging_view(spark, data_dir, ROOMS)


def stg_tenancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tenancies staging view, with columns renamed, dates parsed and status normalised."""
    return _build_staging_view(spark, data_dir, TENANCIES)


def property_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's inclusive availability window, based on its lease and soft-delete dates."""
    return availability.get_lease_windows(read_staged(spark, data_dir, PROPERTIES))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last date on which any property is available."""
    return availability.get_calendar_bounds(read_staged(spark, data_dir, PROPERTIES))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a date spine covering the full range of property availability."""
    return availability.build_reporting_calendar(
        read_staged(spark, data_dir, PROPERTIES)
    )


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension: each date with its week, month, quarter, year and open property count."""
    return availability.build_calendar_dimension(
        read_staged(spark, data_dir, PROPERTIES)
    )


def room_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the availability date ranges for each room and property."""
    properties, rooms, _ = read_portfolio(spark, data_dir)
    return availability.compute_room_availability(properties, rooms).select(
        "property_id",
        "room_id",
        col(START).alias("available_from"),
        col(END).alias("available_to_exclusive"),
        intervals.nights().alias("nights"),
    )


def available_room_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per available room-night, the occupancy denominator at daily grain."""
    properties, rooms, _ = read_portfolio(spark, data_dir)
    return occupancy.available_nights(properties, rooms)


def active_tenancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stay intervals of active tenancies with at least one night."""
    return occupancy.intervals_to_stay_dates(
        occupancy.get_distinct_stays(read_staged(spark, data_dir, TENANCIES))
    )


def room_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's history as alternating occupied and vacant spells."""
    return occupancy.spells(read_portfolio(spark, data_dir)).select(
        "property_id",
        "room_id",
        col(START).alias("spell_start"),
        col(END).alias("spell_end_exclusive"),
        "is_occupied",
        intervals.nights().alias("nights"),
    )


def room_day_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per available room-night with its occupancy flag, for auditing."""
    return occupancy.compute_room_nights(read_portfolio(spark, data_dir))


def _build_staging_view(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    return publish_staging_view(
        Warehouse.over_folder(spark, data_dir, [entity]), entity
    )
