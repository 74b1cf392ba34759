"""Query entry points that run the double-booking jobs over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomnights.conflicts.double_bookings import (
    count_double_booked_nights,
    find_overlapping_bookings,
)
from roomnights.conflicts.groups import find_conflict_groups
from roomnights.conflicts.relocation import propose_relocations
from roomnights.models.staging import read_portfolio, read_staged
from roomnights.sources.schemas import TENANCIES


def overlapping_tenancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of active tenancies that overlap in the same room."""
    return find_overlapping_bookings(read_staged(spark, data_dir, TENANCIES))


def double_booked_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count room-nights booked more than once, per property and month."""
    return count_double_booked_nights(read_portfolio(spark, data_dir))


def overlap_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transitively overlapping tenancies so that related double bookings can be reviewed together."""
    return find_conflict_groups(read_staged(spark, data_dir, TENANCIES))


def relocate_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a vacant room in the same property for each double-booked stay, without creating new conflicts."""
    return propose_relocations(read_portfolio(spark, data_dir))
