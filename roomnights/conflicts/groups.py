"""Group transitively overlapping tenancies without enumerating all overlapping pairs.

Within a room, such a group is a contiguous run of overlapping intervals. Only ids with rows in several
runs can link them, so the graph passed to connected components is small.

Partners (directly overlapping ids) are counted by aggregation. The exception is a pair of multi-interval
ids, each with several stays of which none contains the rest: they can overlap more than once, so those
pairs are enumerated and deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from roomnights.conflicts.double_bookings import get_active_bookings
from roomnights.operators.components import connected_components
from roomnights.operators.intervals import END, START
from roomnights.operators.joins import skew_join
from roomnights.operators.overlaps import (
    contested,
    sum_overlap_weights,
    find_overlapping_pairs,
    to_signed_intervals,
)
from roomnights.scratch import materialize


def find_conflict_groups(tenancies: DataFrame) -> DataFrame:
    """Return each tenancy id that overlaps another, with its group id, group size and direct partner count."""
    signed_intervals = materialize(
        _build_signed_intervals(get_active_bookings(tenancies)), "outlines"
    )
    partner_counts = materialize(_with_partner_counts(signed_intervals), "counted")
    stays = partner_counts.filter(col("run").isNotNull())
    multi_interval_stays = stays.filter("is_scattered").select(
        "tenancy_id", "room_id", START, END, "run"
    )

    first_runs = multi_interval_stays.groupBy("tenancy_id").agg(
        F.min("run").alias("first_run")
    )
    components = connected_components(
        skew_join(multi_interval_stays, first_runs, ["tenancy_id"]), "run", "first_run"
    )
    conflicting_tenancies = (
        partner_counts.unionByName(
            _find_multi_interval_partners(multi_interval_stays),
            allowMissingColumns=True,
        )
        .groupBy("tenancy_id")
        .agg(F.sum("partners").alias("partner_count"), F.min("run").alias("node"))
        .filter(col("partner_count") > 0)
    )
    members = skew_join(conflicting_tenancies, components, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )
    members = materialize(members.drop("node"), "members")
    groups = members.groupBy("root").agg(
        F.min("tenancy_id").alias("group_id"), count("*").alias("group_size")
    )
    return skew_join(members, groups, ["root"]).select(
        "tenancy_id", "group_id", "group_size", "partner_count"
    )


def _build_signed_intervals(bookings: DataFrame) -> DataFrame:
    """Build signed intervals that count each conflicting id once. ``is_scattered`` flags multi-interval ids."""
    overlapping_bookings = contested(bookings, ["room_id"])
    signed_intervals = to_signed_intervals(
        overlapping_bookings, ["tenancy_id", "room_id", "run_start"]
    )
    multi_interval_flags = signed_intervals.groupBy("tenancy_id").agg(
        (count("*") > 1).alias("is_scattered")
    )
    return skew_join(signed_intervals, multi_interval_flags, ["tenancy_id"])


def _with_partner_counts(signed_intervals: DataFrame) -> DataFrame:
    """Add ``partners``, which sums to each id's partner count, excluding pairs of two multi-interval ids.

    ``run`` is null unless the row is a stay in that run. An empty or reversed stay belongs to the run
    only if it overlaps another stay.
    """
    sign = col("sign")
    is_multi_interval = col("is_scattered")
    overlap_counts = sum_overlap_weights(
        signed_intervals,
        ["room_id"],
        all_ids=sign,
        single_ids=(~is_multi_interval).cast("int"),
    )
    self_overlap = (col(START) < col(END)).cast("int")
    return skew_join(
        signed_intervals, overlap_counts, ["room_id", START, END]
    ).withColumns(
        {
            "partners": when(is_multi_interval, sign * col("single_ids")).otherwise(
                col("all_ids") - self_overlap
            ),
            "run": when(
                (sign > 0) & (col("all_ids") > 0), struct("room_id", "run_start")
            ),
        }
    )


def _find_multi_interval_partners(stays: DataFrame) -> DataFrame:
    """Return one row for each side of every distinct pair of overlapping multi-interval ids."""
    id_columns = col("first.tenancy_id"), col("second.tenancy_id")
    pairs = find_overlapping_pairs(stays, ["room_id"]).filter(
        id_columns[0] != id_columns[1]
    )
    edges = pairs.select(
        least(*id_columns).alias("low"), greatest(*id_columns).alias("high")
    ).distinct()
    return edges.select(
        explode(array("low", "high")).alias("tenancy_id"), lit(1).alias("partners")
    )
