"""Find groups of properties that share demand through direct tenant transfers.

Two properties are linked when at least two tenants checked out of one and into the other on the
same day. A corporate account checks in and out of hundreds of properties daily, so self-joining its
events would be quadratic. However, of any two tenants who made a transfer, at most one is a given
endpoint's top mover (its most active tenant). Each top mover's events at that property are therefore
excluded from the self-join, and only used to confirm a second tenant for transfers made by someone
else. The remaining events are joined on date bitmasks, so any other large account produces a property
pair once per 64 days instead of daily.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    unix_date,
    when,
)

from roomnights.analytics.tenants import filter_known_tenants
from roomnights.models.availability import get_room_listings
from roomnights.models.occupancy import get_distinct_stays
from roomnights.operators import intervals
from roomnights.operators.components import connected_components
from roomnights.operators.joins import salted_join, skew_join
from roomnights.scratch import materialize

_TENANT_DAY = ["tenant_id", "day"]
_TENANT_PERIOD = ["tenant_id", "block", "period"]
_DAYS_PER_MASK = 64


def find_transfer_groups(rooms: DataFrame, tenancies: DataFrame) -> DataFrame:
    """Return the connected component, component size and direct link count of each property that has rooms."""
    links = materialize(transfer_links(rooms, tenancies), "transfer_links")
    endpoints = links.select(
        explode(array("low", "high")).alias("node"), lit(1).alias("links")
    )
    properties = get_room_listings(rooms).select(
        col("property_id").alias("node"), lit(0).alias("links")
    )
    roots = connected_components(links, "low", "high")
    group_sizes = roots.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    members = (
        properties.unionByName(endpoints)
        .groupBy("node")
        .agg(F.sum("links").alias("link_count"))
        .join(roots, "node", "left")
        .withColumn("group_id", coalesce("root", "node"))
    )
    return skew_join(members, group_sizes, ["group_id"], "left").select(
        col("node").alias("property_id"),
        "group_id",
        coalesce("group_size", lit(1)).alias("group_size"),
        "link_count",
    )


def transfer_links(rooms: DataFrame, tenancies: DataFrame) -> DataFrame:
    """Return the property pairs (``low`` < ``high``) between which at least two tenants moved."""
    visits = materialize(_get_transfer_day_visits(rooms, tenancies), "visits")
    activity = visits.groupBy("tenant_id").agg(count("*").alias("activity"))
    top_movers = materialize(
        skew_join(
            visits.select("tenant_id", "property_id").distinct(),
            activity,
            ["tenant_id"],
        )
        .groupBy("property_id")
        .agg(F.max(struct("activity", "tenant_id"))["tenant_id"].alias("tenant_id")),
        "busiest",
    )
    period_bitmasks = materialize(
        _build_period_bitmasks(
            skew_join(visits, top_movers, ["property_id", "tenant_id"], "left_anti")
        ),
        "periods",
    )
    departures, arrivals = (
        period_bitmasks.filter(col("is_start") == is_start).select(
            *_TENANT_PERIOD,
            col("property_id").alias(endpoint),
            col("days").alias(f"days_at_{endpoint}"),
        )
        for is_start, endpoint in ((False, "origin"), (True, "target"))
    )
    is_same_day = col("days_at_origin").bitwiseAND(col("days_at_target")) != 0
    moves = (
        salted_join(
            departures,
            arrivals,
            _TENANT_PERIOD,
            is_same_day & (col("origin") != col("target")),
        )
        .groupBy(
            least("origin", "target").alias("low"),
            greatest("origin", "target").alias("high"),
        )
        .agg((F.min("tenant_id") != F.max("tenant_id")).alias("has_two"))
    )
    moves = materialize(moves, "moves")
    top_mover_links = _find_moves_shared_with_top_movers(
        moves.filter(~col("has_two")), top_movers, visits
    )
    return moves.filter("has_two").select("low", "high").unionByName(top_mover_links)


def _get_transfer_day_visits(rooms: DataFrame, tenancies: DataFrame) -> DataFrame:
    """Return each tenant's property check-ins (``is_start``) and check-outs on days when they did both."""
    events = intervals.bounds(
        get_distinct_stays(filter_known_tenants(tenancies), "tenant_id").dropna()
    )
    tenant_days = events.groupBy(*_TENANT_DAY).agg(
        (bool_or("is_start") & ~bool_and("is_start")).alias("did_both")
    )
    transfer_events = skew_join(
        events, tenant_days.filter("did_both"), _TENANT_DAY, "left_semi"
    )
    return (
        skew_join(transfer_events, get_room_listings(rooms), ["room_id"])
        .drop("room_id")
        .distinct()
    )


def _build_period_bitmasks(visits: DataFrame) -> DataFrame:
    """Encode visits as a ``days`` bitmask per ``period``: a tenant's whole block, or one day if that yields fewer pairs."""
    visits = visits.withColumn("block", _day_block_index())
    pair_count = count_if("is_start") * count_if(~col("is_start"))
    by_day = (
        visits.groupBy("tenant_id", "block", "day")
        .agg(pair_count.alias("saving"))
        .drop("day")
    )
    by_block = (
        visits.drop("day")
        .distinct()
        .groupBy("tenant_id", "block")
        .agg((-pair_count).alias("saving"))
    )
    savings = (
        by_day.unionByName(by_block)
        .groupBy("tenant_id", "block")
        .agg(F.sum("saving").alias("saving"))
    )
    period = when(col("saving").isNull(), _day_bitmask()).otherwise(0).alias("period")
    return (
        skew_join(visits, savings.filter("saving > 0"), ["tenant_id", "block"], "left")
        .groupBy("tenant_id", "block", period, "property_id", "is_start")
        .agg(bit_or(_day_bitmask()).alias("days"))
    )


def _day_block_index() -> Column:
    return floor(unix_date("day") / _DAYS_PER_MASK)


def _day_bitmask() -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(unix_date("day"), lit(_DAYS_PER_MASK))
    )


def _find_moves_shared_with_top_movers(
    moves: DataFrame, top_movers: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return the moves also made by either endpoint's top mover, matched using date bitmasks."""

    def aggregate_bitmask(condition: Column) -> Column:
        return bit_or(when(condition, _day_bitmask()).otherwise(0))

    visit_bitmasks = (
        skew_join(
            visits,
            top_movers.select("tenant_id").distinct(),
            ["tenant_id"],
            "left_semi",
        )
        .groupBy("tenant_id", "property_id", _day_block_index().alias("block"))
        .agg(
            struct(
                aggregate_bitmask(col("is_start")).alias("entered"),
                aggregate_bitmask(~col("is_start")).alias("left"),
            ).alias("days")
        )
    )

    def get_bitmasks(endpoint: str) -> DataFrame:
        return visit_bitmasks.withColumnsRenamed(
            {"property_id": endpoint, "days": f"at_{endpoint}"}
        )

    def has_transfer(origin: str, target: str) -> Column:
        return col(f"at_{origin}.left").bitwiseAND(col(f"at_{target}.entered")) != 0

    endpoints = moves.select(
        "low", "high", explode(array("low", "high")).alias("property_id")
    )
    candidates = (
        skew_join(endpoints, top_movers, ["property_id"]).drop("property_id").distinct()
    )
    with_low_bitmasks = skew_join(candidates, get_bitmasks("low"), ["tenant_id", "low"])
    has_any_transfer = has_transfer("low", "high") | has_transfer("high", "low")
    confirmed = skew_join(
        with_low_bitmasks,
        get_bitmasks("high"),
        ["tenant_id", "high", "block"],
        "left_semi",
        has_any_transfer,
    )
    return confirmed.select("low", "high").distinct()
