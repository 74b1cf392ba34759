"""Propose a vacant room in the same property for each double-booked stay.

Stays and vacancies are matched greedily within hash buckets (cells) of bounded size. Most properties
fit in one cell; a large one is split across many. After each pass, stays and vacancies with no possible
match are dropped, and the rest are rehashed with a new salt. The loop ends only when no stay has a
candidate left, so the assignment is maximal even though no task sees all of a large property.
Which maximal assignment is returned depends on the cell size.
"""

from __future__ import annotations

import bisect
import heapq
import itertools

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    year,
)

from roomnights.conflicts.double_bookings import BOOKING_COLUMNS, find_conflicting_stays
from roomnights.models.availability import compute_room_availability
from roomnights.models.occupancy import intervals_to_stay_dates, get_valid_stays
from roomnights.models.staging import Portfolio
from roomnights.operators import intervals
from roomnights.operators.intervals import END, START
from roomnights.operators.joins import skew_join, repartition_for_fanout, union_all
from roomnights.operators.versions import latest
from roomnights.scratch import materialize

_CELL_KEY = ["property_id", "cell"]
_RELOCATION_SCHEMA = f"tenancy_id string, room_id string, {START} date, {END} date, target_room_id string"


def find_displaced_stays(stays: DataFrame) -> DataFrame:
    """Return the distinct stays that overlap an earlier stay with a different id in the same room.

    Stays are ordered by check-in, check-out and id. Those with equal dates are aggregated to one row
    first, and the window is partitioned by room and year to limit skew from heavily booked rooms.
    """
    date_ranges = (
        stays.groupBy("room_id", START, END)
        .agg(
            F.min("tenancy_id").alias("first_id"), F.max("tenancy_id").alias("last_id")
        )
        .withColumn("year", explode(sequence(year(START), year(date_sub(END, 1)))))
    )
    preceding_rows = (
        Window.partitionBy("room_id", "year")
        .orderBy(START, END)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Compare against the preceding stay that ends last, unless it has the same id. In that case use the
    # latest end date reached by two distinct ids, since at least one of them differs from this row's id.
    latest_ending = col("longest")
    is_other_tenancy = latest_ending["first_id"] != col("first_id")
    shared_end = when(col("first_id") != col("last_id"), col(END)).when(
        is_other_tenancy, least(latest_ending[END], col(END))
    )
    occupied_until = when(is_other_tenancy, latest_ending[END]).otherwise(
        F.max(shared_end).over(preceding_rows)
    )
    displaced_ranges = (
        date_ranges.withColumn(
            "longest", F.max(struct(END, "first_id")).over(preceding_rows)
        )
        .withColumn(
            "keeper", when(occupied_until > col(START), None).otherwise(col("first_id"))
        )
        .where((col("year") == year(START)) & ~col("keeper").eqNullSafe(col("last_id")))
    )
    is_displaced = ~col("tenancy_id").eqNullSafe(col("keeper"))
    return skew_join(
        stays, displaced_ranges, ["room_id", START, END], "left_semi", is_displaced
    )


def propose_relocations(portfolio: Portfolio, cell_size: int = 50_000) -> DataFrame:
    """Return one row per displaced stay with ``target_room_id``, which is null if no candidate room remains."""
    conflicting_stays = materialize(
        find_conflicting_stays(portfolio.tenancies), "contested"
    )
    displaced_stays = materialize(find_displaced_stays(conflicting_stays), "displaced")
    availability = compute_room_availability(portfolio.properties, portfolio.rooms)
    requests = skew_join(
        displaced_stays,
        availability.select("room_id", "property_id").distinct(),
        ["room_id"],
    )
    vacancies = _find_vacant_intervals(
        availability, get_valid_stays(portfolio.tenancies)
    )

    relocations = [
        displaced_stays.withColumn("target_room_id", lit(None).cast("string"))
    ]
    for iteration in itertools.count():
        candidates = materialize(
            _filter_match_candidates(
                requests.unionByName(vacancies, allowMissingColumns=True)
            ),
            "market",
        )
        if candidates.isEmpty():
            break
        placements = materialize(
            _drop_conflicting_placements(
                _match_within_cells(candidates, iteration, cell_size)
            ),
            "placed",
        )
        relocations.append(placements)
        requests = candidates.where(_is_request()).join(
            placements, BOOKING_COLUMNS, "left_anti"
        )
        assigned_intervals = placements.select(
            col("target_room_id").alias("room_id"), START, END
        )
        vacancies = _find_vacant_intervals(
            candidates.where(~_is_request()), assigned_intervals
        )
    return intervals_to_stay_dates(
        union_all(relocations)
        .groupBy(*BOOKING_COLUMNS)
        .agg(F.max("target_room_id").alias("target_room_id"))
    )


def _is_request() -> Column:
    """Return whether a row is a request. Vacancies share the same DataFrame but have a null tenancy id."""
    return col("tenancy_id").isNotNull()


def _find_vacant_intervals(availability: DataFrame, stays: DataFrame) -> DataFrame:
    segments = intervals.tile(availability, stays, ["room_id"], "is_taken")
    return segments.where(~col("is_taken")).select("property_id", "room_id", START, END)


def _filter_match_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the requests and vacancies that have at least one possible match in the same property."""
    by_property = Window.partitionBy("property_id")
    end_bounds = (
        candidates.groupBy("property_id", START)
        .agg(
            F.max(when(~_is_request(), col(END))).alias("free_until"),
            F.min(when(_is_request(), col(END))).alias("needed_until"),
        )
        .withColumn("free_until", F.max("free_until").over(by_property.orderBy(START)))
        .withColumn(
            "needed_until", F.min("needed_until").over(by_property.orderBy(desc(START)))
        )
    )
    has_match = when(_is_request(), col(END) <= col("free_until")).otherwise(
        col("needed_until") <= col(END)
    )
    return skew_join(
        candidates, end_bounds, ["property_id", START], "left_semi", has_match
    )


def _match_within_cells(
    candidates: DataFrame, iteration: int, cell_size: int
) -> DataFrame:
    """Hash-partition candidates into cells and match within each. A stay is tried at one property per pass."""

    def assign_best_fit(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        """Assign each stay, in check-in order, to the earliest-ending vacancy that covers it."""
        is_request = cell_pdf["tenancy_id"].notna()
        stays = cell_pdf[is_request].sort_values([START, END, "tenancy_id", "room_id"])
        vacancy_heap = sorted(
            cell_pdf.loc[~is_request, [START, END, "room_id"]].itertuples(
                index=False, name=None
            )
        )
        open_vacancies, target_room_ids = [], []
        for start, end in zip(stays[START], stays[END], strict=True):
            while vacancy_heap and vacancy_heap[0][0] <= start:
                bisect.insort(open_vacancies, heapq.heappop(vacancy_heap)[1:])
            index = bisect.bisect_left(open_vacancies, (end,))
            room_id = None
            if index < len(open_vacancies):
                free_until, room_id = open_vacancies.pop(index)
                heapq.heappush(vacancy_heap, (end, free_until, room_id))
            target_room_ids.append(room_id)
        return (
            stays[BOOKING_COLUMNS]
            .assign(target_room_id=pd.array(target_room_ids, dtype=object))
            .dropna()
        )

    candidates = candidates.withColumn(
        "lot", xxhash64(lit(iteration), *candidates.columns)
    )
    deduplicated = latest(
        candidates.where(_is_request()), BOOKING_COLUMNS, ["lot"]
    ).unionByName(candidates.where(~_is_request()))
    cell_counts = candidates.groupBy("property_id").agg(
        ceil(count("*") / cell_size).alias("cells")
    )
    bucketed = skew_join(deduplicated, cell_counts, ["property_id"]).withColumn(
        "cell", pmod("lot", "cells")
    )
    return (
        repartition_for_fanout(bucketed.select(*_CELL_KEY, *BOOKING_COLUMNS), _CELL_KEY)
        .groupBy(*_CELL_KEY)
        .applyInPandas(assign_best_fit, _RELOCATION_SCHEMA)
    )


def _drop_conflicting_placements(placements: DataFrame) -> DataFrame:
    """Drop overlapping placements, which can occur when a room is listed under two properties.

    The stay that starts first keeps the room; the other is retried in the next pass.
    """
    preceding_rows = (
        Window.partitionBy("target_room_id")
        .orderBy(START)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        latest(placements, ["target_room_id", START], [END])
        .withColumn(
            "clashes",
            coalesce(F.max(END).over(preceding_rows) > col(START), lit(False)),
        )
        .where(~col("clashes"))
        .drop("clashes")
    )
