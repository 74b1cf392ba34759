"""Test the occupancy metric's business rules on portfolios small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql.functions import count, count_if, expr, trunc

from roomnights.conflicts.queries import overlapping_tenancies
from roomnights.models import queries
from roomnights.models.mart import MART_KEY, compute_mart, read_mart
from roomnights.models.staging import read_portfolio
from roomnights.plans.build import build_from_folder
from roomnights.quality.suite import run_suite
from tests.comparison import assert_same_rows, rows_of
from tests.datasets import make_property, make_room, make_stay, write_dataset


def case(expected, properties=({},), rooms=({},), stays=()):
    """Build a test case that defaults to one property with one room, leased for February 2028."""
    return expected, properties, rooms, stays


def make_february_stay(check_in, check_out, **fields):
    return {
        "check_in": f"2028-02-{check_in}",
        "check_out": check_out and f"2028-02-{check_out}",
        **fields,
    }


# Expected values are the (available, occupied) nights of each mart row.
OCCUPANCY_CASES = {
    "a vacant month has a row": case([(29, 0)]),
    "both lease dates are inclusive": case([(1, 0)], [{"end": "2028-02-01"}]),
    "a deletion takes its whole day": case(
        [(9, 0)], [{"deletedAt": "2028-02-10 23:59:59"}]
    ),
    "a deletion falls on its UTC day": case(
        [(8, 0)], [{"deletedAt": "2028-02-10T01:00:00+08:00"}]
    ),
    "a deletion after the lease does nothing": case(
        [(29, 0)], [{"deletedAt": "2028-05-01"}]
    ),
    "an unreadable deletion does nothing": case(
        [(29, 0)], [{"deletedAt": "unknown"}], [{"deletedAt": "12:30:00"}]
    ),
    "a room deleted at the lease start is never available": case(
        [], rooms=[{"deletedAt": "2028-02-01 10:00:00"}]
    ),
    "an edit is not a creation": case([(29, 0)], rooms=[{"updatedAt": "2028-02-15"}]),
    "a deletion does not stand in for a lease end": case(
        [], [{"end": None, "deletedAt": "2028-02-10"}]
    ),
    "a reversed lease has no nights": case([], [{"end": "2028-01-01"}]),
    "a property without rooms has no rows": case([], rooms=[]),
    "check-out is exclusive": case([(29, 5)], stays=[make_february_stay(10, 15)]),
    "case and padding of a status do not matter": case(
        [(29, 5)], stays=[make_february_stay(10, 15, status="\tActive\t")]
    ),
    "only active stays occupy": case(
        [(29, 0)],
        stays=[
            make_february_stay(1, 5, status="cancelled"),
            make_february_stay(5, 9, status=None),
        ],
    ),
    "open, empty and reversed stays have no nights": case(
        [(29, 0)],
        stays=[
            make_february_stay(10, None),
            make_february_stay(10, 10),
            make_february_stay(10, 5),
        ],
    ),
    "nested and overlapping stays count once": case(
        [(29, 24)],
        stays=[
            make_february_stay(1, 20),
            make_february_stay(3, 5),
            make_february_stay(10, 25),
        ],
    ),
    "a stay creates no availability": case(
        [(29, 29)], stays=[{"check_in": "0001-01-01", "check_out": "9999-12-31"}]
    ),
    "copies of a room unite their nights": case(
        [(29, 0)], rooms=[{}, {"deletedAt": "2028-02-10"}]
    ),
    "copies of a lease unite their nights": case(
        [(19, 10)],
        [{"end": "2028-02-09"}, {"start": "2028-02-20"}],
        stays=[make_february_stay(5, 25)],
    ),
    "each name of a property has its own row": case(
        [(29, 5), (29, 5)], [{}, {"name": None}], stays=[make_february_stay(10, 15)]
    ),
    "a lease can run to the end of the calendar": case(
        [(31, 0)], [{"start": "9999-12-01", "end": "9999-12-31"}]
    ),
}


@pytest.fixture(scope="module")
def mart_of_rules(spark, tmp_path_factory):
    data_dir = write_dataset(
        tmp_path_factory.mktemp("rules"),
        raw_properties=[
            make_property(rule, **fields)
            for rule, (_, rows, _, _) in OCCUPANCY_CASES.items()
            for fields in rows
        ],
        raw_rooms=[
            make_room(rule, rule, **fields)
            for rule, (_, _, rows, _) in OCCUPANCY_CASES.items()
            for fields in rows
        ],
        raw_tenancies=[
            make_stay("t", room=rule, **fields)
            for rule, (_, _, _, rows) in OCCUPANCY_CASES.items()
            for fields in rows
        ],
    )
    return read_mart(build_from_folder(spark, data_dir)).collect()


@pytest.mark.parametrize("rule", OCCUPANCY_CASES)
def test_mart_follows_occupancy_rule(mart_of_rules, rule):
    rows = [row for row in mart_of_rules if row.property_id == rule]
    assert [tuple(row)[4:] for row in rows] == [
        (available, occupied, available - occupied, occupied / available)
        for available, occupied in OCCUPANCY_CASES[rule][0]
    ]


def test_occupancy_rate_is_weighted_by_available_nights(spark, folder_of):
    data_dir = folder_of(
        raw_properties=[make_property()],
        raw_rooms=[make_room("r"), make_room("short-lived", deletedAt="2028-02-02")],
        raw_tenancies=[make_stay("t", "2028-02-01", "2028-03-01")],
    )
    assert (
        compute_mart(read_portfolio(spark, data_dir)).first().occupancy_rate == 29 / 30
    )


def test_daily_grain_rolls_up_to_mart(spark, awkward_dir):
    rollup_df = (
        queries.room_day_status(spark, awkward_dir)
        .withColumn("month", trunc("calendar_date", "month"))
        .groupBy(*MART_KEY)
        .agg(
            count("*").alias("available_room_nights"),
            count_if("is_occupied").alias("occupied_room_nights"),
        )
    )
    assert_same_rows(
        compute_mart(read_portfolio(spark, awkward_dir)).select(*rollup_df.columns),
        rollup_df,
    )


def test_mart_is_unchanged_by_splitting_and_duplicating_stays(spark, awkward_dir):
    portfolio = read_portfolio(spark, awkward_dir)
    stays_df = portfolio.tenancies.filter("check_out_date > check_in_date")
    midpoint = expr(
        "date_add(check_in_date, cast(datediff(check_out_date, check_in_date) / 2 AS int))"
    )
    split_df = stays_df.withColumn("check_out_date", midpoint).union(
        stays_df.withColumn("check_in_date", midpoint)
    )
    assert_same_rows(
        compute_mart(portfolio.with_tenancies(split_df.union(split_df))),
        compute_mart(portfolio),
    )


# A sample portfolio's stays: room, check-in, check-out and status.
SAMPLE_STAYS = """
    r_101 2025-01-10 2025-03-15 active
    r_101 2025-03-15 2025-06-30 active
    r_101 2025-07-15 2025-12-31 active
    r_102 2025-02-01 2025-05-01 active
    r_102 2025-05-01 2025-09-30 active
    r_102 2025-10-10 2026-04-15 active
    r_201 2025-03-10 2025-06-01 active
    r_201 2025-06-05 2025-10-15 active
    r_201 2025-11-01 2026-02-28 active
    r_202 2025-04-01 2025-07-01 active
    r_202 2025-06-25 2025-12-01 active
    r_202 2026-01-01 2026-04-30 active
    r_301 2025-06-10 2025-09-01 active
    r_301 2025-09-10 2025-11-30 active
    r_302 2025-07-01 2025-07-15 cancelled
    r_302 2025-07-05 2026-01-31 active
"""
# Each property's first month, followed by its hand-calculated occupied/available nights per month.
SAMPLE_MART = {
    "p_001": (
        1,
        "22/62 56/56 62/62 60/60 62/62 59/60 48/62 62/62 59/60 53/62 60/60 61/62 31/62 28/56 31/62",
    ),
    "p_002": (
        3,
        "22/62 60/60 62/62 56/60 62/62 62/62 60/60 45/62 60/60 30/61 31/31 28/28 31/31 29/30 0/31 0/30",
    ),
    "p_003": (6, "21/60 58/62 62/62 51/60 62/62 59/60"),
}


def test_sample_portfolio_end_to_end(spark, folder_of):
    stays = [line.split() for line in SAMPLE_STAYS.strip().splitlines()]
    data_dir = folder_of(
        raw_properties=[
            make_property("p_001", "2025-01-01", "2026-03-31"),
            make_property("p_002", "2025-03-01", "2026-06-30"),
            make_property(
                "p_003", "2025-06-01", "2026-12-31", deletedAt="2025-12-01 00:00:00"
            ),
        ],
        raw_rooms=[
            make_room(
                room,
                f"p_00{room[2]}",
                deletedAt="2025-12-31 00:00:00" if room == "r_201" else None,
            )
            for room in {stay[0] for stay in stays}
        ],
        raw_tenancies=[
            make_stay(f"t_{index:03}", check_in, check_out, room, status=status)
            for index, (room, check_in, check_out, status) in enumerate(stays, start=1)
        ],
    )
    warehouse = build_from_folder(spark, data_dir)
    mart_df = read_mart(warehouse).select(
        "property_id", "month", "occupied_room_nights", "available_room_nights"
    )
    assert rows_of(mart_df) == [
        (
            property_id,
            date(2025 + month // 12, month % 12 + 1, 1),
            *map(int, nights.split("/")),
        )
        for property_id, (first_month, monthly_nights) in SAMPLE_MART.items()
        for month, nights in enumerate(monthly_nights.split(), start=first_month - 1)
    ]
    assert run_suite(warehouse).passed
    assert queries.date_spine(spark, data_dir).count() == 546
    expected_overlap = ("r_202", "t_010", "t_011", date(2025, 6, 25), date(2025, 7, 1))
    assert rows_of(overlapping_tenancies(spark, data_dir)) == [expected_overlap]
