"""Analytics queries checked against hand-calculated results for one small portfolio.

The lease runs from 1 December 2025 through 10 March 2026, and room b is deleted on 11 January. The four months
have 62, 41, 28 and 10 available nights, of which 30, 5, 0 and 2 are occupied.
"""

from datetime import date

import pytest

from roomnights.quality.monitoring import detect_occupancy_anomalies
from roomnights.registry import get_all_queries
from tests.comparison import assert_same_rows, rows_of, create_df
from tests.datasets import (
    make_property,
    make_room,
    make_stay,
    make_change_feed,
    write_dataset,
)

NOV = date(2025, 11, 1)
DEC = date(2025, 12, 1)
JAN = date(2026, 1, 1)
FEB = date(2026, 2, 1)
MAR = date(2026, 3, 1)

# Query name -> (filter condition, expected rows).
EXPECTED_RESULTS = {
    "occupancy_rollup": (
        "period_level = 'quarter' AND scope = 'city'",
        [
            ("quarter", date(2025, 10, 1), "city", "Town", 62, 30, 32, 30 / 62),
            ("quarter", JAN, "city", "Town", 79, 7, 72, 7 / 79),
        ],
    ),
    "occupancy_trends": (
        "month = '2026-01-01'",
        [("p", JAN, 41, 5, 5 / 41, 5 / 41 - 30 / 62, None, 35 / 103, 2)],
    ),
    "daily_city_occupancy": (
        "calendar_date = '2025-12-09'",
        [("Town", date(2025, 12, 9), 2, 1, 0.5, 10 / 14)],
    ),
    "city_property_ranking": (
        "year = 2026",
        [
            (2026, "Town", side, 1, "p", 79, 7, 7 / 79, 7 / 79)
            for side in ("best", "worst")
        ],
    ),
    "lease_up_time": ("true", [("p", DEC, 2, date(2025, 12, 6), 5, 5)]),
    "capacity_lost_to_deletion": (
        "true",
        [("p", 2025, 62, 0, 0, 62), ("p", 2026, 138, 0, 59, 79)],
    ),
    "lease_expiry_exposure": ("true", [("p", date(2026, 3, 10), 1, 1, 1, 30 / 62)]),
    "free_room_search": ("true", [("p", "a", date(2026, 1, 6), date(2026, 3, 9), 62)]),
    "vacancy_survival": ("true", [(4, 2, 1, 0, 0.5), (23, 1, 0, 1, 0.5)]),
    "cancelled_nights_resold": ("true", [(DEC, "p", 4, 2, 2, 0.5)]),
    "monthly_turnover": (
        "true",
        [
            (NOV, "p", 1, 0, 1, 0),
            (DEC, "p", 3, 3, 0, 1),
            (JAN, "p", 0, 1, -1, 0),
            (MAR, "p", 1, 1, 0, 0),
        ],
    ),
    "stay_length_distribution": (
        "true",
        [(2025, "pod", 4, 9.5, 3, 5, 17, 17), (2026, "pod", 1, 11.0, 11, 11, 11, 11)],
    ),
    "tenant_peak_rooms": ("true", [("u1", 2, date(2025, 12, 6), 3)]),
    "tenant_residencies": (
        "true",
        [
            ("u1", date(2025, 11, 28), date(2025, 12, 16), 18, 3, 2, None),
            ("u2", date(2025, 12, 20), date(2026, 1, 6), 17, 1, 1, None),
            ("u2", date(2026, 3, 9), date(2026, 3, 20), 11, 1, 1, 62),
        ],
    ),
    "tenant_cohort_retention": (
        "true",
        [(NOV, 0, 1, 1, 1.0), (NOV, 1, 1, 1, 1.0), (DEC, 0, 1, 1, 1.0)],
    ),
    "mart_restatements": (
        "true",
        [(DEC, "p", "House", "Town", 62, 30, 27, -3, -3 / 62)],
    ),
    "booking_pace": (
        "month = '2026-02-01' AND as_of_date <= month",
        [(JAN, FEB, 28, 0, 0.0, None), (FEB, FEB, 28, 7, 0.25, 7)],
    ),
}


@pytest.fixture(scope="module")
def portfolio_dir(tmp_path_factory):
    concurrent_stay = make_stay("t4", "2025-12-06", "2025-12-09", "b", tenant_id="u1")
    return write_dataset(
        tmp_path_factory.mktemp("worked"),
        raw_properties=[make_property("p", "2025-12-01", "2026-03-10")],
        raw_rooms=[
            make_room("a", type="pod"),
            make_room("b", type="pod", deletedAt="2026-01-11"),
        ],
        raw_tenancies=[
            make_stay("t1", "2025-11-28", "2025-12-11", "a", tenant_id="u1"),
            make_stay("t2", "2025-12-11", "2025-12-16", "a", tenant_id="u1"),
            make_stay("t3", "2025-12-20", "2026-01-06", "a", tenant_id="u2"),
            concurrent_stay,
            make_stay("t5", "2026-03-09", "2026-03-20", "a", tenant_id="u2"),
            make_stay("t6", "2025-12-14", "2025-12-18", "a", status="cancelled"),
        ],
        tenancy_changes=make_change_feed(
            ("2026-01-15", concurrent_stay | {"status": "cancelled"}),
            ("2026-01-15", make_stay("t7", "2026-02-01", "2026-02-08", "a")),
        ),
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_result(spark, portfolio_dir, name):
    condition, expected_rows = EXPECTED_RESULTS[name]
    result_df = get_all_queries()[name](spark, portfolio_dir).filter(condition)
    schema = ", ".join(f"{column} {dtype}" for column, dtype in result_df.dtypes)
    assert_same_rows(result_df, create_df(spark, expected_rows, schema))


def test_linking_properties_requires_two_transferring_tenants(spark, folder_of):
    moves = [("u1", "a", "b"), ("u2", "b", "a"), ("u3", "b", "c")]
    stays = [
        make_stay("t", "2028-02-01", "2028-02-05", origin, tenant_id=tenant)
        for tenant, origin, _ in moves
    ]
    stays += [
        make_stay("t", "2028-02-05", "2028-02-09", target, tenant_id=tenant)
        for tenant, _, target in moves
    ]
    data_dir = folder_of(
        raw_rooms=[make_room(name, name) for name in "abc"], raw_tenancies=stays
    )
    groups_df = get_all_queries()["property_transfer_groups"](spark, data_dir)
    assert rows_of(groups_df) == [("a", "a", 2, 1), ("b", "a", 2, 1), ("c", "c", 1, 0)]


def test_month_six_deviations_from_median_is_an_anomaly(spark):
    rates = [0.125] * 3 + [0.25] * 4 + [0.375] * 4 + [1.0]
    rows = [
        ("p", date(2025, month, 1), rate) for month, rate in enumerate(rates, start=1)
    ]
    monthly_df = create_df(
        spark, rows, "property_id string, month date, occupancy_rate double"
    )
    assert rows_of(detect_occupancy_anomalies(monthly_df, JAN)) == [
        ("p", DEC, 1.0, 0.25, 0.125, pytest.approx(6 * 0.6745))
    ]
