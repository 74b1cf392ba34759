"""Data quality checks and audits. Each check has passing and failing cases; the invalid rows are synthetic."""

from datetime import UTC, date, datetime, timedelta

import pytest

from roomnights.conflicts.queries import overlapping_tenancies
from roomnights.models.mart import compute_mart
from roomnights.models.staging import read_portfolio
from roomnights.plans.build import build_from_folder
from roomnights.quality import (
    audits,
    mart_checks,
    monitoring,
    queries,
    reconciliation,
    suite,
)
from roomnights.quality.incidents import IncidentLog
from roomnights.sources.dataset import read_export_lines
from tests.comparison import rows_of, create_df
from tests.datasets import make_property, make_room, make_stay, exported

MART_SCHEMA = (
    "month date, property_id string, property_name string, city string, available_room_nights bigint, "
    "occupied_room_nights bigint, vacant_room_nights bigint, occupancy_rate double"
)
JAN, FEB, MAR, APR = [date(2028, month, 1) for month in range(1, 5)]


@pytest.fixture
def damaged_mart(spark):
    metrics = {
        "empty": (10, 0, 10, 0.0),
        "full": (10, 10, 0, 1.0),
        "no rate": (10, 5, 5, None),
        "negative": (10, 5, 5, -0.1),
        "overfull": (10, 11, -1, 1.1),
        "unbalanced": (10, 5, 7, 0.5),
    }
    return create_df(
        spark,
        [(FEB, name, None, None, *row) for name, row in metrics.items()],
        MART_SCHEMA,
    )


@pytest.fixture
def quarter(spark, folder_of):
    """One unnamed property with one room, leased from January through March."""
    property_row = make_property("p", "2028-01-15", "2028-03-01", name=None)
    return read_portfolio(
        spark, folder_of(raw_properties=[property_row], raw_rooms=[make_room()])
    )


def create_mart_df(spark, *months):
    return create_df(
        spark,
        [(month, "p", None, "Town", 1, 0, 1, 0.0) for month in months],
        MART_SCHEMA,
    )


def test_row_checks_report_violations_per_row(damaged_mart):
    assert rows_of(
        mart_checks.find_invalid_rows(damaged_mart).select("property_id", "check_name")
    ) == [
        ("negative", "rate_in_range"),
        ("no rate", "not_null"),
        ("overfull", "occupied_within_available"),
        ("overfull", "rate_in_range"),
    ]
    balances = [
        (row.property_id, row.balance)
        for row in mart_checks.find_inconsistent_rows(damaged_mart).collect()
    ]
    assert balances == [("negative", 0), ("overfull", 0), ("unbalanced", -2)]


def test_suite_counts_failures_in_invalid_mart(quarter, damaged_mart):
    report = suite.run_mart_tests(quarter.properties, damaged_mart).collect()
    assert {(row.check_name, row.column_name) for row in report} == set(
        suite.list_mart_tests()
    )
    assert {row.check_name: row.failures for row in report if not row.passed} == {
        "not_null": 1,
        "rate_in_range": 2,
        "occupied_within_available": 1,
        "period_coverage": 1,
    }


@pytest.mark.parametrize(
    ("months", "strict", "failed"),
    [
        ([JAN, MAR], False, False),
        ([FEB, MAR], False, True),
        ([JAN, FEB], False, True),
        ([], False, False),
        ([], True, True),
    ],
)
def test_period_coverage_checks_only_first_and_last_month(
    spark, quarter, months, strict, failed
):
    assert (
        mart_checks.period_coverage(
            quarter.properties, create_mart_df(spark, *months), strict
        )
        .first()
        .failed
        is failed
    )


def test_completeness_checks_every_month(spark, quarter):
    def get_violations(*months):
        violations_df = mart_checks.find_completeness_violations(
            quarter.properties, quarter.rooms, create_mart_df(spark, *months)
        )
        return rows_of(violations_df.select("month", "stored_rows", "problem"))

    assert get_violations(JAN, FEB, MAR) == []
    assert get_violations(JAN, MAR, MAR, APR) == [
        (FEB, 0, "missing"),
        (MAR, 2, "duplicate"),
        (APR, 1, "unexpected"),
    ]


def is_ascending(rows, *sort_columns):
    keys = [
        tuple((row[name] is not None, row[name]) for name in sort_columns)
        for row in rows
    ]
    return len(set(keys)) > 1 and keys == sorted(keys)


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (queries.cancelled_tenancies, ["check_in_date"]),
        (overlapping_tenancies, ["room_id", "overlap_start"]),
        (queries.monthly_report, ["month", "property_name"]),
        (queries.monthly_preview, ["row_no"]),
    ],
)
def test_listing_queries_return_sorted_rows(spark, awkward_dir, set_conf, query, order):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert is_ascending(query(spark, awkward_dir).collect(), *order)


def test_stored_audit_sections_are_sorted_across_files(spark, awkward_dir, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    warehouse = build_from_folder(spark, awkward_dir)
    audits.store_validation_report(warehouse)
    sort_columns_by_section = {
        "cancelled": ["check_in_date"],
        "overlaps": ["room_id", "overlap_start"],
        "monthly_report": audits.REPORT_ORDER,
    }
    for section, sort_columns in sort_columns_by_section.items():
        files = sorted(
            warehouse.mart_table(f"validation_{section}").read().inputFiles()
        )
        assert is_ascending(
            [row for file in files for row in spark.read.parquet(file).collect()],
            *sort_columns,
        )
    assert warehouse.mart_table("validation_over_capacity").read().isEmpty()


def test_any_deviation_from_constant_volume_is_an_anomaly(spark):
    start = datetime(2026, 1, 1, 23, 30, tzinfo=UTC)
    volumes = {"steady": [2] * 29, "burst": [2] * 28 + [3], "outage": [2] * 28 + [0, 2]}
    rows = [
        (feed, start + timedelta(day))
        for feed in volumes
        for day, n in enumerate(volumes[feed])
        for _ in range(n)
    ]
    daily_df = monitoring.detect_volume_anomalies(
        create_df(spark, rows, "feed string, ingested_at timestamp")
    )
    assert rows_of(
        daily_df.filter("ingest_date = '2026-01-29'").drop("ingest_date")
    ) == [
        ("burst", 3, 2.0, 0.0, "high"),
        ("outage", 0, 2.0, 0.0, "low"),
        ("steady", 2, 2.0, 0.0, "none"),
    ]


def test_reconciliation_explains_differences_and_detects_missing_booking(
    spark, folder_of
):
    stays = [
        make_stay("t1", "2028-02-03", "2028-02-11", updatedAt="2028-01-02"),
        make_stay("t2", "2028-02-08", "2028-02-25"),
    ]
    outdated = make_stay("t1", "2028-02-01", "2028-02-05", updatedAt="2028-01-01")
    inventory = {
        "raw_properties": [make_property(end="2028-02-20")],
        "raw_rooms": [make_room()],
    }
    portfolio = read_portfolio(
        spark, folder_of(**inventory, raw_tenancies=[*stays, stays[0], outdated])
    )
    totals = [
        ("properties", None, None, 1),
        ("rooms", None, None, 2),
        ("tenancies", None, None, 2),
    ]
    totals += [
        ("available_nights", "p", FEB, 20),
        ("booked_nights", "p", FEB, 30),
        ("BOOKED_NIGHTS", "p", FEB, -5),
    ]
    reported_df = create_df(
        spark,
        totals,
        "measure string, property_id string, month date, reported_total bigint",
    )
    result_df = reconciliation.reconcile_reported_totals(
        portfolio, compute_mart(portfolio), reported_df
    )
    assert rows_of(result_df.drop("property_id", "month")) == [
        ("available_nights", 20, 20, 0, 0, 0, 0, 0, True, None),
        ("booked_nights", 25, 20, 0, 2, 4, 3, 0, True, None),
        ("properties", 1, 1, 0, 0, 0, 0, 0, True, None),
        ("rooms", 2, 1, 0, 0, 0, 0, 1, False, "warehouse_lower"),
        ("tenancies", 2, 4, 2, 0, 0, 0, 0, True, None),
    ]
    incomplete_mart_df = compute_mart(
        portfolio.with_tenancies(portfolio.tenancies.filter("tenancy_id = 't1'"))
    )
    incomplete_result_df = reconciliation.reconcile_reported_totals(
        portfolio, incomplete_mart_df, reported_df
    )
    assert (
        incomplete_result_df.filter("measure = 'booked_nights'").first().unexplained
        == 10
    )


def test_double_booked_nights_are_split_across_tenancies(spark, folder_of):
    stays = [
        make_stay("a", "2028-01-20", "2028-02-07"),
        make_stay("a", "2028-02-02", "2028-02-04"),
    ]
    stays.append(make_stay("b", "2028-02-04", "2028-02-09"))
    data_dir = folder_of(
        raw_properties=[make_property()], raw_rooms=[make_room()], raw_tenancies=stays
    )
    lineage_rows = rows_of(queries.occupancy_lineage(spark, data_dir))
    assert [row[4:] for row in lineage_rows] == [("a", 6, 3, 4.5), ("b", 5, 2, 3.5)]


def test_incidents_open_close_and_recur_without_double_counting_batches(
    spark, warehouse, folder_of
):
    orphan = make_room(parent="nobody")
    rooms = {1: [orphan], 3: [orphan], 4: [make_room()], 8: [orphan], 9: []}
    export_lines = [
        line
        for batch in rooms
        for line in exported(batch, properties=[make_property()], rooms=rooms[batch])
    ]
    lines_df = read_export_lines(spark, folder_of(export_lines=export_lines))
    for input_df in (lines_df.filter("batch_id <= 3"), lines_df):
        IncidentLog(warehouse).follow(input_df)
    key = ("stg_rooms", "relationships", "property_id", "r")
    assert rows_of(IncidentLog(warehouse).read()) == [
        (*key, 1, 4, 2, 1, "fixed"),
        (*key, 8, 9, 1, 2, "vanished"),
    ]
