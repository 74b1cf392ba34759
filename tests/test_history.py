"""Tests for merging change feeds and incrementally refreshing stored tables."""

from datetime import date, datetime

import pytest

from roomnights.history.current import (
    CurrentTable,
    StayLog,
    get_current_versions,
    split_into_increments,
)
from roomnights.history.dimensions import SlowlyChangingDimension
from roomnights.history.refresh import IncrementalMart, backfill
from roomnights.history.schedule import run_until
from roomnights.models.mart import expire_months, mart_table, publish_mart, read_mart
from roomnights.models.staging import read_portfolio
from roomnights.sources.dataset import read_changes, read_raw
from roomnights.sources.schemas import ENTITIES, PROPERTIES, ROOMS, TENANCIES
from roomnights.sources.tables import Table
from tests.comparison import assert_same_rows, rows_of, create_df
from tests.datasets import make_property, make_room, make_stay, make_change_feed

LEASE = make_property("p", "2028-01-01", "2028-04-30")


def get_rewritten_months(files_before, warehouse):
    new_files = set(read_mart(warehouse).inputFiles()) - set(files_before)
    return sorted({int(file.split("month=2028-")[1][:2]) for file in new_files})


def occupied_by_month(warehouse, property_id="p"):
    rows = read_mart(warehouse).filter(f"property_id = '{property_id}'").collect()
    return {row.month.month: row.occupied_room_nights for row in rows}


def test_merge_is_order_independent_and_idempotent(spark, warehouse, awkward_dir):
    raw_df = read_raw(spark, awkward_dir, ROOMS)
    changes_df = read_changes(spark, awkward_dir, ROOMS)
    table = CurrentTable(warehouse, ROOMS)
    table.initialize(raw_df)
    for increment_df in reversed(split_into_increments(changes_df, [date(2026, 2, 1)])):
        table.merge(increment_df)
    files_before = table.read().inputFiles()
    table.merge(changes_df)
    assert sorted(table.read().inputFiles()) == sorted(files_before)
    assert_same_rows(table.read(), get_current_versions(ROOMS, raw_df, changes_df))


def test_merge_only_adds_files_and_recovers_from_partial_write(
    spark, warehouse, awkward_dir, monkeypatch
):
    raw_df = read_raw(spark, awkward_dir, TENANCIES)
    changes_df = read_changes(spark, awkward_dir, TENANCIES)
    table = CurrentTable(warehouse, TENANCIES)
    original_overwrite = Table.overwrite_partitions
    table.initialize(raw_df)
    base_files = set(table.read().inputFiles())

    def write_subset_then_fail(target_table, df):
        original_overwrite(target_table, df.filter("hash(tenancy_id) > 0"))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Table, "overwrite_partitions", write_subset_then_fail)
        table.merge(changes_df)
    table.merge(changes_df)
    assert base_files < set(table.read().inputFiles())
    assert_same_rows(table.read(), get_current_versions(TENANCIES, raw_df, changes_df))


def test_late_arriving_update_splits_existing_scd_version(spark, warehouse, folder_of):
    feed = make_change_feed(
        ("2026-01-01", make_room(type="pod", updatedAt="2025-01-01")),
        ("2026-01-01", make_room(type="pod", updatedAt="2025-03-01")),
        ("2026-06-01", make_room(type="studio", updatedAt="2025-02-01")),
    )
    on_time_df, late_df = split_into_increments(
        read_changes(spark, folder_of(room_changes=feed), ROOMS), [date(2026, 2, 1)]
    )
    dimension = SlowlyChangingDimension(warehouse, ROOMS)
    dimension.merge(on_time_df)
    assert dimension.read().count() == 1
    for _ in range(2):
        dimension.merge(late_df)
        assert rows_of(
            dimension.read().select("version_no", "room_type", "valid_to")
        ) == [
            (1, "pod", datetime(2025, 2, 1)),
            (2, "studio", datetime(2025, 3, 1)),
            (3, "pod", None),
        ]


@pytest.fixture
def feeds(spark, warehouse, folder_of):
    """Initialize a mart with a January stay and return change feeds that move it to March and shorten the lease."""
    data_dir = folder_of(
        raw_properties=[LEASE, make_property("other", "2028-01-01", "2028-01-31")],
        raw_rooms=[make_room(), make_room("elsewhere", "other")],
        raw_tenancies=[
            make_stay("t", "2028-01-10", "2028-01-20", updatedAt="2026-01-01")
        ],
        tenancy_changes=make_change_feed(
            (
                "2026-02-01",
                make_stay("t", "2028-03-01", "2028-03-06", updatedAt="2026-02-01"),
            ),
            (
                "2026-02-02",
                make_stay("t", "2028-02-01", "2028-02-06", updatedAt="2025-01-01"),
            ),
        ),
        property_changes=make_change_feed(
            ("2026-02-01", LEASE | {"lease_end_date": "2028-03-31"})
        ),
    )
    IncrementalMart(warehouse).initialize(
        {entity: read_raw(spark, data_dir, entity) for entity in ENTITIES}
    )
    return {entity: read_changes(spark, data_dir, entity) for entity in ENTITIES}


def test_refresh_rewrites_only_affected_partitions_and_drops_empty_ones(
    warehouse, feeds
):
    mart = IncrementalMart(warehouse)
    files_before = read_mart(warehouse).inputFiles()
    mart.apply(1, {TENANCIES: feeds[TENANCIES]})
    assert get_rewritten_months(files_before, warehouse) == [1, 3]
    assert occupied_by_month(warehouse) == {1: 0, 2: 0, 3: 5, 4: 0}

    files_before = read_mart(warehouse).inputFiles()
    mart.apply(1, feeds)
    mart.apply(2, {TENANCIES: feeds[TENANCIES]})
    assert get_rewritten_months(files_before, warehouse) == []

    mart.apply(3, {PROPERTIES: feeds[PROPERTIES]})
    assert mart_table(warehouse).partitions() == [
        "2028-01-01",
        "2028-02-01",
        "2028-03-01",
    ]
    assert occupied_by_month(warehouse, "other") == {1: 0}


def test_refresh_skips_partitions_with_unchanged_room_nights(
    spark, warehouse, feeds, folder_of
):
    updated_fields = {"updatedAt": "2026-03-01"}
    data_dir = folder_of(
        property_changes=make_change_feed(
            ("2026-03-01", LEASE | updated_fields | {"lease_end_date": "2028-04-29"})
        ),
        room_changes=make_change_feed(
            ("2026-03-01", make_room(type="pod", **updated_fields))
        ),
        tenancy_changes=make_change_feed(
            ("2026-03-01", make_stay("within_t", "2028-01-12", "2028-01-15"))
        ),
    )
    files_before = read_mart(warehouse).inputFiles()
    IncrementalMart(warehouse).apply(
        1, {entity: read_changes(spark, data_dir, entity) for entity in ENTITIES}
    )
    assert get_rewritten_months(files_before, warehouse) == [4]


def test_expired_months_are_restored_only_on_request(
    spark, warehouse, feeds, folder_of
):
    rename_feed = make_change_feed(("2026-03-01", LEASE | {"name": "Hall"}))
    data_dir = folder_of(
        raw_properties=[LEASE], raw_rooms=[make_room()], property_changes=rename_feed
    )
    for as_of in (date(2028, 3, 1), date(2028, 1, 1)):
        expire_months(warehouse, as_of, retention_days=0)
    IncrementalMart(warehouse).apply(
        1, {PROPERTIES: read_changes(spark, data_dir, PROPERTIES)}
    )
    assert {row.property_name for row in read_mart(warehouse).collect()} == {"Hall"}
    backfill(
        warehouse, read_portfolio(spark, data_dir), date(2028, 1, 1), date(2028, 1, 1)
    )
    assert occupied_by_month(warehouse) == {3: 0, 4: 0}
    assert publish_mart(warehouse, read_portfolio(spark, data_dir)).count() == 2
    assert (
        publish_mart(
            warehouse, read_portfolio(spark, data_dir), restore_expired=True
        ).count()
        == 4
    )


def test_refresh_recovers_from_failed_log_table_swaps(
    warehouse, feeds, frequent_compaction, failing_renames
):
    IncrementalMart(warehouse).apply(1, {TENANCIES: feeds[TENANCIES]})
    for successful_renames in (0, 1, 4):
        with failing_renames(successful_renames):
            IncrementalMart(warehouse).apply(2, {TENANCIES: feeds[TENANCIES]})
    IncrementalMart(warehouse).apply(2, feeds)
    assert occupied_by_month(warehouse) == {1: 0, 2: 0, 3: 5}


def test_interrupted_or_delayed_run_produces_same_ledger(
    spark, warehouse, folder_of, monkeypatch
):
    data_dir = folder_of(
        raw_properties=[LEASE],
        raw_rooms=[make_room()],
        tenancy_changes=make_change_feed(
            ("2028-01-31", make_stay("t", "2028-02-01", "2028-02-06"))
        ),
        room_changes=make_change_feed(
            ("2028-01-02", make_room(deletedAt="2028-04-01")),
            ("2028-02-01", make_room("too_late")),
        ),
    )
    tables = [
        {entity: read(spark, data_dir, entity) for entity in ENTITIES}
        for read in (read_raw, read_changes)
    ]
    run_until(warehouse, *tables, date(2028, 1, 1), date(2028, 1, 31), retention_days=0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("roomnights.history.schedule._ledger_rows", lambda *_: 1 / 0)
        run_until(
            warehouse, *tables, date(2028, 1, 1), date(2028, 2, 1), retention_days=0
        )
    ledger_df = run_until(
        warehouse, *tables, date(2028, 1, 1), date(2028, 2, 20), retention_days=0
    )
    assert [row[2:] for row in rows_of(ledger_df)] == [
        *[("created", 1, 1, nights, 0) for nights in (31, 29, 31, 30)],
        ("expired", 0, 1, 0, 0),
        ("changed", 1, 1, 29, 5),
        ("unchanged", 1, 0, 31, 0),
        ("emptied", 0, 1, 0, 0),
    ]


def test_increment_can_be_retried_after_failed_partition_overwrite(
    warehouse, feeds, monkeypatch
):
    original_overwrite = Table.overwrite_partitions

    def drop_january_then_fail(table, df):
        if table.partition_by != "month":
            return original_overwrite(table, df)
        table.drop_partitions(["2028-01-01"])
        raise RuntimeError("stopped")

    changes = {TENANCIES: feeds[TENANCIES]}
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Table, "overwrite_partitions", drop_january_then_fail)
        IncrementalMart(warehouse).apply(1, changes)
    with pytest.raises(ValueError, match="Increment 1"):
        IncrementalMart(warehouse).apply(2, changes)
    IncrementalMart(warehouse).apply(1, changes)
    assert occupied_by_month(warehouse) == {1: 0, 2: 0, 3: 5, 4: 0}
    assert occupied_by_month(warehouse, "other") == {1: 0}


def test_backfill_modifies_only_requested_months(spark, warehouse, folder_of):
    vacant_portfolio = read_portfolio(
        spark, folder_of(raw_properties=[LEASE], raw_rooms=[make_room()])
    )
    files_before = publish_mart(warehouse, vacant_portfolio).inputFiles()
    corrected_dir = folder_of(
        raw_properties=[LEASE],
        raw_rooms=[make_room(deletedAt="2028-03-01")],
        raw_tenancies=[make_stay("t", "2028-01-20", "2028-04-10")],
    )
    for _ in range(2):
        backfill(
            warehouse,
            read_portfolio(spark, corrected_dir),
            date(2028, 2, 1),
            date(2028, 3, 1),
        )
        assert occupied_by_month(warehouse) == {1: 0, 2: 29, 4: 0}
        assert get_rewritten_months(files_before, warehouse) == [2]
    with pytest.raises(ValueError, match="after its last"):
        backfill(
            warehouse,
            read_portfolio(spark, corrected_dir),
            date(2028, 3, 1),
            date(2028, 2, 1),
        )


def test_refresh_and_backfill_handle_min_and_max_dates(spark, warehouse, folder_of):
    months = {"first": "0001-01", "last": "9999-12"}
    data_dir = folder_of(
        raw_properties=[
            make_property(name, f"{month}-01", f"{month}-31")
            for name, month in months.items()
        ],
        raw_rooms=[make_room(name, name) for name in months],
        tenancy_changes=make_change_feed(
            *[
                ("2026-01-01", make_stay(name, f"{month}-01", f"{month}-04", name))
                for name, month in months.items()
            ]
        ),
    )
    mart = IncrementalMart(warehouse)
    mart.initialize({entity: read_raw(spark, data_dir, entity) for entity in ENTITIES})
    mart.apply(1, {TENANCIES: read_changes(spark, data_dir, TENANCIES)})
    assert [occupied_by_month(warehouse, name) for name in months] == [{1: 3}, {12: 3}]
    backfill(warehouse, read_portfolio(spark, data_dir), date.min, date.max)
    assert [occupied_by_month(warehouse, name) for name in months] == [{1: 0}, {12: 0}]


@pytest.mark.parametrize("stopped_at", ["mart_tenancies", "monthly_occupancy"])
def test_run_persists_only_monthly_counts_for_ledger(
    spark, warehouse, folder_of, monkeypatch, stopped_at
):
    data_dir = folder_of(
        raw_properties=[make_property(name) for name in "abc"],
        raw_rooms=[make_room(name, name) for name in "abc"],
        tenancy_changes=make_change_feed(
            *[
                ("2028-01-31", make_stay(name, "2028-02-01", "2028-02-06", name))
                for name in "ab"
            ]
        ),
    )
    raw_tables = {entity: read_raw(spark, data_dir, entity) for entity in ENTITIES}
    run_args = (
        warehouse,
        raw_tables,
        {TENANCIES: read_changes(spark, data_dir, TENANCIES)},
        date(2028, 1, 1),
        date(2028, 2, 1),
    )
    original_overwrite = Table.overwrite_partitions

    def write_then_fail(table, df):
        original_overwrite(table, df)
        if table.name.endswith(stopped_at):
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Table, "overwrite_partitions", write_then_fail)
        run_until(*run_args)
    assert [row[2:] for row in rows_of(run_until(*run_args))] == [
        ("created", 3, 3, 87, 0),
        ("changed", 3, 2, 87, 10),
    ]
    run_state_tables = [
        table.name for table in spark.catalog.listTables(warehouse.marts, "*_run")
    ]
    assert {
        spark.table(f"{warehouse.marts}.{name}").count() for name in run_state_tables
    } == {1}


def test_refresh_preserves_rows_falsely_flagged_as_affected(
    warehouse, feeds, monkeypatch
):
    monkeypatch.setattr(
        "roomnights.history.refresh.sift", lambda df, *_: (df, df.limit(0))
    )
    IncrementalMart(warehouse).apply(1, {TENANCIES: feeds[TENANCIES]})
    assert occupied_by_month(warehouse) == {1: 0, 2: 0, 3: 5, 4: 0}
    assert occupied_by_month(warehouse, "other") == {1: 0}


@pytest.mark.parametrize("tenancy", ["t", None])
def test_reassigned_stay_appears_only_in_current_room(
    spark, warehouse, folder_of, tenancy
):
    room_ids = ["b", None, "a"]
    data_dir = folder_of(
        raw_tenancies=[make_stay(tenancy, "2028-02-01", "2028-02-05", "a")],
        tenancy_changes=make_change_feed(
            *[
                ("2026-01-01", make_stay(tenancy, "2028-02-01", "2028-02-05", r))
                for r in room_ids
            ]
        ),
    )
    february_windows = [
        (room_id, date(2028, 2, 1), date(2028, 3, 1)) for room_id in "ab"
    ]
    windows_df = create_df(
        spark, february_windows, "room_id string, starts_on date, ends_before date"
    )
    stay_log = StayLog(warehouse, "test")
    stay_log.initialize(read_raw(spark, data_dir, TENANCIES))
    stay_log.by_room.table.drop()
    for change_id, room_id in enumerate(room_ids, start=1):
        stay_log.merge(
            change_id,
            read_changes(spark, data_dir, TENANCIES).filter(f"change_id = {change_id}"),
        )
        assert rows_of(stay_log.touching(windows_df).select("room_id")) == (
            [(room_id,)] if room_id else []
        )
