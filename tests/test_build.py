"""Tests for the end-to-end build jobs and mart table maintenance."""

from datetime import date

import pyarrow as pa
import pytest

from roomnights.models.mart import expire_months, mart_table, publish_mart, read_mart
from roomnights.models.staging import read_portfolio
from roomnights.plans import build, queries
from roomnights.plans.sql import GATED_BUILD_OF_BATCH_SQL
from roomnights.sources.dataset import read_export_lines
from tests.comparison import assert_same_rows, rows_of, run_sql
from tests.datasets import make_property, make_room, make_stay, exported


def leased(spark, folder_of, lease_start, lease_end):
    return read_portfolio(
        spark,
        folder_of(
            raw_properties=[make_property("p", lease_start, lease_end)],
            raw_rooms=[make_room()],
        ),
    )


def test_build_publishes_staging_views_and_partitioned_mart_separately(
    spark, small_dir
):
    warehouse = build.build_from_folder(spark, small_dir)
    views = {
        table.name: table.tableType
        for table in spark.catalog.listTables(warehouse.staging)
    }
    assert views == dict.fromkeys(
        ["stg_properties", "stg_rooms", "stg_tenancies"], "VIEW"
    )
    mart = mart_table(warehouse)
    assert [
        column.name
        for column in spark.catalog.listColumns(mart.name)
        if column.isPartition
    ] == ["month"]
    assert mart.stored_properties() == {
        "clustered_by": "property_id",
        "option.partitionOverwriteMode": "dynamic",
        "partition_retention_days": "3650",
        "table_lifetime_hours": "87600",
    }


def test_rebuild_removes_stale_partitions(spark, warehouse, folder_of):
    publish_mart(warehouse, leased(spark, folder_of, "2028-01-01", "2028-03-31"))
    assert (
        publish_mart(
            warehouse, leased(spark, folder_of, "2028-01-01", "2028-01-15")
        ).count()
        == 1
    )
    assert mart_table(warehouse).partitions() == ["2028-01-01"]
    assert (
        publish_mart(warehouse, leased(spark, folder_of, "2028-01-01", None)).count()
        == 0
    )
    assert mart_table(warehouse).partitions() == []


def test_partition_expires_at_month_end_plus_retention_period(
    spark, warehouse, folder_of
):
    files = publish_mart(
        warehouse, leased(spark, folder_of, "2028-02-01", "2028-03-31")
    ).inputFiles()
    february = (date(2028, 2, 1), date(2028, 3, 31))
    march = (date(2028, 3, 1), date(2028, 5, 1), True, 1, 1)
    assert rows_of(expire_months(warehouse, date(2028, 3, 30), 30)) == [
        (*february, True, 1, 1),
        march,
    ]
    assert rows_of(expire_months(warehouse, date(2028, 3, 31), 30)) == [
        (*february, False, 1, 0),
        march,
    ]
    assert rows_of(expire_months(warehouse, date(2028, 3, 31), 30)) == [march]
    assert read_mart(warehouse).inputFiles() == [
        file for file in files if "month=2028-03-01" in file
    ]


@pytest.mark.parametrize("location", ["", None, "/no/such/exports"])
def test_missing_exports_fail_before_any_write(spark, warehouse, location):
    with pytest.raises(Exception, match="missing|PATH_NOT_FOUND"):
        build.load_build_and_test(location, warehouse)
    assert not any(
        map(
            spark.catalog.databaseExists,
            (warehouse.raw, warehouse.staging, warehouse.marts),
        )
    )


def test_missing_data_dir_raises_instead_of_returning_empty_mart(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        queries.monthly_occupancy(spark, str(tmp_path / "mistyped"))


@pytest.fixture
def sound_then_faulty(spark, folder_of):
    """Return two loadable batches: the first passes all data tests, the second has more nights and a duplicate ID."""
    stays_by_batch = {
        1: [make_stay("t", "2028-02-01", "2028-02-05")],
        2: [make_stay("t", "2028-02-01", "2028-02-21")] * 2,
    }
    batches = [
        exported(
            batch_id,
            properties=[make_property()],
            rooms=[make_room()],
            tenancies=stays_by_batch[batch_id],
        )
        for batch_id in stays_by_batch
    ]
    return read_export_lines(spark, folder_of(export_lines=batches[0] + batches[1]))


def test_ungated_build_reports_failed_data_tests_without_blocking(
    warehouse, sound_then_faulty
):
    result = build.load_build_and_test(sound_then_faulty, warehouse)
    assert result.is_current and result.mart.first().occupied_room_nights == 20
    assert not result.tests.passed and result.tests.report.count() == 22
    assert rows_of(result.tests.report.filter("NOT passed")) == [
        ("stg_tenancies", "unique", "tenancy_id", 1, False)
    ]
    assert build.get_run_log_table(warehouse).read().first().status == "succeeded"


def test_gated_build_preserves_previous_mart_when_data_tests_fail(
    warehouse, sound_then_faulty
):
    report_df = build.run_gated_builds(sound_then_faulty, warehouse)
    assert rows_of(report_df.groupBy("batch_id", "status").count()) == [
        (1, "built", 4),
        (1, "passed", 22),
        (2, "built", 3),
        (2, "failed", 1),
        (2, "passed", 13),
        (2, "skipped", 9),
    ]
    assert read_mart(warehouse).first().occupied_room_nights == 4


def test_gated_build_matches_reference_sql_per_batch(spark, awkward_dir):
    expected = [
        run_sql(GATED_BUILD_OF_BATCH_SQL.replace("$batch_id", batch_id), awkward_dir)
        for batch_id in "12"
    ]
    assert_same_rows(
        queries.gated_build(spark, awkward_dir), pa.concat_tables(expected)
    )
