"""Stored tables: full replacement, change logs, and catalog recovery from files."""

import dataclasses

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, least, lit

from roomnights.session import session_with_new_catalog
from roomnights.sources.change_log import ChangeLog
from roomnights.sources.warehouse import Warehouse
from tests.comparison import rows_of, create_df

SCHEMA = "key string, value int"


def list_table_names(warehouse):
    return [table.name for table in warehouse.spark.catalog.listTables(warehouse.marts)]


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_failed_replace_preserves_existing_table(spark, warehouse, partition_by):
    table = warehouse.mart_table("numbers", partition_by=partition_by)
    table.replace(create_df(spark, [("a", 1)], SCHEMA))
    failing_df = create_df(spark, [("b", 2), ("c", 0)], SCHEMA).withColumn(
        "value", (1 / col("value")).cast("int")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert rows_of(table.read().select("key", "value")) == [("a", 1)]

    table.replace(create_df(spark, [("d", 4)], SCHEMA))
    assert rows_of(table.read().select("key", "value")) == [("d", 4)]
    assert list_table_names(warehouse) == ["numbers"]


@pytest.mark.parametrize(
    "first_use", ["exists", "read", "partitions", "stored_properties"]
)
def test_replace_interrupted_between_renames_is_rolled_back(
    spark, warehouse, failing_renames, first_use
):
    table = warehouse.mart_table("numbers", partition_by="key")
    table.replace(create_df(spark, [("a", 1)], SCHEMA))
    with failing_renames(1):
        table.replace(create_df(spark, [("b", 2)], SCHEMA))
    getattr(table, first_use)()
    assert rows_of(spark.table(table.name)) == [(1, "a")]


def test_failed_swap_is_rolled_back_immediately(spark, warehouse):
    table = warehouse.mart_table("numbers")
    table.replace(create_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(Exception, match="NOT_FOUND"):
        table.publish(table.new_draft())
    assert rows_of(spark.table(table.name)) == [("a", 1)]


def test_new_catalog_recovers_tables_views_and_progress_after_crash(
    spark, tmp_path, failing_renames
):
    def open_warehouse():
        warehouse = Warehouse.named(
            session_with_new_catalog(spark), "Kept", str(tmp_path / "it's kept")
        )
        return warehouse, warehouse.mart_table("numbers", partition_by="key")

    warehouse, table = open_warehouse()
    table.replace(create_df(table.spark, [("a", 1), ("b", 2)], SCHEMA))
    table.set_properties(step=7)
    warehouse.publish_view(
        warehouse.marts, "total", f"SELECT sum(value) AS total FROM {table.name}"
    )
    with failing_renames(1):
        table.replace(create_df(table.spark, [("c", 9)], SCHEMA))
    next(tmp_path.rglob("numbers__previous")).joinpath("_definition.json").unlink()

    warehouse, table = open_warehouse()
    assert rows_of(table.spark.table(f"{warehouse.marts}.total")) == [(3,)]
    assert table.partitions() == ["a", "b"] and table.stored_properties()["step"] == "7"
    table.replace(create_df(table.spark, [("c", 9)], SCHEMA))
    assert rows_of(open_warehouse()[1].read()) == [(9, "c")]


def test_large_partition_is_written_as_disjoint_key_ranges(spark, warehouse):
    table = warehouse.mart_table("numbers", partition_by="part", cluster_by=["id"])
    table.replace(
        spark.range(9_000)
        .withColumn("part", least(col("id") % 10, lit(1)))
        .repartition(4)
    )
    grouped_by_file = (
        table.read().filter("part = 1").groupBy(input_file_name().alias("file"))
    )
    key_ranges = rows_of(
        grouped_by_file.agg(F.min("id").alias("low"), F.max("id").alias("high")).drop(
            "file"
        )
    )
    bounds = [bound for key_range in key_ranges for bound in key_range]
    assert len(key_ranges) > 4 and bounds == sorted(bounds)


def test_change_log_step_replaces_rows_by_key_without_rewriting_base_files(
    spark, warehouse
):
    log = ChangeLog.in_warehouse(warehouse, "numbers", ["key"], looked_up_by="key")
    log.reset(create_df(spark, [(str(number), 0) for number in range(50)], SCHEMA))
    base_files = set(log.history().inputFiles())
    log.write(
        log.next_step(), updates_df := create_df(spark, [("7", 1), ("7", 2)], SCHEMA)
    )
    assert rows_of(log.current(near=updates_df)) == [("7", 1), ("7", 2)]
    assert base_files < set(log.history().inputFiles())
    log.publish_view(warehouse, "current_numbers")
    assert rows_of(spark.table(f"{warehouse.marts}.current_numbers")) == rows_of(
        log.current()
    )
    assert log.current().count() == 51


def test_change_log_is_consistent_across_compaction_and_reruns(spark, warehouse):
    log = dataclasses.replace(
        ChangeLog.in_warehouse(warehouse, "numbers", ["key"]), compact_after=3
    )
    rows_by_step = [
        [("a", 0), ("b", 0), (None, 0)],
        [("a", 1), (None, 1)],
        [("c", 2)],
        [("a", 3)],
    ]
    for step in [0, 1, 1, 2, 3, 3]:
        log.compact_if_due(step)
        log.write(step, create_df(spark, rows_by_step[step], SCHEMA))
    assert log.table.partitions() == ["0", "3"]
    assert rows_of(log.current(before=3)) == [("a", 1), ("b", 0), ("c", 2), (None, 1)]
    assert rows_of(log.current()) == [("a", 3), ("b", 0), ("c", 2), (None, 1)]


def test_change_log_filter_never_returns_superseded_rows(spark, warehouse):
    log = ChangeLog.in_warehouse(warehouse, "numbers", ["key"])
    for step, rows in enumerate(
        [[("a", 1), ("b", 1), ("c", 0)], [("a", 0), ("c", 1), ("d", 1)], [("d", 0)]]
    ):
        log.write(step, create_df(spark, rows, SCHEMA))
    assert rows_of(log.current(only=lambda df: df.filter("value = 1"))) == [
        ("b", 1),
        ("c", 1),
    ]


@pytest.mark.parametrize("name", ["", None, "two words", "a.b"])
def test_warehouse_rejects_invalid_name(spark, name):
    with pytest.raises(ValueError, match="name"):
        Warehouse.named(spark, name)


def test_repeated_partition_rewrites_keep_file_count_bounded(
    spark, warehouse, set_conf, monkeypatch
):
    set_conf("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr("roomnights.sources.tables._MAX_SCATTER", 2)
    table = warehouse.mart_table("numbers", partition_by="key", cluster_by=["value"])
    table.replace(create_df(spark, [("a", 0), ("b", 0)], SCHEMA))
    for value in (1, 2, 3):
        table.rewrite_partitions(
            ["a"], table.read(), create_df(spark, [("a", value), ("b", value)], SCHEMA)
        )
        assert sum("/key=a/" in path for path in table.read().inputFiles()) <= 2
    assert rows_of(table.read().select("key", "value")) == [
        ("a", 0),
        ("a", 1),
        ("a", 2),
        ("a", 3),
        ("b", 0),
    ]


def test_bucketing_scales_with_log_size_and_persists_across_catalogs(
    spark, tmp_path, monkeypatch, capsys
):
    def open_log():
        warehouse = Warehouse.named(
            session_with_new_catalog(spark), "kept", str(tmp_path)
        )
        return ChangeLog.in_warehouse(warehouse, "numbers", ["id"], looked_up_by="id")

    monkeypatch.setattr("roomnights.session._ROWS_PER_TASK", 50)
    log = open_log()
    row_count = 200 * spark.sparkContext.defaultParallelism
    log.reset(log.table.spark.range(row_count).withColumn("value", lit(0)))
    assert len(log.history().inputFiles()) >= row_count / 50

    log = open_log()
    log.write(1, log.table.spark.range(5).withColumn("value", lit(1)))
    assert rows_of(log.current().groupBy("value").count()) == [
        (0, row_count - 5),
        (1, 5),
    ]
    log.current().explain()
    assert "Exchange" not in capsys.readouterr().out
