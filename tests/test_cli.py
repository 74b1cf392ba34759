"""End-to-end tests for the CLI commands, using synthetic exports and invalid records."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from roomnights.cli import main
from roomnights.session import unique_name
from roomnights.sources.dataset import read_changes, read_raw, table_path
from roomnights.sources.schemas import ENTITIES, ROOMS
from tests.comparison import rows_of
from tests.datasets import make_property, make_room, make_stay, make_change_feed

FOUR_NIGHT_STAY = make_stay("t", "2028-02-01", "2028-02-05")


def write_export(export_dir, **entities):
    export_dir.mkdir()
    for entity, documents in entities.items():
        (export_dir / f"{entity}.jsonl").write_text(
            "".join(json.dumps(document) + "\n" for document in documents)
        )
    return str(export_dir)


def test_commands_load_build_and_test_mart_end_to_end(spark, tmp_path, capsys):
    name = unique_name("cli")
    target_args = [
        "--warehouse",
        name,
        "--location",
        str(tmp_path / "it's a warehouse"),
    ]
    inventory = {"properties": [make_property()], "rooms": [make_room()]}
    valid_export = write_export(
        tmp_path / "sound", **inventory, tenancies=[FOUR_NIGHT_STAY]
    )
    duplicates_export = write_export(
        tmp_path / "repeated",
        **inventory,
        tenancies=[make_stay("t", "2028-02-01", "2028-02-09")] * 2,
    )
    incomplete_export = write_export(tmp_path / "incomplete", **inventory)

    def get_occupied_nights():
        return [
            row.occupied_room_nights
            for row in spark.table(f"{name}_marts.monthly_occupancy").collect()
        ]

    assert main(["run", "--exports", valid_export, *target_args]) == 0
    assert main(["validate", *target_args]) == main(["preview", *target_args]) == 0
    assert "2028-02-01" in capsys.readouterr().out
    assert main(["load", "--exports", incomplete_export, *target_args]) == 1
    assert main(["load", "--exports", duplicates_export, *target_args]) == 0
    assert (
        main(["build", "--gate", *target_args])
        == main(["test", "--store-failures", *target_args])
        == 1
    )
    assert rows_of(spark.table(f"{name}_marts.failing_unique")) == [
        ("stg_tenancies", "tenancy_id", "t", 2)
    ]
    assert get_occupied_nights() == [4]
    assert (
        main(
            [
                "backfill",
                "--first-month",
                "2028-02-01",
                "--last-month",
                "2028-02-01",
                *target_args,
            ]
        )
        == 0
    )
    assert get_occupied_nights() == [8]
    assert main(["expire", "--as-of", "2040-01-01", *target_args]) == 0
    assert get_occupied_nights() == []


def test_commands_run_in_separate_processes(spark, tmp_path):
    inventory = {"properties": [make_property()], "rooms": [make_room()]}
    first_export = write_export(
        tmp_path / "first", **inventory, tenancies=[FOUR_NIGHT_STAY]
    )
    second_export = write_export(
        tmp_path / "second",
        **inventory,
        tenancies=[make_stay("t", "2028-02-01", "2028-02-09")],
    )
    target_args = [
        "--warehouse",
        "hotel",
        "--raw-namespace",
        "landing",
        "--location",
        "stored",
    ]
    fast_startup_options = "--driver-java-options -XX:TieredStopAtLevel=1 --conf spark.sql.shuffle.partitions=2"
    environment = os.environ | {
        "PYTHONPATH": str(Path(__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": f"--master local[2] {fast_startup_options} pyspark-shell",
    }

    def run_and_get_occupied_nights(*commands):
        for command in commands:
            arguments = [sys.executable, "-m", "roomnights", *command, *target_args]
            subprocess.run(
                arguments, cwd=tmp_path, env=environment, check=True, timeout=600
            )
        return (
            spark.read.parquet(f"{tmp_path}/stored/hotel_marts/monthly_occupancy")
            .first()
            .occupied_room_nights
        )

    assert (
        run_and_get_occupied_nights(
            ["load", "--exports", first_export], ["build"], ["test"], ["validate"]
        )
        == 4
    )
    assert run_and_get_occupied_nights(["run", "--exports", second_export]) == 8
    assert (tmp_path / "stored" / "landing" / "raw_tenancies").is_dir()


def test_query_runs_by_name_and_cleans_up_temp_namespaces(spark, small_dir, tmp_path):
    namespaces = spark.sql("SHOW NAMESPACES").collect()
    assert (
        main(
            [
                "query",
                "stg_rooms",
                "--data",
                small_dir,
                "--output",
                str(tmp_path / "rooms"),
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "rooms")).count()
        == read_raw(spark, small_dir, ROOMS).count()
    )
    assert spark.sql("SHOW NAMESPACES").collect() == namespaces
    with pytest.raises(SystemExit):
        main(["query", "nothing", "--data", small_dir])


def test_invalid_lines_are_archived_and_quarantined_in_batch_or_streaming_mode(
    spark, tmp_path
):
    name = unique_name("cli")
    export_args = [
        "--warehouse",
        name,
        "--exports",
        write_export(tmp_path / "landing", rooms=[make_room(), {"door": 1}]),
    ]
    stream_command = [
        "stream-exports",
        *export_args,
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    assert (
        main(["archive", *export_args])
        == main(["quarantine", *export_args])
        == main(stream_command)
        == 0
    )
    write_export(
        tmp_path / "landing" / "batch_id=2",
        rooms=[{"door": 2}, make_room("r2"), make_room("r3")],
    )
    assert main(stream_command) == 0
    assert spark.table(f"{name}_raw.archived_files").first().line_count == 2
    assert rows_of(
        spark.table(f"{name}_raw.quarantine").select("batch_id", "line_no")
    ) == [(1, 2), (2, 1)]
    accepted_df = spark.table(f"{name}_raw.accepted_rooms").select(
        "batch_id", "line_no", "_id"
    )
    assert rows_of(accepted_df) == [(1, 1, "r"), (2, 2, "r2"), (2, 3, "r3")]


@pytest.fixture
def loaded(spark, tmp_path):
    """Load one room with a four-night stay into the raw tables and return the warehouse name."""
    name = unique_name("cli")
    export_dir = write_export(
        tmp_path / "export",
        properties=[make_property()],
        rooms=[make_room()],
        tenancies=[FOUR_NIGHT_STAY],
    )
    assert main(["load", "--exports", export_dir, "--warehouse", name]) == 0
    return name


@pytest.fixture
def changes(spark, tmp_path, folder_of):
    """Change feeds as Parquet directories. One booking overlaps the loaded stay; one references an unknown room."""
    bookings = [
        make_stay("new", "2028-02-03", "2028-02-11"),
        make_stay("lost", None, None, "nowhere"),
    ]
    data_dir = folder_of(
        tenancy_changes=make_change_feed(
            *[("2026-01-01", booking) for booking in bookings]
        ),
        room_changes=make_change_feed(("2026-01-02", make_room())),
    )
    for entity in ENTITIES:
        read_changes(spark, data_dir, entity).write.parquet(
            table_path(str(tmp_path / "feeds"), entity.feed)
        )
    return str(tmp_path / "feeds")


def test_refresh_is_idempotent(spark, loaded, changes):
    for _ in range(2):
        assert (
            main(
                [
                    "refresh",
                    "--warehouse",
                    loaded,
                    "--changes",
                    changes,
                    "--increment",
                    "1",
                ]
            )
            == 0
        )
        assert (
            spark.table(f"{loaded}_marts.monthly_occupancy")
            .first()
            .occupied_room_nights
            == 10
        )


def test_merge_applies_changes_to_current_and_history_tables(spark, loaded, changes):
    assert main(["merge", "--warehouse", loaded, "--changes", changes]) == 0
    tenancies_df = spark.table(f"{loaded}_marts.current_tenancies")
    assert rows_of(tenancies_df.select("tenancy_id", "change_id")) == [
        ("lost", 2),
        ("new", 1),
        ("t", None),
    ]
    assert spark.catalog.tableExists(f"{loaded}_marts.room_history")


def test_query_does_not_modify_warehouse(spark, loaded, tmp_path):
    assert (
        main(
            [
                "query",
                "monthly_occupancy",
                "--warehouse",
                loaded,
                "--output",
                str(tmp_path / "mart"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "mart")).first().occupied_room_nights == 4
    assert spark.table(f"{loaded}_raw.raw_rooms").count() == 1
    assert not spark.catalog.databaseExists(f"{loaded}_marts")


def test_reconcile_fails_on_unexplained_differences(loaded, tmp_path):
    assert main(["build", "--warehouse", loaded]) == 0
    for nights, exit_code in ((4, 0), (5, 1)):
        totals_path = tmp_path / f"totals_{nights}.csv"
        rows = [
            f"booked_nights,p,2028-02-01,{nights}",
            "available_nights,p,2028-02-01,29",
        ]
        rows += [f"{entity.name},,,1" for entity in ENTITIES]
        totals_path.write_text(
            "\n".join(["measure,property_id,month,reported_total", *rows])
        )
        assert (
            main(["reconcile", "--warehouse", loaded, "--totals", str(totals_path)])
            == exit_code
        )


@pytest.mark.parametrize(
    ("job", "table", "column", "value"),
    [
        ("mart", "monthly_occupancy", "occupied_room_nights", 10),
        ("double-bookings", "double_booking_alerts", "tenancy_id_a", "new"),
        ("orphans", "orphan_alerts", "room_id", "nowhere"),
    ],
)
def test_streaming_job_consumes_change_feeds(
    spark, loaded, changes, tmp_path, job, table, column, value
):
    checkpoint = str(tmp_path / "checkpoint")
    assert (
        main(
            [
                "stream-changes",
                job,
                "--warehouse",
                loaded,
                "--changes",
                changes,
                "--checkpoint",
                checkpoint,
            ]
        )
        == 0
    )
    assert rows_of(spark.table(f"{loaded}_marts.{table}").select(column)) == [(value,)]


def test_final_flag_flushes_pending_orphan_alerts(spark, loaded, tmp_path, folder_of):
    data_dir = folder_of(
        tenancy_changes=make_change_feed(
            ("2026-01-01", make_stay("lost", None, None, "nowhere"))
        )
    )
    for entity in ENTITIES:
        read_changes(spark, data_dir, entity).write.parquet(
            table_path(str(tmp_path), entity.feed)
        )
    stream_args = [
        "--warehouse",
        loaded,
        "--changes",
        str(tmp_path),
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    for flags, expected_alerts in (([], 0), (["--final"], 1)):
        assert main(["stream-changes", "orphans", *stream_args, *flags]) == 0
        assert spark.table(f"{loaded}_marts.orphan_alerts").count() == expected_alerts
