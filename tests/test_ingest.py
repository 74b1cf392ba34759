"""Tests for export ingestion, using synthetic documents and malformed lines."""

import gzip
import hashlib

import pytest

from roomnights.ingest import load, quarantine, records, replay
from roomnights.ingest.archive import ExportArchive
from roomnights.sources.dataset import read_export_lines, read_raw
from roomnights.sources.export_files import read_export_files, write_export_files
from roomnights.sources.schemas import ENTITIES
from tests.comparison import assert_same_rows, rows_of
from tests.datasets import make_property, make_room, make_stay, exported

STAY = make_stay("t", "2028-02-01", "2028-02-05")
STAY_WITH_UNDECLARED_FIELD = STAY | {"deletedAt": None}


def read_stored_ids(warehouse):
    return [
        [
            row[0]
            for row in rows_of(warehouse.raw_table(e.raw_table).read().select("_id"))
        ]
        for e in ENTITIES
    ]


@pytest.mark.parametrize("load_lines", [load.load_every_batch, load.load_latest])
def test_load_without_batches_creates_empty_raw_tables(
    spark, warehouse, empty_dir, load_lines
):
    load_lines(warehouse, read_export_lines(spark, empty_dir))
    assert read_stored_ids(warehouse) == [[], [], []]


def test_rejected_export_leaves_table_unchanged_and_skips_later_exports(
    spark, warehouse, folder_of
):
    data_dir = folder_of(
        export_lines=[
            *exported(
                1,
                properties=[make_property("p1")],
                rooms=[make_room("r1"), "", make_room("r1")],
                tenancies=[STAY],
            ),
            *exported(
                2,
                properties=[make_property("p2")],
                rooms=[make_room("r2"), "{"],
                tenancies=[STAY_WITH_UNDECLARED_FIELD],
            ),
            *exported(3, properties=[make_property("p3")], rooms=[make_room("r3")]),
        ]
    )
    assert rows_of(
        load.load_every_batch(warehouse, read_export_lines(spark, data_dir))
    ) == [
        (1, "properties", "loaded", 1, 0, 1),
        (1, "rooms", "loaded", 2, 0, 2),
        (1, "tenancies", "loaded", 1, 0, 1),
        (2, "properties", "loaded", 1, 0, 1),
        (2, "rooms", "refused", 2, 1, 2),
        (2, "tenancies", "skipped", 1, 1, 1),
        (3, "properties", "skipped", 1, 0, 1),
        (3, "rooms", "skipped", 1, 0, 2),
        (3, "tenancies", "skipped", 0, 0, 1),
    ]
    assert read_stored_ids(warehouse) == [["p2"], ["r1", "r1"], ["t"]]
    load.load_latest(warehouse, read_export_lines(spark, data_dir))
    assert read_stored_ids(warehouse) == [["p2"], ["r1", "r1"], ["t"]]


def test_load_is_atomic_per_table_when_swaps_fail(
    spark, warehouse, folder_of, failing_renames
):
    def make_export_lines(record_id):
        documents = {
            "properties": [make_property(record_id)],
            "rooms": [make_room(record_id)],
            "tenancies": [STAY | {"_id": record_id}],
        }
        return read_export_lines(
            spark, folder_of(export_lines=exported(1, **documents))
        )

    load.load_latest(warehouse, make_export_lines("old"))
    for successful_renames in range(6):
        with failing_renames(successful_renames):
            load.load_latest(warehouse, make_export_lines("new"))
        assert read_stored_ids(warehouse) == [
            ["new" if index < successful_renames // 2 else "old"] for index in range(3)
        ]
    load.load_latest(warehouse, make_export_lines("new"))
    assert read_stored_ids(warehouse) == [["new"]] * 3


def test_export_truncated_after_validation_is_not_published(
    spark, warehouse, folder_of
):
    first_batch = exported(
        1, properties=[make_property("p1")], rooms=[make_room()], tenancies=[STAY]
    )
    second_batch = exported(
        2,
        properties=[make_property("p2"), make_property("p3")],
        rooms=[make_room()],
        tenancies=[STAY],
    )
    lines_df = read_export_lines(
        spark, folder_of(export_lines=first_batch + second_batch)
    )
    batches = load.validate_batches(lines_df)
    load.load_exports(warehouse, lines_df, batches[0])
    with pytest.raises(load.LoadError, match="1 rows instead of 2"):
        load.load_exports(warehouse, lines_df.filter("line_no = 1"), batches[1])
    assert read_stored_ids(warehouse) == [["p1"], ["r"], ["t"]]


def test_raw_tables_round_trip_through_export_files(
    spark, warehouse, awkward_dir, tmp_path
):
    raw_tables = {entity: read_raw(spark, awkward_dir, entity) for entity in ENTITIES}
    raw_tables[ENTITIES[1]] = raw_tables[ENTITIES[1]].limit(0)
    write_export_files(raw_tables, str(tmp_path / "export"))
    exports = load.load_latest(
        warehouse, read_export_files(spark, str(tmp_path / "export"))
    )
    assert [export.status for export in exports] == ["loaded"] * 3
    for entity, expected_df in raw_tables.items():
        assert_same_rows(warehouse.raw_table(entity.raw_table).read(), expected_df)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "500")
    content = "".join(f"{number}\n" for number in range(1, 1_001)).encode()
    files = {
        "batch_id=7/rooms-0.jsonl": content,
        "batch_id=7/properties/part-0": content,
    }
    files["batch_id=12/tenancies.jsonl.gz"] = gzip.compress(content)
    for name, data in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(data)
    lines_df = read_export_files(spark, str(tmp_path))
    assert rows_of(
        lines_df.filter("line_no = line AND line_no > 500")
        .groupBy("batch_id", "entity")
        .count()
    ) == [
        (7, "properties", 500),
        (7, "rooms", 500),
        (12, "tenancies", 500),
    ]


def test_non_utf8_line_is_rejected_as_malformed(spark, tmp_path):
    line = '{"_id": "p", "city": "Malmö"}\r\n'
    (tmp_path / "properties.jsonl").write_bytes(
        line.encode("utf-8-sig") + line.encode("latin-1")
    )
    violations_df = records.find_schema_violations(
        read_export_files(spark, str(tmp_path))
    )
    assert rows_of(violations_df.select("line_no", "reason")) == [(2, "malformed")]


def test_lines_are_accepted_or_quarantined_exactly_once(spark, warehouse, folder_of):
    data_dir = folder_of(
        export_lines=exported(
            1, rooms=[make_room(), " {cut", " ", make_room(), "{}"], notes=["ignored"]
        )
    )
    lines_df = read_export_lines(spark, data_dir)
    for input_df in (lines_df.filter("line_no <= 2"), lines_df, lines_df):
        quarantine.route_lines(warehouse, input_df)
    assert rows_of(
        quarantine.read_accepted_records(warehouse).select("line_no", "_id")
    ) == [(1, "r"), (4, "r")]
    rejected_df = (
        quarantine.quarantine_table(warehouse)
        .read()
        .select("line_no", "reason", "line")
    )
    assert rows_of(rejected_df) == [(2, "malformed", " {cut"), (5, "missing_id", "{}")]


def test_interrupted_or_repeated_replay_releases_lines_exactly_once(
    spark, warehouse, folder_of, failing_renames
):
    rooms = [
        make_room("old"),
        make_room("new", floor=2),
        make_room("cased", Floor=2),
        make_room("nested", floor=[]),
    ]
    lines_df = read_export_lines(
        spark,
        folder_of(
            export_lines=exported(1, rooms=rooms, properties=[make_property(floor=1)])
        ),
    )
    quarantine.route_lines(warehouse, lines_df)
    with failing_renames(1):
        replay.replay_quarantine(warehouse, {"floor": ["rooms"]})
    replay.replay_quarantine(warehouse, {"floor": ["rooms"]})
    quarantine.route_lines(warehouse, lines_df)
    assert rows_of(
        replay.build_replay_report(warehouse, ["floor"]).drop(
            "file_name", "batch_id", "first_reason"
        )
    ) == [
        (1, "properties", False, "unknown_field", "floor", None, None),
        (2, "rooms", True, None, None, "new", "2"),
        (3, "rooms", False, "unknown_field", "Floor", None, None),
        (4, "rooms", False, "nested_value", "floor", None, None),
    ]
    accepted_df = quarantine.accepted_table(warehouse, ENTITIES[1]).read()
    assert rows_of(accepted_df.select("_id", "floor")) == [("new", "2"), ("old", None)]


def test_archive_is_append_only_and_resumes_partial_batch(
    spark, warehouse, folder_of, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    raw_lines = [f"línea {number}" for number in range(40)] + ["", "{"]
    batches = exported(1, rooms=raw_lines) + exported(2, notes=raw_lines)
    lines_df = read_export_lines(spark, folder_of(export_lines=reversed(batches)))
    archive = ExportArchive(warehouse)
    archive.append_batch(lines_df, 1)
    first_batch_files = set(archive.lines.read().inputFiles())
    archive.lines.append(lines_df.filter("batch_id = 2 AND line_no < 10"))
    for batch_id in (2, 2, 1):
        archive.append_batch(lines_df, batch_id)

    content = "".join(f"{line}\n" for line in raw_lines).encode()
    expected_stats = (len(raw_lines), len(content), hashlib.sha256(content).hexdigest())
    ledger_df = archive.ledger.read().select(
        "batch_id", "line_count", "byte_count", "checksum"
    )
    assert rows_of(ledger_df) == [(1, *expected_stats), (2, *expected_stats)]
    assert_same_rows(archive.lines.read().select(*lines_df.columns), lines_df)
    assert first_batch_files < set(archive.lines.read().inputFiles())


def test_batch_id_and_entity_are_parsed_from_path_without_split(
    spark, tmp_path, capsys
):
    expected_by_path = {
        "rooms": (1, "rooms"),
        "batch_id=7/rooms-00001.jsonl": (7, "rooms"),
        "batch_id=7/tenancies/roomsy.jsonl": (7, "tenancies"),
        "batch_id=x/batch_id=08/properties/part-0": (8, "properties"),
        "batch_id=/tenancies/rooms_2": (1, "rooms"),
        f"batch_id={10**20}/other/Rooms.jsonl": (1, "other"),
    }
    for path in expected_by_path:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(f"{path}\n")
    lines_df = read_export_files(spark, str(tmp_path)).select(
        "line", "batch_id", "entity"
    )
    assert {
        line: (batch_id, entity) for line, batch_id, entity in rows_of(lines_df)
    } == expected_by_path
    lines_df.explain()
    assert "split(" not in capsys.readouterr().out
