"""Check the load contract against Python's JSON parser. All lines, valid or malformed, are synthetic."""

import json
import random
from collections import Counter

import pytest

from roomnights.ingest import queries
from roomnights.sources.schemas import ROOMS
from tests.comparison import rows_of
from tests.datasets import exported, write_dataset

SEED_LINES = [
    '{"_id":"r1","propertyId":"p","room_number":"041","type":"pod","updatedAt":"2024-03-07T09:30:00Z"}',
    ' { "type" : null , "_id" : "r\\u00e9\\n\\"\\\\" }\t',
    '{"_id":"r","room_number":1.50,"type":true,"deletedAt":-0,"updatedAt":1E+3}',
    '{"_id":12345678901234567890123,"type":"\\": 7, {[","room_number":""}',
    '{"\\u005fid":"escaped key","type":"\\ud83d\\ude00 😀"}',
    '{"_id":"first","_id":"last","type":{"a":1},"type":"flat again"}',
    '{"_id":"r","_id":null}',
    '{"_id":null,"_id":"r"}',
    '{"_id":"r","type":["x",{"y":"}"}],"room_number":{}}',
    '{"_id":"r","type":"{\\"not\\":\\"nested\\"}","room_number":"[]"}',
    '{"_id":{"$oid":"r"}}',
    '{"_id":"r","～":null,"😀":[],"Type":1}',
    '{"_id":"r","":1}',
    '{"_id":"r"}{"_id":"r"}',
    '{"_id":"r"},{"seal":""}]}',
    '{"_id":"r"}],"other":[1',
    '{"_id":"r"}],"items":[{"_id":"r"}',
    '{"_id":"r",}',
    '{"_id":"r","type":1e999}',
    '{"_id":"r","type":NaN}',
    '{"_id":"r","room_number":041}',
    '{"_id":"r" /* note */}',
    '{"_id":"tab\there"}',
    '{"_id":"\\x41"}',
    "{'_id':'r'}",
    '\ufeff{"_id":"r"}',
    '[{"_id":"r"}]',
    '"text"',
    "null",
    "{}",
    "\u00a0",
    " \t\r",
]
LONG_LINE = json.dumps({"_id": "r", "type": 'é"\\' * 30_000, "room_number": 7})


class RawJsonNumber(str):
    """A JSON number that preserves its source text."""


def parse(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(
            line,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def fault(document):
    if document is None:
        return "malformed", None
    if document.get("_id") is None:
        return "missing_id", "_id"
    if unknown_fields := document.keys() - set(ROOMS.raw_columns):
        return "unknown_field", min(unknown_fields)
    if nested_fields := [
        key for key, value in document.items() if isinstance(value, dict | list)
    ]:
        return "nested_value", min(nested_fields)
    return None


def generate_mutations(count):
    rng = random.Random(7)
    for _ in range(count):
        line = rng.choice([seed for seed in SEED_LINES if "\\ud83d" not in seed])
        position = rng.randrange(len(line))
        yield line[:position] + rng.choice(["", *'{}[]":,\\ 0.e-x']) + line[
            position + rng.randrange(3) :
        ]


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    """Return a data directory and Python's parse result for each non-blank line, keyed by line number."""
    lines = [*SEED_LINES, LONG_LINE, LONG_LINE[:-30], *generate_mutations(6_000)]
    data_dir = write_dataset(
        tmp_path_factory.mktemp("lines"), export_lines=exported(1, rooms=lines)
    )
    return data_dir, {
        line_no: parse(line)
        for line_no, line in enumerate(lines, start=1)
        if line.strip(" \t\r\n")
    }


def test_contract_violations_match_strict_parser(spark, export):
    data_dir, documents = export
    violations_df = queries.load_contract_violations(spark, data_dir).select(
        "line_no", "reason", "field"
    )
    assert rows_of(violations_df) == [
        (line_no, *fault(doc)) for line_no, doc in documents.items() if fault(doc)
    ]


def test_accepted_lines_are_decoded_exactly(spark, export):
    data_dir, documents = export

    def to_raw_string(value):
        return json.dumps(value) if isinstance(value, bool) else value

    expected = [
        (line_no, *[to_raw_string(doc.get(name)) for name in ROOMS.raw_columns])
        for line_no, doc in documents.items()
        if not fault(doc)
    ]
    assert len(expected) > 300
    assert (
        rows_of(
            queries.quarantine_load(spark, data_dir).select(
                "line_no", *ROOMS.raw_columns
            )
        )
        == expected
    )


def test_drift_report_counts_types_using_last_value_per_key(spark, export):
    data_dir, documents = export
    types = {
        str: "string",
        RawJsonNumber: "number",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    objects = [doc for doc in documents.values() if doc is not None]
    type_counts = Counter(
        (key, types[type(value)]) for doc in objects for key, value in doc.items()
    )
    report_df = queries.schema_drift_report(spark, data_dir).select(
        "field", "json_type", "line_count", "line_share"
    )
    assert rows_of(report_df) == sorted(
        (*field_and_type, count, count / len(objects))
        for field_and_type, count in type_counts.items()
    )
