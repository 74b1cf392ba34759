"""Builders for small test datasets. All documents and data quality issues are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from roomnights.sources.dataset import table_path
from roomnights.sources.schemas import (
    ENTITIES,
    EXPORT_LINE_SCHEMA,
    REPORTED_TOTAL_SCHEMA,
)

SCHEMAS = {
    **{entity.raw_table: entity.raw_schema for entity in ENTITIES},
    **{entity.feed: entity.feed_schema for entity in ENTITIES},
    "export_lines": EXPORT_LINE_SCHEMA,
    "reported_totals": REPORTED_TOTAL_SCHEMA,
}


def write_dataset(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a dataset as Parquet files. Omitted tables are empty and omitted fields are null."""
    assert tables.keys() <= SCHEMAS.keys()
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


def make_property(
    _id: str = "p",
    start: str | None = "2028-02-01",
    end: str | None = "2028-02-29",
    **fields,
) -> dict:
    return {
        "_id": _id,
        "name": "House",
        "city": "Town",
        "lease_start_date": start,
        "lease_end_date": end,
        **fields,
    }


def make_room(_id: str = "r", parent: str | None = "p", **fields) -> dict:
    return {"_id": _id, "propertyId": parent, **fields}


def make_stay(
    _id: str, check_in: object, check_out: object, room: str | None = "r", **fields
) -> dict:
    dates = {
        "checkInDate": check_in and str(check_in),
        "checkOutDate": check_out and str(check_out),
    }
    return {"_id": _id, "roomId": room, "status": "active", **dates, **fields}


def make_change_feed(*events: tuple[str, dict]) -> list[dict]:
    """Build a change feed from (UTC arrival time, document) pairs."""
    return [
        {
            "change_id": change_id,
            "ingested_at": datetime.fromisoformat(ingested_at).replace(tzinfo=UTC),
            **document,
        }
        for change_id, (ingested_at, document) in enumerate(events, start=1)
    ]


def exported(batch_id: int, **entities: Iterable[dict | str]) -> list[dict]:
    """Build the lines of one export batch from documents or raw strings."""
    return [
        {
            "file_name": f"{entity}-{batch_id}.jsonl",
            "line_no": line_no,
            "batch_id": batch_id,
            "entity": entity,
            "received_at": datetime(2026, 1, 1, tzinfo=UTC)
            + timedelta(days=batch_id, seconds=line_no % 3),
            "line": line if isinstance(line, str) else json.dumps(line),
        }
        for entity, lines in entities.items()
        for line_no, line in enumerate(lines, start=1)
    ]


class EdgeCaseGenerator:
    """Generate documents from low-cardinality IDs, dates and timestamps to force duplicates and conflicts.

    IDs repeat with different parents and dates, one hot room and one hot tenant each account for a third
    of the stays, update timestamps tie, and about 5% of values are null, empty or malformed.
    """

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        return {
            "raw_properties": self.documents(self.property, 22),
            "raw_rooms": self.documents(self.room, 60),
            "raw_tenancies": self.documents(self.tenancy, 700),
            "property_changes": self.feed(self.property, 40),
            "room_changes": self.feed(self.room, 160),
            "tenancy_changes": self.feed(self.tenancy, 300),
            "export_lines": self.export_lines(),
            "reported_totals": self.documents(self.total, 60),
        }

    def property(self) -> dict:
        start = self.day() - timedelta(days=300)
        return {
            "_id": self.id("p", 14),
            "name": self.pick(
                "House", "House", "house ", "Åby\nHall", "😀", "～", "", None
            ),
            "city": self.pick("Town", "Town", "town", "Київ", None),
            "lease_start_date": self.date_text(start),
            "lease_end_date": self.date_text(
                start + timedelta(days=self.pick(-5, 0, 59, 400, 700, 900, 1200))
            ),
            "updatedAt": self.instant_text(),
            "deletedAt": self.pick(None, None, None, self.instant_text()),
        }

    def room(self) -> dict:
        return {
            "_id": self.id("r", 40, hot_share=0.1),
            "propertyId": self.reference("p", 15),
            "room_number": self.pick("041", "041", "B7", None),
            "type": self.pick("single", "single", "pod", " Pod", "", None),
            "updatedAt": self.instant_text(),
            "deletedAt": self.pick(None, None, None, None, self.instant_text()),
        }

    def tenancy(self) -> dict:
        check_in = self.day()
        stay_lengths = -15, 0, 1, 15, 15, 15, 30, 30, 45, 150
        return {
            "_id": self.id("t", 1500, hot_share=0.03),
            "roomId": self.reference("r", 46),
            "tenant_id": self.reference("u", 8),
            "checkInDate": self.date_text(check_in),
            "checkOutDate": self.date_text(
                check_in + timedelta(days=self.pick(*stay_lengths))
            ),
            "status": self.rarely(
                self.pick(*["active"] * 4, "\u00a0ACTIVE\t", "Cancelled\n"),
                "canceled",
                "",
                None,
            ),
            "updatedAt": self.instant_text(),
        }

    def total(self) -> dict:
        return {
            "measure": self.pick(
                "available_nights",
                "booked_nights",
                "BOOKED_NIGHTS",
                "rooms",
                "viewings",
                None,
            ),
            "property_id": self.reference("p", 15),
            "month": self.rarely(self.day().replace(day=1), None),
            "reported_total": self.pick(-3, 0, 15, 31, 400, None),
        }

    def documents(self, factory, count: int) -> list[dict]:
        rows = [factory() for _ in range(count)]
        return rows + self.random.sample(rows, count // 10)

    def feed(self, factory, count: int) -> list[dict]:
        days = [
            "2020-12-31",
            "2025-12-31",
            "2026-01-01",
            "2026-02-10",
            "2026-03-01",
            "2026-05-01",
            "2026-07-01",
        ]
        times = [
            "00:00:00",
            "00:00:00.000001",
            "01:00:00",
            "01:00:00.000001",
            "23:59:59.5",
        ]
        return make_change_feed(
            *[
                (f"{self.pick(*days)}T{self.pick(*times)}", row)
                for row in self.documents(factory, count)
            ]
        )

    def export_lines(self) -> list[dict]:
        valid_data = {
            "properties": [make_property("p1", "2025-01-10", "2025-04-30")],
            "rooms": [
                make_room("r1", "p1", room_number=7),
                "  ",
                make_room("r2", "p1", type="{not nested"),
            ],
            "tenancies": [make_stay("t1", "2025-02-01", "2025-03-15", "r1")],
        }
        dirty_data = {
            "properties": self.documents(self.property, 12),
            "rooms": self.documents(self.room, 30),
            "tenancies": self.documents(self.tenancy, 80),
        }
        invalid_lines = [
            '{"_id": "r',
            "[1]",
            '{"_id": null}',
            '{"_id": "r", "Type": 1, "b": 2}',
        ]
        invalid_lines += ['{"_id": "r", "type": {}}', "{}"]
        return [
            *exported(1, **valid_data),
            *exported(2, **dirty_data, notes=["not an entity"]),
            *exported(
                4,
                properties=dirty_data["properties"][3:],
                rooms=dirty_data["rooms"][5:] + invalid_lines,
                tenancies=[""],
            ),
            *exported(7, properties=valid_data["properties"], rooms=invalid_lines),
            *exported(9, notes=["{}"]),
        ]

    def pick(self, *values):
        return self.random.choice(values)

    def rarely(self, default, *edge_cases):
        return self.pick(*edge_cases) if self.random.random() < 0.05 else default

    def id(self, prefix: str, count: int, hot_share: float = 0.0) -> str:
        return f"{prefix}{0 if self.random.random() < hot_share else self.random.randrange(count)}"

    def reference(self, prefix: str, count: int) -> str | None:
        return self.rarely(
            self.id(prefix, count, hot_share=1 / 3), None, "", f" {prefix}1"
        )

    def day(self) -> date:
        return date(2026, 1, 1) + timedelta(days=15 * self.random.randrange(-36, 16))

    def date_text(self, day: date) -> str | None:
        return self.rarely(
            str(day),
            f"{day.year}-{day.month}-{day.day}",
            f"{day}\n",
            "2025-02-30",
            "2025-03",
            "",
            None,
        )

    def instant_text(self) -> str | None:
        day = self.pick(
            "2024-11-30", "2025-06-15", "2025-12-31", "2026-01-01", "2026-02-27"
        )
        times = (
            "",
            " 00:00:00",
            "T00:00:00.000001Z",
            "T00:20:00Z",
            " 00:40:00",
            "T01:30:00+05:30",
            "T23:00:00-05:00",
        )
        return self.rarely(
            day + self.pick(*times), "12:30:00", "2025", "1735689600", "", None
        )
