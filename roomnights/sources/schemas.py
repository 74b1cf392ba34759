"""Definitions of the three exported entities and explicit schemas for all inputs. Schemas are never inferred."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_ID = "_id"


class Field(NamedTuple):
    """A document field: its source name, its staging column name and the type it is parsed as."""

    raw: str
    staged: str
    kind: Literal["text", "date", "timestamp", "status"] = "text"


@dataclass(frozen=True)
class Entity:
    """An exported document type, with its schemas and its table and view names."""

    name: str
    singular: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return f"{self.singular}_id"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def staging_view(self) -> str:
        return f"stg_{self.name}"

    @property
    def feed(self) -> str:
        return f"{self.singular}_changes"

    @property
    def raw_columns(self) -> list[str]:
        return [field.raw for field in self.fields]

    @property
    def staged_columns(self) -> list[str]:
        return [field.staged for field in self.fields]

    @property
    def raw_schema(self) -> StructType:
        return StructType(
            [StructField(name, StringType()) for name in self.raw_columns]
        )

    @property
    def feed_schema(self) -> StructType:
        metadata_fields = [
            StructField("change_id", LongType()),
            StructField("ingested_at", TimestampType()),
        ]
        return StructType(metadata_fields + self.raw_schema.fields)

    def with_fields(self, names: Iterable[str]) -> Entity:
        """Return a copy of the entity with additional optional text fields. Existing fields are unchanged."""
        new_names = [
            name for name in dict.fromkeys(names) if name not in self.raw_columns
        ]
        if not all(re.fullmatch(r"\w+", name, re.ASCII) for name in new_names):
            raise ValueError("A field needs a name of letters, digits and underscores.")
        return replace(
            self, fields=(*self.fields, *[Field(name, name) for name in new_names])
        )


# Each entity's fields are listed in the column order of its raw table.
PROPERTIES = Entity(
    "properties",
    "property",
    (
        Field(RAW_ID, "property_id"),
        Field("name", "property_name"),
        Field("city", "city"),
        Field("lease_start_date", "lease_start_date", "date"),
        Field("lease_end_date", "lease_end_date", "date"),
        Field("updatedAt", "updated_at", "timestamp"),
        Field("deletedAt", "deleted_at", "timestamp"),
    ),
)
ROOMS = Entity(
    "rooms",
    "room",
    (
        Field(RAW_ID, "room_id"),
        Field("propertyId", "property_id"),
        Field("room_number", "room_number"),
        Field("type", "room_type"),
        Field("updatedAt", "updated_at", "timestamp"),
        Field("deletedAt", "deleted_at", "timestamp"),
    ),
)
TENANCIES = Entity(
    "tenancies",
    "tenancy",
    (
        Field(RAW_ID, "tenancy_id"),
        Field("roomId", "room_id"),
        Field("tenant_id", "tenant_id"),
        Field("checkInDate", "check_in_date", "date"),
        Field("checkOutDate", "check_out_date", "date"),
        Field("status", "status", "status"),
        Field("updatedAt", "updated_at", "timestamp"),
    ),
)

# Listed in load order: parent entities before their children.
ENTITIES = (PROPERTIES, ROOMS, TENANCIES)

EXPORT_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("batch_id", LongType()),
        StructField("entity", StringType()),
        StructField("received_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

REPORTED_TOTAL_SCHEMA = StructType(
    [
        StructField("measure", StringType()),
        StructField("property_id", StringType()),
        StructField("month", DateType()),
        StructField("reported_total", LongType()),
    ]
)
