"""Validate export lines against the strict load schema and decode them into records.

Only structure is validated: a line must be one flat JSON object with an ``_id`` and only
declared fields. Invalid values, such as unparseable dates, are handled in staging.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from roomnights.functions.binding import bind
from roomnights.functions.json_lines import (
    field_types,
    field_values,
    is_blank,
    is_plain_record,
)
from roomnights.sources.schemas import ENTITIES, RAW_ID, Entity

PROVENANCE_COLUMNS = ("file_name", "line_no", "batch_id", "entity")
ALL_RAW_COLUMNS = tuple(
    dict.fromkeys(name for entity in ENTITIES for name in entity.raw_columns)
)


def collect_batch_ids(lines: DataFrame) -> list[int]:
    """Return the distinct batch ids, oldest first."""
    return sorted(row.batch_id for row in lines.select("batch_id").distinct().collect())


def is_record() -> Column:
    """Return whether a line is a candidate record: non-blank and from a known entity."""
    return col("entity").isin([entity.name for entity in ENTITIES]) & ~is_blank(
        col("line")
    )


def declared_fields(entities: Sequence[Entity] = ENTITIES) -> Column:
    """Return the allowed field names for each line's entity."""
    return _by_entity(entities, lambda entity: lit(entity.raw_columns))


def violates_schema() -> Column:
    """Return whether a record violates the schema. Nearly all pass a fast regex check; only the rest are parsed."""
    return ~_passes_fast_validation() & _schema_violation().isNotNull()


def decode(
    lines: DataFrame, fields: Sequence[str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the ``passthrough_columns`` of accepted lines, followed by their ``fields`` parsed as strings."""
    return lines.select(
        *passthrough_columns, field_values(col("line"), fields).alias("record")
    ).select(*passthrough_columns, "record.*")


def find_schema_violations(
    lines: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each invalid line's source location and the ``reason`` and ``field`` of its first schema violation."""
    # The generator acts as an optimizer barrier; otherwise each line would be parsed again for the filter.
    candidates = lines.filter(is_record() & ~_passes_fast_validation()).select(
        *PROVENANCE_COLUMNS, inline(array(_schema_violation())), *passthrough_columns
    )
    return candidates.filter(col("reason").isNotNull())


def validate_records(
    lines: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return each record's ``line`` with ``reason`` and ``field`` as in ``find_schema_violations``, null if valid."""
    validated_lines = lines.filter(is_record()).withColumn(
        "fault", when(~_passes_fast_validation(entities), _schema_violation(entities))
    )
    return validated_lines.select(*PROVENANCE_COLUMNS, "fault.*", "line")


def parse_accepted_records(
    lines: DataFrame, fields: Sequence[str] = ALL_RAW_COLUMNS
) -> DataFrame:
    """Parse ``fields`` from the lines that conform to the load schema."""
    return decode(
        lines.filter(is_record() & ~violates_schema()), fields, PROVENANCE_COLUMNS
    )


def _passes_fast_validation(entities: Sequence[Entity] = ENTITIES) -> Column:
    return _by_entity(
        entities,
        lambda entity: is_plain_record(col("line"), RAW_ID, entity.raw_columns[1:]),
    )


def _schema_violation(entities: Sequence[Entity] = ENTITIES) -> Column:
    return bind(
        field_types(col("line")),
        lambda fields: _first_violation(fields, declared_fields(entities)),
    )


def _first_violation(fields: Column, allowed_fields: Column) -> Column:
    def min_matching_field(condition: Callable[[Column], Column]) -> Column:
        return array_min(F.filter(fields, condition))["field"]

    def build_violation(reason: str, field: Column) -> Column:
        return struct(lit(reason).alias("reason"), field.cast("string").alias("field"))

    id_field = min_matching_field(
        lambda entry: (entry["field"] == RAW_ID) & (entry["json_type"] != "null")
    )
    unknown_field = min_matching_field(
        lambda entry: ~array_contains(allowed_fields, entry["field"])
    )
    nested_field = min_matching_field(
        lambda entry: entry["json_type"].isin("object", "array")
    )
    return (
        when(fields.isNull(), build_violation("malformed", lit(None)))
        .when(id_field.isNull(), build_violation("missing_id", lit(RAW_ID)))
        .when(
            unknown_field.isNotNull(), build_violation("unknown_field", unknown_field)
        )
        .when(nested_field.isNotNull(), build_violation("nested_value", nested_field))
    )


def _by_entity(
    entities: Sequence[Entity], build_expr: Callable[[Entity], Column]
) -> Column:
    return coalesce(
        *[when(col("entity") == entity.name, build_expr(entity)) for entity in entities]
    )
