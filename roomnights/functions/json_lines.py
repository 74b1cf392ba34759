"""Strict JSON Lines parsing with Spark's built-in parser.

By default, ``from_json`` accepts single quotes, ignores content after the first value, normalizes
numbers (``1.50`` becomes ``1.5``) and returns a nested object as if it were a string. These
expressions work around those behaviours without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    concat_ws,
    from_json,
    get,
    is_valid_utf8,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from roomnights.functions.binding import bind

# JSON token patterns. Quantifiers are possessive to prevent backtracking on any input.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

# Equivalent to ``_STRING``. Java matches an enumerated character class much faster than one with ranges.
_PLAIN_ASCII = "".join(
    rf"\x{code:02x}" for code in range(0x20, 0x7F) if chr(code) not in '"\\'
)
_FAST_PATH_STRING = f'"(?>[{_PLAIN_ASCII}]*)(?>"|{_STRING[1:]})'

_ANY_NUMERIC_FIELD = rf'"{_SPACE}:{_SPACE}[-0-9]'
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++)*+)({_NUMBER})'
_NEXT_STRING_VALUE = rf'\G((?:{_STRING}(?={_SPACE}:)|[^"]++)*+){_STRING}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only JSON whitespace."""
    return line.rlike(rf"^{_SPACE}\z")


def is_plain_record(
    line: Column, required_field: str, optional_fields: Sequence[str]
) -> Column:
    """Return whether a line is a flat object with the required string field and otherwise only optional fields.

    This fast path misses unusually formatted objects, so fall back to ``field_types`` when it is false.
    """
    colon = f"{_SPACE}:{_SPACE}"
    scalar = f"(?:{_FAST_PATH_STRING}|null|true|false|{_NUMBER})"
    field = f'{_SPACE}(?:"{required_field}"{colon}{_FAST_PATH_STRING}|"(?:{"|".join(optional_fields)})"{colon}{scalar}){_SPACE}'
    is_flat_object = line.rlike(rf"^{_SPACE}\{{{field}(?:,{field})*+\}}{_SPACE}\z")
    return line.contains(f'"{required_field}":') & is_valid_utf8(line) & is_flat_object


def outline(line: Column) -> Column:
    """Replace string values with empty strings, preserving the line's fields, types and syntax errors."""
    return regexp_replace(line, _NEXT_STRING_VALUE, '$1""')


def field_types(line: Column) -> Column:
    """Return the top-level fields of a line as structs of ``field`` and ``json_type``.

    The result is null unless the line is exactly one JSON object in UTF-8. For duplicate keys, the last
    value is used. String values are emptied first so they cannot be mistaken for another type. The line
    is parsed inside an array, between two sentinels containing its hash: the parser finds them in the
    first and third positions only if the object has no trailing content.
    """
    line_hash = xxhash64(line).cast("string")
    sentinel = concat(lit('{"seal":"'), line_hash, lit('"}'))
    wrapped_json = concat(
        lit('{"items":['), concat_ws(",", sentinel, outline(line), sentinel), lit("]}")
    )

    def extract_fields(parsed: Column) -> Column:
        start_sentinel, document, end_sentinel = [
            get(parsed["items"], position) for position in range(3)
        ]
        names = reverse(map_keys(document))
        entries = reverse(map_entries(document))
        deduplicated_entries = when(
            size(array_distinct(names)) == size(document), entries
        ).otherwise(
            F.filter(
                entries,
                lambda entry, index: array_position(names, entry["key"]) == index + 1,
            )
        )
        is_well_formed = (
            parsed["corrupt"].isNull()
            & (start_sentinel["seal"] == line_hash)
            & (end_sentinel["seal"] == line_hash)
        )
        return when(
            is_well_formed & is_valid_utf8(line),
            transform(deduplicated_entries, _typed_field),
        )

    return bind(
        from_json(
            wrapped_json,
            "items array<map<string, string>>, corrupt string",
            _STRICT_JSON_OPTIONS,
        ),
        extract_fields,
    )


def field_values(line: Column, fields: Sequence[str]) -> Column:
    """Parse a valid, flat object into a struct of strings. Numbers and booleans keep their original JSON text."""
    numbers_quoted = when(
        line.rlike(_ANY_NUMERIC_FIELD), regexp_replace(line, _NEXT_NUMBER, '$1"$2"')
    )
    return from_json(
        numbers_quoted.otherwise(line), ", ".join(f"`{name}` string" for name in fields)
    )


def _typed_field(entry: Column) -> Column:
    value = entry["value"]
    json_type = (
        when(value == "", "string")
        .when(value.isNull(), "null")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("number")
    )
    return struct(entry["key"].alias("field"), json_type.alias("json_type"))
