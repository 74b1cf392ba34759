"""Tolerant parsing of exported text: unparseable values become null instead of failing the job.

The rules are SQL expressions so that DataFrames and stored views share one definition. Spark's
casts alone are too lenient: they accept ``2024-03`` as a date and ``12:30:00`` as a time today.
Each cast is therefore guarded by a regex that must match the entire value.
"""

_DATE = "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME = "[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.][0-9]{1,6})?"
_ZONE = "(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'^{pattern}\z'"


def text_sql(column: str) -> str:
    """Build SQL that casts a value to a string, preserving case and whitespace."""
    return f"CAST({column} AS STRING)"


def date_sql(column: str) -> str:
    """Build SQL that parses a valid calendar date in year-month-day format."""
    return f"try_cast(CASE WHEN {_full_match_sql(column, _DATE)} THEN {column} END AS DATE)"


def timestamp_sql(column: str) -> str:
    """Build SQL that parses a date with an optional time, fractional seconds and offset of up to 18 hours.

    Values without an offset are treated as UTC regardless of the session time zone.
    """
    return (
        f"try_cast(CASE WHEN {_full_match_sql(column, _DATE + _TIME + _ZONE)} THEN {column}"
        f" WHEN {_full_match_sql(column, _DATE + _TIME)} THEN {column} || 'Z'"
        f" WHEN {_full_match_sql(column, _DATE)} THEN {column} || 'T00:00:00Z' END AS TIMESTAMP_LTZ)"
    )


def normalize_text_sql(column: str) -> str:
    """Build SQL that lowercases text and trims surrounding Unicode whitespace."""
    return rf"lower(regexp_replace({column}, r'(?U)^\s++|(?<!\s)\s++\z', ''))"


def status_sql(column: str) -> str:
    """Build SQL that normalizes a status. Canonical values skip the regex."""
    return f"CASE WHEN {column} IN ('active', 'cancelled') THEN {column} ELSE {normalize_text_sql(column)} END"
