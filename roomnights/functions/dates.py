"""Calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    month,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    year,
)

MICROS_PER_DAY = 86_400_000_000


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time.min, UTC)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def ceil_to_utc_date(timestamp: Column | str) -> Column:
    """Return the first UTC date that begins at or after the timestamp."""
    return utc_date(timestamp_micros(unix_micros(timestamp) + (MICROS_PER_DAY - 1)))


def is_later_by(
    later: Column | str, earlier: Column | str, threshold: timedelta
) -> Column:
    """Return whether ``later`` is strictly more than ``threshold`` after ``earlier``, or null if either is null."""
    return unix_micros(later) - unix_micros(earlier) > threshold // timedelta(
        microseconds=1
    )


def month_number(day: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive calendar months differ by one."""
    return year(day) * 12 + month(day) - 1


def month_literal(day: date) -> Column:
    """Return a date literal truncated to the month.

    The date is passed as a string because Spark cannot convert Python dates before the year 1000.
    """
    return trunc(lit(day.isoformat()).cast("date"), "month")
