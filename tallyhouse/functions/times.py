"""Expressions for timezone-naive timestamps. None depends on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(text: Column) -> Column:
    """Parse a timestamp in the exact format YYYY-MM-DD HH:MM:SS; null if malformed or invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def time_literal(value: date | None) -> Column:
    """Convert a Python date or naive datetime to a timestamp_ntz literal."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its month."""
    return F.trunc(F.to_date(timestamp), "month").cast("timestamp_ntz")


def calendar_months(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two timestamps."""
    return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the whole seconds from start to end, truncated toward zero."""
    return (end - start).cast("bigint")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count the 24-hour periods from start to end, truncated toward zero: -36 hours is -1."""
    return F.extract(F.lit("DAY"), end - start)


def fractional_days(start: Column, end: Column) -> Column:
    """Return the fractional days from start to end, with one-second precision."""
    return elapsed_seconds(start, end) / SECONDS_PER_DAY
