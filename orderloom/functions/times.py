"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
_EPOCH = date(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime | date) -> Column:
    """Build a timestamp literal. Dates map to midnight; aware datetimes are converted to UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp, such as a file's modification time, to ``timestamp_ntz`` in UTC."""
    return timestamp_literal(_EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def day_of(column: str) -> Column:
    """Extract the date from a timestamp."""
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day_of(column), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(19, 6)")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return (seconds_between(start, end) * MICROS_PER_SECOND).cast("long")


def time_bucket(column: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing a timestamp."""
    return F.floor(
        seconds_between(timestamp_literal(_EPOCH), F.col(column)) / bucket_seconds
    ).cast("long")
