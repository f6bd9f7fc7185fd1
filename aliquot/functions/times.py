"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

HOUR = 3600
MICROS_PER_SECOND = 1_000_000

# Ingest timestamps use a fixed UTC-05:00 offset, with no daylight saving time.
INGEST_OFFSET_SECONDS = -5 * HOUR


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def _wall_clock(timestamp: Column | str, offset_seconds: int) -> Column:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp) + offset_seconds, epoch)


def ingest_stamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` at the ingest offset, truncated to seconds."""
    return _wall_clock(timestamp, INGEST_OFFSET_SECONDS).cast("string")


def stamp_date(ingest_time: Column | str) -> Column:
    """Extract the date from a formatted ingest timestamp."""
    return substring(ingest_time, 1, 10).cast("date")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _wall_clock(timestamp, 0).cast("date")


def utc_month(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM`` in UTC."""
    return substring(utc_date(timestamp).cast("string"), 1, 7)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(floor_divide(unix_seconds(timestamp), HOUR) * HOUR)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, rounded down; negative if ``end`` precedes ``start``."""
    return floor_divide(unix_micros(end) - unix_micros(start), MICROS_PER_SECOND)


def calendar_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if the format or date is invalid."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
