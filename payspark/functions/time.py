"""Clock hours and days in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(moment: str) -> Column:
    """The start of the timestamp's hour."""
    return F.timestamp_seconds(3600 * F.floor(F.unix_micros(moment) / 3_600_000_000))


def utc_day(moment: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))


def seconds_between(start: str, end: str) -> Column:
    """Seconds with their fraction, negative if `end` comes first."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000
