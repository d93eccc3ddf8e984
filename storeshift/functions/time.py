"""Calendar dates and weeks in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86_400_000_000


def _utc_day(timestamp: str) -> Column:
    """Days since 1970-01-01."""
    return F.floor(F.unix_micros(F.col(timestamp)) / _DAY)


def utc_date(timestamp: str) -> Column:
    return F.date_from_unix_date(_utc_day(timestamp).cast("int"))


def utc_week(timestamp: str) -> Column:
    """Monday 00:00 UTC of the week, as a timestamp. 1970-01-01 was a Thursday."""
    monday = F.floor((_utc_day(timestamp) + 3) / 7) * 7 - 3
    return F.timestamp_micros((monday * _DAY).cast("long"))
