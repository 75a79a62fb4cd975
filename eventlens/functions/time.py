"""Dates and times of events.

``event_timestamp`` is UTC microseconds. Local-time helpers use the site's
fixed offset (UTC-5, no daylight saving) through integer arithmetic, so they do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
SITE_OFFSET_HOURS = -5


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(c: str | Column = "event_date") -> Column:
    """The ``yyyyMMdd`` string as a date; an invalid date is an error."""
    return F.to_date(_c(c), "yyyyMMdd")


def event_time(c: str | Column = "event_timestamp") -> Column:
    """UTC microseconds as a timestamp."""
    return F.timestamp_micros(_c(c))


def _local_micros(c: str | Column, offset_hours: int) -> Column:
    return _c(c) + F.lit(offset_hours * MICROS_PER_HOUR)


def local_day_number(c: str | Column = "event_timestamp", offset_hours: int = SITE_OFFSET_HOURS) -> Column:
    """Days since 1970-01-01 of the local time."""
    return F.floor(_local_micros(c, offset_hours) / F.lit(MICROS_PER_DAY)).cast("int")


def local_hour(c: str | Column = "event_timestamp", offset_hours: int = SITE_OFFSET_HOURS) -> Column:
    """Hour of day 0..23 of the local time."""
    return F.pmod(F.floor(_local_micros(c, offset_hours) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def local_weekday(c: str | Column = "event_timestamp", offset_hours: int = SITE_OFFSET_HOURS) -> Column:
    """ISO weekday of the local time: 1 for Monday through 7 for Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(local_day_number(c, offset_hours) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.next_day(F.date_sub(_c(d), 7), "Mon")
