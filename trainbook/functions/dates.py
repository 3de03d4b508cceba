"""Calendar expressions shared by the daily, weekly and monthly tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names as they appear in plans and in the daily table, Monday first.
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]

# Bounds used for the first and the open validity range.
DAWN = dt.date(1900, 1, 1)
FOREVER = dt.date(9999, 12, 31)

# A file name that starts with a date.
DATED_NAME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def weekday_name(d: Column) -> Column:
    """Lower-case English day name ('monday' … 'sunday')."""
    return F.lower(F.date_format(d, "EEEE"))


def week_start(d: Column) -> Column:
    """The Monday on or before the date."""
    return F.trunc(d, "week")


def month_start(d: Column) -> Column:
    """The first day of the date's month."""
    return F.trunc(d, "month")


def name_date(file: Column) -> Column:
    """The calendar date that a dated file name starts with, NULL if impossible."""
    prefix = F.substring(file, 1, 10)
    d = F.try_to_date(prefix, "yyyy-MM-dd")
    return F.when(file.rlike(DATED_NAME) & (F.substring(file, 1, 4) != F.lit("0000")), d)


def as_date(value) -> Column:
    """A date parameter (date or ISO text) as a literal column."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Signed microseconds from `start` to `end` (wall-clock timestamps without zone)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without zone."""
    return micros_between(_epoch(), ts)


def from_epoch_micros(us: Column) -> Column:
    """The timestamp without zone that lies `us` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", us, _epoch())
