"""Time column builders for compact ``yyyyMMddHHmmss`` sighting times and day keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_TIME_PATTERN = "^[0-9]{12}[0-5][0-9]$"


def parse_compact_time(text: Column) -> Column:
    """Parse ``yyyyMMddHHmmss`` into a zone-free timestamp.

    Null unless the text is exactly 14 digits forming a real calendar date and time
    (hours 00-23, seconds 00-59); the fields are assembled with ``try_make_timestamp_ntz`` so the result
    never depends on the session time zone.
    """
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2))
    return F.when(text.rlike(COMPACT_TIME_PATTERN), ts)


def sighting_times(start_time: Column) -> Column:
    """Array of parsed sighting times from a comma-separated ``start_time`` field."""
    return F.transform(F.split(start_time, ","), parse_compact_time)


def all_times_valid(start_time: Column) -> Column:
    """True when ``start_time`` is non-empty and every comma-separated item parses."""
    items = F.split(start_time, ",")
    return (F.coalesce(start_time, F.lit("")) != "") & F.forall(items, lambda s: parse_compact_time(s).isNotNull())


def day_key_to_date(day_id: Column) -> Column:
    """``yyyyMMdd`` text to a date (null if it is not a real date)."""
    return F.try_to_date(day_id, "yyyyMMdd") if hasattr(F, "try_to_date") else F.to_date(day_id, "yyyyMMdd")


def date_to_day_key(date: Column) -> Column:
    return F.date_format(date, "yyyyMMdd")


def month_of_day(day_id: Column) -> Column:
    """``yyyyMM`` month key of a ``yyyyMMdd`` day key."""
    return F.substring(day_id, 1, 6)


def whole_minutes_between(first: Column, last: Column) -> Column:
    """Whole minutes from ``first`` to ``last``, truncated (last >= first)."""
    return F.timestamp_diff("MINUTE", first, last)


def minute_bucket(ts: Column, minutes: int) -> Column:
    """Index of the ``minutes``-wide bucket since 1970-01-01 holding a zone-free timestamp."""
    day = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return day * (1440 // minutes) + F.floor((F.hour(ts) * 60 + F.minute(ts)) / minutes).cast("long")
