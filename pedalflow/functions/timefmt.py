"""Date and time expressions over the feeds' text and timestamp columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_from_label(label: Column) -> Column:
    """Two-digit hour from an hourly column name such as ``BUS_PSGR_CNT_07HH``."""
    return F.substring(label, -4, 2)


def split_date_time(text: Column) -> tuple[Column, Column]:
    """Date part (before the first space) and time part (second part, or null)."""
    parts = F.split(text, " ")
    return F.get(parts, 0), F.get(parts, 1)


def iso_weekday(day: Column) -> Column:
    """ISO day number: Monday 1 to Sunday 7."""
    return F.weekday(day) + 1


def month_key(ts: Column) -> Column:
    """Year and month as ``yyyy-MM``."""
    return F.date_format(ts, "yyyy-MM")


def compact_date(text: Column) -> Column:
    """A ``yyyyMMdd`` text date as a date (null when malformed)."""
    return F.try_to_date(text, "yyyyMMdd")


def hour_start(ts: Column) -> Column:
    """A local wall-clock timestamp truncated to its hour, as ``timestamp_ntz``.

    Built from the timestamp's own fields, so the session time zone plays no
    part.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def text_hour_start(day: Column, clock: Column) -> Column:
    """The hour of a ``yyyy-MM-dd`` date text and ``HH:mm`` clock text as a
    ``timestamp_ntz``; null when either part is malformed."""
    d = F.try_to_date(day, "yyyy-MM-dd")
    hour = F.get(F.split(clock, ":"), 0).try_cast("int")
    return F.try_make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hour, F.lit(0), F.lit(0))
