"""Calendar keys computed from zone-less timestamps without any time-zone step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: Column | str) -> Column:
    """Wall-clock calendar date."""
    return _col(ts).cast("date")


def week_label(ts: Column | str) -> Column:
    """'yyyy-WW' where week 01 starts on the year's first Monday and earlier days are week 00.

    This is C's %W numbering, not ISO weeks: a week spanning New Year yields two labels.
    """
    d = day_of(ts)
    week = F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7)).cast("int")
    return F.format_string("%04d-%02d", F.year(d), week)


def month_label(ts: Column | str) -> Column:
    """'yyyy-MM' of the wall-clock date."""
    d = day_of(ts)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds between two zone-less times; no session time zone takes part."""
    gap = end - start
    seconds = F.extract(F.lit("DAY"), gap) * 86400 + F.extract(F.lit("HOUR"), gap) * 3600 + F.extract(F.lit("MINUTE"), gap) * 60
    return seconds.cast("long") * 1_000_000 + (F.extract(F.lit("SECOND"), gap) * 1_000_000).cast("long")
