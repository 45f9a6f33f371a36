"""Strict, row-independent parsing of exported text into times and numbers.

A value that does not have the expected shape becomes null instead of raising,
so one bad line never fails a job. Shapes are checked with a regular expression
before the cast, because Spark's own casts accept more than we want (zone
offsets, a bare year, '5d', 'NaN').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.functions.text import ustrip

# yyyy-MM-dd, optionally followed by a space or 'T' and HH:mm or HH:mm:ss with up
# to six fraction digits; hours 00-23, minutes and seconds 00-59.
TIMESTAMP_SHAPE = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?$"
)

# Optional sign, digits with an optional fraction or a bare fraction, optional exponent.
NUMBER_SHAPE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def parse_timestamp(c: Column | str) -> Column:
    """Zone-less timestamp of a trimmed value, or null when it is not a real date/time."""
    s = ustrip(c)
    return F.when(s.rlike(TIMESTAMP_SHAPE), s.try_cast("timestamp_ntz"))


def parse_timestamp_seconds(c: Column | str) -> Column:
    """Like parse_timestamp, with any fraction of a second cut off."""
    s = ustrip(c)
    whole = F.regexp_replace(s, r"\.\d+$", "")
    return F.when(s.rlike(TIMESTAMP_SHAPE), whole.try_cast("timestamp_ntz"))


def parse_date(c: Column | str) -> Column:
    """Calendar date of a value that parses as a timestamp; time of day ignored."""
    return parse_timestamp(c).cast("date")


def parse_number(c: Column | str) -> Column:
    """Decimal number of a trimmed value, or null ('NaN', 'inf', '5d', '1,5' ...)."""
    s = ustrip(c)
    return F.when(s.rlike(NUMBER_SHAPE), s.try_cast("double"))
