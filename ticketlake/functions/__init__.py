"""Column expressions: trimming, parsing, rounding and calendar labels.

Every function returns a pyspark Column built from built-in functions, so the
work stays inside whole-stage code generation on the executors.
"""

from ticketlake.functions.calendar import day_of, micros_between, month_label, week_label
from ticketlake.functions.parsing import (
    parse_date,
    parse_number,
    parse_timestamp,
    parse_timestamp_seconds,
)
from ticketlake.functions.rounding import round_half_even_2, round_half_up_2
from ticketlake.functions.text import WORD_SPLIT, is_blank, text, ustrip

__all__ = [
    "WORD_SPLIT",
    "day_of",
    "is_blank",
    "micros_between",
    "month_label",
    "parse_date",
    "parse_number",
    "parse_timestamp",
    "parse_timestamp_seconds",
    "round_half_even_2",
    "round_half_up_2",
    "text",
    "ustrip",
    "week_label",
]
