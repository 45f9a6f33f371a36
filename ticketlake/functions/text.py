"""Text normalisation shared by the cleaners."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Unicode (and Python's str.isspace) treats as white space:
# tabs and line breaks, the file/group/record/unit separators, NEL, no-break
# space, ogham space, the en/em/thin spaces, line and paragraph separators,
# narrow no-break, medium mathematical and ideographic space.
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())

# Splits text into words: maximal runs of Unicode letters, digits and underscore.
WORD_SPLIT = r"[^\p{L}\p{N}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text(c: Column | str) -> Column:
    """The value as exported, with a missing (null) value read as ''."""
    return F.coalesce(_col(c), F.lit(""))


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null becomes ''."""
    return F.btrim(text(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the value is null, empty or only white space."""
    return ustrip(c) == F.lit("")


# Letters that lower() leaves apart from, or tears away from, the letter they are folded to.
_FOLDED = dict(zip("ſςϐϑϕϖϰϱϵẛµ", "sσβθφπκρεṡμ"))


def fold(c: Column | str) -> Column:
    """The text without regard to case, letter by letter.

    A dotted capital I has no such partner; lower() would split it in two, so it becomes
    another letter that no plain i equals.
    """
    lower = F.lower(F.translate(text(c), "İ", "ı"))
    return F.translate(lower, "".join(_FOLDED), "".join(_FOLDED.values()))


def words(c: Column | str) -> Column:
    """Word tokens of a text (letters, digits and underscore) without regard to case."""
    return F.split(fold(c), WORD_SPLIT)
