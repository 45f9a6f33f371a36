"""Keyword tagging and category classification from the keyword dictionary."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.text import WORD_SPLIT, fold, ustrip, words

UNCATEGORIZED = "Uncategorized"

_LETTER, _OTHER = r"[\p{L}\p{N}_]", r"[^\p{L}\p{N}_]"


@dataclass(frozen=True)
class KeywordDictionary:
    """Ordered keyword -> category dictionary; earlier entries take precedence.

    entries hold keywords as texts are searched for them, without regard to case; spellings
    are the keywords as given, which a category hint must equal (entries, unless given).
    """

    entries: tuple[tuple[str, str], ...]
    spellings: tuple[tuple[str, str], ...] = ()

    @classmethod
    def from_table(cls, keyword_map: DataFrame) -> "KeywordDictionary":
        """Load the dictionary table (keyword, category, precedence).

        Only the dictionary reaches the Spark driver; ticket data never does.
        """
        rows = keyword_map.select(fold("keyword").alias("keyword"), "category", "precedence", F.col("keyword").alias("spelling")).orderBy("precedence", "keyword").collect()
        entries: dict[str, str] = {}
        spellings: dict[str, str] = {}
        for r in rows:
            entries.setdefault(r["keyword"], r["category"])
            if r["spelling"] is not None:
                spellings.setdefault(r["spelling"], r["category"])
        return cls(tuple(entries.items()), tuple(spellings.items()))

    @property
    def keywords(self) -> list[str]:
        return [k for k, _ in self.entries]

    def category_map(self) -> Column:
        """Literal map keyword -> category."""
        return F.from_json(F.lit(json.dumps(dict(self.entries))), "map<string,string>")

    def hint_map(self) -> Column:
        """Literal map from keywords as given to their category."""
        return F.from_json(F.lit(json.dumps(dict(self.spellings or self.entries))), "map<string,string>")


def _shape(keyword: str) -> tuple[int, int, int]:
    """Symbols before the first word, number of words, and symbols after the last one."""
    inside = [c == "_" or unicodedata.category(c)[0] in "LN" for c in keyword]
    if True not in inside:
        return len(keyword), 0, 0
    starts = sum(now and not before for before, now in zip([False, *inside], inside))
    return inside.index(True), starts, inside[::-1].index(True)


def _runs(folded: Column, shape: tuple[int, int, int]) -> Column:
    """All stretches of a text that have this shape and touch no further letter."""
    before, n_words, after = shape
    run = f"{_OTHER}{{{before}}}" + (f"{_LETTER}++(?:{_OTHER}++{_LETTER}++){{{n_words - 1}}}{_OTHER}{{{after}}}" if n_words else "")
    return F.regexp_extract_all(folded, F.lit(f"(?<!{_LETTER})(?=({run})(?!{_LETTER}))"), F.lit(1))


def extract_keywords(dictionary: KeywordDictionary, text_col: Column) -> Column:
    """Dictionary keywords occurring in the text as whole words, ignoring case.

    Each keyword appears once, in dictionary order. The text is split once into lower-cased
    words and intersected with the dictionary (a hash lookup per word), instead of scanning
    the text once per keyword. For phrases and keywords with symbols, the text's runs of as
    many words and symbols are looked up too: one more split per shape, however many there are.
    """
    kws = [k for k in dictionary.keywords if k]
    if not kws:
        return F.array().cast("array<string>")
    shapes = sorted({_shape(k) for k in kws} - {(0, 1, 0)})
    found = [words(text_col), *[_runs(fold(text_col), shape) for shape in shapes]]
    return F.array_intersect(F.from_json(F.lit(json.dumps(kws)), "array<string>"), F.concat(*found) if shapes else found[0])


def keyword_bits(known: Sequence[str], keywords: Column) -> list[Column]:
    """Which of the known keywords an array holds, one bit each, in one long per 63 of them.

    Two arrays share as many known keywords as their longs have bits in common.
    """

    def bits(part: Sequence[str]) -> Column:
        bit = F.from_json(F.lit(json.dumps({k: 1 << i for i, k in enumerate(part)})), "map<string,bigint>")
        return F.aggregate(keywords, F.lit(0).cast("long"), lambda found, k: found.bitwiseOR(F.coalesce(F.try_element_at(bit, k), F.lit(0))))

    return [bits(known[i : i + 63]) for i in range(0, max(len(known), 1), 63)]


def ticket_text(description: Column, notes: Column) -> Column:
    """Searchable text of a ticket: trimmed description, a space, trimmed notes."""
    return F.concat(ustrip(description), F.lit(" "), ustrip(notes))


def classify_category(
    dictionary: KeywordDictionary, raw_category: Column, keywords: Column
) -> Column:
    """Category from the raw hint when it is itself a keyword, else from the first keyword."""
    hint = F.lower(ustrip(raw_category))
    return F.coalesce(
        F.try_element_at(dictionary.hint_map(), hint),
        F.try_element_at(dictionary.category_map(), F.get(keywords, 0)),
        F.lit(UNCATEGORIZED),
    )


__all__ = [
    "KeywordDictionary",
    "UNCATEGORIZED",
    "WORD_SPLIT",
    "classify_category",
    "extract_keywords",
    "keyword_bits",
    "ticket_text",
]
