"""Find benchmark items inside documents, edited copies included.

Edit distance is mapped to Hamming distance by the random-walk embedding of
Chakraborty, Goldenberg and Koucky: a walk over a text's words writes the word it
stands on at every step and goes on by one word or none, as a random bit of the step and
the word says. Two texts that differ by few edits mostly write the same words. A hash
of a few sampled steps therefore finds them in one lookup, and several walks, started at
each word of an item, bring the recall near 1. Matches are verified by their exact edit
distance in words.

A document has a window of an item's size at each of its words. The walks of all windows
are computed together, last step first, because walks that meet at a word go on alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ticketlake.llm.words import LOWER, Texts, find_words, hash_ranges, map_batches, mix, sliced, text_udf, texts_of

#: Steps of a walk, those sampled of each walk, and with that the fewest words of an item.
STEPS = 12
SAMPLED = ((0, 3, 6, 10), (1, 4, 8, 11), (0, 2, 7, 9))
#: Longer items are searched in parts of at most this many words.
PART_WORDS = 64
#: Share of an item's words that edits may touch.
EDITS = 0.2
#: Parts searched in one pass over the documents; more parts take more passes.
BLOCK_PARTS = 10_000
#: Words whose walks are computed together.
TOGETHER = 16_384
#: Candidates that are verified together.
VERIFIED = 4096

LETTER = np.zeros(256, bool)
LETTER[48:58] = LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
_FILTER_BITS = np.uint64(24)


def plain_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words without signs and ASCII case, and the first word of each document."""
    low = Texts(LOWER[texts.data], texts.bounds)
    words = find_words(low, LETTER[low.data])
    return hash_ranges(low.data, words.start, words.end), words.first


def walks(words: np.ndarray) -> list[np.ndarray]:
    """For each kind of walk, the hash of its sampled steps from every word on."""
    out = [np.zeros(len(words), np.uint64) for _ in SAMPLED]
    for begin in range(0, len(words), TOGETHER):  # short stretches stay in the processor's cache
        here = words[begin : begin + TOGETHER + STEPS]
        for kind, sampled in enumerate(SAMPLED):
            bits = mix(here + np.uint64(kind + 1))
            state = np.zeros(len(here) + 1, np.uint64)
            for step in reversed(range(STEPS)):
                state[:-1] = np.where(bits & np.uint64(1 << step), state[1:], state[:-1])
                if step in sampled:
                    state[:-1] ^= state[:-1] >> np.uint64(29)
                    state[:-1] *= np.uint64(0x9E3779B97F4A7C15)
                    state[:-1] += here
            out[kind][begin : begin + TOGETHER] = mix(state[:-1][:TOGETHER] + np.uint64(kind))
    return out


class Parts:
    """Parts of benchmark items, and their walks in a sorted list."""

    def __init__(self, items: list[tuple[object, str]]):
        words, first = plain_words(texts_of(pa.array([t for _, t in items], pa.string())))
        self.item, self.words = [], []
        for (item, _), a, z in zip(items, first[:-1], first[1:]):
            if z - a >= STEPS:
                for part in np.array_split(words[a:z], -(-(z - a) // PART_WORDS)):
                    self.item.append(item)
                    self.words.append(part)
        self.size = np.array([len(w) for w in self.words], np.int64)
        self.table = np.zeros((len(self.words), PART_WORDS), np.uint64)
        for i, w in enumerate(self.words):
            self.table[i, : len(w)] = w
        found, part, offset = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, w in enumerate(self.words):
            for walk in walks(w):  # a walk needs at most STEPS words
                n = len(w) - STEPS + 1
                found.append(walk[:n])
                part.append(np.full(n, i))
                offset.append(np.arange(n))
        order = np.argsort(np.concatenate(found), kind="stable")
        self.walks, self.part, self.offset = (np.concatenate(x)[order] for x in (found, part, offset))
        self.known = np.zeros(1 << int(_FILTER_BITS), bool)
        self.known[self.walks >> (np.uint64(64) - _FILTER_BITS)] = True

    def find(self, texts: Texts) -> pd.DataFrame:
        """Documents (by number) with a part in them, and its least edit distance there."""
        words, first = plain_words(texts)
        starts, parts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for walk in walks(words):
            at = np.flatnonzero(self.known[walk >> (np.uint64(64) - _FILTER_BITS)])
            low, high = np.searchsorted(self.walks, walk[at], "left"), np.searchsorted(self.walks, walk[at], "right")
            many = high - low
            seed = np.arange(many.sum()) + np.repeat(low - (np.cumsum(many) - many), many)
            at = np.repeat(at, many)
            starts.append(np.maximum(at - self.offset[seed], first[np.searchsorted(first, at, "right") - 1]))
            parts.append(self.part[seed])
        pairs = pd.DataFrame({"start": np.concatenate(starts), "part": np.concatenate(parts)}).drop_duplicates()
        start, part = pairs["start"].to_numpy(), pairs["part"].to_numpy()
        doc = np.searchsorted(first, start, "right") - 1
        distance = np.concatenate(
            [np.zeros(0, np.int64)]
            + [self._distance(words, first, start[i : i + VERIFIED], doc[i : i + VERIFIED], part[i : i + VERIFIED]) for i in range(0, len(start), VERIFIED)]
        )
        found = pd.DataFrame({"doc": doc, "part": part, "distance": distance})
        return found[distance <= EDITS * self.size[part]].groupby(["doc", "part"], as_index=False).min()

    def _distance(self, words: np.ndarray, first: np.ndarray, start: np.ndarray, doc: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Least edit distance between each part and any stretch of words around start."""
        slack = int(EDITS * PART_WORDS) + 1
        at = start[:, None] + np.arange(-slack, PART_WORDS + slack)
        inside = (at >= first[doc][:, None]) & (at < first[doc + 1][:, None])
        window = np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.uint64(0))
        columns = np.arange(window.shape[1] + 1, dtype=np.int16)
        row = np.zeros((len(start), len(columns)), np.int16)  # a stretch may begin anywhere
        out = np.zeros(len(start), np.int64)
        for i in range(PART_WORDS):
            step = row + np.int16(1)
            np.minimum(step[:, 1:], row[:, :-1] + (window != self.table[part, i][:, None]), out=step[:, 1:])
            row = np.minimum.accumulate(step - columns, axis=1) + columns
            done = self.size[part] == i + 1
            out[done] = row[done].min(axis=1)
        return out


def blocks_of(benchmark: DataFrame, item_column: str, text: str) -> Iterator[Parts]:
    """The benchmark in blocks of bounded size, read one after the other."""
    items, parts = [], 0
    for row in benchmark.select(item_column, text).dropna().toLocalIterator():
        items.append(tuple(row))
        parts += 1 + len(row[1]) // (2 * PART_WORDS)  # a word takes two characters with its space
        if parts >= BLOCK_PARTS:
            yield Parts(items)
            items, parts = [], 0
    if items:
        yield Parts(items)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", item_column: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, with the edit distance in words.

    An item is contained if a stretch of the document turns into it by edits of at most a
    fifth of its words; of an item over 64 words, one part of it counts. Case and signs do
    not matter. Items under 12 words, null items and null or empty texts match nothing.
    Repeated items give a pair each; equal rows of docs as well. Other columns are ignored.
    """
    id_type, item_type = docs.schema[id_column].dataType, benchmark.schema[item_column].dataType
    item_arrow = to_arrow_type(item_type)
    source = docs.select(F.col(id_column), F.col(text).alias("text"))
    schema = f"`{id_column}` {id_type.simpleString()}, `{item_column}` {item_type.simpleString()}, distance int"
    found = docs.sparkSession.createDataFrame([], schema)

    def search(parts: Parts):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches):
                hits = parts.find(texts_of(batch["text"]))
                hits["item"] = [parts.item[p] for p in hits["part"]]
                hits = hits.groupby(["doc", "item"], as_index=False)["distance"].min()
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(hits["doc"], pa.int64())), pa.array(hits["item"].tolist(), item_arrow), pa.array(hits["distance"], pa.int32())],
                    [id_column, item_column, "distance"],
                )

        return rows

    for parts in blocks_of(benchmark, item_column, item_text):
        found = found.unionAll(map_batches(source, search(parts), schema))
    return found


def leaks(benchmark: DataFrame, text: Column, item_column: str = "item_id", item_text: str = "text") -> Column:
    """Whether a text contains any benchmark item; false for a null text."""
    any_leak = F.lit(False)
    for parts in blocks_of(benchmark, item_column, item_text):

        def has(texts: Texts, parts: Parts = parts) -> np.ndarray:
            return np.isin(np.arange(len(texts)), parts.find(texts)["doc"])

        any_leak |= text_udf(has, pa.bool_(), "boolean")(text)
    return any_leak
