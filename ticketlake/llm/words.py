"""Words of whole Arrow text columns, found and hashed with array arithmetic.

A word is a maximal run of bytes that are not ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return). Tasks read their
documents in slices of a few megabytes, so their memory depends on the longest
single text and not on the size of the table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20
#: Words beyond this many bytes are hashed one at a time.
LONG_WORD = 1024

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
WORD_BYTE = ~WHITE
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_S = np.uint64(32)


def share_library(spark: SparkSession) -> None:
    """Let Python workers find this library where the driver has it."""
    here = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", here)


_kept: dict[str, dict] = {}


def _forget_other_kinds(kind: str) -> None:
    for other in _kept.keys() - {kind}:
        del _kept[other]
    _kept.setdefault(kind, {})


def kept(build: Callable[..., object], *arguments: object) -> object:
    """What build makes of the arguments, made once for all tasks of this kind in a row on this worker."""
    made = next(iter(_kept.values()), {})
    key = (build, *arguments)
    if key not in made:
        made[key] = build(*arguments)
    return made[key]


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """mapInArrow, with workers that find this library and give back their memory after each task.

    Spark keeps its workers for later tasks, and Arrow keeps what it no longer uses.
    """
    share_library(df.sparkSession)
    kind = getattr(function, "func", function).__qualname__

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_other_kinds(kind)
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(task, schema)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> _S)) * _B
    h = (h ^ (h >> _S)) * _B
    return h ^ (h >> _S)


@dataclass
class Texts:
    """The UTF-8 bytes of some documents, one after the other; a null text is empty."""

    data: np.ndarray  # uint8
    bounds: np.ndarray  # int64, one more than documents

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Byte ranges in Texts.data, the document each word is in, and first word per document."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # int64, one more than documents: document d has words first[d]..first[d + 1]

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def texts_of(column: pa.Array) -> Texts:
    """View an Arrow string or binary column as one run of bytes."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(whole[bounds[0] : bounds[-1]], bounds - bounds[0])


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about size bytes of text; a longer text has a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = texts_of(batch.column(column)).bounds[1:]
        row, done = 0, 0
        while row < batch.num_rows:
            upto = max(row + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(row, upto - row)
            row, done = upto, int(ends[upto - 1])


def find_words(texts: Texts, in_word: np.ndarray | None = None) -> Words:
    """Maximal runs of word bytes, never across documents. in_word overrides which bytes count."""
    inside = WORD_BYTE[texts.data] if in_word is None else in_word
    n = len(inside)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(texts) + 1, np.int64))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = texts.bounds[:-1][texts.bounds[:-1] < texts.bounds[1:]]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, texts.bounds))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, equal for equal bytes wherever they stand."""
    size = end - start
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (len(data) + 1,), (1,), writeable=False)
    out = mix(size.astype(np.uint64) + _A)
    left, at = np.flatnonzero((size > 0) & (size <= LONG_WORD)), 0
    while len(left):
        value = eight[start[left] + at] & _LOW_BYTES[np.minimum(size[left] - at, 8)]
        out[left] = mix(out[left] * _A + value)
        at += 8
        left = left[size[left] > at]
    for i in np.flatnonzero(size > LONG_WORD):
        out[i] = int.from_bytes(blake2b(data[start[i] : end[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def hash_windows(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n neighbouring word hashes; the run at i starts with word i."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out = mix(out * _A + words[k : k + count])
    return out


def whole_windows(words: Words, n: int) -> np.ndarray:
    """Which windows of n words (as hash_windows numbers them) stay inside one document."""
    count = int(words.first[-1]) - n + 1
    if count <= 0:
        return np.zeros(0, bool)
    inside = np.ones(count, bool)
    for k in range(1, n):  # a window that starts k words before a document's end is cut by it
        cut = words.first[1:-1] - k
        inside[cut[(cut >= 0) & (cut < count)]] = False
    return inside


def per_document(values: np.ndarray, words: Words) -> np.ndarray:
    """Sums of one value per word, by document."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[words.first[1:]] - total[words.first[:-1]]


def text_udf(function: Callable[[Texts], np.ndarray], kind: pa.DataType, returns: str) -> Callable[..., Column]:
    """A column function of one text column that gives one value per text."""

    @arrow_udf(returns)
    def of_text(column: pa.Array) -> pa.Array:
        rows = pa.record_batch([column], ["text"])
        return pa.concat_arrays([pa.array([], kind), *(pa.array(function(texts_of(b["text"])), kind) for b in sliced([rows]))])

    def apply(column: Column) -> Column:
        share_library(SparkSession.active())
        return of_text(column)

    return apply
