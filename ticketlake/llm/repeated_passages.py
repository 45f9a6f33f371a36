"""Remove passages that occurred earlier in the collection, keeping their first copy.

A byte goes if it lies in a string of LENGTH bytes that also starts earlier. In a suffix
array the strings that begin with the same LENGTH bytes are neighbours, and the
longest-previous-factor of a position reaches LENGTH exactly if a smaller position
stands before it among those neighbours. Only that part of the suffix order is built:

1. Every string has an anchor, the least hash among the short windows inside it. Equal
   strings have equal anchors, and strings that follow each other mostly share one. Such
   a run is one row, ordered by anchor, then content, then position. A run whose content
   has a smaller position before it is a copy, with all its strings.
2. Runs that share an anchor but not their content meet at the border of a passage. They
   are split into runs of at most PART strings, whose anchor is what the strings share, and
   put in order like the first ones.
3. Where those still differ, the strings are put in order one by one.

Rows hold hashes and positions, never text. The texts are dealt out by document once, to
take up what was found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ticketlake.llm.words import Texts, map_batches, mix, share_library, sliced, texts_of
from ticketlake.plans import storage

LENGTH = 100
#: Strings have this many short windows, of LENGTH - WINDOWS + 1 bytes. A power of two.
WINDOWS = 64
PART = 8
#: Bytes of text whose strings are hashed at once; each takes over a hundred bytes of memory.
SLICE = 1 << 20

_BASE = 0xD1342543DE82EF95
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers_of(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Substrings:
    """Hashes of any substrings of some bytes, from sums over their prefixes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers_of(_BASE, len(data)), out=self.sums[1:])
        self.shift = _powers_of(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def every(self, size: int) -> np.ndarray:
        """Of size bytes, from each position on."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.shift[: len(self.sums) - size])

    def at(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + size] - self.sums[start]) * self.shift[start] + np.uint64(1) * np.asarray(size, np.uint64))


def runs_of(texts: Texts) -> tuple[np.ndarray, ...]:
    """Document, first string, number of strings, anchor, its distance from the first string, and content of each run."""
    size = LENGTH - WINDOWS + 1
    whole = np.zeros(len(texts.data) + 1, np.int8)  # strings that stay inside their document
    long = np.diff(texts.bounds) >= LENGTH
    whole[texts.bounds[:-1][long]] += 1
    whole[texts.bounds[1:][long] - LENGTH + 1] -= 1
    whole = np.cumsum(whole[: len(texts.data) - LENGTH + 1], dtype=np.int8).astype(bool)
    if not long.any():
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.int32), none, none
    substrings = Substrings(texts.data)
    hashes = substrings.every(size)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    step = 1
    while step < WINDOWS:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    change = np.append(True, least[1:] != least[:-1])
    first = np.flatnonzero(whole & (change | ~np.append(False, whole[:-1])))
    last = np.flatnonzero(whole & np.append(change[1:] | ~whole[1:], True))
    many = last - first + 1
    at = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    anchor = (hashes[at] >> np.uint64(8)).astype(np.uint32).view(np.int32)
    doc = np.searchsorted(texts.bounds, first, "right") - 1
    return doc, first - texts.bounds[doc], many, anchor, at - first, substrings.at(first, many + LENGTH - 1).view(np.int64)


def copied_strings(docs: DataFrame, text: str) -> DataFrame:
    """Strings that start earlier too, as stretches (start, many) of the rows (_id, _digest) of docs."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, size=SLICE):
            doc, start, many, anchor, ahead, content = runs_of(texts_of(batch["text"]))
            doc = pa.array(doc)
            yield pa.record_batch(
                [pa.array(anchor), pa.array(content), batch["id"].take(doc), batch["digest"].take(doc), pa.array(start, pa.int32()), pa.array(many, pa.int32()), pa.array(ahead, pa.int32())],
                ["anchor", "content", "id", "digest", "start", "many", "ahead"],
            )

    def parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
        """The strings of each run in parts of size, counted from the anchor so that copies are split alike."""
        for batch in sliced(batches, text, SLICE):
            texts = texts_of(batch[text])
            substrings = Substrings(texts.data)
            run = batch["_runs"].flatten()
            start, many, ahead = (run.field(i).to_numpy().astype(np.int64) for i in range(3))
            doc = np.repeat(np.arange(len(texts)), batch["_runs"].value_lengths().to_numpy())
            low, high = -ahead // size, (many - ahead - 1) // size
            n = high - low + 1
            which = np.repeat(np.arange(len(run)), n)
            aligned = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[which]) * size + (start + ahead)[which]
            first = np.maximum(aligned, start[which])
            length = np.minimum(aligned + size, (start + many)[which]) - first
            offset, doc = texts.bounds[doc[which]], pa.array(doc[which])
            shared = substrings.at(offset + aligned + size - 1, LENGTH - size + 1)
            yield pa.record_batch(
                [
                    pa.array((shared >> np.uint64(8)).astype(np.uint32).view(np.int32)),
                    pa.array(substrings.at(offset + first, length + LENGTH - 1).view(np.int64)),
                    batch["_id"].take(doc),
                    batch["_digest"].take(doc),
                    *(pa.array(x, pa.int32()) for x in (first, length, aligned - first)),
                ],
                ["anchor", "content", "id", "digest", "start", "many", "ahead"],
            )

    schema = "anchor int, content bigint, id bigint, digest int, start int, many int, ahead int"
    found = ["id", "digest", "start", "many", "ahead"]

    def ordered(runs_found: DataFrame) -> DataFrame:
        same = Window.partitionBy("anchor")
        return runs_found.select(
            *found,
            (F.rank().over(Window.partitionBy("anchor", "content").orderBy("id", "start")) > 1).alias("copied"),
            (F.min("content").over(same) != F.max("content").over(same)).alias("border"),
        )

    def split(borders: DataFrame, size: int) -> DataFrame:
        by_text = borders.where("border and not copied").groupBy(F.col("id").alias("_id"), F.col("digest").alias("_digest")).agg(
            F.collect_list(F.struct("start", "many", "ahead")).alias("_runs")
        )
        # All columns of docs go along, so that Spark deals the texts out once for all these joins.
        return map_batches(docs.join(by_text, ["_id", "_digest"]), partial(parts, size=size), schema)

    plain = docs.select(F.col("_id").alias("id"), F.col("_digest").alias("digest"), F.col(text).alias("text"))
    stored = storage.new_run_dir(docs.sparkSession, "repeated_passages")
    ordered(map_batches(plain, runs, schema)).where("copied or border").write.parquet(stored)
    whole = docs.sparkSession.read.parquet(stored)
    some = ordered(split(whole, PART))
    single = ordered(split(some, 1))
    return reduce(DataFrame.unionAll, (level.where("copied").select("id", "digest", "start", "many") for level in (whole, some, single)))


def _cut(whole_characters: bool):
    @arrow_udf("kept binary, n_removed bigint, n_spans bigint")
    def cut(text: pa.Array, copies: pa.Array) -> pa.Array:
        kept, n_removed, n_spans = [], [], []
        texts = texts_of(text)
        for i in range(len(texts)):
            data = texts.data[texts.bounds[i] : texts.bounds[i + 1]]
            found = copies[i].values if copies[i].is_valid else None
            if found is None or not len(found):
                kept.append(data.tobytes())
                n_removed.append(0)
                n_spans.append(0)
                continue
            start, many = (found.field(k).to_numpy().astype(np.int64) for k in range(2))
            depth = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + many + LENGTH - 1, minlength=len(data) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            if whole_characters:
                lead = np.flatnonzero((data & 0xC0) != 0x80)
                gone = np.repeat(np.logical_and.reduceat(gone, lead), np.diff(lead, append=len(data)))
            kept.append(data[~gone].tobytes())
            n_removed.append(int(gone.sum()))
            n_spans.append(int((gone & ~np.append(False, gone[:-1])).sum()))
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64())], ["kept", "n_removed", "n_spans"])

    return cut


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", whole_characters: bool = False, out: str = "cut") -> DataFrame:
    """The rows of docs with a column out: kept (the bytes that stay), n_removed, n_spans.

    "Earlier" means a smaller id, or the same id and an earlier start; what counts is the
    input, not what is left of it. whole_characters: remove a character only if all its
    bytes go, so that kept is UTF-8.

    A null text is empty, and texts under LENGTH bytes lose nothing. A null id is smaller
    than others. Rows with one id count as one document: equal rows don't remove each
    other. docs is read twice and may have any other columns; one named out is replaced.
    """
    share_library(docs.sparkSession)
    names = {name: f"_column_{i}" for i, name in enumerate(docs.columns)}
    content = names[text]
    keys = {"_id": F.coalesce(F.col(names[id_column]).cast("long"), F.lit(-(1 << 63))), "_digest": F.hash(F.col(content))}
    keyed = docs.toDF(*names.values()).withColumns(keys)
    copies = copied_strings(keyed, content).groupBy(F.col("id").alias("_id"), F.col("digest").alias("_digest")).agg(
        F.collect_list(F.struct("start", "many")).alias("_copies")
    )
    cut: Column = _cut(whole_characters)(F.col(content), F.col("_copies"))
    return keyed.join(copies, ["_id", "_digest"], "left").select(
        *(F.col(now).alias(name) for name, now in names.items() if name != out), cut.alias(out)
    )
