"""Score texts by the cross-entropy difference of two n-gram models.

A target model of texts labelled good and a background model of all texts each have a
distribution of words and one of pairs of neighbouring words. A text's loss under a model
is the mean over its words of both, weighted. Its score is the target's loss minus the
background's: the lower, the more it is like the target.

Every n-gram of the texts has its own counts. Those of common n-grams are sent to all
tasks; the others are dealt with the documents that have them into buckets, whose number
grows with the texts. A document does not count for its own score, so an n-gram that no
other document has says the same under both models.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ticketlake.llm.quality_sampling import judged
from ticketlake.llm.words import LOWER, Texts, find_words, hash_ranges, map_batches, mix, sliced, texts_of

#: Most n-grams whose counts are sent to all tasks. It decides what is shuffled, not the result.
COMMON = 1 << 18
#: Most ids of good documents that are sent to all tasks; if there are more, documents are shuffled to them.
SENT_IDS = 1 << 23
#: Words of text per bucket of the other n-grams.
BUCKET_WORDS = 1 << 20
#: Weight of the pairs' loss against the words' loss, and occurrences added to each count.
PAIRS, ADDED = 0.6, 0.5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ONE, _HALF = np.uint64(1), np.uint64(32)


def ngram_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-grams in order, the document of each, how often it is there, and words per document.

    An n-gram is a hash without regard to ASCII case: even for a word, odd for a word with
    the one before it. A document's first word makes a pair with its beginning.
    """
    low = Texts(LOWER[texts.data], texts.bounds)
    words = find_words(low)
    hashes = hash_ranges(low.data, words.start, words.end)
    before = np.append(np.uint64(0), hashes[:-1])[: len(hashes)]
    before[words.first[:-1][words.first[:-1] < len(hashes)]] = 0
    ngrams = np.concatenate([hashes & ~_ONE, mix(before * _ODD + hashes) | _ONE])
    order = np.argsort(ngrams, kind="stable")  # documents stay in order
    ngrams, doc = ngrams[order], np.tile(words.doc, 2)[order]
    begins = np.flatnonzero(np.append(True, (ngrams[1:] != ngrams[:-1]) | (doc[1:] != doc[:-1]))[: len(ngrams)])
    return ngrams[begins], doc[begins], np.diff(np.append(begins, len(ngrams))), np.diff(words.first)


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The values between each two ends as one binary value."""
    at, data = pa.py_buffer(ends.astype(np.int64) * values.itemsize), pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, at, data]).cast(pa.binary())


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def common_ngrams(source: DataFrame) -> np.ndarray:
    """N-grams that several documents close to each other have, in order; the most frequent ones if they are many."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            ngrams = ngram_counts(texts_of(batch["text"]))[0]
            begins = np.flatnonzero(np.append(True, ngrams[1:] != ngrams[:-1])[: len(ngrams)])
            n = np.diff(np.append(begins, len(ngrams)))
            yield pa.record_batch([pa.array(ngrams[begins][n > 2].view(np.int64)), pa.array(n[n > 2])], ["ngram", "n"])

    counts = map_batches(source, count, "ngram bigint, n bigint").groupBy("ngram").agg(F.sum("n").alias("n"))
    found = counts.orderBy(F.desc("n"), "ngram").limit(COMMON).select("ngram").toArrow()["ngram"].to_numpy()
    return np.sort(found.view(np.uint64))


def score_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of docs: its id, n_words, target_loss, background_loss (nats per word) and score.

    labels: the id, quality (1 is good) and toxic (1 is toxic) of some documents; good ones
    are the target. Without any, both models are the background. Null and empty texts have no
    words and null losses. Repeated rows and null ids keep their rows; other columns are ignored.
    """
    id_type = docs.schema[id_column].dataType
    id_arrow = to_arrow_type(id_type)
    good = judged(labels, id_column).where("good").select(F.col("id").alias("good_id"))
    if good.count() <= SENT_IDS:
        good = F.broadcast(good)
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    source = source.join(good, F.col("id") == F.col("good_id"), "left").select("id", "text", F.col("good_id").isNotNull().alias("good"))
    common = common_ngrams(docs.select(F.col(text).alias("text")))

    def places(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where n-grams are in common, and which are there at all."""
        if not len(common):
            return np.zeros(len(ngrams), np.int64), np.zeros(len(ngrams), bool)
        at = np.minimum(np.searchsorted(common, ngrams), len(common) - 1)
        return at, common[at] == ngrams

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(common) + 1), np.int64)  # the last one is for all words
        for batch in sliced(batches):
            ngrams, doc, n, n_words = ngram_counts(texts_of(batch["text"]))
            is_good = batch["good"].to_numpy(zero_copy_only=False)
            at, known = places(ngrams)
            for row, some in zip(counts, (known, known & is_good[doc])):
                row[:-1] += np.bincount(at[some], n[some], len(common)).astype(np.int64)[: len(common)]
            counts[:, -1] += n_words.sum(), n_words[is_good].sum()
        some = np.flatnonzero(counts[0])
        yield pa.record_batch([pa.array(some), pa.array(counts[0, some]), pa.array(counts[1, some])], ["at", "background", "target"])

    table = map_batches(source, count, "at bigint, background bigint, target bigint").groupBy("at").agg(
        F.sum("background").alias("background"), F.sum("target").alias("target")
    ).toArrow()  # at most one row per common n-gram
    counts = np.zeros((2, len(common) + 1), np.int64)
    counts[:, table["at"].to_numpy()] = table["background"].to_numpy(), table["target"].to_numpy()
    (in_all, in_good), (all_words, good_words) = counts[:, :-1], counts[:, -1].tolist()
    buckets = 1 + all_words // BUCKET_WORDS

    def losses(ngrams: np.ndarray, n: np.ndarray, background: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weighted losses of n occurrences under both models, from counts in other documents."""
        weight = n * np.where(ngrams & _ONE, PAIRS, 1 - PAIRS)
        scaled = target * (all_words / good_words) if good_words else background
        return tuple(weight * (np.log(all_words * (1 + ADDED)) - np.log(c + ADDED)) for c in (scaled, background))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each slice of documents, one row per bucket that it has n-grams for, and one with the documents."""
        part = TaskContext.get().partitionId() << 33
        for number, batch in enumerate(sliced(batches)):
            ngrams, doc, n, n_words = ngram_counts(texts_of(batch["text"]))
            is_good = batch["good"].to_numpy(zero_copy_only=False)
            at, known = places(ngrams)
            own = n * known
            others = [np.where(known, c[at] - o, 0) if len(common) else own for c, o in ((in_all, own), (in_good, own * is_good[doc]))]
            target, background = (np.bincount(doc, x, batch.num_rows) for x in losses(ngrams, n, *others))
            documents = pa.StructArray.from_arrays(
                [batch["id"].cast(id_arrow), pa.array(n_words, pa.int64()), pa.array(target, pa.float64()), pa.array(background, pa.float64())], ["id", "n_words", "target", "background"]
            )
            ngrams, doc, n = ngrams[~known], doc[~known], n[~known]
            bucket = ((ngrams >> _HALF) * np.uint64(buckets) >> _HALF).astype(np.int64)
            begins = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
            ends = np.concatenate([begins, [len(bucket)] * 2])
            listed = pa.ListArray.from_arrays(pa.array(np.append(np.zeros(len(begins) + 1), batch.num_rows), pa.int32()), documents)
            yield pa.record_batch(
                [
                    pa.array(np.append(bucket[begins], (part + number) % buckets)), pa.array(np.full(len(begins) + 1, part + number)),
                    *(_packed(x, ends) for x in (ngrams, doc.astype(np.uint32), n.astype(np.uint32), is_good[doc])), listed,
                ],
                ["bucket", "slice", "ngrams", "doc", "n", "good", "documents"],
            )

    def settle(bucket: pa.Table) -> pa.Table:
        """For each slice, what the counts in other documents change in its documents' losses."""
        ngrams, doc, n, is_good = (_unpacked(bucket[c], kind) for c, kind in (("ngrams", np.uint64), ("doc", np.uint32), ("n", np.uint32), ("good", bool)))
        row = np.repeat(np.arange(len(bucket)) << 32, [len(x) // 8 for x in bucket["ngrams"].to_pylist()]) + doc
        order = np.argsort(ngrams)
        ngrams, row, n, is_good = ngrams[order], row[order], n[order].astype(np.int64), is_good[order]
        begins = np.flatnonzero(np.append(True, ngrams[1:] != ngrams[:-1])[: len(ngrams)])
        size = np.diff(np.append(begins, len(ngrams)))
        others = [np.repeat(np.add.reduceat(x, begins), size) - x if len(x) else x for x in (n, n * is_good)]
        some = others[0] > 0
        ngrams, row, n, others = ngrams[some], row[some], n[some], [x[some] for x in others]
        none = np.zeros(len(n), np.int64)
        rows, which = np.unique(row, return_inverse=True)
        changes = [np.bincount(which, a - b, len(rows)) for a, b in zip(losses(ngrams, n, *others), losses(ngrams, n, none, none))]
        ends = np.searchsorted(rows, np.arange(len(bucket) + 1) << 32)
        packed = [_packed(x, ends) for x in ((rows & 0xFFFFFFFF).astype(np.uint32), *changes)]
        settled = pa.table([bucket["slice"], *packed, bucket["documents"]], ["slice", "doc", "target", "background", "documents"])
        return settled.filter(pa.array((np.diff(ends) > 0) | (pc.list_value_length(bucket["documents"]).to_numpy() > 0)))

    def total(part: pa.Table) -> pa.Table:
        """The documents of a slice with all changes added."""
        documents = pa.Table.from_struct_array(pc.list_flatten(part["documents"]))
        doc = _unpacked(part["doc"], np.uint32)
        for at, c in ((2, "target"), (3, "background")):
            documents = documents.set_column(at, c, pa.array(documents[c].to_numpy() + np.bincount(doc, _unpacked(part[c], np.float64), len(documents))))
        return documents

    kind = id_type.simpleString()
    listed = f"documents array<struct<id: {kind}, n_words: bigint, target: double, background: double>>"
    dealt = map_batches(source, deal, f"bucket bigint, slice bigint, ngrams binary, doc binary, n binary, good binary, {listed}")
    settled = dealt.groupBy("bucket").applyInArrow(settle, f"slice bigint, doc binary, target binary, background binary, {listed}")
    sums = settled.groupBy("slice").applyInArrow(total, f"id {kind}, n_words bigint, target double, background double")
    loss = lambda c: F.when(F.col("n_words") > 0, F.col(c) / F.col("n_words"))
    return sums.select(
        F.col("id").alias(id_column), "n_words", loss("target").alias("target_loss"), loss("background").alias("background_loss"),
        (loss("target") - loss("background")).alias("score"),
    )
