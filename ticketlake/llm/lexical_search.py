"""Rank documents for queries by the terms they share, with whole-number scores.

The documents are indexed by the terms of the queries. Each task turns its part of the index
into postings lists and searches them for every query in two ways at once. Short lists are
summed up term by term; what they give is one more list, whose highest sum bounds it. That list
and the long ones are then read document by document, in order and in steps: a list
whose bounds can't lift a document into the result is not read on, only looked up for documents
that others brought up and that may still get there. The tasks' results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm.words import LOWER, Texts, find_words, hash_ranges, map_batches, sliced, texts_of
from ticketlake.plans import storage

#: Queries are searched in blocks of about this many bytes of text; each block reads all documents.
BLOCK_BYTES = 16 << 20
#: Postings that a task searches at once.
PART = 4_000_000
#: Short lists together have at most this share of the documents.
SHORT = 0.25
#: Documents in a step.
STEP = 16_384

TERM_BYTE = np.zeros(256, bool)
TERM_BYTE[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = True

List = tuple[np.ndarray, np.ndarray]  # documents in order, and the score that each gets


def term_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, one after the other, and where each document's begin.

    A term is a maximal run of ASCII letters and digits and of all characters beyond ASCII.
    A-Z are lower-cased.
    """
    low = LOWER[texts.data]
    words = find_words(texts, TERM_BYTE[texts.data])
    return hash_ranges(low, words.start, words.end), words.first


def summed(lists: list[List], size: int) -> List:
    """Term by term: one list with the sums of several. Documents have numbers below size."""
    if not lists:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sums = np.zeros(size, np.int64)
    for documents, scores in lists:
        sums[documents] += scores
    documents = np.flatnonzero(sums)
    return documents, sums[documents]


def highest(lists: list[List], n_documents: int, k: int, least: int = 1) -> List:
    """The documents with the k highest sums of scores, ties with the last included, none below least."""
    lists = sorted((each for each in lists if len(each[0])), key=lambda each: len(each[0]))
    n_short = int(np.searchsorted(np.cumsum([len(d) for d, _ in lists]), SHORT * n_documents, "right"))
    accumulated = summed(lists[:n_short], n_documents)
    if len(accumulated[0]) >= k:
        least = max(least, int(np.partition(accumulated[1], -k)[-k]))
    lists = [each for each in (accumulated, *lists[n_short:]) if len(each[0])]
    lists.sort(key=lambda each: int(each[1].max()))
    reach = np.cumsum([0, *(int(scores.max()) for _, scores in lists)])  # of the first lists together

    found, found_scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for begin in range(0, n_documents, STEP):
        end = min(begin + STEP, n_documents)
        looked_up = int(np.searchsorted(reach[1:], least, "left"))  # these lists alone don't reach least
        spans = [slice(*np.searchsorted(documents, (begin, end))) for documents, _ in lists[looked_up:]]
        parts = [(d[span] - begin, s[span]) for (d, s), span in zip(lists[looked_up:], spans)]
        documents, scores = summed(parts, end - begin)
        documents = documents + begin
        for i in range(looked_up - 1, -1, -1):
            may = scores + reach[i + 1] >= least
            documents, scores = documents[may], scores[may]
            if not len(documents):
                break
            at = np.minimum(np.searchsorted(lists[i][0], documents), len(lists[i][0]) - 1)
            scores = scores + np.where(lists[i][0][at] == documents, lists[i][1][at], 0)
        good = scores >= least
        found, found_scores = np.append(found, documents[good]), np.append(found_scores, scores[good])
        if len(found) >= k:
            least = max(least, int(np.partition(found_scores, -k)[-k]))
            good = found_scores >= least
            found, found_scores = found[good], found_scores[good]
    return found, found_scores


def _search_block(docs: DataFrame, items: pa.Table, k: int, name: str) -> DataFrame:
    """The best documents for each query of items, at most k from each part of the index."""
    hashes, first = term_hashes(texts_of(items["text"].combine_chunks()))
    vocabulary, term = np.unique(hashes, return_inverse=True)
    queries = [np.unique(term[i:j]) for i, j in zip(first[:-1], first[1:])]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            hashes, first = term_hashes(texts_of(batch["text"]))
            at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
            known = np.flatnonzero(vocabulary[at] == hashes) if len(vocabulary) else np.zeros(0, np.int64)
            doc = np.searchsorted(first, known, "right") - 1
            once, often = np.unique(doc * max(len(vocabulary), 1) + at[known], return_counts=True)
            starts = pa.array(np.searchsorted(once, np.arange(len(first)) * max(len(vocabulary), 1)), pa.int32())
            terms = pa.array(once % max(len(vocabulary), 1), pa.int32())
            yield pa.record_batch(
                [batch["id"], pa.array(np.diff(first), pa.int64()), pa.ListArray.from_arrays(starts, terms), pa.ListArray.from_arrays(starts, pa.array(often, pa.int32()))],
                ["id", "n", "terms", "often"],
            )

    id_type = docs.schema["id"].dataType.simpleString()
    indexed = storage.stored(map_batches(docs, index, f"id {id_type}, n bigint, terms array<int>, often array<int>").where("n > 0"), name)
    n_docs, n_terms = indexed.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = indexed.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # a row per term of the queries
    weights = np.zeros(len(vocabulary), np.int64)
    weights[holding["term"].to_numpy()] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding["count"].to_pylist()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(queries), np.int64)
        for part in _parts(batches):
            terms, often = (part[c].combine_chunks().flatten().to_numpy() for c in ("terms", "often"))
            many = pc.list_value_length(part["terms"]).to_numpy()
            length = 10 + 90 * part["n"].to_numpy() * n_docs // n_terms
            doc = np.repeat(np.arange(part.num_rows), many)
            often = often.astype(np.int64)
            score = 1_000_000_000 * often // (1000 * often + 8 * length[doc])
            order = np.argsort(terms, kind="stable")
            doc, score = doc[order], score[order] * weights[terms[order]]
            starts = np.searchsorted(terms[order], np.arange(len(vocabulary) + 1))
            by_id = np.empty(part.num_rows, np.int64)
            by_id[pc.sort_indices(part["id"]).to_numpy()] = np.arange(part.num_rows)
            for query, its_terms in enumerate(queries):
                lists = [(doc[i:j], score[i:j]) for i, j in zip(starts[its_terms], starts[its_terms + 1]) if i < j and weights[terms[order[i]]]]
                found, scores = highest(lists, part.num_rows, k, int(least[query]))
                best = np.lexsort((by_id[found], -scores))[:k]
                if len(best) == k:
                    least[query] = scores[best[-1]]
                if len(best):
                    yield pa.record_batch(
                        [pa.array(np.full(len(best), query), pa.int32()), part["id"].take(pa.array(found[best])).combine_chunks(), pa.array(scores[best])],
                        ["query", "id", "score"],
                    )

    found = map_batches(indexed, search, f"query int, id {id_type}, score bigint")
    ids = docs.sparkSession.createDataFrame(pa.table({"query": pa.array(range(len(items)), pa.int32()), "item": items["id"]}))
    first_k = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return found.withColumn("rank", first_k).where(F.col("rank") <= k).join(F.broadcast(ids), "query").select("item", "rank", "id", "score")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The index in tables of about PART postings."""
    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += len(batch["terms"].flatten()) + batch.num_rows
        if postings >= PART:
            yield pa.Table.from_batches(held)
            held, postings = [], 0
    if held:
        yield pa.Table.from_batches(held)


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The k documents with the highest scores for each item: its id, rank (from 1), document id and score.

    With N documents that hold a term, L terms in all of them, n in this one, df documents that
    hold the item's term and tf times in this one, a score is the sum over the item's different
    terms of floor(1000 ln((2N + 2) / (2 df + 1))) * (10^9 tf div (1000 tf + 8 (10 + 90 n N div L))).
    Scores of 0 are left out. Equal scores go by the smaller document id, a null id last.

    Null and empty texts have no terms: such items have no rows, and such documents are
    neither found nor counted. Repeated documents each count and are each found. Repeated
    rows of items are one item; an item id with several texts is ranked for each of them.
    Other columns of both tables are ignored.
    """
    plain = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    queries = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    found = [
        _search_block(plain, queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow(), k, "lexical_index")
        for block in range(blocks)
    ]
    return reduce(DataFrame.unionAll, found).select(
        F.col("item").alias(item_id), "rank", F.col("id").alias(id_column), "score"
    )
