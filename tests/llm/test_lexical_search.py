"""Ranked search against a plain ranking of all documents. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ticketlake.llm import lexical_search
from ticketlake.llm.lexical_search import highest, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {i: i + 32 for i in range(65, 91)}


def _texts(seed, many):
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["The", "the", "ÜBER", "über", "東京 都", "don't", "a-b", "_x_", "1.5"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(pick.choices(words, weights, k=pick.choice([1, 3, 20, 90]))) for _ in range(many)]


def _ranking(docs, items, k):
    counts = [(i, Counter(TERM.findall((t or "").translate(UPPER)))) for i, t, *_ in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in sorted(set(items), key=repr):
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = 0
            for t in set(TERM.findall((text or "").translate(UPPER))) & c.keys():
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
            scores += [(-score, i is None, i, score)] if score else []
        found += [(item, rank, i, score) for rank, (_, _, i, score) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:k], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("k,block_bytes", [(10, 1 << 20), (1, 1 << 20), (3, 2000)])
def test_same_ranking_as_scoring_every_document(spark, monkeypatch, k, block_bytes):
    texts = _texts(1, 400)
    docs = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(500 + i, texts[3], None, None) for i in range(30)]
    docs += [(600, None, None, None), (601, "", None, None), (602, " ,;", None, None), (None, texts[3], None, None), docs[3], (603, "w1 " * 4000, None, None)]
    items = [(i, t) for i, t in enumerate(_texts(2, 40))] + [(90, texts[3]), (90, texts[3]), (90, "w5"), (None, "über"), (91, None), (92, "..."), (93, "nowhere")]
    found = search_documents(
        spark.createDataFrame(docs, "doc_id bigint, text string, score string, id string").repartition(4),
        spark.createDataFrame(items, "item_id bigint, text string"), k, block_bytes=block_bytes,
    )
    assert sorted(map(tuple, found.collect()), key=repr) == _ranking(docs, items, k)


def test_skipping_loses_no_document(monkeypatch):
    monkeypatch.setattr(lexical_search, "STEP", 64)
    rng = np.random.default_rng(4)
    for trial in range(200):
        size, k = int(rng.integers(1, 1000)), int(rng.integers(1, 12))
        lists = []
        for _ in range(rng.integers(0, 9)):
            documents = np.flatnonzero(rng.random(size) < rng.random() ** 3)
            lists.append((documents, rng.integers(1, rng.integers(2, 1000), len(documents))))
        sums = np.zeros(size, np.int64)
        for documents, scores in lists:
            sums[documents] += scores
        least = max(1, int(np.sort(sums)[-k:][0])) if size >= k else 1
        found, scores = highest(lists, size, k)
        assert sorted(found.tolist()) == np.flatnonzero(sums >= least).tolist()
        assert (sums[found] == scores).all()


def test_empty_tables(spark):
    docs, items = "doc_id bigint, text string", "item_id string, text string"
    some_docs, some_items = spark.createDataFrame([(1, "a b")], docs), spark.createDataFrame([("x", "a")], items)
    assert search_documents(spark.createDataFrame([], docs), some_items).collect() == []
    assert search_documents(some_docs, spark.createDataFrame([], items)).collect() == []
    assert search_documents(some_docs, spark.createDataFrame([(None, None)], items)).collect() == []
    assert search_documents(some_docs, some_items).count() == 1
