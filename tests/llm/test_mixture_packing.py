"""Mixture-controlled packing against a plain deficit round-robin. All texts are made up for the tests."""

import os
import random
from collections import defaultdict, deque

import numpy as np
import pytest

from ticketlake.llm.mixture_packing import pack_mixture

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id bigint, text string, source string, length string, row string"


def _docs():
    pick = random.Random(5)
    words = "the of cat river stone Über 東京 don't x1 , \n".split(" ")
    text = lambda n: " ".join(pick.choices(words, k=n))
    rows = [(i, text(pick.choice([1, 5, 30, 90])), pick.choice(["a", "a", "a", "b", "c", None, ""]), "clash", "clash") for i in range(300)]
    rows += [(300, text(3000), "b", None, None), (301, None, "a", None, None), (302, "", "c", None, None), (None, text(9), None, None, None)]
    return rows + [rows[7], rows[7], (8, text(12), "c", None, None)]


def _ids(texts):
    from tokenizers import Tokenizer

    return [e.ids + [0] for e in Tokenizer.from_file(BYTE_BPE).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def _check_sequences(pieces, docs, capacity):
    """Every id lies in one piece, pieces fill sequences without a gap, and only short sequences are not full."""
    found = defaultdict(list)
    sequences = defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] > 0
        found[p["doc_id"], p["doc_tokens"]].append((p["start"], ids))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    expected = defaultdict(list)
    for doc, ids in zip(docs, _ids([d[1] for d in docs])):
        expected[doc[0], len(ids)].append(ids)
    assert found.keys() == expected.keys()
    for key, documents in expected.items():
        if len(documents) == 1:
            assert sum((ids for _, ids in sorted(found[key])), []) == documents[0]
        else:  # repeated rows
            assert sum(len(ids) for _, ids in found[key]) == sum(map(len, documents))
    sizes = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        sizes.append(at)
    short = [s for s in sizes if s != capacity]
    assert len(set(short)) == len(short) and all(s < capacity and s & (s - 1) == 0 for s in short)


def test_same_order_as_a_plain_deficit_round_robin(spark):
    docs = _docs()
    shares, capacity = {"a": 4, "b": 2, "c": 1, "": 1}, 128
    packed = pack_mixture(spark.createDataFrame(docs, SCHEMA).repartition(5), BYTE_BPE, shares, capacity).collect()
    _check_sequences(packed, docs, capacity)

    source_of = {d[0]: d[2] or "" for d in docs if d[0] != 8} | {8: None}
    stream = sorted(packed, key=lambda p: (p["sequence_id"], p["offset"]))
    queues = {s: deque() for s in ("", "a", "b", "c")}
    at = defaultdict(int)
    for p in stream:  # packets as they were queued: each document cut every `capacity` tokens
        source = source_of[p["doc_id"]]
        if source is None:
            source = "c" if p["doc_tokens"] == len(_ids([docs[-1][1]])[0]) else docs[8][2] or ""
        ends_packet = (p["start"] + p["length"]) % capacity == 0 or p["start"] + p["length"] == p["doc_tokens"]
        at[source] += p["length"]
        if ends_packet:
            queues[source].append(at[source])
            at[source] = 0
    served, deficit = [], dict.fromkeys(queues, 0.0)
    while any(queues.values()):
        for source, queue in queues.items():
            if queue:
                deficit[source] += shares[source] / 8 * capacity
            while queue and queue[0] <= deficit[source]:
                deficit[source] -= queue[0]
                served += [source] * queue.popleft()
    actual = []
    for p in stream:
        source = source_of[p["doc_id"]]
        if source is None:
            source = "c" if p["doc_tokens"] == len(_ids([docs[-1][1]])[0]) else docs[8][2] or ""
        actual += [source] * p["length"]
    assert actual == served


def test_every_stretch_has_the_mixture_of_the_table(spark):
    docs = [d for d in _docs() if d[0] not in (None, 7, 8)]
    capacity = 64
    packed = pack_mixture(spark.createDataFrame(docs, SCHEMA), BYTE_BPE, capacity=capacity).collect()
    _check_sequences(packed, docs, capacity)
    source_of = {d[0]: d[2] or "" for d in docs}
    total = sum(p["length"] for p in packed)
    share = defaultdict(float)
    for p in packed:
        share[source_of[p["doc_id"]]] += p["length"] / total
    seen, tokens = defaultdict(int), 0
    for p in sorted(packed, key=lambda p: (p["sequence_id"], p["offset"])):
        seen[source_of[p["doc_id"]]] += p["length"]
        tokens += p["length"]
        for source, part in share.items():
            assert abs(seen[source] - part * tokens) <= (len(share) + 1) * capacity


def test_sources_without_a_share_come_last_and_odd_tables(spark):
    docs = [(i, "one two three", "a" if i < 5 else "z", None, None) for i in range(10)]
    packed = pack_mixture(spark.createDataFrame(docs, SCHEMA), BYTE_BPE, {"a": 1.0, "nowhere": 2.0}, capacity=4).collect()
    last = max(p["sequence_id"] for p in packed if p["doc_id"] < 5)
    assert last <= min(p["sequence_id"] for p in packed if p["doc_id"] >= 5)
    assert pack_mixture(spark.createDataFrame([], SCHEMA), BYTE_BPE).collect() == []
    nothing = pack_mixture(spark.createDataFrame([(None,) * 5], SCHEMA), BYTE_BPE).collect()
    assert [(p["start"], p["length"], p["doc_tokens"], p["offset"]) for p in nothing] == [(0, 1, 1, 0)]
    with pytest.raises(ValueError):
        pack_mixture(spark.createDataFrame(docs, SCHEMA), BYTE_BPE, {"a": 0.0})
