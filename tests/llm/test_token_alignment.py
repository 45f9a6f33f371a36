"""Token alignment against plain loops over bytes. All texts are made up for the tests."""

import os
import random
from collections import defaultdict

import pytest

from ticketlake.llm.token_alignment import align_tokens, score_alignments

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id bigint, text string, a string, pair string, row string"


def _docs():
    pick = random.Random(11)
    words = ["the", "of", "tokenization", "Über", "東京都", "naïve", "x1", "don't", "<s>", "<|endoftext|>", "🙂🙃", "\n", "", "", "\t", "Straße.", "===", "é", " "]
    texts = [" ".join(pick.choices(words, k=n)) for n in (1, 2, 5, 9, 30, 80, 200, 2000) for _ in range(4)]
    texts += [None, "", " ", "  ", "a ", " a", "a  b", "bad ▁ sign", "\x00", "m" * 3000, "same text", "same text", "<0x41> <unk>"]
    rows = [(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, "no id", None, None, None), (4, "again", None, None, None)]


def _plain(texts):
    """Token ids, overlapping positions and groups of each text, byte by byte."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    letters = {}
    for b in range(256):  # the letter that the byte-level vocabulary writes for each byte
        printable = 0x21 <= b < 0x7F or 0xA1 <= b < 0xAD or b >= 0xAE
        letters[chr(b) if printable else chr(256 + len([c for c in letters if ord(c) >= 256]))] = b
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    found = []
    for text in texts:
        whole = b"" if not text else b" " + text.encode()
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append(([], [], [], [], ""))
            continue
        at_a = [i for i, t in enumerate(a_bytes) for _ in t]
        at_b = [i for i, t in enumerate(b_bytes) for _ in t]
        links = defaultdict(int)
        for i, j in zip(at_a, at_b):
            links[i, j] += 1
        groups, now_a, now_b = [], [], []
        for k, (i, j) in enumerate(zip(at_a, at_b)):
            now_a += [i] if i not in now_a else []
            now_b += [j] if j not in now_b else []
            if k + 1 == len(at_a) or (at_a[k + 1] != i and at_b[k + 1] != j):
                groups.append((now_a, now_b))
                now_a, now_b = [], []
        text_of = ";".join(",".join(str(a_ids[i]) for i in x) + "|" + ",".join(str(b_ids[j]) for j in y) for x, y in groups)
        found.append((a_ids, b_ids, [(i, j, n) for (i, j), n in sorted(links.items())], [(i, j) for x, y in groups for i in x for j in y], text_of))
    return found


@pytest.fixture(scope="module")
def expected():
    return _plain([d[1] for d in _docs()])


def test_links_and_groups(spark, expected):
    docs = _docs()
    rows = align_tokens(spark.createDataFrame(docs, SCHEMA).repartition(3), *FILES).collect()
    actual = sorted((r["doc_id"], r["a"], r["b"], [tuple(x) for x in r["links"]], sorted(tuple(x) for x in r["same_group"])) for r in rows if r["doc_id"] is not None)
    plain = sorted((d[0], a, b, links, sorted(same)) for d, (a, b, links, same, _) in zip(docs, expected) if d[0] is not None)
    assert actual == plain


@pytest.mark.parametrize("frequent", [1_000_000, 40, 1])
def test_scores(spark, expected, frequent):
    docs = _docs()
    counts = defaultdict(int)
    for a, b, links, _, _ in expected:
        for pair in {(a[i], b[j]) for i, j, _ in links}:
            counts[pair] += 1
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    plain = []
    for d, (a, b, links, _, groups) in zip(docs, expected):
        pairs = [(a[i], b[j]) for i, j, _ in links]
        plain.append((d[0], len(a), len(b), len(groups.split(";")) if groups else 0, len(pairs), sum(counts[p] == best[p[0]] for p in pairs), sum(counts[p] for p in pairs), groups))
    rows = score_alignments(spark.createDataFrame(docs, SCHEMA).repartition(3), *FILES, frequent=frequent).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(plain, key=repr)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert align_tokens(empty, *FILES).collect() == []
    assert score_alignments(empty, *FILES).collect() == []
    assert [r[1:] for r in score_alignments(spark.createDataFrame([(None,) * 5], SCHEMA), *FILES).collect()] == [(0, 0, 0, 0, 0, 0, "")]
