"""Align the tokens that two tokenizers make of the same texts.

Each tokenizer gives an incidence matrix of its tokens and the bytes they cover. With A and B
as these matrices, the product A·Bᵀ links the tokens that overlap and counts the bytes they
share. Where tokens of both end at the same byte, a group of tokens ends; with incidence
matrices of tokens and groups, the same product links all tokens that share a group. Matrices
are kept as compressed rows and multiplied row by row, as Gustavson does: a row of the product
is the sum of the right matrix's rows that the left row names.

Neither tokenizer has a token that goes on over a space after a printable character. Texts are
cut there into stretches, mostly words, and each distinct stretch is aligned once per worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.encoding import TOGETHER, ByteEncoder
from ticketlake.llm.words import Texts, hash_ranges, map_batches, sliced, texts_of
from ticketlake.plans import storage

#: Stretches that a worker remembers, and their bytes; beyond either it starts afresh.
REMEMBERED, REMEMBERED_BYTES = 250_000, 16 << 20
#: Stretches that are aligned at once.
AT_ONCE = 16_384
#: Pairs of tokens whose document counts every worker holds; the others are joined.
FREQUENT = 1_000_000
SPACE = "▁"  # stands for a space in pieces


@dataclass
class Rows:
    """A sparse matrix of ones: row i has them in columns column[start[i]:start[i + 1]]."""

    start: np.ndarray
    column: np.ndarray

    def transposed(self, columns: int) -> Rows:
        row = np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))
        return Rows(np.append(0, np.cumsum(np.bincount(self.column, minlength=columns))), row[np.argsort(self.column, kind="stable")])


def row_product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """left x right as (row, column, value) of each value above 0, in order of rows and columns."""
    many = np.diff(right.start)[left.column]
    row = np.repeat(np.repeat(np.arange(len(left.start) - 1), np.diff(left.start)), many)
    within = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
    column = right.column[np.repeat(right.start[left.column], many) + within]
    width = int(right.column.max()) + 1 if len(right.column) else 1
    cell, value = np.unique(row * width + column, return_counts=True)
    return cell // width, cell % width, value


def _token_bytes(lengths: np.ndarray) -> Rows:
    """Incidence of tokens that follow each other and the bytes they cover."""
    start = np.append(0, np.cumsum(lengths))
    return Rows(start, np.arange(start[-1]))


def _find(codes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of wanted are among the sorted codes, and where."""
    if not len(codes):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
    return codes[at] == wanted, at


def _taken(start: np.ndarray, which: np.ndarray, many: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where the entries of the rows `which` lie, and how many each of them has."""
    many = np.diff(start)[which] if many is None else many
    return np.arange(many.sum()) + np.repeat(start[which] - (np.cumsum(many) - many), many), many


class PieceEncoder:
    """A `sentencepiece` model whose pieces don't go on after a space, for many stretches at once."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("pieces must not go on after a space")
        pieces = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        self.text = np.frombuffer(b"".join(pieces), np.uint8)
        self.start = np.append(0, np.cumsum([len(piece) for piece in pieces]))
        self.lone_space = [self.model.piece_to_id(SPACE)]

    def _ids(self, stretches: list[bytes]) -> list[np.ndarray]:
        """The model puts a stretch's first space back."""
        found = self.model.encode([s[1:].decode() for s in stretches], num_threads=1)
        return [np.array(ids or self.lone_space, np.int64) for ids in found]

    def _bytes_of(self, ids: np.ndarray) -> np.ndarray:
        return self.text[_taken(self.start, ids)[0]]

    def encode(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Their ids one after the other, the number of ids of each, and whether they give back its bytes."""
        together, alone = [], []
        for i, s in enumerate(stretches):
            (alone if s[-1] == 32 or SPACE.encode() in s else together).append(i)
        groups = [together[i : i + TOGETHER] for i in range(0, len(together), TOGETHER)]
        joined = [b"".join([stretches[i] for i in group]) for group in groups]
        lengths = np.fromiter(map(len, stretches), np.int64, len(stretches))
        sizes, begins, good = np.zeros(len(stretches), np.int64), np.zeros(len(stretches), np.int64), np.ones(len(stretches), bool)
        found, done = [], 0
        for group, text, ids in zip(groups, joined, self._ids(joined)):
            if self._bytes_of(ids).tobytes() != text:  # the model rewrites something in it
                alone += group
                continue
            stops = np.searchsorted(np.cumsum(np.diff(self.start)[ids]), np.cumsum(lengths[group])) + 1
            sizes[group] = np.diff(stops, prepend=0)
            begins[group] = done + stops - sizes[group]
            found.append(ids)
            done += len(ids)
        for i, ids in zip(alone, self._ids([stretches[i] for i in alone])):
            good[i] = self._bytes_of(ids).tobytes() == stretches[i]
            sizes[i], begins[i] = len(ids) if good[i] else 0, done
            found.append(ids)
            done += len(ids)
        ids = np.concatenate([np.zeros(0, np.int64), *found])
        return ids[_taken(np.append(begins, 0), np.arange(len(begins)), sizes)[0]], sizes, good


def group_texts(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as text, `a1,a2|b1;a3|b2,b3;`, and where each begins."""
    side = np.append(2 * a_group, 2 * b_group + 1)
    order = np.argsort(side, kind="stable")
    side, ids = side[order], np.append(a, b)[order]
    digits = np.ones(len(ids), np.int64)
    while (more := ids >= 10**digits).any():
        digits += more
    ends = np.cumsum(digits + 1)
    text = np.full(ends[-1] if len(ends) else 0, ord(","), np.uint8)
    last = np.append(side[1:] != side[:-1], True) if len(side) else np.zeros(0, bool)
    text[ends[last] - 1] = np.where(side[last] % 2, ord(";"), ord("|"))
    for digit in range(int(digits.max()) if len(digits) else 0):
        some = digits > digit
        text[ends[some] - 2 - digit] = 48 + ids[some] // 10**digit % 10
    return text.tobytes(), np.append(0, ends[last & (side % 2 == 1)])


class Aligner:
    """Splits texts into stretches and remembers the tokens, links and groups of each."""

    def __init__(self, byte_level: bytes, pieces: bytes, counts: tuple[np.ndarray, ...] | None = None):
        self.first = ByteEncoder(byte_level)
        self.first.special = set()  # strings of special tokens are plain text
        self.second = PieceEncoder(pieces)
        self.counts = counts
        self._forget()
        self.a_start = self.b_start = self.link_start = np.zeros(1, np.int64)

    def _forget(self) -> None:
        none = np.zeros(0, np.int32)
        self.slots: dict[int, int] = {}
        self.bytes = 0
        self.groups: list[bytes] = []
        # Of each stretch: whether its tokens give it back, its numbers of groups, tokens and links,
        # then by the counts of its links: those that are the best, the sum, and whether some are missing.
        self.good, self.n_groups = np.zeros(0, bool), none
        self.n_a, self.n_b, self.n_links = none, none, none
        self.n_best, self.count_sum, self.unknown = none, np.zeros(0, np.int64), np.zeros(0, bool)
        # Of each token: its id and group; of each link: its ids, its two tokens and the bytes they share.
        self.a, self.b, self.a_group, self.b_group = none, none, none, none
        self.pairs, self.link_a, self.link_b, self.shared = np.zeros(0, np.int64), none, none, none

    def _add(self, stretches: list[bytes]) -> None:
        parts = [self._align(stretches[i : i + AT_ONCE]) for i in range(0, len(stretches), AT_ONCE)]
        for name in parts[0]:
            old = getattr(self, name)
            setattr(self, name, np.concatenate([old, *(part[name].astype(old.dtype) for part in parts)]))
        self.a_start, self.b_start, self.link_start = (np.append(0, np.cumsum(n, dtype=np.int64)) for n in (self.n_a, self.n_b, self.n_links))

    def _align(self, stretches: list[bytes]) -> dict[str, np.ndarray]:
        b_ids, b_many, good = self.second.encode(stretches)
        a_ids, a_many = self.first.encode_new(stretches)
        a_ids, a_many = a_ids[np.repeat(good, a_many)], np.where(good, a_many, 0)
        a_start, b_start = np.append(0, np.cumsum(a_many)), np.append(0, np.cumsum(b_many))

        over_a, over_b = _token_bytes(self.first.bytes_of[a_ids]), _token_bytes(np.diff(self.second.start)[b_ids])
        link_a, link_b, shared = row_product(over_a, over_b.transposed(int(over_b.start[-1])))
        ends = np.intersect1d(over_a.start[1:], over_b.start[1:], assume_unique=True)
        a_group, b_group = (np.searchsorted(ends, over.start[1:]) for over in (over_a, over_b))
        first_group = np.append(a_group, len(ends))[a_start]
        text, group_start = group_texts(a_ids, a_group, b_ids, b_group)
        at = group_start[first_group].tolist()
        self.groups += [text[i:j] for i, j in zip(at, at[1:])]

        n_links = np.diff(np.searchsorted(link_a, a_start))
        of = np.repeat(np.arange(len(stretches)), n_links)
        pairs = (a_ids[link_a] << 32) | b_ids[link_b]
        found = {
            "good": good, "n_groups": np.diff(first_group), "n_a": a_many, "n_b": b_many, "n_links": n_links,
            "a": a_ids, "b": b_ids,
            "a_group": a_group - np.repeat(first_group[:-1], a_many), "b_group": b_group - np.repeat(first_group[:-1], b_many),
            "pairs": pairs, "link_a": link_a - a_start[of], "link_b": link_b - b_start[of], "shared": shared,
        }
        if self.counts is not None:
            codes, documents, best = self.counts
            known, at = _find(codes, pairs)
            at, known_of = at[known], of[known]
            found["count_sum"] = np.bincount(known_of, documents[at], len(stretches))
            found["n_best"] = np.bincount(known_of, best[at], len(stretches))
            found["unknown"] = np.bincount(of[~known], minlength=len(stretches)) > 0
        return found

    def stretches(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The remembered entry of each stretch, and the first stretch of each document.

        Documents for which a tokenizer's tokens don't give back the text have none.
        """
        some = np.flatnonzero(np.diff(texts.bounds))
        data = np.insert(texts.data, texts.bounds[some], 32)
        bounds = texts.bounds + np.searchsorted(some, np.arange(len(texts) + 1))
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        plain = (data > 32) & (data < 127)
        plain[1:] |= (data[1:] >= 128) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        begins = np.append(True, (data[1:] == 32) & plain[:-1])
        begins[bounds[some]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))
        first = np.searchsorted(start, bounds)

        which, distinct = pd.factorize(hash_ranges(data, start, end))
        if len(self.slots) > REMEMBERED or self.bytes > REMEMBERED_BYTES:
            self._forget()
        keys = distinct.tolist()
        slots = np.array([self.slots.get(k, -1) for k in keys], np.int64)
        new = np.flatnonzero(slots < 0)
        if len(new):
            example = np.zeros(len(distinct), np.int64)
            example[which] = np.arange(len(which))
            at = example[new]
            self.bytes += int((end[at] - start[at]).sum())
            raw = data.tobytes()
            slots[new] = len(self.slots) + np.arange(len(new))
            self.slots.update(zip((keys[i] for i in new.tolist()), slots[new].tolist()))
            self._add([raw[i:j] for i, j in zip(start[at].tolist(), end[at].tolist())])
        found = slots[which]
        bad = np.append(0, np.cumsum(~self.good[found]))
        many = np.diff(first)
        whole = bad[first[1:]] == bad[first[:-1]]
        return found[np.repeat(whole, many)], np.append(0, np.cumsum(np.where(whole, many, 0)))


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


@lru_cache(maxsize=1)
def _counting_aligner(byte_level: bytes, pieces: bytes, counts) -> Aligner:
    return Aligner(byte_level, pieces, counts.value)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(values))
    return total[first[1:]] - total[first[:-1]]


def _lists(first: np.ndarray, *values: np.ndarray, names: list[str] | None = None) -> pa.Array:
    arrays = [pa.array(v, pa.int32()) for v in values]
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(arrays, names) if names else arrays[0])


def align_tokens(docs: DataFrame, byte_level_file: str, pieces_file: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of docs: its id, the ids a and b of both tokenizers, and how their tokens correspond.

    links: tokens that overlap, as positions in a and b, with the number of bytes they share.
    same_group: tokens that lie between the same two neighbouring bytes where tokens of both end.

    byte_level_file: a byte-level BPE of `tokenizers`, given a space and the text. pieces_file: a
    `sentencepiece` model that adds that space itself. Strings of special tokens are plain text.
    Null and empty texts have no tokens, nor have texts that the tokens of either don't give
    back byte by byte. Repeated rows and null ids keep their rows; other columns are ignored.
    """
    files = Path(byte_level_file).read_bytes(), Path(pieces_file).read_bytes()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files)
        for batch in sliced(batches):
            slots, first = aligner.stretches(texts_of(batch["text"]))
            (a_at, a_many), (b_at, b_many) = _taken(aligner.a_start, slots), _taken(aligner.b_start, slots)
            link_at, link_many = _taken(aligner.link_start, slots)
            a_first, b_first, link_first = (np.append(0, np.cumsum(many)) for many in (a_many, b_many, link_many))
            a_doc, b_doc, link_doc = a_first[first], b_first[first], link_first[first]
            doc = np.repeat(np.arange(len(first) - 1), np.diff(first))  # of each stretch
            link_a = aligner.link_a[link_at] + np.repeat(a_first[:-1] - a_doc[doc], link_many)
            link_b = aligner.link_b[link_at] + np.repeat(b_first[:-1] - b_doc[doc], link_many)

            groups = np.append(0, np.cumsum(aligner.n_groups[slots]))
            in_group_a, in_group_b = (
                Rows(np.arange(len(at) + 1), group[at] + np.repeat(groups[:-1], many))
                for group, at, many in ((aligner.a_group, a_at, a_many), (aligner.b_group, b_at, b_many))
            )
            same_a, same_b, _ = row_product(in_group_a, in_group_b.transposed(int(groups[-1])))
            same_first = np.searchsorted(same_a, a_doc)
            same_doc = np.repeat(np.arange(len(first) - 1), np.diff(same_first))
            yield pa.record_batch(
                [
                    batch["id"],
                    _lists(a_doc, aligner.a[a_at]),
                    _lists(b_doc, aligner.b[b_at]),
                    _lists(link_doc, link_a, link_b, aligner.shared[link_at], names=["a", "b", "bytes"]),
                    _lists(same_first, same_a - a_doc[same_doc], same_b - b_doc[same_doc], names=["a", "b"]),
                ],
                ["id", "a", "b", "links", "same_group"],
            )

    plain = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    id_type = plain.schema["id"].dataType.simpleString()
    links, same = "array<struct<a:int,b:int,bytes:int>>", "array<struct<a:int,b:int>>"
    return map_batches(plain, align, f"id {id_type}, a array<int>, b array<int>, links {links}, same_group {same}").withColumnRenamed("id", id_column)


def count_links(docs: DataFrame, byte_level_file: str, pieces_file: str, text: str = "text") -> DataFrame:
    """In how many documents do tokens with ids a and b overlap? One row per pair (a << 32 | b) that occurs."""
    files = Path(byte_level_file).read_bytes(), Path(pieces_file).read_bytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files)
        pairs, documents = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in sliced(batches):
            slots, first = aligner.stretches(texts_of(batch["text"]))
            entries = len(aligner.good) or 1
            doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
            once = pd.unique(doc * entries + slots)
            at, many = _taken(aligner.link_start, once % entries)
            number, found = pd.factorize(aligner.pairs[at])
            in_doc = pd.unique(np.repeat(once // entries, many) * (len(found) or 1) + number)
            added = pd.Series(np.append(documents, np.bincount(in_doc % (len(found) or 1), minlength=len(found))), np.append(pairs, found))
            added = added.groupby(level=0).sum()
            pairs, documents = added.index.to_numpy(np.int64), added.to_numpy(np.int64)
        yield pa.record_batch([pa.array(pairs), pa.array(documents)], ["pair", "documents"])

    return map_batches(docs.select(F.col(text).alias("text")), count, "pair bigint, documents bigint").groupBy("pair").agg(
        F.sum("documents").alias("documents")
    )


def score_alignments(
    docs: DataFrame, byte_level_file: str, pieces_file: str, id_column: str = "doc_id", text: str = "text", frequent: int = FREQUENT
) -> DataFrame:
    """How well do the tokens of each document match, going by how common its links are in all documents?

    Tokenizers and texts are as for align_tokens. Returns per row of docs: its id, n_a and n_b
    (tokens), n_groups, n_links, groups (the ids of each group, as `a1,a2|b1;a3|b2,b3`), and by
    the number of documents that hold a link's pair of ids: count_sum (over all links) and
    n_best (links whose pair is the most common one of its id of the first tokenizer; ties count).

    The counts of the most common pairs, at most `frequent`, are sent to every worker. Links of
    other pairs are joined to their counts, so the result is exact however many pairs there are.
    """
    spark = docs.sparkSession
    files = Path(byte_level_file).read_bytes(), Path(pieces_file).read_bytes()
    counts = storage.stored(count_links(docs, byte_level_file, pieces_file, text), "link_counts")
    first_id = F.shiftright("pair", 32)
    highest = counts.groupBy(first_id.alias("a")).agg(F.max("documents").alias("highest"))  # a row per id of the vocabulary
    counts = storage.stored(
        counts.withColumn("a", first_id).join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best")), "link_counts"
    )
    common = counts.orderBy(F.desc("documents"), "pair").limit(frequent).toArrow().sort_by("pair")
    held = spark.sparkContext.broadcast(
        (common["pair"].to_numpy(), common["documents"].to_numpy(), common["best"].to_numpy().astype(np.int64))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _counting_aligner(*files, held)
        for batch in sliced(batches):
            slots, first = aligner.stretches(texts_of(batch["text"]))
            bounds = first.tolist()
            entries = slots.tolist()
            groups = [b"".join([aligner.groups[s] for s in entries[i:j]])[:-1] for i, j in zip(bounds, bounds[1:])]
            rare = np.flatnonzero(aligner.unknown[slots])
            at, many = _taken(aligner.link_start, slots[rare])
            pairs = aligner.pairs[at]
            unknown = ~_find(held.value[0], pairs)[0]
            doc = np.repeat(np.searchsorted(first, rare, "right") - 1, many)[unknown]
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(first))), pa.int32()), pa.array(pairs[unknown]))
            numbers = (
                aligner.n_a[slots], aligner.n_b[slots], aligner.n_groups[slots], aligner.n_links[slots],
                aligner.n_best[slots], aligner.count_sum[slots],
            )
            yield pa.record_batch(
                [batch["row"], batch["id"], pa.array(groups, pa.binary()).cast(pa.string()), lists, *(pa.array(_sums(n, first), pa.int64()) for n in numbers)],
                ["row", "id", "groups", "rare", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"],
            )

    plain = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text).alias("text"))
    id_type = plain.schema["id"].dataType.simpleString()
    numbers = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint"
    scored = map_batches(plain, score, f"row bigint, id {id_type}, groups string, rare array<bigint>, {numbers}")
    if len(common) == frequent:  # there may be more pairs
        scored = storage.stored(scored, "alignments")
        rest = scored.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("n")).join(counts, "pair")
        rest = rest.groupBy("row").agg(F.sum(F.col("n") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("n") * F.col("documents")).alias("more_sum"))
        scored = scored.join(rest, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0))
        })
    return scored.select(F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
