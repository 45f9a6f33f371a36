"""Token ids of many whole texts, encoding each distinct stretch of text once per worker.

Tokenizers that split text at white space give a text the ids of its stretches,
one after the other. Words follow Zipf's law, so most stretches repeat and an
encoder that remembers them does a small part of the work.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd

from ticketlake.llm.words import WHITE, Texts, find_words, hash_ranges, kept

#: Remembered stretches per worker; beyond it the memory starts afresh, which bounds it.
REMEMBERED = 1_000_000
#: Stretches that are encoded as one text.
TOGETHER = 2_000


class StretchEncoder:
    """Remembers the ids of stretches; subclasses find the stretches and encode new ones."""

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # in order of hashes
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def stretches(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each stretch, and the first stretch of each document."""
        raise NotImplementedError

    def encode_new(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Their ids one after the other, and the number of ids of each."""
        raise NotImplementedError

    def _slots_of(self, texts: Texts, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The remembered entry of each stretch."""
        which, distinct = pd.factorize(hash_ranges(texts.data, start, end))
        if len(self.slots) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        slots = np.full(len(distinct), -1, np.int64)
        known = np.flatnonzero(at < len(self.hashes))
        known = known[self.hashes[at[known]] == distinct[known]]
        slots[known] = self.slots[at[known]]
        new = np.flatnonzero(slots < 0)
        if len(new):
            example = np.zeros(len(distinct), np.int64)
            example[which] = np.arange(len(which))
            raw = texts.data.tobytes()
            ids, sizes = self.encode_new(
                [raw[s:e] for s, e in zip(start[example[new]].tolist(), end[example[new]].tolist())]
            )
            slots[new] = len(self.slots) + np.arange(len(new))
            order = new[np.argsort(distinct[new])]
            self.hashes = np.insert(self.hashes, at[order], distinct[order])
            self.slots = np.insert(self.slots, at[order], slots[order])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        return slots[which]

    def count(self, texts: Texts) -> np.ndarray:
        """Tokens of each document."""
        start, end, first = self.stretches(texts)
        slots = self._slots_of(texts, start, end)
        total = np.concatenate([[0], np.cumsum(self.ends[slots + 1] - self.ends[slots])])
        return total[first[1:]] - total[first[:-1]]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and where each document's begin (and the last one's end)."""
        start, end, first = self.stretches(texts)
        slots = self._slots_of(texts, start, end)
        sizes = self.ends[slots + 1] - self.ends[slots]
        total = np.concatenate([[0], np.cumsum(sizes)])
        where = np.arange(total[-1]) + np.repeat(self.ends[slots] - total[:-1], sizes)
        return self.ids[where], total[first]


class WordEncoder(StretchEncoder):
    """For a `tokenizers` file whose tokenizer drops all white space: a stretch is a word.

    Special strings inside a text are handled as the tokenizer does by default.
    """

    #: Stands between words that are encoded together; always a token of its own.
    BETWEEN = "0"

    def __init__(self, definition: bytes):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        (self.between,) = self._ids([self.BETWEEN])[0]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def stretches(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = find_words(texts)
        return words.start, words.end, words.first

    def encode_new(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = [s.decode() for s in stretches]
        alone = [i for i, w in enumerate(words) if self.BETWEEN in w]
        found: list[np.ndarray] = []
        sizes = np.zeros(len(words), np.int64)
        rest = np.setdiff1d(np.arange(len(words)), alone, assume_unique=True).tolist()
        parts = [rest[i : i + TOGETHER] for i in range(0, len(rest), TOGETHER)]
        glue = f" {self.BETWEEN} "
        for part, ids in zip(parts, self._ids([glue.join(words[i] for i in p) + glue for p in parts])):
            ids = np.array(ids, np.uint32)
            stops = np.flatnonzero(ids == self.between)
            sizes[part] = np.diff(stops, prepend=-1) - 1
            found.append(ids[ids != self.between])
        for i, ids in zip(alone, self._ids([words[i] for i in alone])):
            sizes[i] = len(ids)
            found.append(np.array(ids, np.uint32))
        order = np.array(rest + alone, np.int64)  # as found lists them; put back in the order of stretches
        begins = np.zeros(len(words), np.int64)
        begins[order] = np.cumsum(sizes[order]) - sizes[order]
        total = np.cumsum(sizes)
        where = np.arange(total[-1]) + np.repeat(begins - (total - sizes), sizes)
        return np.concatenate(found)[where], sizes


class ByteEncoder(StretchEncoder):
    """For a byte-level BPE in a `tokenizers` file: a stretch is a word with the white space before it.

    The merges are applied by tiktoken, which gives the same ids as `tokenizers`
    several times faster. Special strings inside a text become their special tokens,
    the default of `tokenizers`.
    """

    SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, definition: bytes):
        super().__init__()
        import tiktoken

        file = json.loads(definition)
        kind = file["pre_tokenizer"]
        if file["model"]["type"] != "BPE" or file["normalizer"] or kind != kind | {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            raise ValueError("not a plain byte-level BPE tokenizer")
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in t): i for t, i in file["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = set(special)
        self.bytes_of = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.bytes_of[i] = len(token)

    def stretches(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = texts.data
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        # White space after printable ASCII, or after a two-byte letter, begins a stretch.
        # After other characters (some are white space themselves) the stretch just goes on.
        plain = (data > 32) & (data < 127)
        plain[1:] |= (data[1:] >= 128) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        begins = np.zeros(len(data), bool)
        begins[1:] = WHITE[data[1:]] & plain[:-1]
        begins[texts.bounds[:-1][texts.bounds[:-1] < texts.bounds[1:]]] = True
        start = np.flatnonzero(begins)
        return start, np.append(start[1:], len(data)), np.searchsorted(start, texts.bounds)

    def encode_new(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # One after the other they split as they do alone if each begins with white space
        # and ends with a plain character; the rest are encoded one by one.
        together, alone = [], []
        for i, s in enumerate(stretches):
            (together if s[0] in b" \n\t" and 32 < s[-1] < 127 else alone).append(i)
        groups = [together[i : i + TOGETHER] for i in range(0, len(together), TOGETHER)] + [[i] for i in alone]
        lengths = np.fromiter(map(len, stretches), np.int64, len(stretches))
        sizes, begins = np.zeros(len(stretches), np.int64), np.zeros(len(stretches), np.int64)
        found, done = [], 0
        for group in groups:
            ids = np.array(
                self.encoding.encode(b"".join([stretches[i] for i in group]).decode(), allowed_special=self.special, disallowed_special=()),
                np.int64,
            )
            stops = np.searchsorted(np.cumsum(self.bytes_of[ids]), np.cumsum(lengths[group])) + 1
            sizes[group] = np.diff(stops, prepend=0)
            begins[group] = done + stops - sizes[group]
            found.append(ids)
            done += len(ids)
        total = np.cumsum(sizes)
        where = np.arange(total[-1]) + np.repeat(begins - (total - sizes), sizes)
        return np.concatenate(found)[where], sizes


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def encoder(kind: type[StretchEncoder], definition: bytes) -> StretchEncoder:
    """One encoder per worker process, so that later tasks find what earlier ones encoded."""
    return kept(kind, definition)
