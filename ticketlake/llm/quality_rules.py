"""Quality rules whose thresholds adapt to each language and source.

Each text is measured once. Quantile sketches of the measures, merged per language
and source, give the fence beyond which a value is unusual there; the documents are
then joined to the fences of their group and filtered. A fixed base rule for texts
that are too short or repeat themselves goes first and does not feed the sketches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.words import (
    WORD_BYTE, Texts, Words, find_words, hash_ranges, hash_windows, map_batches, mix, per_document, sliced, texts_of, whole_windows,
)
from ticketlake.plans import storage

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
WINDOW = 5

#: Measures per document, with the least distance from the upper quartile that is unusual anywhere.
FENCED = {"symbols_per_word": 0.1, "dup_line_share": 0.3, "chars_per_word": 1.0}
#: Texts with fewer words don't tell how long their words usually are.
ENOUGH_WORDS = 50
#: Interquartile ranges between the upper quartile and the fence.
REACH = 5.0
ACCURACY = 1000


def _per_text(flags: np.ndarray, texts: Texts) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[texts.bounds[1:]] - total[texts.bounds[:-1]]


def _later_equal_lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word per document, and those equal to an earlier line of their document."""
    if not len(texts.data):
        return np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    starts = np.union1d(np.flatnonzero(texts.data == 10) + 1, texts.bounds[:-1])
    starts = starts[starts < len(texts.data)]
    ends = np.append(starts[1:], len(texts.data))
    ends = ends - (texts.data[ends - 1] == 10)
    some = np.searchsorted(words.start, starts) < np.searchsorted(words.start, ends)
    starts, ends = starts[some], ends[some]
    doc = np.searchsorted(texts.bounds, starts, "right") - 1
    again = pd.Series(mix(hash_ranges(texts.data, starts, ends) + doc.astype(np.uint64))).duplicated().to_numpy()
    return np.bincount(doc, minlength=len(texts)), np.bincount(doc[again], minlength=len(texts))


def _words_in_repeated_windows(texts: Texts, words: Words) -> np.ndarray:
    windows = hash_windows(hash_ranges(texts.data, words.start, words.end), WINDOW)
    inside = np.flatnonzero(whole_windows(words, WINDOW))
    keys = pd.Series(mix(windows[inside] + words.doc[inside].astype(np.uint64)))
    repeated = inside[keys.duplicated(keep=False).to_numpy()]
    depth = np.zeros(len(words.start) + 1, np.int64)
    depth[repeated] += 1
    depth[repeated + WINDOW] -= 1  # windows start at different words, so no index repeats
    return per_document(np.cumsum(depth[:-1]) > 0, words)


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The base measures of each text."""
    words = find_words(texts)
    n_lines, n_dup_lines = _later_equal_lines(texts, words)
    return {
        "n_words": np.diff(words.first),
        "word_chars": _per_text(WORD_BYTE[texts.data] & ((texts.data & 0xC0) != 0x80), texts),
        "n_symbols": _per_text(SYMBOLS[texts.data], texts),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _words_in_repeated_windows(texts, words),
        "n_lines": n_lines,
    }


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Per row of docs: its id and measures, base_failed, kept, its groups and failed_rule.

    Words are runs of bytes other than ASCII white space; word_chars counts their code
    points, n_dup_lines the lines with a word that equal an earlier line, n_repeat_words
    the words in 5-word windows that occur twice or more in the text. base_failed: fewer
    than 10 words, or over 20 % of them in repeated windows. failed_rule names the first
    adaptive rule that a text breaks, if any: more symbols per word, a larger share of repeated
    lines or longer words than is usual for its groups.

    Null and empty texts have no words and fail the base rule. A null language or source
    is a group like others. Repeated rows and null ids keep their rows. Columns of docs
    other than those named are ignored.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
    keys = [f"group_{i}" for i in range(len(groups))]
    source = docs.select(F.col(id_column).alias("id"), *(F.col(g).alias(k) for g, k in zip(groups, keys)), F.col(text).alias("text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = measure(texts_of(batch["text"]))
            yield pa.record_batch([*batch.columns[:-1], *(pa.array(found[n], pa.int64()) for n in names)], ["id", *keys, *names])

    stored = storage.new_run_dir(docs.sparkSession, "quality_rules")
    schema = source.drop("text").schema.simpleString()[7:-1].replace(":", " ")
    map_batches(source, measured, schema + "".join(f", {n} bigint" for n in names)).write.parquet(stored)
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = docs.sparkSession.read.parquet(stored).select(
        "*",
        base_failed.alias("base_failed"),
        (F.col("n_symbols") / F.greatest("n_words", F.lit(1))).alias("symbols_per_word"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_share"),
        F.when(F.col("n_words") >= ENOUGH_WORDS, F.col("word_chars") / F.col("n_words")).alias("chars_per_word"),
    )

    sketches = rows.where(~F.col("base_failed")).groupBy(*(F.col(k).alias(f"of_{k}") for k in keys)).agg(
        *(F.percentile_approx(m, [0.25, 0.75], ACCURACY).alias(f"q_{m}") for m in FENCED)
    )
    fences = sketches.select(
        *(f"of_{k}" for k in keys),
        *(
            (F.col(f"q_{m}")[1] + F.greatest(REACH * (F.col(f"q_{m}")[1] - F.col(f"q_{m}")[0]), F.lit(least))).alias(f"max_{m}")
            for m, least in FENCED.items()
        ),
    )
    same_group = F.lit(True)
    for k in keys:
        same_group &= F.col(k).eqNullSafe(F.col(f"of_{k}"))
    failed_rule = F.coalesce(*(F.when(F.col(m) > F.col(f"max_{m}"), m) for m in FENCED))
    return rows.join(fences, same_group, "left").select(
        F.col("id").alias(id_column),
        *names[:-1],
        "base_failed",
        (~F.col("base_failed") & failed_rule.isNull()).alias("kept"),
        *(F.col(k).alias(g) for g, k in zip(groups, keys)),
        failed_rule.alias("failed_rule"),
    )
