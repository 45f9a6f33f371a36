"""Quality classifier by importance resampling.

Two generative models of hashed n-grams, one of texts labelled good and one of raw
text, give each document a log importance weight: how much likelier its n-grams are in
good text. Raw text is all documents, with each text counted once however many copies it
has. Gumbel noise is added to the weights and the k largest kept, which samples k documents
without replacement in proportion to their weights. k is the number of documents that weigh
no less than good ones that the models have not seen as such.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.words import (
    LOWER, WORD_BYTE, Texts, find_words, hash_ranges, map_batches, sliced, text_udf, texts_of,
)
from ticketlake.plans import storage

BUCKETS = 1 << 18
#: One in so many good documents is held out of the target model, chosen by a hash of its id.
HELD_OUT = 8
#: Share of held-out good documents that may weigh less than what is kept.
OUTLIERS = 0.03
#: Expected occurrences added to both models, so that rare n-grams say little.
PRIOR = 3.0
#: Standard deviations by which a count in good text may fall short by chance.
CHANCE = 3.0

#: Power of the importance weights: the higher, the less is left to the noise.
SHARPNESS = 4.0

LETTER = np.zeros(256, bool)
LETTER[48:58] = LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True


def ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams in some texts, and the document of each; once per document.

    They are words without regard to ASCII case, runs of signs, and one more that says
    how much of a text of this length is repetition.
    """
    low = Texts(LOWER[texts.data], texts.bounds)
    letter = LETTER[low.data]
    words, signs = find_words(low, letter), find_words(low, WORD_BYTE[low.data] & ~letter)
    word_hash, sign_hash = (hash_ranges(low.data, x.start, x.end) for x in (words, signs))
    doc = np.concatenate([words.doc, signs.doc])
    hashed = (np.concatenate([word_hash, sign_hash]) >> np.uint64(20)) % np.uint64(BUCKETS - 1024)
    found = pd.unique(doc * BUCKETS + hashed.astype(np.int64))
    size, distinct = (np.bincount(d, minlength=len(texts)) for d in (doc, found // BUCKETS))
    some = np.flatnonzero(size)
    variety = BUCKETS - 1024 + 32 * (10 * distinct[some] // size[some]) + np.log2(size[some]).astype(np.int64)
    return np.concatenate([found % BUCKETS, variety]), np.concatenate([found // BUCKETS, some])


def judged(labels: DataFrame, id_column: str) -> DataFrame:
    """The id of each labelled document, and whether it is good.

    Good is quality 1 and not toxic, in every label of the document; labels with a null are left out.
    """
    return labels.dropna(subset=[id_column, "quality", "toxic"]).groupBy(F.col(id_column).alias("id")).agg(
        ((F.min("quality") == 1) & (F.max("toxic") == 0)).alias("good")
    )


def with_labels(docs: DataFrame, labels: DataFrame, id_column: str, text: str) -> DataFrame:
    """The id and text of docs, whether each is a good one for the target model or held out, and its text's copies."""
    good = judged(labels, id_column).where("good").select(F.col("id").alias("good_id"), (F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0).alias("out"))
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("key"))
    copied = source.groupBy(F.col("key").alias("copied")).agg(F.count("*").alias("n")).where("n > 1")
    joined = source.join(F.broadcast(good), F.col("id") == F.col("good_id"), "left").join(F.broadcast(copied), F.col("key") == F.col("copied"), "left")
    return joined.select("id", "text", F.coalesce(~F.col("out"), F.lit(False)).alias("target"), F.coalesce("out", F.lit(False)).alias("held_out"), F.coalesce("n", F.lit(1)).alias("copies"))


def log_ratios(source: DataFrame) -> np.ndarray:
    """Log of target over raw probability, per bucket, from text, target and copies of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
        for batch in sliced(batches):
            found, doc = ngrams(texts_of(batch["text"]))
            share = 1 / batch["copies"].to_numpy()
            raw += np.bincount(found, share[doc], BUCKETS)
            target += np.bincount(found, (share * batch["target"].to_numpy(zero_copy_only=False))[doc], BUCKETS)
        some = np.flatnonzero(raw)
        yield pa.record_batch([pa.array(some), pa.array(raw[some]), pa.array(target[some])], ["bucket", "raw", "target"])

    counts = map_batches(source.select("text", "target", "copies"), count, "bucket bigint, raw double, target double").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target")
    )
    table = counts.toArrow()  # at most one row per bucket
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[table["bucket"].to_numpy()], target[table["bucket"].to_numpy()] = table["raw"].to_numpy(), table["target"].to_numpy()
    if not target.sum():
        return np.zeros(BUCKETS)
    # Chance may explain a shortfall in good text, and bad text makes all else look better there:
    # only what is surely rarer in good text speaks, against a document.
    likely = target + CHANCE * np.sqrt(target + 1) + PRIOR
    return np.minimum(np.log(likely / (raw * (target.sum() / raw.sum()) + PRIOR)), 0.0)


def log_weight(ratios: np.ndarray, text: Column) -> Column:
    """The log importance weight of each text; 0 for a null or empty one."""
    ratios = (SHARPNESS * ratios).astype(np.float32)

    def weigh(texts: Texts) -> np.ndarray:
        found, doc = ngrams(texts)
        return np.bincount(doc, ratios[found], minlength=len(texts))

    return text_udf(weigh, pa.float64(), "double")(text)


def gumbel(seed: int, *columns: Column) -> Column:
    """Gumbel noise that depends on the columns' values only, so that a lost task repeats it."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    return -F.log(-F.log(uniform))


def resample(
    docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 7, id_column: str = "doc_id", text: str = "text"
) -> tuple[DataFrame, Column]:
    """Score documents and choose the share of them to keep.

    Returns a table of each row's id, log_weight and kept, and a condition that keeps the
    same rows of docs itself. share: the part to keep; by default the part of all
    documents that weigh no less than nearly all held-out good ones. The k-th largest key comes from a quantile sketch, exact to
    one row in 100,000.

    labels: the id, quality (1 is good) and toxic (1 is toxic) of some documents. Without
    labels, all documents are kept. Null and empty texts have weight 0, repeated rows and
    rows with a null id are scored like others; equal rows share their fate. Other columns
    are ignored.
    """
    source = with_labels(docs, labels, id_column, text)
    ratios = log_ratios(source)
    weight, noise = log_weight(ratios, F.col(text)), gumbel(seed, F.col(id_column))
    stored = storage.new_run_dir(docs.sparkSession, "quality_weights")
    source.select("id", log_weight(ratios, F.col("text")).alias("log_weight"), gumbel(seed, F.col("id")).alias("noise"), "held_out").write.parquet(stored)
    scored = docs.sparkSession.read.parquet(stored)
    if share is None:
        lightest = scored.where("held_out").agg(F.percentile_approx("log_weight", OUTLIERS, 100_000)).first()[0]
        share = 1.0 if lightest is None else scored.agg(F.avg((F.col("log_weight") >= lightest).cast("double"))).first()[0]
    key = F.col("log_weight") + F.col("noise")
    least = scored.agg(F.percentile_approx(key, 1.0 - share, 100_000)).first()[0] if share < 1 else None
    floor = F.lit(float("-inf") if least is None else least)
    return scored.select(F.col("id").alias(id_column), "log_weight", (key >= floor).alias("kept")), weight + noise >= floor
