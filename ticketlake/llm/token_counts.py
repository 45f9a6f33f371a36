"""Token counts of whole texts, with a lasting cache of counts by content.

A text's key is the SHA-256 digest of its normalised content; a tokenizer's version
is the digest of its definition. The distinct contents of a table are joined to the
counts stored for that version, the rest are encoded once each and appended to the
cache, and every document takes its count from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.encoding import WordEncoder, encoder
from ticketlake.llm.words import map_batches, sliced, texts_of
from ticketlake.plans import storage

CACHE_SCHEMA = "digest binary, n_tokens bigint"


def content_digest(text: Column) -> Column:
    """Digest of a text whose runs of white space count as one space. Null is like empty."""
    words = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(F.btrim(words), 256))


def token_counts(
    docs: DataFrame, tokenizer_file: str, cache_dir: str, limit: int = 2048, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row of docs: its id, n_bytes (UTF-8), n_tokens and over_limit (more than limit tokens).

    tokenizer_file: a `tokenizers` file on the driver, of a tokenizer that drops white
    space. No special tokens are added; special strings inside a text are handled as the
    tokenizer does by default. cache_dir: shared storage that later calls may use again.

    Null and empty texts have 0 bytes and 0 tokens. Repeated rows and null ids each keep
    their row. Other columns of docs are ignored, whatever their names.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_bytes()
    cache = storage.join(cache_dir, f"tokenizer={sha256(definition).hexdigest()}")
    keyed = docs.select(
        F.col(id_column), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), content_digest(F.col(text)).alias("digest"), F.col(text).alias("text")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = encoder(WordEncoder, definition)
        for batch in sliced(batches):
            stored = batch["n_tokens"]
            counted = pa.array(counter.count(texts_of(batch["text"])), pa.int64())
            yield pa.record_batch(
                [batch["digest"], pc.coalesce(stored, counted), pc.is_null(stored)], ["digest", "n_tokens", "is_new"]
            )

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)  # so that it can be read
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    distinct = keyed.groupBy("digest").agg(F.first("text").alias("text")).join(stored, "digest", "left")
    counts_dir = storage.new_run_dir(spark, "token_counts")
    missing = F.when(F.col("n_tokens").isNull(), F.col("text")).alias("text")
    map_batches(
        distinct.select("digest", "n_tokens", missing), encode, CACHE_SCHEMA + ", is_new boolean"
    ).write.parquet(counts_dir)
    counts = spark.read.schema(CACHE_SCHEMA + ", is_new boolean").parquet(counts_dir)
    counts.where("is_new").select("digest", "n_tokens").write.mode("append").parquet(cache)

    return keyed.join(counts, "digest", "left").select(
        F.col(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
