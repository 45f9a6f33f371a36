"""From raw documents to packed training sequences.

run() applies STAGES in order to the documents of a folder. Each stage is written as Parquet
and read again before the next, so a lost executor repeats no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm import decontamination, jobs, near_copies, quality_sampling, repeated_passages
from ticketlake.plans import storage


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Equal texts are judged alike."""
    _, kept = quality_sampling.resample(docs, jobs.table(spark, folder, "labels"))
    return docs.where(kept)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop near copies: 80 % of five-word shingles in common, one document of each group stays.

    That is the one with the smallest id. Texts without words are no copies, and rows that share an id
    stay or go together; rows without an id stay.
    """
    groups = near_copies.near_copies(docs, percent=80, words=5)
    copies = groups.where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occurred earlier; drop documents of which nothing is left.

    Null and empty texts have nothing to cut and stay. Rows that are equal, id included, stay.
    """
    cut = repeated_passages.remove_repeats(docs, whole_characters=True, out="_passages")
    changed = F.col("_passages.n_removed") > 0
    text = F.when(changed, F.col("_passages.kept").cast("string")).otherwise(F.col("text"))
    return (
        cut.where(~changed | (F.octet_length("_passages.kept") > 0))
        .withColumns({"text": text, "n_chars": F.when(changed, F.char_length(text).cast("long")).otherwise(F.col("n_chars"))})
        .select(docs.columns)
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts contain none."""
    return docs.where(~decontamination.leaks(jobs.table(spark, folder, "benchmark"), F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and give every piece its place in sequences of 2048 tokens."""
    return jobs.packed(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", remove_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = jobs.table(spark, folder, "documents")
    results = storage.new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = storage.join(results, f"stage={number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
