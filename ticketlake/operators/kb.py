"""Knowledge-base articles and their keyword bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import text, ustrip
from ticketlake.operators.dedup import keep_first


def kb_articles(kb_raw: DataFrame) -> DataFrame:
    """One row per exported article: tags joined with ',' exactly as given; missing parts ''.

    Keeps src_line; repeated ids are kept here and quarantined at publish time.
    """
    return kb_raw.select(
        "src_line",
        "kb_id",
        "title",
        text("category").alias("category"),
        F.coalesce(F.array_join(F.col("keywords"), ",", ""), F.lit("")).alias("keywords"),
        text("body").alias("body"),
    )


def loadable_kb_articles(articles: DataFrame) -> DataFrame:
    """Articles that can be published: the first row per kb_id, with an id and a title."""
    first = keep_first(articles, ["kb_id"])
    return first.filter(
        F.col("kb_id").isNotNull() & (F.col("kb_id") != "") & F.col("title").isNotNull()
    )


def kb_keywords(kb_raw: DataFrame) -> DataFrame:
    """Distinct (kb_id, tag) with tags trimmed and lower-cased; blank and unknown tags stay."""
    tags = kb_raw.select("kb_id", F.explode(F.col("keywords")).alias("tag"))
    return tags.select("kb_id", F.lower(ustrip("tag")).alias("keyword")).distinct()


def kb_rejects(kb_raw: DataFrame) -> DataFrame:
    """Article rows that are not published, with the reason."""
    first = kb_raw.groupBy("kb_id").agg(F.min("src_line").alias("_first"))
    # join on the (kb_id, src_line) pair so that a hot id does not land in one task
    r = kb_raw.alias("k").join(
        first.alias("f"),
        (F.col("k.src_line") == F.col("f._first")) & F.col("k.kb_id").eqNullSafe(F.col("f.kb_id")),
        "left",
    )
    reason = (
        F.when(F.col("k.kb_id").isNull() | (F.col("k.kb_id") == ""), "missing_id")
        .when(F.col("k.title").isNull(), "missing_title")
        .when(F.col("f._first").isNull(), "duplicate_id")
    )
    return (
        r.select(F.col("k.src_line").alias("src_line"), F.col("k.kb_id").alias("kb_id"), reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
