"""Keep-first deduplication in export order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "src_line") -> DataFrame:
    """Keep, per key, the row that came first in the export (smallest `order`).

    Planned as row_number() = 1, which Spark executes with a partial group limit
    before the shuffle: every task ships at most one row per key, so a key
    repeated across a third of the input costs no more than any other.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_first", F.row_number().over(w)).filter("_first = 1").drop("_first")


def first_lines(df: DataFrame, keys: Sequence[str], order: str = "src_line") -> DataFrame:
    """Per key, the smallest `order` value: the id of the line keep_first keeps."""
    return df.groupBy(*keys).agg(F.min(order).alias(order))
