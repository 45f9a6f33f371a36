"""Ranks and running totals over a whole table in a global order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.plans import storage


def ranked(df: DataFrame, order: list[Column], totals: Mapping[str, str] | None = None) -> DataFrame:
    """Add `rank` (1, 2, ... in the given order) and running totals (new column: column to add up).

    A window over the whole table would put it into one task. Instead the rows are dealt out
    in ranges of the order and stored, ranked within their range, and moved on by the counts and
    totals of the ranges before, of which there is one row each. order must tell all rows
    apart. Nulls add nothing; a running total is 0 before the first value.
    """
    totals = dict(totals or {})
    sums = {name: F.coalesce(F.sum(column), F.lit(0)) for name, column in totals.items()}
    ranges = storage.stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranked")
    per_range = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), *[s.alias(f"_sum_{name}") for name, s in sums.items()])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = per_range.select(
        "_range",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before{c}") for c in per_range.columns[1:]],
    )
    within = Window.partitionBy("_range").orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ranges.withColumns(
        {"rank": F.row_number().over(within).cast("long")} | {name: F.coalesce(F.sum(column).over(upto), F.lit(0)) for name, column in totals.items()}
    )
    moved = {"rank": F.col("rank") + F.col("_before_rows")} | {name: F.col(name) + F.col(f"_before_sum_{name}") for name in totals}
    return numbered.join(F.broadcast(before), "_range").withColumns(moved).select(*df.columns, "rank", *totals)
