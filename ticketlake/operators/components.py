"""Connected components of a graph that is given by its edges.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond": each links neighbours to the smallest node among them, so a
chain shortens by a factor per round instead of one edge per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.plans import storage


def _linked_to_least(edges: DataFrame) -> DataFrame:
    """Link every neighbour v of u, and u itself, to the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("of"), F.least("u", "m").alias("m"))
    return edges.join(least, F.col("u") == F.col("of")).select("u", "v", "m")


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """(node, component) for every node with an edge to another; component is its least node.

    edges: two columns of one ordered type, in any direction, repeats allowed. Nulls and
    loops are ignored. Each round is written to the shared folder, which cuts its lineage.
    """
    spark = edges.sparkSession
    folder = storage.new_run_dir(spark, job)
    a, b = edges.columns
    now = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u != v")
    now = now.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before, number = None, 0
    while True:
        both = now.unionAll(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _linked_to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _linked_to_least(large)
        small = small.select("u", F.col("m").alias("v")).unionAll(small.select(F.col("v").alias("u"), F.col("m").alias("v")))
        path = storage.join(folder, f"round={number}")
        small.where("u != v").distinct().write.parquet(path)
        now = spark.read.parquet(path)
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before, number = state, number + 1
