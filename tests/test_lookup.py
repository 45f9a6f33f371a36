"""The skew-aware lookup equals a plain left join, hot values included."""

from pyspark.sql import functions as F

from ticketlake.operators.lookup import frequent_values, lookup


def test_lookup_with_hot_keys_matches_a_plain_left_join(spark):
    # Made-up fact rows: '' holds 40% of rows, 'hot' 25%, the rest spread out,
    # plus values missing from the dimension.
    fact = spark.range(20000).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 5 < 2, F.lit(""))
        .when(F.col("id") % 4 == 2, F.lit("hot"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string")))
        .alias("ref"),
    )
    dim = spark.createDataFrame(
        [("", "blank"), ("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(0, 997, 2)],
        "key string, attr string",
    )
    hot = frequent_values(fact, "ref", hot_share=0.01)
    assert {r[0] for r in hot.collect()} >= {"", "hot"}
    got = lookup(fact, "ref", dim, "key", ["row_id"], out="known", take=["attr"], hot_values=hot)
    plain = fact.join(dim, fact.ref == dim.key, "left").select(
        "row_id", "ref", F.col("key").alias("known"), "attr"
    )
    cols = ["row_id", "ref", "known", "attr"]
    assert got.select(*cols).exceptAll(plain).count() == 0
    assert plain.exceptAll(got.select(*cols)).count() == 0
    assert got.count() == 20000
