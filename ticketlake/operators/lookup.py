"""Reference lookups from a large, skewed fact table into a dimension with a unique key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A value is hot when it holds at least this share of the fact rows; there can be
# at most 1 / HOT_SHARE such values, which bounds what is broadcast.
HOT_SHARE = 0.001


def frequent_values(
    df: DataFrame, column: Column | str, *, hot_share: float = HOT_SHARE
) -> DataFrame:
    """Values of `column` holding at least `hot_share` of the rows (so at most 1 / hot_share).

    One aggregation with map-side combine over a single column; use the raw
    export rather than a derived frame so that the pass stays a cheap scan.
    """
    c = F.col(column) if isinstance(column, str) else column
    total = df.select(F.count(F.lit(1))).scalar()
    return (
        df.groupBy(F.coalesce(c, F.lit("")).alias("_hot_value"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= F.lit(hot_share) * total)
        .select("_hot_value")
    )


def lookup(
    fact: DataFrame,
    column: str,
    dim: DataFrame,
    key_column: str,
    spread_by: Sequence[str],
    *,
    out: str | None = None,
    take: Sequence[str] = (),
    hot_values: DataFrame | None = None,
    hot_share: float = HOT_SHARE,
) -> DataFrame:
    """Left-join `dim` on fact[column] == dim[key_column], keeping every fact row.

    Adds `out` (the fact value when it is a key of `dim`, else null) and the dim
    columns named in `take` (null when unknown). `dim[key_column]` must be unique.

    Exported references are heavily skewed (one monitoring account, blank asset
    tags), so a plain shuffle join would send a third of the rows to one task.
    Hot values (from `hot_values`, a one-column frame `_hot_value` from
    frequent_values, by default computed over `fact`; at most 1 / hot_share of
    them) are resolved once against `dim` and broadcast; their rows then take a
    spread join key derived from `spread_by` that matches nothing, so they
    scatter evenly over the shuffle. All other rows take the ordinary shuffle
    join, which adaptive execution may still turn into a broadcast when the
    dimension proves small at run time. The hot set only balances the work:
    any value, hot or not, is resolved exactly.
    """
    out = out or column
    take = list(take)
    d = dim.select(
        F.col(key_column).alias("_key"),
        F.lit(False).alias("_key_hot"),
        *[F.col(c).alias(f"_d_{c}") for c in take],
    )
    if hot_values is None:
        hot_values = frequent_values(fact, column, hot_share=hot_share)
    hot = (
        hot_values.join(d, F.col("_hot_value") == F.col("_key"), "left")
        .select(
            "_hot_value",
            F.col("_key").isNotNull().alias("_hot_known"),
            *[F.col(f"_d_{c}").alias(f"_h_{c}") for c in take],
        )
    )
    tagged = fact.join(F.broadcast(hot), F.col(column) == F.col("_hot_value"), "left")
    is_hot = F.col("_hot_value").isNotNull()
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in spread_by]).cast("string"))
    tagged = tagged.withColumns(
        {
            "_join_value": F.when(is_hot, spread).otherwise(F.col(column)),
            "_join_hot": is_hot,
        }
    )
    joined = tagged.join(
        d,
        (F.col("_join_value") == F.col("_key")) & (F.col("_join_hot") == F.col("_key_hot")),
        "left",
    )
    known = F.when(is_hot, F.col("_hot_known")).otherwise(F.col("_key").isNotNull())
    added = {out: F.when(known, F.col(column))}
    for c in take:
        added[c] = F.when(is_hot, F.col(f"_h_{c}")).otherwise(F.col(f"_d_{c}"))
    result = joined.withColumns(added)
    helper = ["_hot_value", "_hot_known", "_join_value", "_join_hot", "_key", "_key_hot"]
    helper += [f"_h_{c}" for c in take] + [f"_d_{c}" for c in take]
    return result.drop(*helper)


def keep_known(
    fact: DataFrame,
    column: str,
    keys: DataFrame,
    key_column: str,
    spread_by: Sequence[str],
    *,
    out: str | None = None,
    hot_values: DataFrame | None = None,
) -> DataFrame:
    """Set `out` to `column` where it is a key of `keys`, else to null; keep every row."""
    return lookup(fact, column, keys, key_column, spread_by, out=out, hot_values=hot_values)
