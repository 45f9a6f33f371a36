"""Pattern finding: incident bursts, near-duplicate tickets, identity groups, forecasts.

Each is written so that no single key's rows must meet in one task: bursts are
sessionised per keyword and hour bucket and stitched across buckets through
small per-bucket summaries; near duplicates meet only through rare prefix
words of their word sets; identity groups converge by iterated min-label
propagation whose lineage is cut every round.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import day_of, micros_between, text
from ticketlake.operators.lookup import frequent_values, keep_known, lookup
from ticketlake.plans import storage
from ticketlake.plans.tables import CleanTables

_EPOCH = "1970-01-01 00:00:00"
#: Words that count as common when near duplicates are looked for. It decides how much is compared, not the result.
COMMON_WORDS = 1000


def _seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp, without any zone step."""
    return F.floor(micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), ts) / 1_000_000)


# ---------------------------------------------------------------- incident bursts


def incident_bursts(
    t: CleanTables,
    gap_minutes: int = 60,
    min_tickets: int = 5,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Runs of tickets on one keyword with at most `gap_minutes` between consecutive openings.

    Tickets are ordered only within (keyword, hour bucket) partitions. Each
    bucket's first ticket takes its predecessor from the last ticket of the
    nearest earlier non-empty bucket, and tickets before a bucket's first burst
    start inherit the latest start of earlier buckets; both come from windows
    over per-bucket summaries (one row per keyword and hour), never over tickets.
    The tickets' keywords are stored first: several steps read them, and finding
    them is most of the work.
    """
    gap = gap_minutes * 60
    tagged = storage.stored(t.kept_lines.select("ticket_id", "opened_at", "raw_reporter", "keywords"), "incident_bursts")
    ev = tagged.select(
        "ticket_id",
        "opened_at",
        "raw_reporter",
        F.explode("keywords").alias("keyword"),
    ).withColumn("_ts", _seconds(F.col("opened_at")))
    ev = ev.withColumn("_bucket", F.floor(F.col("_ts") / bucket_seconds))
    in_bucket = Window.partitionBy("keyword", "_bucket").orderBy("_ts", "ticket_id")
    ev = ev.withColumn("_prev", F.lag("_ts").over(in_bucket))

    per_bucket = ev.groupBy("keyword", "_bucket").agg(F.max("_ts").alias("_last"))
    buckets = Window.partitionBy("keyword").orderBy("_bucket")
    per_bucket = per_bucket.withColumn("_prev_bucket_last", F.lag("_last").over(buckets))
    ev = ev.join(per_bucket.select("keyword", "_bucket", "_prev_bucket_last"), ["keyword", "_bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    ev = ev.withColumn("_start", prev.isNull() | ((F.col("_ts") - prev) > gap))

    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_local_start", F.max(F.when(F.col("_start"), F.col("_ts"))).over(running))
    starts = ev.groupBy("keyword", "_bucket").agg(
        F.max(F.when(F.col("_start"), F.col("_ts"))).alias("_bucket_start")
    )
    earlier = buckets.rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carried", F.max("_bucket_start").over(earlier))
    ev = ev.join(starts.select("keyword", "_bucket", "_carried"), ["keyword", "_bucket"])
    ev = ev.withColumn("_burst", F.coalesce("_local_start", "_carried"))

    bursts = ev.groupBy("keyword", "_burst").agg(
        F.min("opened_at").alias("burst_start"),
        F.max("opened_at").alias("burst_end"),
        F.count(F.lit(1)).alias("ticket_count"),
    )
    known = t.users.select(F.col("user_id").alias("raw_reporter"))
    reporters = (
        ev.select("keyword", "_burst", "raw_reporter")
        .distinct()
        .join(known, "raw_reporter", "left_semi")
        .groupBy("keyword", "_burst")
        .agg(F.count(F.lit(1)).alias("reporters"))
    )
    return (
        bursts.filter(F.col("ticket_count") >= min_tickets)
        .join(reporters, ["keyword", "_burst"], "left")
        .select(
            "keyword",
            "burst_start",
            "burst_end",
            "ticket_count",
            F.coalesce("reporters", F.lit(0)).cast("long").alias("reporters"),
        )
    )


# ---------------------------------------------------------------- near duplicates


def description_words(description: Column) -> Column:
    """Distinct lower-cased words (runs of letters or digits) of a description."""
    runs = F.split(F.lower(text(description)), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(runs, lambda w: w != ""))


def near_duplicate_tickets(
    t: CleanTables, threshold: float = 0.8, window_hours: int = 24
) -> DataFrame:
    """Pairs of tickets by the same known reporter, opened within `window_hours`,
    whose description word sets have Jaccard similarity >= threshold.

    Exact prefix filtering: each ticket's words are ordered, common ones last. If two
    sets reach the threshold, one of the first |s| - ceil(2t/(1+t)*|s|) + 1 words of the
    smaller one is among the first |s| - ceil(t*|s|) + 1 words of the larger one. Tickets
    meet only on (reporter, such a word, span of days), and every candidate is verified
    with its exact similarity. What is shuffled are ids and single words; the word sets
    are only joined to the candidates.
    """
    window = window_hours * 3600
    span = max(4 * window, 1)
    known = keep_known(
        t.kept_lines, "raw_reporter", t.users, "user_id", ["ticket_id"],
        out="reporter_user_id", hot_values=t.hot_references[0],
    )
    base = storage.stored(
        known.filter(F.col("reporter_user_id").isNotNull())
        .select(
            "ticket_id",
            "reporter_user_id",
            _seconds(F.col("opened_at")).alias("_ts"),
            description_words(F.col("short_description")).alias("_words"),
        )
        .filter(F.size("_words") > 0),
        "near_duplicate_tickets",
    )
    counts = base.select(F.explode("_words").alias("_word")).groupBy("_word").count()
    common = [r["_word"] for r in counts.orderBy(F.desc("count"), "_word").limit(COMMON_WORDS).collect()]
    is_common = lambda w: w.isin(common)
    ordered = F.concat(
        F.sort_array(F.filter("_words", lambda w: ~is_common(w))), F.sort_array(F.filter("_words", is_common))
    )
    n = F.size("_words")
    least = lambda share: F.ceil(F.lit(share) * n - 1e-9).cast("int")

    def prefixes(share: float) -> DataFrame:
        return base.select(
            "ticket_id", "reporter_user_id", "_ts", n.alias("_n"), F.explode(F.slice(ordered, 1, n - least(share) + 1)).alias("_word")
        )

    bucket = lambda ts: F.floor(ts / span)
    ts = F.col("_ts")
    larger = prefixes(threshold).withColumn("_bucket", bucket(ts)).alias("a")
    near = F.array_distinct(F.array(bucket(ts - window), bucket(ts + window)))
    smaller = prefixes(2 * threshold / (1 + threshold)).withColumn("_bucket", F.explode(near)).alias("b")
    candidates = (
        larger.join(
            smaller,
            (F.col("a.reporter_user_id") == F.col("b.reporter_user_id"))
            & (F.col("a._word") == F.col("b._word"))
            & (F.col("a._bucket") == F.col("b._bucket"))
            & (F.struct("b._n", "b.ticket_id") < F.struct("a._n", "a.ticket_id"))
            & (F.abs(F.col("a._ts") - F.col("b._ts")) <= window),
        )
        .select(
            F.least("a.ticket_id", "b.ticket_id").alias("ticket_a"),
            F.greatest("a.ticket_id", "b.ticket_id").alias("ticket_b"),
            F.col("a.reporter_user_id").alias("reporter_user_id"),
        )
        .distinct()
    )
    wa = base.select(F.col("ticket_id").alias("ticket_a"), F.col("_words").alias("_wa"))
    wb = base.select(F.col("ticket_id").alias("ticket_b"), F.col("_words").alias("_wb"))
    shared = F.size(F.array_intersect("_wa", "_wb"))
    union = F.size(F.array_union("_wa", "_wb"))
    return (
        candidates.join(wa, "ticket_a")
        .join(wb, "ticket_b")
        .select("ticket_a", "ticket_b", "reporter_user_id", (shared / union).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


# ---------------------------------------------------------------- identity groups


def user_identity_groups(users_raw: DataFrame) -> DataFrame:
    """Connected components of user export lines linked by equal ids or equal emails.

    Min-label propagation over the line-key graph: each round every key takes
    the smallest label of its lines and every line the smallest label of its
    keys. Labels are checkpointed each round (cutting lineage, so a lost
    executor never replays earlier rounds); the loop runs until no label
    changes, which takes about as many rounds as the longest id/email chain.
    """
    from ticketlake.functions import ustrip

    lines = users_raw.select("src_line", "user_id", F.lower(ustrip("email")).alias("_email"))
    uid = text("user_id")
    edges = lines.select(
        "src_line",
        F.explode(
            F.array(
                F.when(uid != "", F.concat(F.lit("id:"), uid)),
                F.when(F.col("_email") != "", F.concat(F.lit("email:"), F.col("_email"))),
            )
        ).alias("key"),
    ).filter(F.col("key").isNotNull())
    edges = edges.checkpoint()
    hot_keys = frequent_values(edges, "key")
    labels = lines.select("src_line", F.col("src_line").alias("label")).checkpoint()
    while True:
        key_min = (
            edges.join(labels, "src_line")
            .groupBy("key")
            .agg(F.min("label").alias("key_label"))
        )
        spread = lookup(edges, "key", key_min, "key", ["src_line"], take=["key_label"], hot_values=hot_keys)
        best = spread.groupBy("src_line").agg(F.min("key_label").alias("_best"))
        new = (
            labels.join(best, "src_line", "left")
            .select("src_line", F.least("label", F.coalesce("_best", "label")).alias("label"))
            .checkpoint()
        )
        changed = new.join(labels.withColumnRenamed("label", "_old"), "src_line").filter(
            F.col("label") != F.col("_old")
        )
        labels = new
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    ids = (
        labels.join(lines.select("src_line", "user_id"), "src_line")
        .filter(F.col("user_id").isNotNull())
        .select("label", "user_id")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("distinct_ids"))
    )
    return (
        labels.join(sizes, "label")
        .join(ids, "label", "left")
        .select(
            "src_line",
            F.col("label").alias("group_id"),
            "group_size",
            F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
        )
    )


# ---------------------------------------------------------------- forecast


def ticket_volume_forecast(
    t: CleanTables, horizon_days: int = 28, half_life_weeks: float = 4.0
) -> DataFrame:
    """Daily ticket volume per category for the next `horizon_days` days.

    The forecast for a day is the weighted mean count of the same weekday over the whole
    history, days without tickets included; a week's weight halves every `half_life_weeks`.
    history_days is the number of days in that mean. Only daily counts per category are processed.
    """
    daily = t.kept_lines.groupBy("category_name", day_of("opened_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    span = t.kept_lines.agg(F.min(day_of("opened_at")).alias("start"), F.max(day_of("opened_at")).alias("end"))
    start, end = span.select("start").scalar(), span.select("end").scalar()
    each_day = F.expr("INTERVAL 1 DAY")
    weight = F.pow(F.lit(0.5), F.floor(F.date_diff(end, "day") / 7) / F.lit(half_life_weeks))
    cats = daily.select("category_name").distinct()
    history = cats.select("category_name", F.explode(F.sequence(start, end, each_day)).alias("day"))
    profile = (
        history.join(daily, ["category_name", "day"], "left")
        .groupBy("category_name", F.weekday("day").alias("_wd"))
        .agg(
            (F.sum(weight * F.coalesce("n", F.lit(0))) / F.sum(weight)).alias("forecast_tickets"),
            F.count(F.lit(1)).alias("history_days"),
        )
    )
    future = cats.select(
        "category_name", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon_days), each_day)).alias("day")
    ).withColumn("_wd", F.weekday("day"))
    return future.join(profile, ["category_name", "_wd"], "left").select(
        "category_name",
        "day",
        F.coalesce("forecast_tickets", F.lit(0.0)).alias("forecast_tickets"),
        F.coalesce("history_days", F.lit(0)).cast("long").alias("history_days"),
    )
