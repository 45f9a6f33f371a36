"""Operational analytics over the cleaned tables: trends, backlog, reliability, text.

As in the standard reports, tickets are aggregated per reference value before
any dimension join, and calendar series are built per day (bounded by the
calendar span), never per ticket.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import day_of, micros_between, month_label, round_half_up_2, week_label
from ticketlake.operators.keywords import keyword_bits
from ticketlake.plans import storage
from ticketlake.plans.reports import reporter_departments, ticket_count_per_tag
from ticketlake.plans.tables import CleanTables

MONITORING_ACCOUNT = "U00000000"


def _per_reporter(t: CleanTables, *aggs: Column) -> DataFrame:
    return t.kept_lines.groupBy(F.col("raw_reporter").alias("user_id")).agg(*aggs)


def department_category_matrix(t: CleanTables) -> DataFrame:
    """Tickets and breaches per reporter department and category."""
    per = t.kept_lines.groupBy(F.col("raw_reporter").alias("user_id"), "category_name").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("sla_breached").alias("_b")
    )
    return (
        per.join(reporter_departments(t), "user_id", "inner")
        .groupBy("dept_id", "dept_name", "category_name")
        .agg(
            F.sum("_n").alias("ticket_count"),
            F.sum("_b").cast("long").alias("sla_breaches"),
        )
    )


def sla_compliance_by_department(t: CleanTables) -> DataFrame:
    """Closed tickets, breaches and breach rate per reporter department."""
    per = _per_reporter(
        t,
        F.count_if(F.col("is_closed")).alias("_closed"),
        F.sum("sla_breached").alias("_b"),
    )
    g = (
        per.join(reporter_departments(t), "user_id", "inner")
        .groupBy("dept_id", "dept_name")
        .agg(F.sum("_closed").alias("closed_tickets"), F.sum("_b").cast("long").alias("sla_breaches"))
    )
    return g.withColumn(
        "breach_rate", F.try_divide(F.col("sla_breaches").cast("double"), F.col("closed_tickets"))
    )


def monthly_sla_trend(t: CleanTables) -> DataFrame:
    """Per month and priority: volume, closures, breaches, breach rate and mean hours."""
    g = t.kept_lines.groupBy(month_label("opened_at").alias("month"), "priority").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count_if(F.col("is_closed")).alias("closed_tickets"),
        F.sum("sla_breached").cast("long").alias("sla_breaches"),
        F.avg("resolution_hours").alias("avg_resolution_hr"),
    )
    return g.select(
        "month",
        "priority",
        "ticket_count",
        "closed_tickets",
        "sla_breaches",
        F.try_divide(F.col("sla_breaches").cast("double"), F.col("closed_tickets")).alias(
            "breach_rate"
        ),
        "avg_resolution_hr",
    )


def monthly_category_trend(t: CleanTables) -> DataFrame:
    """Tickets per month and category with the category's share of the month."""
    g = t.kept_lines.groupBy(month_label("opened_at").alias("month"), "category_name").agg(
        F.count(F.lit(1)).alias("ticket_count")
    )
    per_month = Window.partitionBy("month")
    return g.withColumn(
        "share", F.col("ticket_count") / F.sum("ticket_count").over(per_month)
    )


def _day_series(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY")))


def _opening_day_span(t: CleanTables) -> DataFrame:
    """One row per calendar day from the earliest to the latest opening date."""
    span = t.kept_lines.agg(
        F.min(day_of("opened_at")).alias("_first"), F.max(day_of("opened_at")).alias("_last")
    )
    return span.filter(F.col("_first").isNotNull()).select(
        _day_series(F.col("_first"), F.col("_last")).alias("day")
    )


def backlog_daily(t: CleanTables) -> DataFrame:
    """Opened, closed and open backlog per day, every day of the opening span included.

    A ticket is in the backlog from its opening day up to the day before it
    closes; the backlog is a running sum of +1/-1 events per day, so only daily
    event counts are windowed, never tickets.
    """
    k = t.kept_lines.select(
        day_of("opened_at").alias("open_day"), day_of("closed_at").alias("close_day")
    )
    opened = k.groupBy(F.col("open_day").alias("day")).agg(F.count(F.lit(1)).alias("opened"))
    closed = (
        k.filter(F.col("close_day").isNotNull())
        .groupBy(F.col("close_day").alias("day"))
        .agg(F.count(F.lit(1)).alias("closed"))
    )
    lasting = F.col("close_day").isNull() | (F.col("close_day") > F.col("open_day"))
    events = k.select(
        F.explode(
            F.array(
                F.struct(F.col("open_day").alias("day"), F.when(lasting, 1).otherwise(0).alias("delta")),
                F.struct(
                    F.col("close_day").alias("day"),
                    F.when(F.col("close_day") > F.col("open_day"), -1).otherwise(0).alias("delta"),
                ),
            )
        ).alias("e")
    ).select("e.day", "e.delta")
    delta = (
        events.filter(F.col("day").isNotNull() & (F.col("delta") != 0))
        .groupBy("day")
        .agg(F.sum("delta").alias("delta"))
    )
    days = _opening_day_span(t)
    # events before the span cannot exist (every ticket opens inside it)
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.join(opened, "day", "left")
        .join(closed, "day", "left")
        .join(delta, "day", "left")
        .select(
            "day",
            F.coalesce("opened", F.lit(0)).cast("long").alias("opened"),
            F.coalesce("closed", F.lit(0)).cast("long").alias("closed"),
            F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long").alias("backlog"),
        )
    )


def rolling_mttr_7d(t: CleanTables, days: int = 7) -> DataFrame:
    """Mean resolution hours of tickets opened on each day and the six days before."""
    per_day = (
        t.kept_lines.filter(F.col("resolution_hours").isNotNull())
        .groupBy(day_of("opened_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("resolution_hours").alias("_h"))
    )
    w = Window.orderBy("day").rowsBetween(-(days - 1), Window.currentRow)
    dense = _opening_day_span(t).join(per_day, "day", "left")
    n = F.sum(F.coalesce("_n", F.lit(0))).over(w)
    h = F.sum("_h").over(w)
    return dense.select(
        "day",
        n.cast("long").alias("tickets_in_window"),
        F.try_divide(h, n).alias("mean_hours"),
    )


def weekly_keyword_counts(t: CleanTables) -> DataFrame:
    from ticketlake.plans.reports import weekly_keyword_hits

    return weekly_keyword_hits(t).select("keyword", "year_week", "hits")


def _tickets_per_keyword_set(t: CleanTables) -> DataFrame:
    """Stored, so that filters and joins on the sets do not search the tickets' texts again."""
    return storage.stored(t.kept_lines.groupBy("keywords").agg(F.count(F.lit(1)).alias("_tickets")), "keyword_sets")


def keyword_cooccurrence(t: CleanTables) -> DataFrame:
    """Tickets sharing each pair of keywords, with the pair's Jaccard index.

    Tickets are first counted by their sets of keywords, so each text is searched once.
    Pairs are formed inside each set (at most the dictionary size squared, independent
    of data volume); no join over tickets is needed.
    """
    sets = _tickets_per_keyword_set(t)
    kws = F.col("keywords")
    pairs = F.flatten(
        F.transform(
            kws,
            lambda a, i: F.transform(
                F.slice(kws, i + 2, F.greatest(F.size(kws), F.lit(1))),
                lambda b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")),
            ),
        )
    )
    per_pair = (
        sets.select(F.explode(pairs).alias("p"), "_tickets")
        .groupBy(F.col("p.a").alias("keyword_a"), F.col("p.b").alias("keyword_b"))
        .agg(F.sum("_tickets").alias("ticket_count"))
    )
    per_kw = sets.select(F.explode(kws).alias("keyword"), "_tickets").groupBy("keyword").agg(F.sum("_tickets").alias("n"))
    na = per_kw.select(F.col("keyword").alias("keyword_a"), F.col("n").alias("_na"))
    nb = per_kw.select(F.col("keyword").alias("keyword_b"), F.col("n").alias("_nb"))
    return (
        per_pair.join(na, "keyword_a")
        .join(nb, "keyword_b")
        .select(
            "keyword_a",
            "keyword_b",
            "ticket_count",
            (F.col("ticket_count") / (F.col("_na") + F.col("_nb") - F.col("ticket_count"))).alias(
                "jaccard"
            ),
        )
    )


AGE_BANDS = [("<1d", 0, 24), ("1-3d", 24, 72), ("3-7d", 72, 168), ("7-30d", 168, 720), ("30d+", 720, None)]


def open_ticket_aging(t: CleanTables, as_of: Column | _dt.datetime) -> DataFrame:
    """Open tickets by priority and age band at the moment as_of."""
    at = as_of if isinstance(as_of, Column) else F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    k = t.kept_lines.filter(
        (F.col("status") == F.lit(t.policy.open_status)) & (F.col("opened_at") <= at)
    )
    hours = micros_between(F.col("opened_at"), at) / F.lit(3.6e9)
    band = None
    for name, lo, hi in AGE_BANDS:
        cond = hours >= lo if hi is None else (hours >= lo) & (hours < hi)
        band = F.when(cond, name) if band is None else band.when(cond, name)
    return (
        k.withColumn("age_band", band)
        .groupBy("priority", "age_band")
        .agg(F.count(F.lit(1)).alias("ticket_count"), F.min("opened_at").alias("oldest_opened_at"))
    )


def export_moment(t: CleanTables) -> Column:
    """The moment of the ticket export: its latest line change time."""
    return t.raw.tickets.select(F.max("updated_at")).scalar()


def model_failure_rate(t: CleanTables) -> DataFrame:
    """Tickets per deployed asset for each device type and model."""
    a = t.assets.join(ticket_count_per_tag(t), "asset_tag", "left")
    return (
        a.groupBy("asset_type", "model")
        .agg(
            F.count(F.lit(1)).alias("asset_count"),
            F.coalesce(F.sum("ticket_count"), F.lit(0)).cast("long").alias("ticket_count"),
        )
        .withColumn("tickets_per_asset", F.col("ticket_count") / F.col("asset_count"))
    )


def warranty_expiring_assets(t: CleanTables, days: int = 90) -> DataFrame:
    """Assets whose warranty ends within `days` of as_of, with owner and ticket load."""
    start = F.lit(t.as_of)
    end = F.date_add(start, days)
    a = t.assets.filter(F.col("warranty_end").between(start, end))
    return a.join(ticket_count_per_tag(t), "asset_tag", "left").select(
        "asset_id",
        "asset_tag",
        "model",
        "asset_type",
        "warranty_end",
        "assigned_user_id",
        F.coalesce("ticket_count", F.lit(0)).cast("long").alias("ticket_count"),
    )


def asset_ticket_history(t: CleanTables) -> DataFrame:
    """Per asset: tickets, breaches, first and last opening, distinct known reporters."""
    per_pair = t.kept_lines.groupBy("raw_asset_tag", "raw_reporter").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("sla_breached").alias("_b"),
        F.min("opened_at").alias("_first"),
        F.max("opened_at").alias("_last"),
    )
    known = t.users.select(F.col("user_id").alias("raw_reporter"), F.lit(True).alias("_known"))
    per_tag = (
        per_pair.join(known, "raw_reporter", "left")
        .groupBy(F.col("raw_asset_tag").alias("asset_tag"))
        .agg(
            F.sum("_n").alias("_n"),
            F.sum("_b").alias("_b"),
            F.min("_first").alias("first_opened_at"),
            F.max("_last").alias("last_opened_at"),
            F.count_if(F.col("_known").isNotNull()).alias("_reporters"),
        )
    )
    return t.assets.join(per_tag, "asset_tag", "left").select(
        "asset_id",
        "asset_tag",
        F.coalesce("_n", F.lit(0)).cast("long").alias("ticket_count"),
        F.coalesce("_b", F.lit(0)).cast("long").alias("sla_breaches"),
        "first_opened_at",
        "last_opened_at",
        F.coalesce("_reporters", F.lit(0)).cast("long").alias("distinct_reporters"),
    )


def kb_article_reach(t: CleanTables) -> DataFrame:
    """Tickets each article could have served through a shared keyword.

    Tickets and articles are first collapsed to their distinct sets of dictionary
    keywords, held as bits. Each set of articles sums the tickets of all sets that
    have a bit in common with it, without storing which ones they are.
    """
    def sets(keywords: Column, side: str) -> dict[str, Column]:
        return {f"{side}{i}": bits for i, bits in enumerate(keyword_bits(t.dictionary.keywords, keywords))}

    tickets = _tickets_per_keyword_set(t).withColumns(sets(F.col("keywords"), "_t")).drop("keywords")
    articles = t.kb_keywords.groupBy("kb_id").agg(F.collect_list("keyword").alias("_keywords"))
    articles = articles.withColumns(sets(F.col("_keywords"), "_a")).drop("_keywords")
    of_article = [c for c in articles.columns if c != "kb_id"]
    shares = reduce(or_, (F.col(a).bitwiseAND(F.col(a.replace("_a", "_t"))) != 0 for a in of_article))
    tasks = t.raw.tickets.sparkSession.sparkContext.defaultParallelism
    reached = (
        tickets.repartition(tasks)
        .join(F.broadcast(articles.select(of_article).distinct()), shares)
        .groupBy(of_article)
        .agg(F.sum("_tickets").alias("_reach"))
    )
    reach = articles.join(reached, of_article).select(F.col("kb_id").alias("_reached"), "_reach")
    tags = t.kb_keywords.groupBy(F.col("kb_id").alias("_tagged")).agg(F.count(F.lit(1)).alias("_tags"))
    ids = t.raw.kb_articles.select("kb_id").distinct()
    return (
        ids.join(tags, F.col("kb_id").eqNullSafe(F.col("_tagged")), "left")
        .join(reach, F.col("kb_id").eqNullSafe(F.col("_reached")), "left")
        .select(
            "kb_id",
            F.coalesce("_tags", F.lit(0)).cast("long").alias("tag_count"),
            F.coalesce("_reach", F.lit(0)).cast("long").alias("ticket_count"),
        )
    )


def uncategorized_terms(t: CleanTables, limit: int = 50) -> DataFrame:
    """Frequent words (3+ letters, not dictionary keywords) of uncategorized tickets."""
    from ticketlake.operators.keywords import UNCATEGORIZED, ticket_text

    text_col = ticket_text(F.col("short_description"), F.col("resolution_notes"))
    runs = F.split(text_col, r"[^\p{L}]+")
    words = F.array_distinct(
        F.filter(F.transform(runs, lambda w: F.lower(w)), lambda w: F.length(w) >= 3)
    )
    excluded = F.array(*[F.lit(k) for k in t.dictionary.keywords]) if t.dictionary.keywords else None
    if excluded is not None:
        words = F.array_except(words, excluded)
    return (
        t.kept_lines.filter(F.col("category_name") == UNCATEGORIZED)
        .select(F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("ticket_count"))
        .orderBy(F.col("ticket_count").desc(), "word")
        .limit(limit)
    )


def hourly_heatmap(t: CleanTables, service_account: str = MONITORING_ACCOUNT) -> DataFrame:
    """Ticket arrivals per weekday (1 = Monday) and hour, with the share not from the service account."""
    service_known = t.users.filter(F.col("user_id") == service_account).exists()
    from_service = (F.col("raw_reporter") == F.lit(service_account)) & service_known
    return (
        t.kept_lines.groupBy(
            (F.weekday(day_of("opened_at")) + 1).alias("weekday"),
            F.hour("opened_at").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("ticket_count"),
            F.count_if(~from_service).alias("_human"),
        )
        .select("weekday", "hour", "ticket_count", (F.col("_human") / F.col("ticket_count")).alias("human_share"))
    )


def top_reporters_per_department(t: CleanTables, k: int = 3) -> DataFrame:
    """The k heaviest reporters of each department (ties broken by user id)."""
    from ticketlake.plans.reports import reporter_ticket_counts

    w = Window.partitionBy("dept_id").orderBy(F.col("ticket_count").desc(), "user_id")
    return (
        reporter_ticket_counts(t)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("dept_id", "rank", "user_id", "full_name", "ticket_count")
    )


def location_volume(t: CleanTables) -> DataFrame:
    """Volume, breaches and resolution time per reporter office location."""
    per = _per_reporter(
        t,
        F.count(F.lit(1)).alias("_n"),
        F.sum("resolution_hours").alias("_hsum"),
        F.count("resolution_hours").alias("_hcnt"),
        F.sum("sla_breached").alias("_b"),
    )
    return (
        per.join(reporter_departments(t), "user_id", "inner")
        .groupBy("location")
        .agg(
            F.count_distinct("dept_id").alias("departments"),
            F.sum("_n").alias("ticket_count"),
            F.sum("_b").cast("long").alias("sla_breaches"),
            round_half_up_2(F.try_divide(F.sum("_hsum"), F.sum("_hcnt"))).alias("avg_resolution_hr"),
        )
    )


def resolution_hours_quantiles(t: CleanTables, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 resolution hours per category and priority.

    percentile_approx merges fixed-size sketches map-side, so a dominant group
    costs no more than a small one; rank error is at most n / accuracy.
    """
    q = F.percentile_approx("resolution_hours", [0.5, 0.9, 0.99], accuracy)
    return (
        t.kept_lines.filter(F.col("resolution_hours").isNotNull())
        .groupBy("category_name", "priority")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "category_name",
            "priority",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def distinct_reporters_weekly(t: CleanTables) -> DataFrame:
    """Tickets and distinct known reporters per %W week (exact, via (week, reporter) pairs)."""
    wk = week_label("opened_at").alias("year_week")
    tickets = t.kept_lines.groupBy(wk).agg(F.count(F.lit(1)).alias("tickets"))
    pairs = t.kept_lines.select(week_label("opened_at").alias("year_week"), "raw_reporter").distinct()
    reporters = (
        pairs.join(t.users.select(F.col("user_id").alias("raw_reporter")), "raw_reporter", "left_semi")
        .groupBy("year_week")
        .agg(F.count(F.lit(1)).alias("reporters"))
    )
    return tickets.join(reporters, "year_week", "left").select(
        "year_week", "tickets", F.coalesce("reporters", F.lit(0)).cast("long").alias("reporters")
    )


def kb_coverage_monthly(t: CleanTables) -> DataFrame:
    """Per opening month: tagged tickets, how many have an article for every keyword, and the share.

    A ticket is covered when each of its keywords has at least one article
    (kb_keywords). Ticket keywords come from the dictionary, so only covered
    dictionary keywords matter: that set is bounded by the (size-checked)
    dictionary, is collected into one array and tested inside each ticket's
    keyword array, with no join over tickets.
    """
    covered = (
        t.kb_keywords.select("keyword")
        .filter(F.col("keyword").isin(t.dictionary.keywords))
        .distinct()
    )
    covered_set = covered.agg(F.collect_set("keyword").alias("k")).select(
        F.coalesce(F.col("k"), F.array().cast("array<string>")).alias("k")
    ).scalar()
    # counted by set of keywords before any test of them, so that each text is searched once
    sets = storage.stored(
        t.kept_lines.groupBy(month_label("opened_at").alias("month"), "keywords").agg(F.count(F.lit(1)).alias("_tickets")),
        "keyword_sets",
    )
    is_covered = F.size(F.array_except("keywords", covered_set)) == 0
    return (
        sets.filter(F.size("keywords") > 0)
        .groupBy("month")
        .agg(
            F.sum("_tickets").alias("tagged_tickets"),
            F.sum(F.when(is_covered, F.col("_tickets")).otherwise(0)).alias("covered_tickets"),
        )
        .withColumn("covered_share", F.col("covered_tickets") / F.col("tagged_tickets"))
    )
