"""The standard service-desk reports and the stored resolution metrics.

Reports aggregate tickets per reference key *before* joining a dimension: the
partial (map-side) aggregation collapses hot keys such as the monitoring
account or blank asset tags, and the joins then see one row per key. A
ticket's reference survives cleaning exactly when its raw value is a key of the
cleaned dimension, so an inner join on the raw value gives the same tickets as
the cleaned reference without a separate lookup pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import day_of, round_half_even_2, round_half_up_2, week_label
from ticketlake.plans.tables import CleanTables

# ---------------------------------------------------------------- measures


def _partial_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum("resolution_hours").alias("_hsum"),
        F.count("resolution_hours").alias("_hcnt"),
        F.sum("sla_breached").alias("_breaches"),
    ]


def _final_measures() -> list[Column]:
    return [
        F.sum("_n").alias("ticket_count"),
        round_half_up_2(F.try_divide(F.sum("_hsum"), F.sum("_hcnt"))).alias("avg_resolution_hr"),
        F.sum("_breaches").cast("long").alias("sla_breaches"),
    ]


def _direct_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("ticket_count"),
        round_half_up_2(F.avg("resolution_hours")).alias("avg_resolution_hr"),
        F.coalesce(F.sum("sla_breached"), F.lit(0)).cast("long").alias("sla_breaches"),
    ]


def tickets_per(t: CleanTables, raw_key: str, alias: str) -> DataFrame:
    """Pre-aggregated ticket measures per raw reference value."""
    return t.kept_lines.groupBy(F.col(raw_key).alias(alias)).agg(*_partial_measures())


def reporter_departments(t: CleanTables) -> DataFrame:
    """Known reporters with their user and department attributes."""
    users = t.users.select("user_id", "full_name", "dept_id")
    return users.join(t.departments, "dept_id", "inner")


# ---------------------------------------------------------------- stored metrics


def resolution_metrics(t: CleanTables) -> DataFrame:
    """Per opening date, category and priority: tickets with hours, mean hours, breaches."""
    return resolution_metrics_of(t.kept_lines)


def resolution_metrics_of(tickets: DataFrame) -> DataFrame:
    """resolution_metrics over any frame of cleaned tickets with category_name."""
    k = tickets.filter(F.col("resolution_hours").isNotNull())
    return k.groupBy(
        day_of("opened_at").alias("metric_date"), "category_name", "priority"
    ).agg(
        F.count(F.lit(1)).alias("ticket_count"),
        round_half_even_2(F.avg("resolution_hours")).alias("avg_resolution_hr"),
        F.sum("sla_breached").cast("long").alias("breaches"),
    )


# ---------------------------------------------------------------- reports


def top_devices(t: CleanTables, limit: int = 15) -> DataFrame:
    """Device types and models ranked by tickets raised on them."""
    per_tag = tickets_per(t, "raw_asset_tag", "asset_tag")
    assets = t.assets.select("asset_tag", "asset_type", "model")
    return (
        per_tag.join(assets, "asset_tag", "inner")
        .groupBy("asset_type", "model")
        .agg(*_final_measures())
        .orderBy(F.col("ticket_count").desc(), "asset_type", "model")
        .limit(limit)
    )


def top_departments(t: CleanTables) -> DataFrame:
    """Departments ranked by the tickets their people report."""
    per_user = tickets_per(t, "raw_reporter", "user_id")
    return (
        per_user.join(reporter_departments(t), "user_id", "inner")
        .groupBy("dept_id", "dept_name", "location")
        .agg(*_final_measures())
        .orderBy(F.col("ticket_count").desc(), "dept_id")
    )


def weekly_keyword_hits(t: CleanTables) -> DataFrame:
    """Ticket keyword hits per keyword and %W week label."""
    k = t.kept_lines.select(
        week_label("opened_at").alias("year_week"), F.explode("keywords").alias("keyword")
    )
    return k.groupBy("keyword", "year_week").agg(F.count(F.lit(1)).alias("hits"))


def repeat_keywords(t: CleanTables, min_weeks: int = 4, limit: int = 20) -> DataFrame:
    """Keywords seen in at least min_weeks weeks, with total and mean weekly hits."""
    per_keyword = weekly_keyword_hits(t).groupBy("keyword").agg(
        F.count(F.lit(1)).alias("weeks_seen"), F.sum("hits").alias("total_hits")
    )
    return (
        per_keyword.filter(F.col("weeks_seen") >= min_weeks)
        .withColumn(
            "avg_per_week", round_half_up_2(F.col("total_hits") / F.col("weeks_seen"))
        )
        .orderBy(F.col("total_hits").desc(), "keyword")
        .limit(limit)
        .select("keyword", "weeks_seen", "total_hits", "avg_per_week")
    )


def category_volume(t: CleanTables) -> DataFrame:
    """Volume, resolution time and breaches per category, Uncategorized included."""
    return (
        t.kept_lines.groupBy("category_name")
        .agg(*_direct_measures())
        .orderBy(F.col("ticket_count").desc(), "category_name")
    )


def kb_gaps(t: CleanTables, limit: int | None = None) -> DataFrame:
    """Every ticket keyword with its hits and the articles that cover it (optionally the top `limit`)."""
    hits = t.ticket_keywords.groupBy("keyword").agg(F.count(F.lit(1)).alias("hits"))
    cover = t.kb_keywords.groupBy("keyword").agg(
        F.array_join(F.array_sort(F.collect_set("kb_id")), ", ").alias("matching_kb_ids")
    )
    out = (
        hits.join(cover, "keyword", "left")
        .select(
            "keyword",
            "hits",
            F.when(F.col("matching_kb_ids").isNotNull(), "Covered")
            .otherwise("No KB")
            .alias("kb_coverage"),
            "matching_kb_ids",
        )
        .orderBy(F.col("hits").desc(), "keyword")
    )
    return out if limit is None else out.limit(limit)


def ticket_count_per_tag(t: CleanTables, *measures: Column) -> DataFrame:
    """Tickets per raw asset tag, with other measures of them."""
    return t.kept_lines.groupBy(F.col("raw_asset_tag").alias("asset_tag")).agg(F.count(F.lit(1)).alias("ticket_count"), *measures)


def assets_due(t: CleanTables, min_age: float, *measures: Column) -> DataFrame:
    """Old or non-compliant assets with their ticket_count and other measures of their tickets (null without any)."""
    a = t.assets.filter(
        (F.col("age_years") >= F.lit(min_age))
        | (F.col("compliance_status") == F.lit(t.policy.non_compliant_status))
    )
    return a.join(ticket_count_per_tag(t, *measures), "asset_tag", "left").withColumn("ticket_count", F.coalesce("ticket_count", F.lit(0)).cast("long"))


def most_due_first() -> list[Column]:
    """Assets by ticket load, then age."""
    return [F.col("ticket_count").desc(), F.col("age_years").desc_nulls_last(), F.col("asset_id").asc()]


def assets_near_eol(t: CleanTables, min_age: float = 3, limit: int = 25) -> DataFrame:
    """Old or non-compliant assets ranked by ticket load, then age."""
    columns = ["asset_id", "asset_tag", "model", "asset_type", "age_years", "warranty_end", "compliance_status", "ticket_count"]
    return assets_due(t, min_age).select(columns).orderBy(*most_due_first()).limit(limit)


def daily_volume(t: CleanTables) -> DataFrame:
    """Tickets opened and breaches per calendar day."""
    return (
        t.kept_lines.groupBy(day_of("opened_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("ticket_count"),
            F.sum("sla_breached").cast("long").alias("sla_breaches"),
        )
        .orderBy("day")
    )


def priority_breakdown(t: CleanTables) -> DataFrame:
    """Volume, resolution time and breaches per priority, most severe first."""
    order = F.array(*[F.lit(p) for p in t.policy.priorities])
    return (
        t.kept_lines.groupBy("priority")
        .agg(*_direct_measures())
        .orderBy(F.array_position(order, F.col("priority")), "priority")
    )


def reporter_ticket_counts(t: CleanTables) -> DataFrame:
    """Tickets per known reporter with name and department."""
    per_user = t.kept_lines.groupBy(F.col("raw_reporter").alias("user_id")).agg(
        F.count(F.lit(1)).alias("ticket_count")
    )
    return per_user.join(reporter_departments(t), "user_id", "inner")


def repeat_offenders(t: CleanTables, min_tickets: int = 8, limit: int = 20) -> DataFrame:
    """People reporting at least min_tickets tickets, heaviest first."""
    return (
        reporter_ticket_counts(t)
        .filter(F.col("ticket_count") >= min_tickets)
        .select("user_id", "full_name", "dept_name", "ticket_count")
        .orderBy(F.col("ticket_count").desc(), "user_id")
        .limit(limit)
    )


def kpi_summary(t: CleanTables) -> DataFrame:
    """One row of headline figures; zeros for empty input."""
    # one pass over the assets, as a single struct-valued scalar subquery
    asset_figures = t.assets.select(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("compliance_status") == F.lit(t.policy.non_compliant_status)).alias(
                "non_compliant"
            ),
        )
    ).scalar()
    asset_count = asset_figures.getField("n")
    non_compliant = asset_figures.getField("non_compliant")
    k = t.kept_lines.agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.coalesce(F.sum("sla_breached"), F.lit(0)).cast("long").alias("sla_breaches"),
        F.coalesce(round_half_up_2(F.avg("resolution_hours")), F.lit(0.0)).alias(
            "avg_resolution_hr"
        ),
        F.count_if(F.col("status") == F.lit(t.policy.open_status)).alias("open_tickets"),
    )
    return k.select(
        "*",
        F.coalesce(asset_count, F.lit(0)).cast("long").alias("asset_count"),
        F.coalesce(non_compliant, F.lit(0)).cast("long").alias("non_compliant_assets"),
    )


# Standard reports in their fixed export order.
STANDARD_REPORTS = [
    ("top_devices", top_devices),
    ("top_departments", top_departments),
    ("repeat_keywords", repeat_keywords),
    ("category_volume", category_volume),
    ("kb_gaps", kb_gaps),
    ("assets_near_eol", assets_near_eol),
    ("priority_breakdown", priority_breakdown),
    ("repeat_offenders", repeat_offenders),
]
