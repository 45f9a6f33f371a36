"""Cleaners for the four entity exports and the per-line ticket measures.

Step order matters and follows the business rules exactly: tickets are
deduplicated before validation (an invalid first line removes the ticket even
when a later line is valid); users are validated before their two sequential
dedup passes; nothing is trimmed that the rules do not name.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.config import Policy
from ticketlake.functions import (
    micros_between,
    parse_date,
    parse_number,
    parse_timestamp,
    parse_timestamp_seconds,
    round_half_even_2,
    text,
    ustrip,
)
from ticketlake.operators.dedup import keep_first
from ticketlake.operators.keywords import (
    KeywordDictionary,
    classify_category,
    extract_keywords,
    ticket_text,
)
from ticketlake.operators.lookup import frequent_values, keep_known
from ticketlake.sources.exports import ticket_export_lines

# ---------------------------------------------------------------- departments


def clean_departments(departments_raw: DataFrame) -> DataFrame:
    """Drop blank ids, trim name and location, keep the first row per (untrimmed) id.

    Keeps src_line for lineage; project it away for the published table.
    """
    d = departments_raw.select(
        "src_line",
        text("dept_id").alias("dept_id"),
        ustrip("dept_name").alias("dept_name"),
        ustrip("location").alias("location"),
    ).filter(ustrip("dept_id") != F.lit(""))
    return keep_first(d, ["dept_id"])


# ---------------------------------------------------------------- users


def normalize_users(users_raw: DataFrame) -> DataFrame:
    """Trim name, email and department id, lower-case the email; user_id stays as stored."""
    return users_raw.select(
        "src_line",
        text("user_id").alias("user_id"),
        ustrip("full_name").alias("full_name"),
        F.lower(ustrip("email")).alias("email"),
        ustrip("dept_id").alias("dept_id"),
    )


def require_user_fields(normalized: DataFrame) -> DataFrame:
    """Keep normalised user lines that have both a name and an email."""
    return normalized.filter((F.col("full_name") != "") & (F.col("email") != ""))


def users_with_department(required: DataFrame, departments: DataFrame) -> DataFrame:
    return required.join(
        departments.select("dept_id"), on="dept_id", how="left_semi"
    ).select(*required.columns)


def users_without_department(required: DataFrame, departments: DataFrame) -> DataFrame:
    """User lines dropped because their (trimmed) department id is not a clean department."""
    return required.join(
        departments.select("dept_id"), on="dept_id", how="left_anti"
    ).select(*required.columns)


def clean_users(users_raw: DataFrame, departments: DataFrame) -> DataFrame:
    """Normalise, require name and email, drop unknown departments, then keep first by email, then by id."""
    u = users_with_department(require_user_fields(normalize_users(users_raw)), departments)
    u = keep_first(u, ["email"])
    return keep_first(u, ["user_id"])


# ---------------------------------------------------------------- assets


def asset_age_years(purchase_date: Column, as_of: _dt.date) -> Column:
    """Whole days from purchase to as_of over 365.25, rounded half-even to 2 places."""
    days = F.datediff(F.lit(as_of), purchase_date)
    return round_half_even_2(days / F.lit(365.25))


def parse_asset_dates(assets: DataFrame, as_of: _dt.date) -> DataFrame:
    return assets.withColumns(
        {
            "purchase_date": parse_date("purchase_date_raw"),
            "warranty_end": parse_date("warranty_end_raw"),
        }
    ).withColumn("age_years", asset_age_years(F.col("purchase_date"), as_of))


def asset_lines(assets_raw: DataFrame) -> DataFrame:
    """Asset export lines with null text read as ''; nothing trimmed."""
    return assets_raw.select(
        "src_line",
        text("asset_id").alias("asset_id"),
        text("asset_tag").alias("asset_tag"),
        text("model").alias("model"),
        text("asset_type").alias("asset_type"),
        text("purchase_date").alias("purchase_date_raw"),
        text("warranty_end").alias("warranty_end_raw"),
        text("assigned_user_id").alias("raw_owner"),
        text("compliance_status").alias("compliance_status"),
    )


def clean_assets(assets_raw: DataFrame, users: DataFrame, as_of: _dt.date) -> DataFrame:
    """First row per asset id, then per tag; parsed dates and age; owners that are not users cleared."""
    a = keep_first(asset_lines(assets_raw), ["asset_id"])
    a = keep_first(a, ["asset_tag"])
    a = parse_asset_dates(a, as_of)
    hot = frequent_values(assets_raw, "assigned_user_id")
    return keep_known(
        a, "raw_owner", users, "user_id", ["asset_id"], out="assigned_user_id", hot_values=hot
    )


ASSET_COLUMNS = [
    "asset_id",
    "asset_tag",
    "model",
    "asset_type",
    "purchase_date",
    "warranty_end",
    "assigned_user_id",
    "compliance_status",
    "age_years",
]

# ---------------------------------------------------------------- ticket measures


def sla_target_map(policy: Policy) -> Column:
    pairs = []
    for p, h in policy.sla_hours:
        pairs += [F.lit(p), F.lit(h)]
    return F.create_map(*pairs)


def default_priority(priority: Column, policy: Policy) -> Column:
    """The priority when it is exactly one of the SLA priorities, else the default."""
    return F.when(priority.isin(policy.priorities), priority).otherwise(
        F.lit(policy.default_priority)
    )


def hours_between(start: Column, end: Column) -> Column:
    """Exact wall-clock hours from start to end (negative when end is earlier)."""
    return micros_between(start, end) / F.lit(1e6) / F.lit(3600.0)


def measure_ticket_lines(lines: DataFrame, policy: Policy) -> DataFrame:
    """Add the parsed and derived measures of each ticket line.

    priority (defaulted), opened_ts/closed_ts (full precision), opened_at/closed_at
    (cut to whole seconds), supplied_hours, is_closed, resolution_hours
    (supplied, else backfilled from the times when closed) and sla_breached.
    """
    closed_status = F.col("status").isin(list(policy.closed_statuses))
    m = lines.withColumns(
        {
            "priority": default_priority(F.col("priority"), policy),
            "opened_ts": parse_timestamp("opened_at"),
            "closed_ts": parse_timestamp("closed_at"),
            "opened_sec": parse_timestamp_seconds("opened_at"),
            "closed_sec": parse_timestamp_seconds("closed_at"),
            "supplied_hours": parse_number("resolution_hours"),
        }
    )
    is_closed = closed_status & F.col("closed_ts").isNotNull()
    m = m.withColumn("is_closed", is_closed)
    backfill = F.when(
        F.col("is_closed") & F.col("opened_ts").isNotNull(),
        hours_between(F.col("opened_ts"), F.col("closed_ts")),
    )
    m = m.withColumn("hours", F.coalesce(F.col("supplied_hours"), backfill))
    target = F.try_element_at(sla_target_map(policy), F.col("priority"))
    breached = F.when(F.col("is_closed") & (F.col("hours") > target), 1).otherwise(0)
    return m.withColumn("sla_breached", breached.cast("int"))


# ---------------------------------------------------------------- tickets


def kept_ticket_lines(
    tickets_raw: DataFrame, policy: Policy, dictionary: KeywordDictionary
) -> DataFrame:
    """The first line of each ticket id, validated, measured and tagged.

    Columns: src_line, ticket_id, status, priority, short_description and
    resolution_notes (trimmed), raw_reporter, raw_asset_tag, opened_ts, opened_at,
    closed_at, is_closed, resolution_hours, sla_breached, keywords, category_name,
    updated_at. References are not yet checked.
    """
    lines = keep_first(ticket_export_lines(tickets_raw), ["ticket_id"])
    lines = lines.withColumns(
        {
            "short_description": ustrip("short_description"),
            "resolution_notes": ustrip("resolution_notes"),
            "raw_category": ustrip("raw_category"),
        }
    )
    m = measure_ticket_lines(lines, policy)
    m = m.filter(F.col("opened_ts").isNotNull() & (F.col("short_description") != ""))
    kws = extract_keywords(
        dictionary, ticket_text(F.col("short_description"), F.col("resolution_notes"))
    )
    m = m.withColumn("keywords", kws)
    m = m.withColumn(
        "category_name", classify_category(dictionary, F.col("raw_category"), F.col("keywords"))
    )
    return m.select(
        "src_line",
        "ticket_id",
        "status",
        "priority",
        "short_description",
        "resolution_notes",
        F.col("reporter_user_id").alias("raw_reporter"),
        F.col("asset_tag").alias("raw_asset_tag"),
        "opened_ts",
        F.col("opened_sec").alias("opened_at"),
        F.col("closed_sec").alias("closed_at"),
        "is_closed",
        F.col("hours").alias("resolution_hours"),
        "sla_breached",
        "keywords",
        "category_name",
        "updated_at",
    )


def hot_references(tickets_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Frequent reporter and asset-tag values, from a cheap scan of the raw export."""
    return (
        frequent_values(tickets_raw, "reporter_user_id"),
        frequent_values(tickets_raw, "asset_tag"),
    )


def resolve_ticket_references(
    kept: DataFrame,
    users: DataFrame,
    assets: DataFrame,
    hot: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Keep reporter and asset references that exist, clear the others; drops no ticket.

    `hot` gives the frequent reporter and tag values (see hot_references); they
    only balance the two shuffle joins.
    """
    hot_reporters, hot_tags = hot or (None, None)
    t = keep_known(
        kept, "raw_reporter", users, "user_id", ["ticket_id"],
        out="reporter_user_id", hot_values=hot_reporters,
    )
    return keep_known(
        t, "raw_asset_tag", assets, "asset_tag", ["ticket_id"],
        out="asset_tag", hot_values=hot_tags,
    )


def category_dimension(kept: DataFrame) -> DataFrame:
    """Observed category names numbered 1..n in code-point order.

    The numbering window sees only the distinct names (bounded by the dictionary's
    categories plus Uncategorized), never the tickets.
    """
    names = kept.select("category_name").distinct()
    w = Window.orderBy(F.col("category_name").asc())
    return names.select(
        F.row_number().over(w).cast("int").alias("category_id"), "category_name"
    )


def attach_category_id(tickets: DataFrame, categories: DataFrame) -> DataFrame:
    """Look up the category's id by name; broadcast, as there are no more than in the dictionary."""
    return tickets.join(F.broadcast(categories), "category_name", "left")


TICKET_COLUMNS = [
    "ticket_id",
    "opened_at",
    "closed_at",
    "status",
    "priority",
    "category_id",
    "short_description",
    "resolution_notes",
    "reporter_user_id",
    "asset_tag",
    "resolution_hours",
    "sla_breached",
]
