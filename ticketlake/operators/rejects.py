"""Quarantine: every export line that does not reach the warehouse, with its reason.

"Is this line the first of its key?" is answered by pre-aggregating the
smallest src_line per key (map-side combine collapses repeated keys) and then
joining on the (key, src_line) pair, which is unique per line: no task ever
receives all the lines of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import parse_timestamp, ustrip
from ticketlake.operators.cleaning import asset_lines, normalize_users
from ticketlake.sources.exports import ticket_export_lines


def mark_first(df: DataFrame, keys: Sequence[str], flag: str, order: str = "src_line") -> DataFrame:
    """Add boolean `flag`: whether the row has the smallest `order` among rows with its keys."""
    firsts = (
        df.groupBy(*keys)
        .agg(F.min(order).alias(order))
        .withColumn(flag, F.lit(True))
    )
    return df.join(firsts, [*keys, order], "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def ticket_rejects(tickets_raw: DataFrame) -> DataFrame:
    """Ticket lines that do not become tickets: duplicate, bad_opened_at or blank_description."""
    lines = ticket_export_lines(tickets_raw).select(
        "src_line", "ticket_id", "opened_at", "short_description"
    )
    marked = mark_first(lines, ["ticket_id"], "_first")
    reason = (
        F.when(~F.col("_first"), "duplicate")
        .when(parse_timestamp("opened_at").isNull(), "bad_opened_at")
        .when(ustrip("short_description") == "", "blank_description")
    )
    raw_ids = tickets_raw.select("src_line", F.col("ticket_id").alias("_stored_id"))
    return (
        marked.select("src_line", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .join(raw_ids, "src_line", "inner")
        .select("src_line", F.col("_stored_id").alias("ticket_id"), "reason")
    )


def user_rejects(users_raw: DataFrame, departments: DataFrame) -> DataFrame:
    """User lines not kept, with the first failing step of the user cleaning order."""
    u = normalize_users(users_raw)
    known = departments.select(F.col("dept_id").alias("_known_dept"), F.lit(True).alias("_dept_ok"))
    u = u.join(known, u.dept_id == known._known_dept, "left").drop("_known_dept")
    early = (
        F.when(F.col("full_name") == "", "blank_name")
        .when(F.col("email") == "", "blank_email")
        .when(F.col("_dept_ok").isNull(), "unknown_department")
    )
    u = u.withColumn("_early", early)
    passing = u.filter(F.col("_early").isNull()).select("src_line", "user_id", "email")
    by_email = mark_first(passing, ["email"], "_email_first")
    winners = by_email.filter("_email_first").select("src_line", "user_id")
    by_id = mark_first(winners, ["user_id"], "_id_first").select("src_line", "_id_first")
    late = by_email.select("src_line", "_email_first").join(by_id, "src_line", "left")
    late = late.select(
        "src_line",
        F.when(~F.col("_email_first"), "duplicate_email")
        .when(~F.col("_id_first"), "duplicate_id")
        .alias("_late"),
    )
    out = u.join(late, "src_line", "left").select(
        "src_line", "user_id", F.coalesce("_early", "_late").alias("reason")
    )
    raw_ids = users_raw.select("src_line", F.col("user_id").alias("_stored_id"))
    return (
        out.filter(F.col("reason").isNotNull())
        .join(raw_ids, "src_line", "inner")
        .select("src_line", F.col("_stored_id").alias("user_id"), "reason")
    )


def asset_rejects(assets_raw: DataFrame) -> DataFrame:
    """Asset lines not kept: duplicate_id, else duplicate_tag among the id winners."""
    a = asset_lines(assets_raw).select("src_line", "asset_id", "asset_tag")
    by_id = mark_first(a, ["asset_id"], "_id_first")
    winners = by_id.filter("_id_first").select("src_line", "asset_tag")
    by_tag = mark_first(winners, ["asset_tag"], "_tag_first").select("src_line", "_tag_first")
    out = by_id.join(by_tag, "src_line", "left").select(
        "src_line",
        "asset_id",
        "asset_tag",
        F.when(~F.col("_id_first"), "duplicate_id")
        .when(~F.col("_tag_first"), "duplicate_tag")
        .alias("reason"),
    )
    return out.filter(F.col("reason").isNotNull())


def orphan_references(kept_lines: DataFrame, users: DataFrame, assets: DataFrame, assets_staged: DataFrame) -> DataFrame:
    """Cleared references per raw value: reporters and asset tags of tickets, owners of assets.

    Counts per raw value are taken first and only then compared with the
    dimension keys, so the comparison sees one row per distinct value.
    """
    reporters = (
        kept_lines.groupBy(F.col("raw_reporter").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(users.select(F.col("user_id").alias("raw_value")), "raw_value", "left_anti")
        .withColumn("reference", F.lit("reporter"))
    )
    tags = (
        kept_lines.groupBy(F.col("raw_asset_tag").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(assets.select(F.col("asset_tag").alias("raw_value")), "raw_value", "left_anti")
        .withColumn("reference", F.lit("asset"))
    )
    owners = (
        assets_staged.filter(F.col("assigned_user_id").isNull())
        .groupBy(F.col("raw_owner").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("reference", F.lit("owner"))
    )
    cols = ["reference", "raw_value", "rows"]
    return reporters.select(*cols).unionByName(tags.select(*cols)).unionByName(owners.select(*cols))


def duplicate_ticket_conflicts(tickets_raw: DataFrame) -> DataFrame:
    """Ticket ids with two or more export lines, and whether those lines disagree.

    Distinct versions are counted through a (ticket_id, line hash) pre-aggregation,
    so identical copies of a hot id collapse before the shuffle.
    """
    from ticketlake.sources.exports import TICKET_TEXT_COLUMNS

    lines = ticket_export_lines(tickets_raw)
    version = F.sha2(F.to_json(F.struct(*[F.col(c) for c in TICKET_TEXT_COLUMNS])), 256)
    per_version = lines.groupBy("ticket_id", version.alias("_version")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("src_line").alias("_first"),
        F.max("src_line").alias("_last"),
    )
    return (
        per_version.groupBy("ticket_id")
        .agg(
            F.sum("_n").alias("line_count"),
            F.count(F.lit(1)).alias("versions"),
            F.min("_first").alias("first_src_line"),
            F.max("_last").alias("last_src_line"),
        )
        .filter(F.col("line_count") >= 2)
        .select(
            "ticket_id",
            F.col("line_count").cast("long"),
            "versions",
            (F.col("versions") > 1).alias("conflicting"),
            "first_src_line",
            "last_src_line",
        )
    )


def unparsed_values(tickets_raw: DataFrame, assets_raw: DataFrame) -> DataFrame:
    """Non-blank raw values that fail to parse, per 'table.column', with their line counts.

    One scan per table: the checked columns are unpivoted in-row and only the
    failures travel to the aggregation.
    """
    from ticketlake.functions import parse_date, parse_number

    def profile(df: DataFrame, checks: list[tuple[str, str, object]]) -> DataFrame:
        cells = F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(col).alias("raw_value"),
                    (parser(F.col(col)).isNull() & (ustrip(col) != "")).alias("bad"),
                )
                for name, col, parser in checks
            ]
        )
        return df.select(F.inline(cells)).filter("bad").drop("bad")

    t = profile(
        tickets_raw,
        [
            ("tickets_raw.opened_at", "opened_at", parse_timestamp),
            ("tickets_raw.closed_at", "closed_at", parse_timestamp),
            ("tickets_raw.resolution_hours", "resolution_hours", parse_number),
        ],
    )
    a = profile(
        assets_raw,
        [
            ("assets_raw.purchase_date", "purchase_date", parse_date),
            ("assets_raw.warranty_end", "warranty_end", parse_date),
        ],
    )
    return (
        t.unionByName(a)
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


__all__ = [
    "asset_rejects",
    "duplicate_ticket_conflicts",
    "mark_first",
    "orphan_references",
    "ticket_rejects",
    "unparsed_values",
    "user_rejects",
]
