"""The service desk's week at a glance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ticketlake.functions import week_label
from ticketlake.plans import storage
from ticketlake.plans.reports import reporter_departments
from ticketlake.plans.tables import CleanTables

#: Columns that name a week's most frequent value, with their title in the written report.
TOPS = {"top_category": "Category", "top_keyword": "Keyword", "top_dept_id": "Department", "top_model": "Device model"}


def weekly_digest(t: CleanTables) -> DataFrame:
    """Per week: tickets, their change from the last week that had any, breaches, and what most tickets had.

    Of equally frequent values the smallest one is named. Tickets are counted per week and
    value before any join.
    """
    tickets = t.kept_lines.withColumn("year_week", week_label("opened_at"))

    def per(column: str) -> DataFrame:
        return tickets.groupBy("year_week", F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))

    people = reporter_departments(t).select(F.col("user_id").alias("value"), F.col("dept_id").alias("named"))
    models = t.assets.select(F.col("asset_tag").alias("value"), F.col("model").alias("named"))
    words = tickets.select("year_week", F.explode("keywords").alias("value")).groupBy("year_week", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = {
        "top_category": per("category_name").withColumn("named", F.col("value")),
        "top_keyword": words.withColumn("named", F.col("value")),
        "top_dept_id": per("raw_reporter").join(people, "value"),
        "top_model": per("raw_asset_tag").join(models, "value"),
    }
    weeks = tickets.groupBy("year_week").agg(
        F.count(F.lit(1)).alias("ticket_count"), F.coalesce(F.sum("sla_breached"), F.lit(0)).cast("long").alias("sla_breaches")
    )
    for name, counted in counts.items():
        totals = counted.groupBy("year_week", "named").agg(F.sum("n").alias("n"))
        top = totals.groupBy("year_week").agg(F.min(F.struct((-F.col("n")).alias("fewest"), "named"))["named"].alias(name))
        weeks = weeks.join(top, "year_week", "left")
    in_order = Window.orderBy("year_week")  # one row per week
    return weeks.select(
        "year_week", "ticket_count", (F.col("ticket_count") - F.lag("ticket_count").over(in_order)).alias("ticket_change"), "sla_breaches", *TOPS
    )


def digest_text(week: Row) -> str:
    """One week of the digest as a short Markdown report."""
    change = "first week with tickets" if week["ticket_change"] is None else f"{week['ticket_change']:+d} on the week before"
    share = week["sla_breaches"] / week["ticket_count"]
    # A name from the data must not start markup of its own or break the table.
    plain = lambda name: "none" if name is None else "".join(f"\\{c}" if c in r"\`*_{}[]<>()#+-.!|" else c for c in " ".join(name.split()))
    return "\n".join([
        f"# Service desk, week {week['year_week']}", "",
        f"- Tickets opened: {week['ticket_count']} ({change})",
        f"- SLA breaches: {week['sla_breaches']} ({share:.1%})", "",
        "| Most tickets | |", "|---|---|",
        *[f"| {title} | {plain(week[name])} |" for name, title in TOPS.items()], "",
    ])


def write_latest_week(digest: DataFrame, folder: str) -> str | None:
    """Write the latest week of the digest to <folder>/week-<label>.md; returns the file, or None without tickets."""
    latest = digest.orderBy(F.desc("year_week")).first()
    if latest is None:
        return None
    path = storage.join(folder, f"week-{latest['year_week']}.md")
    storage.write_text(digest.sparkSession, path, digest_text(latest))
    return path
