"""Service levels from the desk's activity log: responses, reopenings, handovers, workload.

The log is shuffled once, by ticket; cleaning repeated lines, following a ticket's states and
summing it up all reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import is_blank, micros_between, month_label, week_label

#: Hours within which an agent should first respond.
RESPONSE_TARGETS = {"Critical": 1.0, "High": 2.0, "Medium": 8.0, "Low": 24.0}
_HOUR = 3_600_000_000


def _by_agent() -> Column:
    return F.col("actor_role").eqNullSafe(F.lit("agent"))


def _followed_log(tickets: DataFrame, log: DataFrame) -> DataFrame:
    """Log lines of known tickets, each once, with what they say and what was said before.

    state is what a line makes of the ticket (true: closed) and was_closed how it found it;
    group is the group that a line assigns and group_before the one before it.
    """
    known = log.join(tickets.select("ticket_id"), "ticket_id", "left_semi")
    once = known.groupBy(*[c for c in log.columns if c != "src_line"]).agg(F.min("src_line").alias("src_line"))
    said = F.when(~is_blank("value") & F.col("action").isin("status", "assigned"), F.col("action"))
    in_order = Window.partitionBy("ticket_id", "said").orderBy("happened_at", "src_line")
    closes = F.col("value").isin("Closed", "Resolved")
    before = once.withColumn("said", said).withColumn("before", F.lag("value").over(in_order))
    is_status, is_group = F.col("said") == "status", F.col("said") == "assigned"
    return before.withColumns(
        {
            "state": F.when(is_status, closes),
            "was_closed": F.when(is_status, F.coalesce(F.col("before").isin("Closed", "Resolved"), F.lit(False))),
            "group": F.when(is_group, F.col("value")),
            "group_before": F.when(is_group, F.col("before")),
        }
    )


def ticket_lifecycle(tickets: DataFrame, log: DataFrame) -> DataFrame:
    """One row per ticket with log lines: first response, first closing, reopenings, handovers, agents.

    Tickets start open. Lines are taken in order of time, then of export; lines that repeat
    another one in all but src_line count once.
    """
    closed_by = F.col("state") & ~F.col("was_closed")
    last = F.when(F.col("state").isNotNull(), F.struct("happened_at", "src_line", "state"))
    return (
        _followed_log(tickets, log)
        .groupBy("ticket_id")
        .agg(
            F.min(F.when(_by_agent(), F.col("happened_at"))).alias("first_response_at"),
            F.min(F.when(closed_by, F.col("happened_at"))).alias("first_closed_at"),
            F.coalesce(F.max(last)["state"], F.lit(False)).alias("is_closed"),
            F.count_if(~F.col("state") & F.col("was_closed")).alias("reopen_count"),
            F.count_if(F.col("group") != F.col("group_before")).alias("handoff_count"),
            F.count_distinct(F.when(_by_agent() & ~is_blank("actor_id"), F.col("actor_id"))).alias("agent_count"),
        )
    )


def unknown_ticket_lines(tickets: DataFrame, log: DataFrame) -> DataFrame:
    """Log lines that name no known ticket."""
    return log.join(tickets.select("ticket_id"), "ticket_id", "left_anti").select(log.columns)


def first_response_sla(
    tickets: DataFrame, lifecycle: DataFrame, targets: Mapping[str, float] = RESPONSE_TARGETS
) -> DataFrame:
    """Per priority: tickets, those answered, late answers, and mean and median hours to the answer.

    The exact median comes from counts per distinct waiting time, not from single tickets.
    """
    target = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])[F.col("priority")]
    waits = lifecycle.join(tickets.select("ticket_id", "opened_at", "priority"), "ticket_id").select(
        "priority", micros_between(F.col("opened_at"), F.col("first_response_at")).alias("wait")
    )
    counts = waits.groupBy("priority", "wait").agg(F.count("*").alias("n"))
    shorter = Window.partitionBy("priority").orderBy(F.col("wait").asc_nulls_last())
    answered = F.when(F.col("wait").isNotNull(), F.col("n"))
    ranked = counts.withColumns({"answered": answered, "upto": F.sum(answered).over(shorter)})
    totals = ranked.groupBy("priority").agg(
        F.sum("n").alias("ticket_count"),
        F.coalesce(F.sum("answered"), F.lit(0)).alias("answered"),
        F.coalesce(F.sum(F.when(F.col("wait") > target * _HOUR, F.col("n"))), F.lit(0)).alias("breaches"),
        (F.sum(F.col("wait") / _HOUR * F.col("n")) / F.sum("answered")).alias("avg_response_hr"),
    )
    half = totals.select("priority", F.col("answered").alias("of"))
    median = ranked.join(half, "priority").where("wait IS NOT NULL AND 2 * upto >= of")
    median = median.groupBy("priority").agg((F.min("wait") / _HOUR).alias("median_response_hr"))
    return totals.join(median, "priority", "left")


def reopened_tickets(tickets: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Per month of first closing and category: closed tickets and how many were opened again."""
    closed = lifecycle.where("first_closed_at IS NOT NULL").join(tickets.select("ticket_id", "category_name"), "ticket_id")
    return (
        closed.groupBy(month_label("first_closed_at").alias("month"), "category_name")
        .agg(
            F.count("*").alias("closed_tickets"),
            F.count_if(F.col("reopen_count") > 0).alias("reopened_tickets"),
            F.sum("reopen_count").alias("reopenings"),
        )
        .withColumn("reopen_share", F.col("reopened_tickets") / F.col("closed_tickets"))
    )


def agent_workload(tickets: DataFrame, log: DataFrame) -> DataFrame:
    """Per agent and week: log lines, tickets worked on and tickets closed."""
    lines = _followed_log(tickets, log).where(_by_agent() & ~is_blank("actor_id"))
    per_ticket = lines.groupBy("ticket_id", F.col("actor_id").alias("agent_id"), week_label("happened_at").alias("year_week")).agg(
        F.count("*").alias("n"), F.coalesce(F.bool_or(F.col("state") & ~F.col("was_closed")), F.lit(False)).alias("closed")
    )
    return per_ticket.groupBy("agent_id", "year_week").agg(
        F.sum("n").alias("actions"), F.count("*").alias("tickets_worked"), F.count_if("closed").alias("tickets_closed")
    )


def kb_deflection_estimate(tickets: DataFrame, kb_keywords: DataFrame) -> DataFrame:
    """Per opening month: tickets, and those whose keywords all have an article.

    Tickets are counted per month and set of keywords first, so that only distinct sets are looked up.
    """
    sets = tickets.groupBy(month_label("opened_at").alias("month"), "keywords").agg(F.count("*").alias("n"))
    covered = kb_keywords.select("keyword").distinct().withColumn("has_article", F.lit(True))
    tags = sets.select("month", "keywords", "n", F.explode_outer("keywords").alias("keyword")).join(covered, "keyword", "left")
    judged = tags.groupBy("month", "keywords", "n").agg(F.every(F.coalesce("has_article", F.lit(False))).alias("deflectable"))
    return (
        judged.groupBy("month")
        .agg(F.sum("n").alias("ticket_count"), F.coalesce(F.sum(F.when(F.col("deflectable"), F.col("n"))), F.lit(0)).alias("deflectable_tickets"))
        .withColumn("deflectable_share", F.col("deflectable_tickets") / F.col("ticket_count"))
    )
