"""Departments of the past, from successive user exports.

Reports by department usually take each reporter's department of today, so they change
whenever people move. Dated periods keep them stable. Tickets are counted per reporter and day
before they meet the periods, so that a reporter of many tickets has no more rows than days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import day_of, is_blank, month_label, ustrip


def user_department_history(user_exports: DataFrame, departments: DataFrame) -> DataFrame:
    """Periods in which a user belonged to a department: valid_from inclusive, valid_to exclusive or null.

    Lines without a user or a known department are ignored; of several lines of a user in one
    export the first counts. An export that misses a user ends nothing.
    """
    lines = user_exports.where(~is_blank("user_id")).select("src_line", "exported_on", "user_id", ustrip("dept_id").alias("dept_id"))
    known = lines.join(departments.select("dept_id"), "dept_id", "left_semi")
    each = known.groupBy("user_id", "exported_on").agg(F.min_by("dept_id", "src_line").alias("dept_id"))
    of_user = Window.partitionBy("user_id").orderBy("exported_on")
    starts = each.withColumn("before", F.lag("dept_id").over(of_user)).where("before IS NULL OR before <> dept_id")
    return starts.select("user_id", "dept_id", F.col("exported_on").alias("valid_from"), F.lead("exported_on").over(of_user).alias("valid_to"))


def _tickets_by_period(tickets: DataFrame, users: DataFrame, history: DataFrame) -> DataFrame:
    """Tickets of known users per user and opening day (n), with the period they were opened in.

    A user's first period also takes what came before it. Without any period, valid_from is null.
    """
    per_day = tickets.groupBy(F.col("raw_reporter").alias("user_id"), day_of("opened_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    per_day = per_day.join(users.select("user_id", F.col("dept_id").alias("dept_now")), "user_id")
    first = F.min("valid_from").over(Window.partitionBy("user_id"))
    periods = history.select(F.col("user_id").alias("of"), "dept_id", "valid_from", "valid_to", (F.col("valid_from") == first).alias("is_first"))
    opened_in = (F.col("is_first") | (F.col("day") >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    return per_day.join(periods, (F.col("user_id") == F.col("of")) & opened_in, "left")


def department_volume_as_opened(tickets: DataFrame, users: DataFrame, history: DataFrame) -> DataFrame:
    """Tickets per month and department: as it was when they were opened, and as it is today."""
    both = F.explode(F.array(
        F.struct(F.coalesce("dept_id", "dept_now").alias("dept_id"), F.col("n").alias("then"), F.lit(0).alias("now")),
        F.struct(F.col("dept_now").alias("dept_id"), F.lit(0).alias("then"), F.col("n").alias("now")),
    ))
    counted = _tickets_by_period(tickets, users, history).select(month_label("day").alias("month"), both.alias("c"))
    return counted.groupBy("month", "c.dept_id").agg(F.sum("c.then").alias("tickets_then"), F.sum("c.now").alias("tickets_now"))


def reporter_department_moves(tickets: DataFrame, users: DataFrame, history: DataFrame) -> DataFrame:
    """Each change of a user's department, with the tickets they opened in the department they left."""
    opened = _tickets_by_period(tickets, users, history).groupBy("user_id", "valid_from").agg(F.sum("n").alias("n"))
    of_user = Window.partitionBy("user_id").orderBy("valid_from")
    moves = history.select(
        "user_id",
        F.col("valid_from").alias("moved_on"),
        F.lag("dept_id").over(of_user).alias("from_dept_id"),
        F.col("dept_id").alias("to_dept_id"),
        F.lag("valid_from").over(of_user).alias("valid_from"),
    ).where("valid_from IS NOT NULL")
    return moves.join(opened, ["user_id", "valid_from"], "left").select(
        "user_id", "moved_on", "from_dept_id", "to_dept_id", F.coalesce("n", F.lit(0)).alias("affected_tickets")
    )
