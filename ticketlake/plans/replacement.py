"""When to buy new devices for the assets that are due."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import day_of
from ticketlake.operators.lookup import lookup
from ticketlake.operators.ranking import ranked
from ticketlake.plans.reports import assets_due, most_due_first
from ticketlake.plans.tables import CleanTables

#: Days over which an asset's recent tickets are compared with those before.
TREND_DAYS = 90


def asset_replacement_plan(t: CleanTables, prices: DataFrame, min_age: float = 3, budget: int = 100_000) -> DataFrame:
    """All assets due for replacement, most urgent first, and the quarter (1, 2, ...) that can pay for each.

    prices: one price per model. budget: for a quarter; what one leaves is spent in the next.
    Assets without a price have no quarter and take nothing from the budget.
    """
    if budget <= 0:
        raise ValueError("budget must be positive")
    latest = t.kept_lines.select(F.max(day_of("opened_at"))).scalar()
    age = F.datediff(latest, day_of("opened_at"))
    due = assets_due(
        t, min_age,
        F.count_if(age < TREND_DAYS).alias("recent_tickets"),
        F.count_if((age >= TREND_DAYS) & (age < 2 * TREND_DAYS)).alias("earlier_tickets"),
    )
    # An asset without an owner looks up no user; '' lets it take part in the spreading of hot values.
    due = due.withColumns({"owner": F.coalesce("assigned_user_id", F.lit("")), "owned": F.col("assigned_user_id").isNotNull()})
    due = lookup(due, "owner", t.users, "user_id", ["asset_id"], take=["dept_id"])
    due = due.join(prices.select("model", "price"), "model", "left")
    total = F.col("total")
    quarter = F.greatest(F.lit(1), F.ceil(total / budget)).cast("long")
    return ranked(due, most_due_first(), {"total": "price"}).select(
        "rank", "asset_id", "model", "age_years", "warranty_end", F.when(F.col("owned"), F.col("dept_id")).alias("dept_id"), "ticket_count",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("recent_tickets", "earlier_tickets")],
        "price", F.when(F.col("price").isNotNull(), quarter).alias("plan_quarter"),
    )
