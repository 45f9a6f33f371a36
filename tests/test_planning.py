"""Department history, planning and triage: hand-worked cases, and all jobs against their reference SQL."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of_duckdb, rows_of_spark
from ticketlake import catalog
from ticketlake.operators.ranking import ranked
from ticketlake.plans import departments as D
from ticketlake.plans import departments_sql, digest, planning_sql, triage
from ticketlake.sources.exports import RAW_SCHEMAS

CASES = [
    (catalog.user_department_history, departments_sql.USER_DEPARTMENT_HISTORY_SQL),
    (catalog.department_volume_as_opened, departments_sql.DEPARTMENT_VOLUME_AS_OPENED_SQL),
    (catalog.reporter_department_moves, departments_sql.REPORTER_DEPARTMENT_MOVES_SQL),
    (catalog.asset_replacement_plan, planning_sql.ASSET_REPLACEMENT_PLAN_SQL),
    (catalog.ticket_article_suggestions, planning_sql.TICKET_ARTICLE_SUGGESTIONS_SQL),
    (catalog.weekly_digest, planning_sql.WEEKLY_DIGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, which, sf001, odd_dir):
    raw_dir = sf001 if which == "sf0.01" else odd_dir
    assert_same_rows(rows_of_spark(job(spark, raw_dir)), rows_of_duckdb(raw_dir, sql))


def day(month, number=1):
    return dt.date(2026, month, number)


@pytest.fixture(scope="module")
def moved(spark):
    # Exports and tickets made up for this test: U1 leaves A for B and comes back, U2 stays, U3 moves without tickets.
    lines = [
        (1, day(1), "U1", "A"), (2, day(1), "U2", " A "), (3, day(1), "U3", "A"),
        (4, day(2), "U1", "B"), (5, day(2), "U1", "A"), (6, day(2), "U3", "nowhere"), (7, day(2), " ", "A"), (8, day(2), None, "A"),
        (9, day(4), "U1", "A"), (10, day(4), "U2", "A"), (11, day(4), "U3", "B"), (12, day(4), "U1", "A"),
    ]
    opened = [("U1", 1, 31), ("U1", 2, 1), ("U1", 3, 31), ("U1", 4, 1), ("U2", 4, 1), ("U4", 4, 1), ("unknown", 4, 1), ("U1", 1, 1)]
    tickets = [(u, dt.datetime(2026, m, d, 12)) for u, m, d in opened] + [("U1", dt.datetime(2025, 12, 1))]
    users = spark.createDataFrame([("U1", "C"), ("U2", "A"), ("U3", "B"), ("U4", "B")], "user_id string, dept_id string")
    history = D.user_department_history(
        spark.createDataFrame(lines, RAW_SCHEMAS["user_exports_raw"]), spark.createDataFrame([("A",), ("B",), ("C",)], "dept_id string")
    )
    return spark.createDataFrame(tickets, "raw_reporter string, opened_at timestamp_ntz"), users, history


def test_periods_with_returns_gaps_and_double_lines(moved):
    assert sorted(map(tuple, moved[2].collect())) == [
        ("U1", "A", day(1), day(2)), ("U1", "A", day(4), None), ("U1", "B", day(2), day(4)),
        ("U2", "A", day(1), None), ("U3", "A", day(1), day(4)), ("U3", "B", day(4), None),
    ]


def test_tickets_by_the_department_of_their_time(moved):
    assert sorted(map(tuple, D.department_volume_as_opened(*moved).collect())) == [
        ("2025-12", "A", 1, 0), ("2025-12", "C", 0, 1),
        ("2026-01", "A", 2, 0), ("2026-01", "C", 0, 2),
        ("2026-02", "B", 1, 0), ("2026-02", "C", 0, 1),
        ("2026-03", "B", 1, 0), ("2026-03", "C", 0, 1),
        ("2026-04", "A", 2, 1), ("2026-04", "B", 1, 1), ("2026-04", "C", 0, 1),
    ]
    assert sorted(map(tuple, D.reporter_department_moves(*moved).collect())) == [
        ("U1", day(2), "A", "B", 3), ("U1", day(4), "B", "A", 2), ("U3", day(4), "A", "B", 0),
    ]


def test_suggestions_with_ties(spark):
    tickets = [("T1", ["vpn", "email"]), ("T2", ["vpn", "email"]), ("T3", ["printer"]), ("T4", []), ("T5", ["email"])]
    words = {"K1": ["vpn", "email", "x"], "K2": ["vpn", "email"], "K3": ["email", "vpn"], "K4": ["email"], "K5": ["vpn", ""], "K6": ["scanner"], "K9": ["email"]}
    articles = spark.createDataFrame([(k, f"about {k}") for k in words if k != "K9"], "kb_id string, title string")
    keywords = spark.createDataFrame([(k, w) for k, ws in words.items() for w in ws] + [(None, "vpn")], "kb_id string, keyword string")
    found = triage.ticket_article_suggestions(spark.createDataFrame(tickets, "ticket_id string, keywords array<string>"), articles, keywords, k=4)
    both = [(1, "K2", "about K2", 2), (2, "K3", "about K3", 2), (3, "K1", "about K1", 2), (4, "K4", "about K4", 1)]
    one = [(1, "K4", "about K4", 1), (2, "K2", "about K2", 1), (3, "K3", "about K3", 1), (4, "K1", "about K1", 1)]
    assert sorted(map(tuple, found.collect())) == [("T1", *r) for r in both] + [("T2", *r) for r in both] + [("T5", *r) for r in one]
    # no task sorts all articles that share a word with a set of keywords
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_ranks_and_running_totals_over_several_ranges(spark):
    rows = [(i, (i * 37) % 101, None if i % 5 == 0 else i) for i in range(1000)]
    df = spark.createDataFrame(rows, "id int, size int, price int").repartition(7)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that small ranges are not put together
    try:
        found = [tuple(r) for r in ranked(df, [F.desc("size"), F.asc("id")], {"total": "price"}).orderBy("rank").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    total, expected = 0, []
    for rank, (i, size, price) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1):
        total += price or 0
        expected.append((i, size, price, rank, total))
    assert found == expected


def test_breach_risk_on_later_tickets(spark):
    """Where no fact tells breaches apart, the estimate must stay as good as the overall share."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    t = catalog._tables(spark, folder).with_stored_tickets()
    risk = triage.sla_breach_risk(t).join(t.kept_lines.select("ticket_id", "sla_breached", "is_closed", "opened_at", "status"), "ticket_id", "right")
    latest = risk.where("is_closed").agg(F.max(F.col("opened_at").cast("date"))).first()[0]
    checked = F.col("is_closed") & (F.col("opened_at") >= F.lit(latest - dt.timedelta(27)))
    learned = risk.where(F.col("is_closed") & ~checked).agg(F.avg("sla_breached")).first()[0]
    n, error, plain_error, mean, share = risk.where("ticket_set = 'check'").agg(
        F.count("*"), F.avg((F.col("risk") - F.col("sla_breached")) ** 2), F.avg((F.lit(learned) - F.col("sla_breached")) ** 2), F.avg("risk"), F.avg("sla_breached")
    ).first()
    assert n == risk.where(checked).count() >= 1000
    assert error <= 1.002 * plain_error
    assert abs(mean - share) < 0.03
    assert risk.where("status = 'Open' AND (risk IS NULL OR risk < 0 OR risk > 1 OR ticket_set <> 'open')").count() == 0


def test_breach_shares_find_what_tells(spark):
    """Made-up tickets: high priority breaches half the time, low priority a tenth; the topic tells nothing."""
    rows = [(p, t, int(i % 10 < tenths)) for p, tenths in (("High", 5), ("Low", 1)) for t in ("vpn", "email") for i in range(1000)]
    closed = spark.createDataFrame(rows + [("Low", "rare", 1)], "priority string, topic string, sla_breached int")
    overall, (by_priority, by_topic) = triage.breach_shares(closed, ("priority", "topic"))
    assert closed.select(overall).first()[0] == (1201 + 1) / (4001 + 2)
    assert {r["priority"]: round(r["share"], 2) for r in by_priority.collect()} == {"High": 0.5, "Low": 0.1}
    shares = {(r["priority"], r["topic"]): r["share"] for r in by_topic.collect()}
    assert abs(shares["Low", "rare"] - 0.1) < 0.05 and abs(shares["High", "vpn"] - 0.5) < 0.01
    nothing, levels = triage.breach_shares(closed.limit(0), ("priority",))
    assert closed.select(nothing).first()[0] == 0.5 and levels[0].count() == 0


def test_written_digest(spark, tmp_path):
    rows = [("2026-01", 10, None, 1, "Network", None, "D1", "A|B"), ("2026-02", 8, -2, 2, "Network", "vpn", "D1", "A|B *x*")]
    weeks = spark.createDataFrame(rows, "year_week string, ticket_count long, ticket_change long, sla_breaches long, top_category string, top_keyword string, top_dept_id string, top_model string")
    path = digest.write_latest_week(weeks, str(tmp_path))
    text = open(path, encoding="utf-8").read()
    assert path.endswith("week-2026-02.md") and "8 (-2 on the week before)" in text and r"| Device model | A\|B \*x\* |" in text
    assert "first week" in digest.digest_text(weeks.first()) and "| Keyword | none |" in digest.digest_text(weeks.first())
    assert digest.write_latest_week(weeks.limit(0), str(tmp_path)) is None
