"""Pattern jobs against direct reference SQL, plus exact property checks."""

import datetime as dt
import random
from types import SimpleNamespace

import pytest

from ticketlake import catalog
from ticketlake.plans import patterns
from ticketlake.plans import patterns_sql as P
from tests.conftest import assert_same_rows, rows_of_duckdb, rows_of_spark

CASES = [
    (catalog.incident_bursts, P.INCIDENT_BURSTS_SQL),
    (catalog.near_duplicate_tickets, P.NEAR_DUPLICATE_TICKETS_SQL),
    (catalog.user_identity_groups, P.USER_IDENTITY_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_pattern_matches_reference_sql(spark, job, sql, which, sf001, odd_dir):
    raw_dir = sf001 if which == "sf0.01" else odd_dir
    assert_same_rows(rows_of_spark(job(spark, raw_dir)), rows_of_duckdb(raw_dir, sql))


@pytest.mark.parametrize("common", [0, 3, 1000])
@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_near_duplicates_are_those_of_all_pairs(spark, monkeypatch, threshold, common):
    # Tickets made up for this test: few words, so that many sets are similar.
    pick = random.Random(5)
    words = lambda: " ".join(pick.choices("abcdefghij", k=pick.randint(0, 12)))
    start = dt.datetime(2026, 1, 1)
    rows = [(f"T{i}", pick.choice(["U1", "U2", "gone", None]), words(), start + dt.timedelta(hours=pick.randint(0, 200))) for i in range(250)]
    tables = SimpleNamespace(
        kept_lines=spark.createDataFrame(rows, "ticket_id string, raw_reporter string, short_description string, opened_at timestamp_ntz"),
        users=spark.createDataFrame([("U1",), ("U2",)], "user_id string"),
        hot_references=(spark.createDataFrame([("U1",)], "_hot_value string"), None),
    )
    monkeypatch.setattr(patterns, "COMMON_WORDS", common)
    found = patterns.near_duplicate_tickets(tables, threshold)
    expected = set()
    for a, who, x, opened in rows:
        for b, other, y, later in rows:
            x_words, y_words = set(x.split()), set(y.split())
            if a < b and who == other and who in ("U1", "U2") and x_words and y_words and abs(opened - later) <= dt.timedelta(hours=24):
                if len(x_words & y_words) / len(x_words | y_words) >= threshold:
                    expected.add((a, b))
    pairs = [(r.ticket_a, r.ticket_b) for r in found.collect()]
    assert len(pairs) == len(expected) and set(pairs) == expected
    # words are put in order within each row, not by sorting the words of all tickets together
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_forecast_covers_every_category_and_horizon_day(spark, sf001):
    f = catalog.ticket_volume_forecast(spark, sf001)
    cats = catalog.category_dimension(spark, sf001).count()
    rows = f.collect()
    assert len(rows) == cats * 28
    assert all(r.forecast_tickets >= 0 for r in rows)
    days = [r.day for r in catalog.daily_volume(spark, sf001).collect()]
    one_week = sorted(rows, key=lambda r: (r.category_name, r.day))[:7]
    assert sum(r.history_days for r in one_week) == (max(days) - min(days)).days + 1


def _union_find_groups(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for src, uid, email in rows:
        keys = []
        if uid:
            keys.append(("id", uid))
        e = (email or "").strip().lower()
        if e:
            keys.append(("email", e))
        for k in keys:
            if k in by_key:
                a, b = find(src), find(by_key[k])
                parent[max(a, b)] = min(a, b)
            else:
                by_key[k] = src
    return {src: find(src) for src, _, _ in rows}


def test_identity_groups_follow_long_chains(spark):
    from ticketlake.plans.patterns import user_identity_groups

    # Made-up user lines: a 40-line chain alternating shared ids and shared e-mails,
    # plus blanks, an upper-case padded e-mail and a line with nothing to link by.
    rows = []
    for i in range(40):
        uid = f"U{i // 2}"
        email = f"p{(i + 1) // 2}@example.test"
        rows.append((1000 - i, uid, email if i % 3 else f"  {email.upper()} "))
    rows += [(1, "", ""), (2, None, None), (3, "solo", "solo@example.test")]
    df = spark.createDataFrame(
        [(s, u, "x", e, "D1") for s, u, e in rows],
        "src_line bigint, user_id string, full_name string, email string, dept_id string",
    )
    got = {r.src_line: (r.group_id, r.group_size) for r in user_identity_groups(df).collect()}
    expected = _union_find_groups(rows)
    sizes = {}
    for g in expected.values():
        sizes[g] = sizes.get(g, 0) + 1
    assert got == {s: (g, sizes[g]) for s, g in expected.items()}
    assert got[1000][1] == 40
