"""End to end over a small hand-worked export set read from real CSV and JSON files.

The files in tests/golden are invented for this test (names, e-mails and ids
are made up); they pack the tricky rules into a few lines, and every expected
value below was worked out by hand from the cleaning and report rules.
"""

import datetime as dt
import os

import pytest

from ticketlake.config import Policy
from ticketlake.plans import analytics, reports
from ticketlake.plans.tables import CleanTables
from ticketlake.sources.exports import RawExports

GOLDEN = os.path.join(os.path.dirname(__file__), "golden")


@pytest.fixture(scope="module")
def t(spark):
    raw = RawExports.from_export_files(spark, GOLDEN)
    return CleanTables(raw, Policy(as_of=dt.date(2026, 6, 1)))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_departments_keep_padded_id(t):
    assert sorted(rows(t.departments)) == [
        (" D3", "Padded", "Ottawa"),
        ("D1", "Finance", "Toronto"),
        ("D2", "Legal", "Montreal"),
    ]


def test_users_dedup_steps_are_sequential(t):
    assert sorted(rows(t.users)) == [
        ("U1", "Ann Lee", "ann@x.test", "D1"),
        ("U3", "Bo Kim", "bo@x.test", "D2"),
    ]


def test_assets_age_and_owner(t):
    got = sorted((r.asset_id, r.age_years, r.assigned_user_id) for r in t.assets.collect())
    assert got == [("A1", 3.0, "U1"), ("A2", 2.99, None), ("A3", None, None), ("A4", 6.0, "U3")]


def test_categories_and_kb(t):
    assert sorted(rows(t.categories)) == [(1, "Application"), (2, "Network"), (3, "Uncategorized")]
    assert sorted(r.keywords for r in t.kb_articles.collect()) == ["", "VPN, vpn,reset", "vpn,intune"]
    assert sorted(rows(t.kb_keywords)) == [
        ("KB1", "reset"), ("KB1", "vpn"), ("KB2", "intune"), ("KB2", "vpn")
    ]


def test_tickets_table(t):
    cats = dict((n, i) for i, n in rows(t.categories))
    got = {
        r.ticket_id: (r.priority, r.resolution_hours, r.sla_breached, r.reporter_user_id, r.asset_tag, r.category_id)
        for r in t.tickets.collect()
    }
    assert got == {
        "I1": ("Critical", 4.0, 0, "U1", "G1", cats["Network"]),
        "I2": ("High", 9.0, 1, "U1", "G1", cats["Application"]),
        "I3": ("Medium", 100.0, 0, "U3", None, cats["Network"]),
        "I4": ("Low", -2.0, 0, None, "G3", cats["Network"]),
        "I5": ("Medium", None, 0, "U3", None, cats["Uncategorized"]),
    }
    kw = sorted(rows(t.ticket_keywords))
    assert kw == [("I1", "vpn"), ("I2", "intune"), ("I2", "vpn"), ("I3", "laptop"), ("I3", "vpn"), ("I4", "vpn")]
    assert t.resolution_metrics.count() == 4


def test_reports(t):
    assert rows(reports.top_devices(t)) == [("Laptop", "M1", 2, 6.5, 1), ("Printer", "M2", 1, -2.0, 0)]
    assert rows(reports.top_departments(t)) == [
        ("D1", "Finance", "Toronto", 2, 6.5, 1),
        ("D2", "Legal", "Montreal", 2, 100.0, 0),
    ]
    assert rows(reports.repeat_keywords(t)) == [("vpn", 4, 4, 1.0)]
    assert rows(reports.category_volume(t)) == [
        ("Network", 3, 34.0, 0), ("Application", 1, 9.0, 1), ("Uncategorized", 1, None, 0)
    ]
    assert rows(reports.kb_gaps(t)) == [
        ("vpn", 4, "Covered", "KB1, KB2"), ("intune", 1, "Covered", "KB2"), ("laptop", 1, "No KB", None)
    ]
    assert [(r.asset_id, r.ticket_count) for r in reports.assets_near_eol(t).collect()] == [
        ("A1", 2), ("A3", 1), ("A4", 0)
    ]
    assert rows(reports.daily_volume(t)) == [
        (dt.date(2025, 12, 22), 1, 0), (dt.date(2025, 12, 29), 1, 1),
        (dt.date(2026, 1, 1), 1, 0), (dt.date(2026, 1, 5), 2, 0),
    ]
    assert rows(reports.priority_breakdown(t)) == [
        ("Critical", 1, 4.0, 0), ("High", 1, 9.0, 1), ("Medium", 2, 100.0, 0), ("Low", 1, -2.0, 0)
    ]
    assert rows(reports.repeat_offenders(t)) == []
    assert rows(reports.repeat_offenders(t, min_tickets=2)) == [
        ("U1", "Ann Lee", "Finance", 2), ("U3", "Bo Kim", "Legal", 2)
    ]
    assert rows(reports.kpi_summary(t)) == [(5, 1, 27.75, 1, 4, 1)]


def test_counts_add_up_to_the_total(t):
    total = reports.kpi_summary(t).first().total_tickets
    for df in (reports.category_volume(t), reports.daily_volume(t), reports.priority_breakdown(t)):
        assert sum(r.ticket_count for r in df.collect()) == total
    assert sum(r.ticket_count for r in analytics.monthly_category_trend(t).collect()) == total
