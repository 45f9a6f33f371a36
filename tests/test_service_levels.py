"""Service levels: hand-worked cases, and all jobs against their reference SQL."""

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, rows_of_duckdb, rows_of_spark
from ticketlake import catalog
from ticketlake.plans import service_levels as S
from ticketlake.plans import service_levels_sql as Q
from ticketlake.sources.exports import RAW_SCHEMAS

CASES = [
    (catalog.ticket_lifecycle, Q.TICKET_LIFECYCLE_SQL),
    (catalog.first_response_sla, Q.FIRST_RESPONSE_SLA_SQL),
    (catalog.reopened_tickets, Q.REOPENED_TICKETS_SQL),
    (catalog.agent_workload, Q.AGENT_WORKLOAD_SQL),
    (catalog.kb_deflection_estimate, Q.KB_DEFLECTION_ESTIMATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, which, sf001, odd_dir):
    raw_dir = sf001 if which == "sf0.01" else odd_dir
    assert_same_rows(rows_of_spark(job(spark, raw_dir)), rows_of_duckdb(raw_dir, sql))


def at(hour):
    return dt.datetime(2026, 4, 6, hour)


@pytest.fixture(scope="module")
def desk(spark):
    # Tickets and log lines made up for this test; T2 is never answered, T9 is unknown.
    tickets = [("T1", at(8), "High", "Network"), ("T2", at(8), "High", "Network"), ("T3", at(8), "Low", "Network")]
    log = [
        (1, "T1", at(8), "system", "", "assigned", "desk"),
        (2, "T1", at(11), "agent", "G1", "status", "Closed"),
        (3, "T1", at(11), "agent", "G1", "status", "Closed"),  # repeats line 2
        (4, "T1", at(12), "reporter", "", "status", "Open"),
        (5, "T1", at(12), "agent", "G2", "assigned", "network"),
        (6, "T1", at(12), "agent", "G2", "assigned", " "),
        (7, "T1", at(14), "agent", "G2", "status", "Resolved"),
        (8, "T1", at(15), "agent", "G1", "status", "Closed"),  # closed already
        (9, "T2", at(9), None, None, None, None),
        (10, "T9", at(9), "agent", "G1", "replied", ""),
    ]
    return (
        spark.createDataFrame(tickets, "ticket_id string, opened_at timestamp_ntz, priority string, category_name string"),
        spark.createDataFrame(log, RAW_SCHEMAS["ticket_activity_raw"]),
    )


def test_lifecycle_and_its_reports(desk):
    tickets, log = desk
    life = S.ticket_lifecycle(tickets, log)
    assert sorted(map(tuple, life.collect())) == [
        ("T1", at(11), at(11), True, 1, 1, 2),
        ("T2", None, None, False, 0, 0, 0),
    ]
    assert [r.src_line for r in S.unknown_ticket_lines(tickets, log).collect()] == [10]
    assert [tuple(r) for r in S.first_response_sla(tickets, life).collect()] == [("High", 2, 1, 1, 3.0, 3.0)]
    assert [tuple(r) for r in S.reopened_tickets(tickets, life).collect()] == [("2026-04", "Network", 1, 1, 1, 1.0)]
    assert sorted(map(tuple, S.agent_workload(tickets, log).collect())) == [
        ("G1", "2026-14", 2, 1, 1), ("G2", "2026-14", 3, 1, 1),
    ]
