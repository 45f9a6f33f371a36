"""Physical plan shape and approximate-result guarantees."""

import math

import pytest
from pyspark.sql import functions as F

from ticketlake import catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [catalog.clean_tickets, catalog.top_departments, catalog.kb_gaps, catalog.incident_bursts,
     catalog.keyword_cooccurrence, catalog.ticket_full],
)
def test_no_python_evaluation_in_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_keep_first_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(catalog.dedup_keep_first(spark, sf001))
    assert "HashAggregate" in plan
    plan = _plan(catalog.clean_departments(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_read_only_the_columns_they_need(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df = catalog.priority_breakdown(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "ticket_id" in line]
    assert scans
    for scan in scans:
        schema = scan.split("ReadSchema:")[1]
        assert "updated_at" not in schema and "raw_category" not in schema


def test_quantiles_are_group_values_within_the_rank_error(spark, sf001):
    q = {(r.category_name, r.priority): r for r in catalog.resolution_hours_quantiles(spark, sf001).collect()}
    t = catalog._tables(spark, sf001)
    values = (
        t.kept_lines.filter(F.col("resolution_hours").isNotNull())
        .groupBy("category_name", "priority")
        .agg(F.sort_array(F.collect_list("resolution_hours")).alias("v"))
        .collect()
    )
    assert len(values) == len(q)
    for row in values:
        got = q[(row.category_name, row.priority)]
        vals = row.v
        n = len(vals)
        assert got.n == n and got.p50 <= got.p90 <= got.p99
        for quantile, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
            assert value in vals
            rank = sum(1 for x in vals if x <= value)
            target = math.ceil(quantile * n)
            assert abs(rank - target) <= max(1, 0.01 * n) or (
                # ties: some position holding this value is within the allowance
                any(abs(i + 1 - target) <= max(1, 0.01 * n) for i, x in enumerate(vals) if x == value)
            )


def test_results_do_not_depend_on_input_split_or_order(spark, sf001):
    from ticketlake.config import DEFAULT_POLICY
    from ticketlake.plans.tables import CleanTables
    from ticketlake.sources.exports import RawExports

    raw = RawExports.from_dir(spark, sf001)
    shuffled = RawExports(*[
        df.repartition(7, F.xxhash64(*df.columns)).sortWithinPartitions(F.col(df.columns[-1]).desc())
        for df in (raw.departments, raw.users, raw.assets, raw.tickets, raw.kb_articles)
    ], raw.keyword_map)
    a = CleanTables(raw, DEFAULT_POLICY)
    b = CleanTables(shuffled, DEFAULT_POLICY)
    for name in ("departments", "users", "assets", "tickets", "ticket_keywords", "resolution_metrics"):
        x, y = getattr(a, name), getattr(b, name)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, name
