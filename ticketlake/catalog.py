"""Every named job as a function of (spark, raw_dir) returning a DataFrame.

`raw_dir` is a folder holding the raw exports as `<table>.parquet`. Functions
here only wire the raw tables to the operators and plans with default
parameters; call the plans directly for other parameters or inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.config import DEFAULT_POLICY
from ticketlake.operators import cleaning, kb, keywords
from ticketlake.operators.dedup import first_lines
from ticketlake.plans import departments, digest, replacement, reports, service_levels, storage, triage
from ticketlake.plans.tables import CleanTables
from ticketlake.sources.exports import read_raw_table, ticket_export_lines


def _tables(spark: SparkSession, raw_dir: str) -> CleanTables:
    return CleanTables.from_dir(spark, raw_dir, DEFAULT_POLICY)


# ---------------------------------------------------------------- sources


def read_csv_export(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw ticket export with its declared schema, text byte for byte, null as ''."""
    return ticket_export_lines(read_raw_table(spark, raw_dir, "tickets_raw"))


# ---------------------------------------------------------------- line-level steps


def normalize_text(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.normalize_users(read_raw_table(spark, raw_dir, "users_raw"))


def require_fields(spark: SparkSession, raw_dir: str) -> DataFrame:
    users = read_raw_table(spark, raw_dir, "users_raw")
    return cleaning.require_user_fields(cleaning.normalize_users(users))


def dedup_keep_first(spark: SparkSession, raw_dir: str) -> DataFrame:
    lines = ticket_export_lines(read_raw_table(spark, raw_dir, "tickets_raw"))
    return first_lines(lines.select("ticket_id", "src_line"), ["ticket_id"])


def _measured_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    lines = ticket_export_lines(read_raw_table(spark, raw_dir, "tickets_raw"))
    return cleaning.measure_ticket_lines(lines, DEFAULT_POLICY)


def default_priority(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _measured_lines(spark, raw_dir).select("src_line", "priority")


def coerce_timestamps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _measured_lines(spark, raw_dir).select(
        "src_line", F.col("opened_ts").alias("opened_at"), F.col("closed_ts").alias("closed_at")
    )


def coerce_numeric(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _measured_lines(spark, raw_dir).select(
        "src_line", F.col("supplied_hours").alias("resolution_hours")
    )


def backfill_resolution_hours(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _measured_lines(spark, raw_dir).select(
        "src_line", "is_closed", F.col("hours").alias("resolution_hours")
    )


def flag_sla_breach(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _measured_lines(spark, raw_dir).select("src_line", "sla_breached")


def asset_age(spark: SparkSession, raw_dir: str) -> DataFrame:
    a = cleaning.asset_lines(read_raw_table(spark, raw_dir, "assets_raw"))
    a = cleaning.parse_asset_dates(a, DEFAULT_POLICY.as_of_date())
    return a.select("src_line", "purchase_date", "age_years")


def extract_keywords(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir)
    lines = ticket_export_lines(t.raw.tickets)
    text = keywords.ticket_text(F.col("short_description"), F.col("resolution_notes"))
    return lines.select("src_line", keywords.extract_keywords(t.dictionary, text).alias("keywords"))


def classify_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir)
    lines = ticket_export_lines(t.raw.tickets)
    text = keywords.ticket_text(F.col("short_description"), F.col("resolution_notes"))
    kws = keywords.extract_keywords(t.dictionary, text)
    return lines.select(
        "src_line",
        keywords.classify_category(t.dictionary, F.col("raw_category"), kws).alias(
            "category_name"
        ),
    )


# ---------------------------------------------------------------- cleaned tables


def clean_departments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _tables(spark, raw_dir).departments


def clean_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _tables(spark, raw_dir).users


def clean_assets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _tables(spark, raw_dir).assets


def clean_tickets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _tables(spark, raw_dir).tickets


def drop_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir)
    required = cleaning.require_user_fields(cleaning.normalize_users(t.raw.users))
    return cleaning.users_without_department(required, t.departments)


def null_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _tables(spark, raw_dir).tickets_resolved.select(
        "ticket_id", "raw_reporter", "reporter_user_id", "raw_asset_tag", "asset_tag"
    )


def attach_category_id(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir)
    return cleaning.attach_category_id(
        t.kept_lines.select("ticket_id", "category_name"),
        t.categories,
    ).select("ticket_id", "category_name", "category_id")


def ticket_keywords(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _tables(spark, raw_dir).ticket_keywords


def category_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _tables(spark, raw_dir).categories


def kb_articles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _tables(spark, raw_dir).kb_articles


def kb_keywords(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _tables(spark, raw_dir).kb_keywords


def resolution_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _tables(spark, raw_dir).resolution_metrics


# ---------------------------------------------------------------- standard reports


def top_devices(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_devices(_tables(spark, raw_dir))


def top_departments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_departments(_tables(spark, raw_dir))


def repeat_keywords(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.repeat_keywords(_tables(spark, raw_dir))


def category_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.category_volume(_tables(spark, raw_dir))


def kb_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.kb_gaps(_tables(spark, raw_dir))


def assets_near_eol(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.assets_near_eol(_tables(spark, raw_dir))


def daily_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_volume(_tables(spark, raw_dir))


def priority_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.priority_breakdown(_tables(spark, raw_dir))


def repeat_offenders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.repeat_offenders(_tables(spark, raw_dir))


def kpi_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.kpi_summary(_tables(spark, raw_dir))


def ticket_full(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans.warehouse import ticket_full_view

    return ticket_full_view(_tables(spark, raw_dir))


def kb_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Articles that cannot be loaded, written to a quarantine table."""
    return storage.stored(kb.kb_rejects(read_raw_table(spark, raw_dir, "kb_articles_raw")), "rejected_articles")


# ---------------------------------------------------------------- quarantine and profiles


def ticket_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ticket lines that become no ticket, written to a quarantine table."""
    from ticketlake.operators import rejects

    return storage.stored(rejects.ticket_rejects(read_raw_table(spark, raw_dir, "tickets_raw")), "rejected_tickets")


def user_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """User lines that become no user, written to a quarantine table."""
    from ticketlake.operators import rejects

    t = _tables(spark, raw_dir)
    return storage.stored(rejects.user_rejects(t.raw.users, t.departments), "rejected_users")


def asset_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Asset lines that become no asset, written to a quarantine table."""
    from ticketlake.operators import rejects

    return storage.stored(rejects.asset_rejects(read_raw_table(spark, raw_dir, "assets_raw")), "rejected_assets")


def orphan_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.operators import rejects

    t = _tables(spark, raw_dir)
    return rejects.orphan_references(t.kept_lines, t.users, t.assets, t.assets_staged)


def duplicate_ticket_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.operators import rejects

    return rejects.duplicate_ticket_conflicts(read_raw_table(spark, raw_dir, "tickets_raw"))


def unparsed_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.operators import rejects

    return rejects.unparsed_values(
        read_raw_table(spark, raw_dir, "tickets_raw"), read_raw_table(spark, raw_dir, "assets_raw")
    )


# ---------------------------------------------------------------- analytics


def department_category_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.department_category_matrix(_tables(spark, raw_dir))


def sla_compliance_by_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.sla_compliance_by_department(_tables(spark, raw_dir))


def monthly_sla_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.monthly_sla_trend(_tables(spark, raw_dir))


def monthly_category_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.monthly_category_trend(_tables(spark, raw_dir))


def backlog_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.backlog_daily(_tables(spark, raw_dir))


def rolling_mttr_7d(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.rolling_mttr_7d(_tables(spark, raw_dir))


def weekly_keyword_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.weekly_keyword_counts(_tables(spark, raw_dir))


def keyword_cooccurrence(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.keyword_cooccurrence(_tables(spark, raw_dir))


def open_ticket_aging(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Open-ticket aging at the moment of the export (its latest line change)."""
    from ticketlake.plans import analytics

    t = _tables(spark, raw_dir)
    return analytics.open_ticket_aging(t, analytics.export_moment(t))


def model_failure_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.model_failure_rate(_tables(spark, raw_dir))


def warranty_expiring_assets(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.warranty_expiring_assets(_tables(spark, raw_dir))


def asset_ticket_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.asset_ticket_history(_tables(spark, raw_dir))


def kb_article_reach(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.kb_article_reach(_tables(spark, raw_dir))


def uncategorized_terms(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.uncategorized_terms(_tables(spark, raw_dir))


def hourly_heatmap(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.hourly_heatmap(_tables(spark, raw_dir))


def top_reporters_per_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.top_reporters_per_department(_tables(spark, raw_dir))


def location_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.location_volume(_tables(spark, raw_dir))


def resolution_hours_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.resolution_hours_quantiles(_tables(spark, raw_dir))


def kb_coverage_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.kb_coverage_monthly(_tables(spark, raw_dir))


def distinct_reporters_weekly(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import analytics

    return analytics.distinct_reporters_weekly(_tables(spark, raw_dir))


# ---------------------------------------------------------------- service levels


def _lifecycle(spark: SparkSession, raw_dir: str) -> tuple[CleanTables, DataFrame]:
    t = _tables(spark, raw_dir)
    return t, service_levels.ticket_lifecycle(t.kept_lines, read_raw_table(spark, raw_dir, "ticket_activity_raw"))


def ticket_lifecycle(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores one row per ticket, and the log lines of unknown tickets in a quarantine table."""
    t, lifecycle = _lifecycle(spark, raw_dir)
    log = read_raw_table(spark, raw_dir, "ticket_activity_raw")
    storage.stored(service_levels.unknown_ticket_lines(t.kept_lines, log), "rejected_activity")
    return storage.stored(lifecycle, "ticket_lifecycle")


def first_response_sla(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, lifecycle = _lifecycle(spark, raw_dir)
    return service_levels.first_response_sla(t.kept_lines, lifecycle)


def reopened_tickets(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, lifecycle = _lifecycle(spark, raw_dir)
    return service_levels.reopened_tickets(t.kept_lines, lifecycle)


def agent_workload(spark: SparkSession, raw_dir: str) -> DataFrame:
    log = read_raw_table(spark, raw_dir, "ticket_activity_raw")
    return service_levels.agent_workload(_tables(spark, raw_dir).kept_lines, log)


def kb_deflection_estimate(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir)
    return service_levels.kb_deflection_estimate(t.kept_lines, t.kb_keywords)


# ---------------------------------------------------------------- departments over time


def _history(spark: SparkSession, raw_dir: str) -> tuple[CleanTables, DataFrame]:
    """The cleaned tables, and the stored department periods of all users."""
    t = _tables(spark, raw_dir)
    periods = departments.user_department_history(read_raw_table(spark, raw_dir, "user_exports_raw"), t.departments)
    return t, storage.stored(periods, "user_department_history")


def user_department_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _history(spark, raw_dir)[1]


def department_volume_as_opened(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, history = _history(spark, raw_dir)
    return departments.department_volume_as_opened(t.kept_lines, t.users, history)


def reporter_department_moves(spark: SparkSession, raw_dir: str) -> DataFrame:
    t, history = _history(spark, raw_dir)
    return departments.reporter_department_moves(t.kept_lines, t.users, history)


# ---------------------------------------------------------------- planning and triage


def asset_replacement_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir)
    return replacement.asset_replacement_plan(t, read_raw_table(spark, raw_dir, "device_prices"))


def ticket_article_suggestions(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir)
    still_open = t.kept_lines.where(F.col("status") == t.policy.open_status)
    return triage.ticket_article_suggestions(still_open, t.kb_articles_loadable, t.kb_keywords)


def sla_breach_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    return triage.sla_breach_risk(_tables(spark, raw_dir))


def weekly_digest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the digest of all weeks and writes the latest one as a Markdown file beside it."""
    t = _tables(spark, raw_dir).with_stored_tickets()
    weeks = storage.stored(digest.weekly_digest(t), "weekly_digest")
    digest.write_latest_week(weeks, storage.new_run_dir(spark, "weekly_report"))
    return weeks


# ---------------------------------------------------------------- warehouse jobs

# Statement run by the ad hoc SQL job when none is given: demand per department and category.
DEFAULT_ADHOC_SQL = """
SELECT dept_name, category_name, count(*) AS tickets, sum(sla_breached) AS breaches
FROM ticket_full
GROUP BY dept_name, category_name
ORDER BY tickets DESC, dept_name, category_name
"""


def warehouse_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish a new warehouse version under the shared folder; returns rows per table."""
    from ticketlake.plans import warehouse

    root = storage.join(storage.shared_root(spark), "ticketlake", "warehouse")
    return warehouse.build_warehouse(_tables(spark, raw_dir), root)


def warehouse_quality_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import warehouse

    return warehouse.quality_gate(
        _tables(spark, raw_dir), storage.new_run_dir(spark, "quality_gate")
    )


def row_count_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import warehouse

    root = storage.new_run_dir(spark, "audited_build")
    warehouse.build_warehouse(_tables(spark, raw_dir), root)
    return warehouse.row_count_audit(spark, root)


def report_export(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import warehouse

    out = storage.new_run_dir(spark, "reports")
    counts = warehouse.export_reports(_tables(spark, raw_dir), out, "parquet")
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def adhoc_sql(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import warehouse

    root = storage.new_run_dir(spark, "adhoc_warehouse")
    warehouse.build_warehouse(_tables(spark, raw_dir), root)
    return warehouse.adhoc_sql(spark, root, DEFAULT_ADHOC_SQL)


# ---------------------------------------------------------------- patterns


def incident_bursts(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import patterns

    return patterns.incident_bursts(_tables(spark, raw_dir))


def near_duplicate_tickets(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import patterns

    return patterns.near_duplicate_tickets(_tables(spark, raw_dir))


def user_identity_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import patterns

    storage.shared_root(spark)
    return patterns.user_identity_groups(read_raw_table(spark, raw_dir, "users_raw"))


def ticket_volume_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    from ticketlake.plans import patterns

    return patterns.ticket_volume_forecast(_tables(spark, raw_dir))
