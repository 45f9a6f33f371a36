"""Reference SQL (DuckDB dialect) for the quarantine, profiling and analytics jobs."""

from __future__ import annotations

from ticketlake.operators.cleaning_sql import _WS, _num, _trim, _ts, clean_ctes

TICKET_REJECTS_SQL = f"""
WITH f AS (SELECT ticket_id, min(src_line) AS first FROM tickets_raw GROUP BY ticket_id)
SELECT * FROM (
  SELECT t.src_line, t.ticket_id,
         CASE WHEN t.src_line <> f.first THEN 'duplicate'
              WHEN {_ts('t.opened_at')} IS NULL THEN 'bad_opened_at'
              WHEN {_trim('t.short_description')} = '' THEN 'blank_description' END AS reason
  FROM tickets_raw t JOIN f ON f.ticket_id IS NOT DISTINCT FROM t.ticket_id)
WHERE reason IS NOT NULL
"""

USER_REJECTS_SQL = clean_ctes() + """,
kept AS (SELECT src_line FROM usr),
e_first AS (SELECT email, min(src_line) AS first FROM usr_dep GROUP BY email)
SELECT r.src_line, r.user_id, CASE
    WHEN n.full_name = '' THEN 'blank_name'
    WHEN n.email = '' THEN 'blank_email'
    WHEN n.dept_id NOT IN (SELECT dept_id FROM dep) THEN 'unknown_department'
    WHEN n.src_line <> (SELECT first FROM e_first WHERE e_first.email = n.email) THEN 'duplicate_email'
    ELSE 'duplicate_id' END AS reason
FROM users_raw r JOIN usr_norm n USING (src_line)
WHERE r.src_line NOT IN (SELECT src_line FROM kept)
"""

ASSET_REJECTS_SQL = clean_ctes() + """
SELECT l.src_line, l.asset_id, l.asset_tag,
       CASE WHEN l.src_line NOT IN (SELECT src_line FROM ast_id) THEN 'duplicate_id'
            ELSE 'duplicate_tag' END AS reason
FROM ast_lines l WHERE l.src_line NOT IN (SELECT src_line FROM ast_tag)
"""

KB_REJECTS_SQL = """
SELECT src_line, kb_id, reason FROM (
  SELECT src_line, kb_id,
         CASE WHEN kb_id IS NULL OR kb_id = '' THEN 'missing_id'
              WHEN title IS NULL THEN 'missing_title'
              WHEN src_line > min(src_line) OVER (PARTITION BY kb_id) THEN 'duplicate_id' END AS reason
  FROM kb_articles_raw)
WHERE reason IS NOT NULL
"""

ORPHAN_REFERENCES_SQL = clean_ctes() + """
SELECT 'reporter' AS reference, raw_reporter AS raw_value, count(*) AS rows
FROM tk WHERE reporter_user_id IS NULL GROUP BY raw_reporter
UNION ALL
SELECT 'asset', raw_asset_tag, count(*) FROM tk WHERE asset_tag IS NULL GROUP BY raw_asset_tag
UNION ALL
SELECT 'owner', raw_owner, count(*) FROM ast WHERE assigned_user_id IS NULL GROUP BY raw_owner
"""

_COLS = ", ".join(
    f"coalesce({c}, '')"
    for c in [
        "ticket_id", "opened_at", "closed_at", "status", "priority", "raw_category",
        "short_description", "resolution_notes", "reporter_user_id", "asset_tag",
        "resolution_hours",
    ]
)

DUPLICATE_TICKET_CONFLICTS_SQL = f"""
SELECT ticket_id, count(*) AS line_count, count(DISTINCT ({_COLS})) AS versions,
       count(DISTINCT ({_COLS})) > 1 AS conflicting,
       min(src_line) AS first_src_line, max(src_line) AS last_src_line
FROM tickets_raw GROUP BY ticket_id HAVING count(*) >= 2
"""

UNPARSED_VALUES_SQL = f"""
SELECT column_name, raw_value, count(*) AS rows FROM (
  SELECT 'tickets_raw.opened_at' AS column_name, opened_at AS raw_value,
         {_ts('opened_at')} IS NULL AND {_trim('opened_at')} <> '' AS bad FROM tickets_raw
  UNION ALL
  SELECT 'tickets_raw.closed_at', closed_at,
         {_ts('closed_at')} IS NULL AND {_trim('closed_at')} <> '' FROM tickets_raw
  UNION ALL
  SELECT 'tickets_raw.resolution_hours', resolution_hours,
         {_num('resolution_hours')} IS NULL AND {_trim('resolution_hours')} <> '' FROM tickets_raw
  UNION ALL
  SELECT 'assets_raw.purchase_date', purchase_date,
         {_ts('purchase_date')} IS NULL AND {_trim('purchase_date')} <> '' FROM assets_raw
  UNION ALL
  SELECT 'assets_raw.warranty_end', warranty_end,
         {_ts('warranty_end')} IS NULL AND {_trim('warranty_end')} <> '' FROM assets_raw)
WHERE bad GROUP BY ALL
"""

_REPORTER_JOIN = "FROM tk t JOIN usr u ON u.user_id = t.reporter_user_id JOIN dep d ON d.dept_id = u.dept_id"

DEPARTMENT_CATEGORY_MATRIX_SQL = clean_ctes() + f"""
SELECT d.dept_id, d.dept_name, t.category_name, count(*) AS ticket_count,
       CAST(sum(t.sla_breached) AS BIGINT) AS sla_breaches
{_REPORTER_JOIN} GROUP BY ALL
"""

SLA_COMPLIANCE_BY_DEPARTMENT_SQL = clean_ctes() + f"""
SELECT d.dept_id, d.dept_name, count(*) FILTER (WHERE t.is_closed) AS closed_tickets,
       CAST(sum(t.sla_breached) AS BIGINT) AS sla_breaches,
       CASE WHEN count(*) FILTER (WHERE t.is_closed) > 0
            THEN sum(t.sla_breached) / count(*) FILTER (WHERE t.is_closed) END AS breach_rate
{_REPORTER_JOIN} GROUP BY ALL
"""

MONTHLY_SLA_TREND_SQL = clean_ctes() + """
SELECT strftime(opened_at, '%Y-%m') AS month, priority, count(*) AS ticket_count,
       count(*) FILTER (WHERE is_closed) AS closed_tickets,
       CAST(sum(sla_breached) AS BIGINT) AS sla_breaches,
       CASE WHEN count(*) FILTER (WHERE is_closed) > 0
            THEN sum(sla_breached) / count(*) FILTER (WHERE is_closed) END AS breach_rate,
       avg(resolution_hours) AS avg_resolution_hr
FROM tk GROUP BY ALL
"""

MONTHLY_CATEGORY_TREND_SQL = clean_ctes() + """
SELECT month, category_name, ticket_count,
       ticket_count / sum(ticket_count) OVER (PARTITION BY month) AS share
FROM (SELECT strftime(opened_at, '%Y-%m') AS month, category_name, count(*) AS ticket_count
      FROM tk GROUP BY ALL)
"""

BACKLOG_DAILY_SQL = clean_ctes() + """,
days AS (SELECT CAST(unnest(generate_series(min(CAST(opened_at AS DATE)),
                                            max(CAST(opened_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
         FROM tk)
SELECT d.day,
  (SELECT count(*) FROM tk WHERE CAST(opened_at AS DATE) = d.day) AS opened,
  (SELECT count(*) FROM tk WHERE CAST(closed_at AS DATE) = d.day) AS closed,
  (SELECT count(*) FROM tk WHERE CAST(opened_at AS DATE) <= d.day
     AND (closed_at IS NULL OR CAST(closed_at AS DATE) > d.day)) AS backlog
FROM days d
"""

ROLLING_MTTR_7D_SQL = clean_ctes() + """,
days AS (SELECT CAST(unnest(generate_series(min(CAST(opened_at AS DATE)),
                                            max(CAST(opened_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
         FROM tk)
SELECT d.day, count(t.ticket_id) AS tickets_in_window, avg(t.resolution_hours) AS mean_hours
FROM days d LEFT JOIN tk t
  ON t.resolution_hours IS NOT NULL AND CAST(t.opened_at AS DATE) BETWEEN d.day - 6 AND d.day
GROUP BY d.day
"""

KEYWORD_COOCCURRENCE_SQL = clean_ctes() + """,
n AS (SELECT keyword, count(*) AS n FROM tkw GROUP BY keyword)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS ticket_count,
       count(*) / (na.n + nb.n - count(*)) AS jaccard
FROM tkw a JOIN tkw b ON a.ticket_id = b.ticket_id AND a.keyword < b.keyword
JOIN n na ON na.keyword = a.keyword JOIN n nb ON nb.keyword = b.keyword
GROUP BY a.keyword, b.keyword, na.n, nb.n
"""

MODEL_FAILURE_RATE_SQL = clean_ctes() + """
SELECT a.asset_type, a.model, count(DISTINCT a.asset_id) AS asset_count,
       count(t.ticket_id) AS ticket_count,
       count(t.ticket_id) / count(DISTINCT a.asset_id) AS tickets_per_asset
FROM ast a LEFT JOIN tk t ON t.asset_tag = a.asset_tag
GROUP BY ALL
"""

WARRANTY_EXPIRING_ASSETS_SQL = clean_ctes() + """
SELECT a.asset_id, a.asset_tag, a.model, a.asset_type, a.warranty_end, a.assigned_user_id,
       (SELECT count(*) FROM tk t WHERE t.asset_tag = a.asset_tag) AS ticket_count
FROM ast a
WHERE a.warranty_end BETWEEN CAST(now() AT TIME ZONE 'UTC' AS DATE)
                         AND CAST(now() AT TIME ZONE 'UTC' AS DATE) + 90
"""

ASSET_TICKET_HISTORY_SQL = clean_ctes() + """
SELECT a.asset_id, a.asset_tag, count(t.ticket_id) AS ticket_count,
       CAST(coalesce(sum(t.sla_breached), 0) AS BIGINT) AS sla_breaches,
       min(t.opened_at) AS first_opened_at, max(t.opened_at) AS last_opened_at,
       count(DISTINCT t.reporter_user_id) AS distinct_reporters
FROM ast a LEFT JOIN tk t ON t.asset_tag = a.asset_tag
GROUP BY a.asset_id, a.asset_tag
"""

KB_ARTICLE_REACH_SQL = clean_ctes() + f""",
kbk AS (
  SELECT DISTINCT kb_id, lower(regexp_replace(coalesce(tag, ''), '^{_WS}+|{_WS}+$', '', 'g')) AS keyword
  FROM (SELECT kb_id, unnest(keywords) AS tag FROM kb_articles_raw)),
ids AS (SELECT DISTINCT kb_id FROM kb_articles_raw)
SELECT ids.kb_id,
  (SELECT count(*) FROM kbk WHERE kbk.kb_id IS NOT DISTINCT FROM ids.kb_id) AS tag_count,
  (SELECT count(DISTINCT w.ticket_id) FROM tkw w JOIN kbk ON kbk.keyword = w.keyword
    WHERE kbk.kb_id IS NOT DISTINCT FROM ids.kb_id) AS ticket_count
FROM ids
"""

UNCATEGORIZED_TERMS_SQL = clean_ctes() + r""",
w AS (
  SELECT DISTINCT ticket_id, lower(word) AS word FROM (
    SELECT ticket_id, unnest(string_split_regex(short_description || ' ' || resolution_notes,
                                                '[^\p{L}]+')) AS word
    FROM tk WHERE category_name = 'Uncategorized'))
SELECT word, count(*) AS ticket_count FROM w
WHERE length(word) >= 3 AND word NOT IN (SELECT keyword FROM keyword_map)
GROUP BY word ORDER BY ticket_count DESC, word LIMIT 50
"""

HOURLY_HEATMAP_SQL = clean_ctes() + """
SELECT CAST(isodow(opened_at) AS INTEGER) AS weekday, CAST(hour(opened_at) AS INTEGER) AS hour,
       count(*) AS ticket_count,
       count(*) FILTER (WHERE reporter_user_id IS DISTINCT FROM 'U00000000') / count(*) AS human_share
FROM tk GROUP BY ALL
"""

TOP_REPORTERS_PER_DEPARTMENT_SQL = clean_ctes() + f"""
SELECT dept_id, CAST(rank AS INTEGER) AS rank, user_id, full_name, ticket_count FROM (
  SELECT d.dept_id, u.user_id, u.full_name, count(*) AS ticket_count,
         row_number() OVER (PARTITION BY d.dept_id ORDER BY count(*) DESC, u.user_id) AS rank
  {_REPORTER_JOIN} GROUP BY d.dept_id, u.user_id, u.full_name)
WHERE rank <= 3
"""

LOCATION_VOLUME_SQL = clean_ctes() + f"""
SELECT d.location, count(DISTINCT d.dept_id) AS departments, count(*) AS ticket_count,
       CAST(sum(t.sla_breached) AS BIGINT) AS sla_breaches,
       round(avg(t.resolution_hours) * 100) / 100 + 0.0 AS avg_resolution_hr
{_REPORTER_JOIN} GROUP BY d.location
"""

DISTINCT_REPORTERS_WEEKLY_SQL = clean_ctes() + """
SELECT strftime(opened_at, '%Y-%W') AS year_week, count(*) AS tickets,
       count(DISTINCT reporter_user_id) AS reporters
FROM tk GROUP BY 1
"""

OPEN_TICKET_AGING_SQL = clean_ctes() + """,
m AS (SELECT max(updated_at) AS at FROM tickets_raw),
o AS (SELECT t.priority, t.opened_at,
             (epoch_us(m.at) - epoch_us(t.opened_at)) / 3.6e9 AS h
      FROM tk t, m WHERE t.status = 'Open' AND t.opened_at <= m.at)
SELECT priority,
       CASE WHEN h < 24 THEN '<1d' WHEN h < 72 THEN '1-3d' WHEN h < 168 THEN '3-7d'
            WHEN h < 720 THEN '7-30d' ELSE '30d+' END AS age_band,
       count(*) AS ticket_count, min(opened_at) AS oldest_opened_at
FROM o GROUP BY ALL
"""

KB_COVERAGE_MONTHLY_SQL = clean_ctes() + f""",
kbk AS (
  SELECT DISTINCT lower(regexp_replace(coalesce(tag, ''), '^{_WS}+|{_WS}+$', '', 'g')) AS keyword
  FROM (SELECT unnest(keywords) AS tag FROM kb_articles_raw)),
per AS (
  SELECT k.ticket_id, strftime(t.opened_at, '%Y-%m') AS month,
         bool_and(k.keyword IN (SELECT keyword FROM kbk)) AS covered
  FROM tkw k JOIN tk t USING (ticket_id) GROUP BY ALL)
SELECT month, count(*) AS tagged_tickets, count(*) FILTER (WHERE covered) AS covered_tickets,
       count(*) FILTER (WHERE covered) / count(*) AS covered_share
FROM per GROUP BY month
"""
