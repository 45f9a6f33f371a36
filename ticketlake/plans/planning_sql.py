"""Reference SQL (DuckDB) for the replacement plan, article suggestions and weekly digest, to test the Spark plans."""

from __future__ import annotations

from ticketlake.operators.cleaning_sql import clean_ctes

ASSET_REPLACEMENT_PLAN_SQL = clean_ctes() + """,
latest AS (SELECT max(CAST(opened_at AS DATE)) AS day FROM tk),
due AS (
  SELECT a.*, coalesce(c.n, 0) AS ticket_count, coalesce(c.recent, 0) AS recent_tickets, coalesce(c.earlier, 0) AS earlier_tickets
  FROM ast a LEFT JOIN (
    SELECT asset_tag, count(*) AS n,
           count(*) FILTER (WHERE CAST(opened_at AS DATE) > day - 90) AS recent,
           count(*) FILTER (WHERE CAST(opened_at AS DATE) <= day - 90 AND CAST(opened_at AS DATE) > day - 180) AS earlier
    FROM tk, latest GROUP BY asset_tag) c ON c.asset_tag = a.asset_tag
  WHERE a.age_years >= 3 OR a.compliance_status = 'Non-compliant'),
plan AS (
  SELECT row_number() OVER w AS rank, due.*, u.dept_id, p.price, coalesce(sum(p.price) OVER w, 0) AS total
  FROM due LEFT JOIN usr u ON u.user_id = due.assigned_user_id LEFT JOIN device_prices p ON p.model = due.model
  WINDOW w AS (ORDER BY ticket_count DESC, age_years DESC NULLS LAST, asset_id ROWS UNBOUNDED PRECEDING))
SELECT rank, asset_id, model, age_years, warranty_end, dept_id, ticket_count, recent_tickets, earlier_tickets, price,
       CASE WHEN price IS NOT NULL THEN greatest(1, CAST((total + 99999) // 100000 AS BIGINT)) END AS plan_quarter
FROM plan
"""

TICKET_ARTICLE_SUGGESTIONS_SQL = clean_ctes() + r""",
tags AS (
  SELECT DISTINCT kb_id, lower(regexp_replace(coalesce(tag, ''), '^[\p{Z}\x{9}-\x{d}\x{1c}-\x{1f}\x{85}]+|[\p{Z}\x{9}-\x{d}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS keyword
  FROM (SELECT kb_id, unnest(keywords) AS tag FROM kb_articles_raw)),
articles AS (
  SELECT kb_id, title, (SELECT count(*) FROM tags t WHERE t.kb_id = k.kb_id) AS n_words
  FROM kb_articles_raw k
  WHERE title IS NOT NULL AND kb_id <> '' AND src_line = (SELECT min(src_line) FROM kb_articles_raw o WHERE o.kb_id = k.kb_id)),
pairs AS (
  SELECT ticket_id, kb_id, count(*) AS shared FROM tkw JOIN tags USING (keyword)
  WHERE ticket_id IN (SELECT ticket_id FROM tk WHERE status = 'Open') GROUP BY ALL)
SELECT ticket_id, CAST(row_number() OVER (PARTITION BY ticket_id ORDER BY shared DESC, n_words, kb_id) AS INT) AS rank, kb_id, title, shared AS shared_keywords
FROM pairs JOIN articles USING (kb_id) QUALIFY rank <= 3
"""

WEEKLY_DIGEST_SQL = clean_ctes() + """,
wk AS (SELECT *, strftime(opened_at, '%Y-%W') AS year_week FROM tk),
named AS (
  SELECT year_week, 'category' AS kind, category_name AS name FROM wk
  UNION ALL SELECT year_week, 'keyword', keyword FROM wk JOIN tkw USING (ticket_id)
  UNION ALL SELECT year_week, 'dept', d.dept_id FROM wk JOIN usr u ON u.user_id = wk.reporter_user_id JOIN dep d ON d.dept_id = u.dept_id
  UNION ALL SELECT year_week, 'model', a.model FROM wk JOIN ast a ON a.asset_tag = wk.asset_tag),
top AS (
  SELECT year_week, kind, name FROM named WHERE name IS NOT NULL GROUP BY year_week, kind, name
  QUALIFY row_number() OVER (PARTITION BY year_week, kind ORDER BY count(*) DESC, name) = 1)
SELECT year_week, count(*) AS ticket_count, count(*) - lag(count(*)) OVER (ORDER BY year_week) AS ticket_change,
       CAST(sum(sla_breached) AS BIGINT) AS sla_breaches,
       (SELECT name FROM top WHERE top.year_week = wk.year_week AND kind = 'category') AS top_category,
       (SELECT name FROM top WHERE top.year_week = wk.year_week AND kind = 'keyword') AS top_keyword,
       (SELECT name FROM top WHERE top.year_week = wk.year_week AND kind = 'dept') AS top_dept_id,
       (SELECT name FROM top WHERE top.year_week = wk.year_week AND kind = 'model') AS top_model
FROM wk GROUP BY year_week
"""
