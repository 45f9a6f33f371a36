"""Reference SQL (DuckDB) for the service levels, to test the Spark plans."""

from __future__ import annotations

from ticketlake.operators.cleaning_sql import clean_ctes

_LOG = clean_ctes() + r""",
log AS (
  SELECT ticket_id, happened_at, actor_role, actor_id, action, value, min(src_line) AS src_line
  FROM ticket_activity_raw WHERE ticket_id IN (SELECT ticket_id FROM tk) GROUP BY ALL),
status AS (
  SELECT *, value IN ('Closed', 'Resolved') AS closes,
         coalesce(lag(value IN ('Closed', 'Resolved')) OVER (PARTITION BY ticket_id ORDER BY happened_at, src_line), false) AS was
  FROM log WHERE action = 'status' AND regexp_matches(value, '\S')),
handed AS (
  SELECT ticket_id, value <> lag(value) OVER (PARTITION BY ticket_id ORDER BY happened_at, src_line) AS other
  FROM log WHERE action = 'assigned' AND regexp_matches(value, '\S')),
life AS (
  SELECT ticket_id,
         (SELECT min(happened_at) FROM log a WHERE a.ticket_id = l.ticket_id AND actor_role = 'agent') AS first_response_at,
         (SELECT min(happened_at) FROM status s WHERE s.ticket_id = l.ticket_id AND closes) AS first_closed_at,
         coalesce((SELECT arg_max(closes, (happened_at, src_line)) FROM status s WHERE s.ticket_id = l.ticket_id), false) AS is_closed,
         (SELECT count(*) FROM status s WHERE s.ticket_id = l.ticket_id AND was AND NOT closes) AS reopen_count,
         (SELECT count(*) FROM handed h WHERE h.ticket_id = l.ticket_id AND other) AS handoff_count,
         (SELECT count(DISTINCT actor_id) FROM log a
          WHERE a.ticket_id = l.ticket_id AND actor_role = 'agent' AND regexp_matches(actor_id, '\S')) AS agent_count
  FROM (SELECT DISTINCT ticket_id FROM log) l)
"""

TICKET_LIFECYCLE_SQL = _LOG + "SELECT * FROM life"

FIRST_RESPONSE_SLA_SQL = _LOG + """,
waits AS (
  SELECT priority, (epoch_us(first_response_at) - epoch_us(opened_at)) / 3.6e9 AS hours,
         CASE priority WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 8 ELSE 24 END AS target
  FROM life JOIN tk USING (ticket_id))
SELECT priority, count(*) AS ticket_count, count(hours) AS answered, count(*) FILTER (WHERE hours > target) AS breaches,
       avg(hours) AS avg_response_hr, quantile_disc(hours, 0.5) AS median_response_hr
FROM waits GROUP BY priority
"""

REOPENED_TICKETS_SQL = _LOG + """
SELECT strftime(first_closed_at, '%Y-%m') AS month, category_name, count(*) AS closed_tickets,
       count(*) FILTER (WHERE reopen_count > 0) AS reopened_tickets, CAST(sum(reopen_count) AS BIGINT) AS reopenings,
       count(*) FILTER (WHERE reopen_count > 0) / count(*) AS reopen_share
FROM life JOIN tk USING (ticket_id) WHERE first_closed_at IS NOT NULL GROUP BY ALL
"""

AGENT_WORKLOAD_SQL = _LOG + r"""
SELECT actor_id AS agent_id, strftime(happened_at, '%Y-%W') AS year_week, count(*) AS actions,
       count(DISTINCT ticket_id) AS tickets_worked,
       count(DISTINCT ticket_id) FILTER (WHERE src_line IN (SELECT src_line FROM status WHERE closes AND NOT was)) AS tickets_closed
FROM log WHERE actor_role = 'agent' AND regexp_matches(actor_id, '\S') GROUP BY ALL
"""

KB_DEFLECTION_ESTIMATE_SQL = clean_ctes() + r""",
articles AS (
  SELECT DISTINCT lower(regexp_replace(coalesce(tag, ''), '^\s+|\s+$', '', 'g')) AS keyword
  FROM (SELECT unnest(keywords) AS tag FROM kb_articles_raw)),
covered AS (
  SELECT ticket_id FROM tkw GROUP BY ticket_id HAVING bool_and(keyword IN (SELECT keyword FROM articles)))
SELECT strftime(opened_at, '%Y-%m') AS month, count(*) AS ticket_count, count(c.ticket_id) AS deflectable_tickets,
       count(c.ticket_id) / count(*) AS deflectable_share
FROM tk LEFT JOIN covered c USING (ticket_id) GROUP BY month
"""
