"""Reference SQL (DuckDB) for departments of the past, to test the Spark plans."""

from __future__ import annotations

from ticketlake.operators.cleaning_sql import clean_ctes

_HISTORY = clean_ctes() + r""",
each AS (
  SELECT user_id, exported_on, arg_min(dept, src_line) AS dept_id
  FROM (SELECT *, regexp_replace(dept_id, '^[\p{Z}\x{9}-\x{d}\x{1c}-\x{1f}\x{85}]+|[\p{Z}\x{9}-\x{d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS dept FROM user_exports_raw)
  WHERE regexp_matches(user_id, '[^\p{Z}\x{9}-\x{d}\x{1c}-\x{1f}\x{85}]') AND dept IN (SELECT dept_id FROM dep)
  GROUP BY ALL),
hist AS (
  SELECT user_id, dept_id, exported_on AS valid_from, lead(exported_on) OVER w AS valid_to,
         lag(dept_id) OVER w AS dept_before, lag(exported_on) OVER w AS from_before
  FROM (SELECT *, lag(dept_id) OVER (PARTITION BY user_id ORDER BY exported_on) AS was FROM each)
  WHERE dept_id IS DISTINCT FROM was
  WINDOW w AS (PARTITION BY user_id ORDER BY exported_on))
"""

USER_DEPARTMENT_HISTORY_SQL = _HISTORY + "SELECT user_id, dept_id, valid_from, valid_to FROM hist"

DEPARTMENT_VOLUME_AS_OPENED_SQL = _HISTORY + """,
both_readings AS (
  SELECT strftime(t.opened_at, '%Y-%m') AS month, u.dept_id AS now,
         coalesce((SELECT h.dept_id FROM hist h WHERE h.user_id = u.user_id
                   AND (h.from_before IS NULL OR CAST(t.opened_at AS DATE) >= h.valid_from)
                   AND (h.valid_to IS NULL OR CAST(t.opened_at AS DATE) < h.valid_to)), u.dept_id) AS "then"
  FROM tk t JOIN usr u ON u.user_id = t.reporter_user_id)
SELECT month, dept_id, count(*) FILTER (WHERE reading = 'then') AS tickets_then, count(*) FILTER (WHERE reading = 'now') AS tickets_now
FROM (SELECT month, "then" AS dept_id, 'then' AS reading FROM both_readings UNION ALL SELECT month, now, 'now' FROM both_readings)
GROUP BY ALL
"""

REPORTER_DEPARTMENT_MOVES_SQL = _HISTORY + """
SELECT h.user_id, h.valid_from AS moved_on, h.dept_before AS from_dept_id, h.dept_id AS to_dept_id,
       (SELECT count(*) FROM tk t WHERE t.reporter_user_id = h.user_id AND CAST(t.opened_at AS DATE) < h.valid_from
          AND (CAST(t.opened_at AS DATE) >= h.from_before
               OR NOT EXISTS (SELECT 1 FROM hist e WHERE e.user_id = h.user_id AND e.valid_from < h.from_before))) AS affected_tickets
FROM hist h WHERE h.from_before IS NOT NULL
"""
