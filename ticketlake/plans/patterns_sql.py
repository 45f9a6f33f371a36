"""Reference SQL (DuckDB) for the pattern jobs, written the direct way.

Bursts use one window per keyword over all its tickets, near duplicates a
brute-force self-join per reporter, identity groups a recursive reachability
closure: plain shapes whose cost is fine on test data.
"""

from ticketlake.operators.cleaning_sql import _WS, clean_ctes

INCIDENT_BURSTS_SQL = clean_ctes() + """,
ev AS (
  SELECT k.keyword, t.ticket_id, t.opened_at, t.reporter_user_id,
         lag(t.opened_at) OVER (PARTITION BY k.keyword ORDER BY t.opened_at, t.ticket_id) AS prev
  FROM tkw k JOIN tk t USING (ticket_id)),
st AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch(opened_at) - epoch(prev) > 3600 THEN 1 ELSE 0 END)
            OVER (PARTITION BY keyword ORDER BY opened_at, ticket_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM ev)
SELECT keyword, min(opened_at) AS burst_start, max(opened_at) AS burst_end, count(*) AS ticket_count,
       count(DISTINCT reporter_user_id) AS reporters
FROM st GROUP BY keyword, burst HAVING count(*) >= 5
"""

NEAR_DUPLICATE_TICKETS_SQL = clean_ctes() + r""",
w AS (
  SELECT ticket_id, reporter_user_id, opened_at,
         list_distinct(list_filter(string_split_regex(lower(short_description), '[^\p{L}\p{N}]+'),
                                   lambda x: x <> '')) AS words
  FROM tk WHERE reporter_user_id IS NOT NULL),
p AS (
  SELECT a.ticket_id AS ticket_a, b.ticket_id AS ticket_b, a.reporter_user_id,
         len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
  FROM w a JOIN w b ON a.reporter_user_id = b.reporter_user_id AND a.ticket_id < b.ticket_id
   AND abs(epoch(a.opened_at) - epoch(b.opened_at)) <= 86400
  WHERE len(a.words) > 0 AND len(b.words) > 0)
SELECT * FROM p WHERE similarity >= 0.8
"""

USER_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE
e AS (
  SELECT src_line, 'id:' || user_id AS k FROM users_raw WHERE coalesce(user_id, '') <> ''
  UNION ALL
  SELECT src_line, 'email:' || lower(regexp_replace(coalesce(email, ''), '^{_WS}+|{_WS}+$', '', 'g'))
  FROM users_raw
  WHERE lower(regexp_replace(coalesce(email, ''), '^{_WS}+|{_WS}+$', '', 'g')) <> ''),
adj AS (SELECT DISTINCT a.src_line AS s, b.src_line AS t FROM e a JOIN e b USING (k)),
reach(s, t) AS (
  SELECT src_line, src_line FROM users_raw
  UNION
  SELECT r.s, a.t FROM reach r JOIN adj a ON a.s = r.t),
g AS (SELECT s AS src_line, min(t) AS group_id FROM reach GROUP BY s)
SELECT g.src_line, g.group_id,
       count(*) OVER (PARTITION BY g.group_id) AS group_size,
       (SELECT count(DISTINCT u.user_id) FROM g g2 JOIN users_raw u ON u.src_line = g2.src_line
         WHERE g2.group_id = g.group_id) AS distinct_ids
FROM g
"""
