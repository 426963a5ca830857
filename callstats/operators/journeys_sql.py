"""DuckDB statements of the whole-call, line and membership reports, for comparison in tests."""

CALL_JOURNEYS = """
WITH q AS (SELECT DISTINCT * FROM queue_calls),
a AS (SELECT q_call_history_id AS c, count(DISTINCT id) AS attempts, count(DISTINCT ag_num) AS agents
      FROM agent_attempts GROUP BY 1)
SELECT q.call_history_id, CAST(min(time_start) - INTERVAL 3 HOUR AS DATE) AS day, min(time_start) AS started,
       list(q_num ORDER BY time_start, id) AS queues,
       CAST(sum(ts_waiting_ms + ts_polling_ms) AS BIGINT) AS waited_ms,
       CAST(sum(coalesce(ts_servicing_ms, 0)) AS BIGINT) AS talk_ms,
       coalesce(bool_or(ts_servicing_ms > 0), FALSE) AS answered,
       (list(to_dn ORDER BY time_start, id) FILTER (ts_servicing_ms > 0))[1] AS operator,
       coalesce(any_value(a.attempts), 0) AS attempts, coalesce(any_value(a.agents), 0) AS agents
FROM q LEFT JOIN a ON a.c = q.call_history_id GROUP BY 1
"""

REPEAT_CALLERS_BY_DAY = """
WITH r AS (SELECT * FROM queue_calls UNION ALL SELECT * FROM hotline_calls),
n AS (SELECT *, row_number() OVER (PARTITION BY call_history_id ORDER BY time_start, id) AS k,
             bool_and(coalesce(ts_servicing_ms = 0, FALSE)) OVER (PARTITION BY call_history_id) AS silent FROM r),
c AS (SELECT trim(from_userpart) AS caller, time_start AS t, silent FROM n
      WHERE k = 1 AND trim(from_userpart) <> '' AND lower(trim(from_userpart)) <> 'anonymous'),
u AS (SELECT caller, CAST(t - INTERVAL 3 HOUR AS DATE) AS day,
             EXISTS (SELECT 1 FROM c d WHERE d.caller = c.caller AND d.t > c.t AND d.t <= c.t + INTERVAL 1 HOUR) AS again
      FROM c WHERE silent)
SELECT day, count(DISTINCT caller) AS unanswered_callers,
       count(DISTINCT caller) FILTER (again) AS repeat_callers FROM u GROUP BY 1 ORDER BY 1
"""

LINE_PEAK_LOAD_BY_DAY = """
WITH s AS (SELECT i.dn AS line, p.id, p.call_id,
                  (SELECT min(start_time) FROM call_segments g WHERE g.src_part_id = p.id) AS a,
                  (SELECT min(start_time) FROM call_segments g WHERE g.dst_part_id = p.id) AS b,
                  (SELECT max(end_time) FROM call_segments g WHERE g.call_id = p.call_id) AS e
           FROM call_participants p JOIN party_info i ON i.id = p.info_id WHERE i.dn_type = 13),
h AS (SELECT line, least(a, b) + INTERVAL 3 HOUR AS lo, e + INTERVAL 3 HOUR AS hi FROM s WHERE e > least(a, b)),
d AS (SELECT line, lo, hi, unnest(generate_series(date_trunc('day', lo), hi - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM h),
m AS (SELECT DISTINCT line, day, greatest(lo, day) AS moment FROM d),
c AS (SELECT m.line, m.day, m.moment, count(*) AS n FROM m JOIN d ON d.line = m.line AND d.day = m.day
      AND d.lo <= m.moment AND d.hi > m.moment GROUP BY ALL)
SELECT line, CAST(day AS DATE) AS day, max(n) AS peak, arg_min(moment, (-n, moment)) AS peak_at FROM c GROUP BY 1, 2 ORDER BY 1, 2
"""

REGISTRATION_COHORTS = """
WITH a AS (SELECT ID, date_trunc('month', DateRegistered + INTERVAL 3 HOUR) AS cohort FROM accounts WHERE ID <> 100007),
t AS (SELECT DISTINCT a.ID, a.cohort, date_trunc('month', DateCreated + INTERVAL 3 HOUR) AS m
      FROM user_transactions u JOIN a ON a.ID = u.UserID
      WHERE date_trunc('month', DateCreated + INTERVAL 3 HOUR) >= a.cohort),
c AS (SELECT cohort, count(*) AS accounts FROM a GROUP BY 1),
g AS (SELECT cohort, accounts, unnest(generate_series(cohort, (SELECT max(m) FROM t), INTERVAL 1 MONTH)) AS m FROM c)
SELECT CAST(g.cohort AS DATE) AS cohort, CAST(datediff('month', g.cohort, g.m) AS INT) AS month_no, accounts,
       count(t.ID) AS active, count(t.ID) / accounts AS share
FROM g LEFT JOIN t ON t.cohort = g.cohort AND t.m = g.m GROUP BY g.cohort, g.m, accounts ORDER BY 1, 2
"""

REGISTRATION_CONTACT_LIST = """
WITH r AS (SELECT * FROM queue_calls UNION ALL SELECT * FROM hotline_calls),
n AS (SELECT regexp_replace(regexp_replace(from_userpart, '[^0-9]', '', 'g'), '^00', '') AS number, * FROM r),
p AS (SELECT DISTINCT ID, UserName, TelephoneNumber, DateRegistered FROM accounts
      WHERE StatusID = 1 AND BirthDate = TIMESTAMP '1970-01-01' AND TelephoneNumber <> 0 AND ID <> 100007)
SELECT p.ID, UserName, TelephoneNumber, DateRegistered, count(DISTINCT call_history_id) AS calls,
       count(DISTINCT call_history_id) FILTER (ts_servicing_ms > 0) AS answered_calls, max(time_start) AS last_call_at
FROM p LEFT JOIN n ON n.number = CAST(TelephoneNumber AS VARCHAR) AND n.time_start >= p.DateRegistered
GROUP BY 1, 2, 3, 4
"""
