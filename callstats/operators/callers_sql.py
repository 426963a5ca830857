"""Caller reports written as plain SQL (DuckDB dialect)."""

from callstats.operators.calls_sql import _LEGS

_CALLER = "CASE WHEN trim(from_userpart) <> '' AND lower(trim(from_userpart)) <> 'anonymous' THEN trim(from_userpart) END"

TOP_CALLERS = f"""
WITH q AS (SELECT DISTINCT id, {_CALLER} AS caller, ts_servicing_ms FROM queue_calls
           WHERE time_start - INTERVAL 3 HOUR > TIMESTAMP '2021-08-01 00:00:00'),
c AS (SELECT caller, count(*) AS calls, count(*) FILTER (WHERE ts_servicing_ms > 0) AS answered
      FROM q WHERE caller IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY calls DESC, caller) AS INTEGER) AS rank, * FROM c)
SELECT rank, caller, calls, answered FROM r WHERE rank <= 20 ORDER BY rank
"""

DISTINCT_CALLERS_BY_DAY = f"""
SELECT CAST(time_start - INTERVAL 3 HOUR AS DATE) AS day, count(*) AS calls,
       count(DISTINCT {_CALLER}) AS callers
FROM (SELECT DISTINCT * FROM queue_calls) GROUP BY 1 ORDER BY 1
"""

CALL_TRANSFER_CHAINS = """
WITH pd AS (SELECT p.id, i.dn FROM call_participants p LEFT JOIN party_info i ON i.id = p.info_id),
l AS (SELECT s.call_id, s.seq_order, s.start_time, s.id, sp.dn AS src_dn, dp.dn AS dst_dn
      FROM call_segments s LEFT JOIN pd sp ON sp.id = s.src_part_id LEFT JOIN pd dp ON dp.id = s.dst_part_id)
SELECT call_id, CAST(count(*) AS INTEGER) AS legs,
       CAST(count(*) FILTER (WHERE seq_order > 1) AS INTEGER) AS transfers,
       (list(src_dn ORDER BY seq_order, start_time, id))[1] AS first_src_dn,
       (list(dst_dn ORDER BY seq_order, start_time, id))[-1] AS last_dst_dn,
       list(dst_dn ORDER BY seq_order, start_time, id) AS path,
       (list(start_time ORDER BY seq_order, start_time, id))[1] AS started
FROM l GROUP BY call_id
"""

MISSED_CALLERS_WITHOUT_CALLBACK = f"""
WITH {_LEGS},
c AS (SELECT DISTINCT id, call_history_id, {_CALLER} AS caller, time_start FROM queue_calls
      WHERE ts_servicing_ms = 0),
b AS (SELECT trim(dst_caller_number) AS caller, start_time FROM legs
      WHERE action_id = 1 AND src_dn_type = 0 AND dst_dn_type = 13)
SELECT c.id AS queue_call_id, c.call_history_id, c.caller, c.time_start,
       min(b.start_time) IS NOT NULL AS called_back, min(b.start_time) AS first_callback_at
FROM c LEFT JOIN b ON b.caller = c.caller AND b.start_time >= c.time_start
                  AND b.start_time <= c.time_start + INTERVAL 24 HOUR
WHERE c.caller IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

QUEUE_DAILY_FIGURES = """
SELECT q_num, CAST(time_start - INTERVAL 3 HOUR AS DATE) AS day, count(*) AS offered,
       count(*) FILTER (WHERE ts_servicing_ms > 0) AS answered,
       count(*) FILTER (WHERE ts_servicing_ms = 0) AS unanswered,
       (sum(ts_waiting_ms) + 500 * count(*)) // (1000 * count(*)) AS wait_s
FROM (SELECT DISTINCT id, q_num, time_start, ts_servicing_ms, ts_waiting_ms FROM queue_calls)
GROUP BY 1, 2 ORDER BY 1, 2
"""

SERVICE_LEVEL_BY_DAY = """
SELECT CAST(time_start - INTERVAL 3 HOUR AS DATE) AS day, count(*) AS answered,
       count(*) FILTER (WHERE ts_waiting_ms + ts_polling_ms <= 20000) AS in_time,
       count(*) FILTER (WHERE ts_waiting_ms + ts_polling_ms <= 20000) / count(*) AS service_level
FROM (SELECT DISTINCT id, time_start, ts_waiting_ms, ts_polling_ms FROM queue_calls WHERE ts_servicing_ms > 0)
GROUP BY 1 ORDER BY 1
"""

AGENT_ATTEMPT_REASONS_BY_DAY = """
SELECT ag_num AS operator, CAST(time_start AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE reason_noanswerdesc = 'Poll expired') AS poll_expired,
       count(*) FILTER (WHERE reason_noanswerdesc = 'User requested') AS user_requested,
       count(*) FILTER (WHERE reason_noanswerdesc = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE reason_noanswerdesc = 'Rejected') AS rejected,
       count(*) FILTER (WHERE reason_noanswerdesc = 'Answered') AS answered_elsewhere,
       count(*) FILTER (WHERE reason_noanswerdesc IS NULL OR reason_noanswerdesc NOT IN
                        ('Poll expired', 'User requested', 'Cancelled', 'Rejected', 'Answered')) AS other
FROM (SELECT DISTINCT id, ag_num, time_start, reason_noanswerdesc FROM agent_attempts)
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2
"""

ABANDONED_AFTER_WAIT_BY_DAY = """
SELECT CAST(time_start - INTERVAL 3 HOUR AS DATE) AS day, count(*) AS unanswered,
       count(*) FILTER (WHERE w < 30000) AS under_30s,
       count(*) FILTER (WHERE w >= 30000 AND w < 60000) AS from_30s_to_1m,
       count(*) FILTER (WHERE w >= 60000 AND w < 120000) AS from_1m_to_2m,
       count(*) FILTER (WHERE w >= 120000 AND w < 300000) AS from_2m_to_5m,
       count(*) FILTER (WHERE w >= 300000) AS from_5m,
       (sum(ts_waiting_ms) + 500 * count(*)) // (1000 * count(*)) AS mean_ivr_s
FROM (SELECT DISTINCT id, time_start, ts_waiting_ms, ts_waiting_ms + ts_polling_ms AS w
      FROM queue_calls WHERE ts_servicing_ms = 0)
GROUP BY 1 ORDER BY 1
"""
