"""The lost-calls reports written as plain SQL (DuckDB dialect)."""

_LIST = """
SELECT DISTINCT id, ag_num, time_start, time_end, (ts_polling_ms + 500) // 1000 AS ringing_s,
       reason_noanswerdesc AS reason, q_call_history_id
FROM agent_attempts
WHERE reason_noanswerdesc = 'Poll expired'
   OR (reason_noanswerdesc = 'User requested' AND time_start > TIMESTAMP '2021-08-01 00:00:00')"""

DROPPED_CALLS_LIST = f"{_LIST}\nORDER BY id DESC\n"

DROPPED_CALLS_PAGE = f"""
WITH l AS ({_LIST}),
n AS (SELECT greatest(1, CAST(ceil(count(*) / 8.0) AS INTEGER)) AS pages FROM l)
SELECT l.*, 1 AS page, pages, CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS row_in_page
FROM l, n ORDER BY id DESC LIMIT 8
"""

DROPPED_CALLS_WITH_CALLER = f"""
WITH l AS ({_LIST}),
q AS (SELECT call_history_id, count(DISTINCT id) AS queue_rows,
             (list(trim(from_userpart) ORDER BY id))[1] AS caller
      FROM queue_calls GROUP BY 1)
SELECT l.id, l.ag_num, l.time_start, l.reason, l.q_call_history_id, q.caller,
       coalesce(q.queue_rows, 0) AS queue_rows
FROM l LEFT JOIN q ON q.call_history_id = l.q_call_history_id
"""

# The call id defaults to the call with the most attempts, ties by smallest id text.
DROPPED_CALL_DETAIL = """
WITH c AS (SELECT q_call_history_id AS cid FROM agent_attempts GROUP BY 1
           ORDER BY count(DISTINCT id) DESC, 1 LIMIT 1),
a AS (SELECT DISTINCT a.* FROM agent_attempts a, c WHERE a.q_call_history_id = c.cid),
q AS (SELECT DISTINCT q.id, q.call_history_id, q.from_userpart FROM queue_calls q, c
      WHERE q.call_history_id = c.cid)
SELECT a.id AS attempt_id, a.ag_num, a.time_start, a.time_end,
       (a.ts_polling_ms + 500) // 1000 AS ringing_s, a.reason_noanswerdesc AS reason,
       a.q_call_history_id, q.id AS queue_call_id, q.from_userpart
FROM a LEFT JOIN q ON q.call_history_id = a.q_call_history_id
ORDER BY attempt_id, queue_call_id NULLS FIRST
"""
