"""The nightly report written as plain SQL (DuckDB dialect), day by day.

Unlike the DataFrame code, which dates each row once and groups, these
statements join every row to every calendar day whose open window holds
it: the report's definition stated directly. ``as_of`` defaults to the day
after the last local call day and ``first_day`` to 2021-08-01.
"""

from callstats.operators.calls_sql import _LEGS

_CALENDAR = """
p AS (SELECT max(CAST(time_start - INTERVAL 3 HOUR AS DATE)) + 1 AS as_of FROM queue_calls),
cal AS (SELECT CAST(unnest(generate_series(DATE '2021-08-01', as_of - 1, INTERVAL 1 DAY)) AS TIMESTAMP) AS d
        FROM p)"""

_INC = """
q AS (SELECT DISTINCT id, time_start - INTERVAL 3 HOUR AS l, ts_servicing_ms, ts_waiting_ms, ts_polling_ms
      FROM queue_calls WHERE ts_servicing_ms <> 0),
inc AS (SELECT cal.d, count(*) AS in_calls,
          (sum(ts_servicing_ms) + 500 * count(*)) // (1000 * count(*)) AS talk_s,
          (sum(ts_waiting_ms) + 500 * count(*)) // (1000 * count(*)) AS ivr_s,
          (sum(ts_polling_ms) + 500 * count(*)) // (1000 * count(*)) AS ringing_s
        FROM q JOIN cal ON q.l > cal.d AND q.l < cal.d + INTERVAL 1 DAY GROUP BY 1)"""

_MIS = """
a AS (SELECT DISTINCT id, time_start, time_end FROM agent_attempts
      WHERE reason_noanswerdesc NOT IN ('Answered', 'Poll expired')),
mis AS (SELECT cal.d, count(*) AS missed_calls
        FROM a JOIN cal ON a.time_start > cal.d AND a.time_end < cal.d + INTERVAL 1 DAY GROUP BY 1)"""

DAILY_CALL_REPORT = f"""
WITH {_LEGS}, {_CALENDAR}, {_INC}, {_MIS},
o AS (SELECT start_time + INTERVAL 3 HOUR AS s, end_time + INTERVAL 3 HOUR AS e FROM legs
      WHERE action_id = 1 AND seq_order = 1 AND src_dn_type = 0 AND dst_dn_type = 13),
outg AS (SELECT cal.d, count(*) AS out_calls
         FROM o JOIN cal ON o.s > cal.d AND o.e < cal.d + INTERVAL 1 DAY GROUP BY 1)
SELECT CAST(cal.d AS DATE) AS day, coalesce(in_calls, 0) AS in_calls, talk_s, ivr_s, ringing_s,
       coalesce(out_calls, 0) AS out_calls, coalesce(missed_calls, 0) AS missed_calls
FROM cal LEFT JOIN inc USING (d) LEFT JOIN outg USING (d) LEFT JOIN mis USING (d)
ORDER BY day DESC
"""

DAILY_MISSED_RATE = f"""
WITH {_CALENDAR}, {_INC}, {_MIS},
r AS (SELECT CAST(cal.d AS DATE) AS day, coalesce(in_calls, 0) AS in_calls,
             coalesce(missed_calls, 0) AS missed_calls
      FROM cal LEFT JOIN inc USING (d) LEFT JOIN mis USING (d))
SELECT day, in_calls, missed_calls,
       CASE WHEN in_calls + missed_calls > 0
            THEN missed_calls / (in_calls + missed_calls) END AS missed_rate
FROM r ORDER BY day DESC
"""

DAILY_CALL_SERIES_FILES = f"""
WITH r AS ({DAILY_CALL_REPORT}),
e AS (SELECT (CAST(day - DATE '1970-01-01' AS BIGINT)) * 86400000 - 10800000 AS epoch_ms, * FROM r)
SELECT 'incoming' AS series, epoch_ms, in_calls AS n FROM e
UNION ALL SELECT 'outgoing', epoch_ms, out_calls FROM e
UNION ALL SELECT 'cancelled', epoch_ms, missed_calls FROM e
"""

DAILY_REPORT_PAGE = f"""
WITH r AS ({DAILY_CALL_REPORT}),
n AS (SELECT greatest(1, CAST(ceil(count(*) / 8.0) AS INTEGER)) AS pages FROM r)
SELECT day, in_calls, talk_s, ivr_s, ringing_s, out_calls, missed_calls,
       1 AS page, pages, CAST(row_number() OVER (ORDER BY day DESC) AS INTEGER) AS row_in_page
FROM r, n ORDER BY day DESC LIMIT 8
"""
