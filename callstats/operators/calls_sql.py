"""The call reports written as plain SQL (DuckDB dialect) over the raw tables.

Each constant states what one report returns, independently of the
DataFrame code, with the report's default parameters; windows and report
days that default to the data's span are derived the same way inline. The
tests run them in DuckDB and compare the rows with the Spark reports.
"""

# Every complete leg with its source and destination party.
_LEGS = """
legs AS (
  SELECT s.id AS leg_id, s.call_id, s.seq_order, s.action_id, s.start_time, s.end_time,
         si.dn AS src_dn, si.dn_type AS src_dn_type, si.display_name AS src_display_name,
         di.dn AS dst_dn, di.dn_type AS dst_dn_type, di.caller_number AS dst_caller_number
  FROM call_segments s
  JOIN call_participants sp ON sp.id = s.src_part_id
  JOIN party_info si ON si.id = sp.info_id
  JOIN call_participants dp ON dp.id = s.dst_part_id
  JOIN party_info di ON di.id = dp.info_id)"""

_SINCE = "TIMESTAMP '2021-08-01 00:00:00'"

# Answered incoming calls since the default start, operators excluded, each id once.
_IN = f"""
inc AS (
  SELECT DISTINCT id, to_dn, time_start, ts_servicing_ms, ts_waiting_ms, ts_polling_ms
  FROM queue_calls
  WHERE ts_servicing_ms <> 0 AND time_start - INTERVAL 3 HOUR > {_SINCE}
    AND to_dn NOT IN ('1000', '1001', '9999'))"""

_OUT = f"""
outg AS (
  SELECT * FROM legs
  WHERE action_id = 1 AND seq_order = 1 AND src_dn_type = 0 AND dst_dn_type = 13
    AND start_time + INTERVAL 3 HOUR > {_SINCE} AND src_dn NOT IN ('1000', '1001'))"""

_MISSED = f"""
mis AS (
  SELECT DISTINCT id, ag_num, time_start FROM agent_attempts
  WHERE reason_noanswerdesc NOT IN ('Answered', 'Poll expired') AND time_start > {_SINCE}
    AND ag_num NOT IN ('1000', '1001', '9999'))"""

CALLS_BY_OPERATOR = f"""
WITH {_LEGS}, {_IN}, {_OUT}, {_MISSED},
a AS (SELECT to_dn AS operator, count(*) AS in_calls FROM inc GROUP BY 1),
b AS (SELECT src_dn AS operator, count(*) AS out_calls FROM outg GROUP BY 1),
c AS (SELECT ag_num AS operator, count(*) AS missed_calls FROM mis GROUP BY 1)
SELECT operator, in_calls, out_calls, missed_calls
FROM a JOIN b USING (operator) JOIN c USING (operator)
ORDER BY operator
"""

CALLS_BY_OPERATOR_CANCELLED = f"""
WITH {_LEGS}, {_IN}, {_OUT},
mis AS (
  SELECT DISTINCT id, ag_num FROM agent_attempts
  WHERE reason_noanswerdesc = 'Cancelled' AND time_start - INTERVAL 3 HOUR > {_SINCE}
    AND ag_num NOT IN ('1000', '1001', '9999')),
a AS (SELECT to_dn AS operator, count(*) AS in_calls FROM inc GROUP BY 1),
b AS (SELECT src_dn AS operator, count(*) AS out_calls FROM outg GROUP BY 1),
c AS (SELECT ag_num AS operator, count(*) AS missed_calls FROM mis GROUP BY 1)
SELECT operator, in_calls, out_calls, missed_calls
FROM a JOIN b USING (operator) JOIN c USING (operator)
ORDER BY operator
"""

OPERATOR_SCORECARD = f"""
WITH {_LEGS}, {_IN}, {_OUT}, {_MISSED},
a AS (SELECT to_dn AS operator, count(*) AS in_calls,
             (sum(ts_servicing_ms) + 500 * count(*)) // (1000 * count(*)) AS talk_s
      FROM inc GROUP BY 1),
b AS (SELECT src_dn AS operator, count(*) AS out_calls FROM outg GROUP BY 1),
c AS (SELECT ag_num AS operator, count(*) AS missed_calls FROM mis GROUP BY 1)
SELECT operator, coalesce(in_calls, 0) AS in_calls, coalesce(out_calls, 0) AS out_calls,
       coalesce(missed_calls, 0) AS missed_calls, talk_s
FROM a FULL JOIN b USING (operator) FULL JOIN c USING (operator)
ORDER BY operator
"""

OPERATOR_DAILY_ACTIVITY = f"""
WITH {_LEGS}, {_IN}, {_OUT}, {_MISSED},
u AS (
  SELECT to_dn AS operator, CAST(time_start - INTERVAL 3 HOUR AS DATE) AS day, 1 AS i, 0 AS o, 0 AS m FROM inc
  UNION ALL
  SELECT src_dn, CAST(start_time + INTERVAL 3 HOUR AS DATE), 0, 1, 0 FROM outg
  UNION ALL
  SELECT ag_num, CAST(time_start AS DATE), 0, 0, 1 FROM mis)
SELECT operator, day, sum(i) AS in_calls, sum(o) AS out_calls, sum(m) AS missed_calls
FROM u GROUP BY 1, 2
"""

_WEEKDAY_MISSED = f"""
mis AS (
  SELECT DISTINCT id, ag_num, time_start FROM agent_attempts
  WHERE reason_noanswerdesc = 'Poll expired' AND time_start > {_SINCE}
    AND ag_num NOT IN ('1000', '1001', '9999'))"""

CALLS_BY_WEEKDAY = f"""
WITH {_LEGS}, {_IN}, {_OUT}, {_WEEKDAY_MISSED},
a AS (SELECT CAST(isodow(time_start) AS INTEGER) AS weekday, count(*) AS in_calls FROM inc GROUP BY 1),
b AS (SELECT CAST(isodow(start_time) AS INTEGER) AS weekday, count(*) AS out_calls FROM outg GROUP BY 1),
c AS (SELECT CAST(isodow(time_start) AS INTEGER) AS weekday, count(*) AS missed_calls FROM mis GROUP BY 1)
SELECT weekday, in_calls, out_calls, missed_calls
FROM a JOIN b USING (weekday) JOIN c USING (weekday)
ORDER BY weekday
"""

CALLS_BY_WEEKDAY_NAMED = f"""
WITH w AS ({CALLS_BY_WEEKDAY}),
r AS (SELECT *, row_number() OVER (ORDER BY weekday) AS pos FROM w)
SELECT CASE WHEN weekday = pos
            THEN ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][pos]
            ELSE CAST(weekday AS VARCHAR) END AS day_label,
       in_calls, out_calls, missed_calls
FROM r ORDER BY weekday
"""

# anchor and as_of default to the first and last local call day.
AVG_CALLS_BY_WEEKDAY = f"""
WITH span AS (
  SELECT min(CAST(time_start - INTERVAL 3 HOUR AS DATE)) AS anchor,
         max(CAST(time_start - INTERVAL 3 HOUR AS DATE)) AS as_of FROM queue_calls),
wk AS (SELECT CAST(round_even((as_of - anchor) / 7.0, 0) AS BIGINT) AS weeks FROM span),
w AS ({CALLS_BY_WEEKDAY})
SELECT weekday, in_calls // weeks AS in_calls, out_calls // weeks AS out_calls,
       missed_calls // weeks AS missed_calls
FROM w, wk ORDER BY weekday
"""

IN_CALLS_BY_OPERATOR = f"""
WITH {_IN}
SELECT to_dn AS operator, count(*) AS calls FROM inc GROUP BY 1 ORDER BY 1
"""

OUT_CALLS_BY_OPERATOR = f"""
WITH {_LEGS}
SELECT src_dn AS operator, count(*) AS calls FROM legs
WHERE action_id = 1 AND seq_order = 1 AND src_dn_type = 0
  AND start_time + INTERVAL 3 HOUR > {_SINCE} AND src_dn NOT IN ('1000', '1001')
GROUP BY 1 ORDER BY 1
"""

OUT_CALLS_BY_DAY = f"""
WITH {_LEGS}
SELECT CAST(start_time AS DATE) AS day, count(*) AS calls FROM legs
WHERE action_id = 1 AND seq_order = 1 AND src_dn_type = 0
  AND start_time + INTERVAL 3 HOUR > {_SINCE}
GROUP BY 1 ORDER BY 1 DESC
"""

CANCELLED_BY_OPERATOR = f"""
SELECT ag_num AS operator, count(*) AS calls
FROM (SELECT DISTINCT id, ag_num FROM agent_attempts
      WHERE reason_noanswerdesc = 'Cancelled' AND time_start - INTERVAL 3 HOUR > {_SINCE})
GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""

_MEANS = """
  (sum(ts_servicing_ms) + 500 * count(*)) // (1000 * count(*)) AS talk_s,
  (sum(ts_waiting_ms) + 500 * count(*)) // (1000 * count(*)) AS ivr_s,
  (sum(ts_polling_ms) + 500 * count(*)) // (1000 * count(*)) AS ringing_s"""

AVG_TIMES_BY_DAY = f"""
SELECT CAST(time_start AS DATE) AS day, count(*) AS calls, {_MEANS}
FROM (SELECT DISTINCT * FROM queue_calls
      WHERE ts_servicing_ms <> 0 AND time_start - INTERVAL 3 HOUR > {_SINCE})
GROUP BY 1 ORDER BY 1 DESC
"""

OPERATOR_TALK_TIME = f"""
WITH {_IN}
SELECT to_dn AS operator, count(*) AS calls, sum(ts_servicing_ms) AS talk_total_ms, {_MEANS}
FROM inc GROUP BY 1 ORDER BY 1
"""

HOURLY_INCOMING_LOAD = f"""
SELECT CAST(isodow(l) AS INTEGER) AS weekday, CAST(hour(l) AS INTEGER) AS hour, count(*) AS calls,
       (sum(ts_waiting_ms) + 500 * count(*)) // (1000 * count(*)) AS wait_s,
       (sum(ts_servicing_ms) + 500 * count(*)) // (1000 * count(*)) AS talk_s
FROM (SELECT DISTINCT id, time_start - INTERVAL 3 HOUR AS l, ts_waiting_ms, ts_servicing_ms
      FROM queue_calls
      WHERE ts_servicing_ms <> 0 AND time_start - INTERVAL 3 HOUR > {_SINCE})
GROUP BY 1, 2 ORDER BY 1, 2
"""

# Default window: the seven local days before the day after the last local call day.
_WINDOW = """
win AS (
  SELECT CAST(d - 7 AS TIMESTAMP) AS lo, CAST(d AS TIMESTAMP) AS hi
  FROM (SELECT max(CAST(time_start - INTERVAL 3 HOUR AS DATE)) + 1 AS d FROM queue_calls))"""

INCOMING_KPI_WINDOW = f"""
WITH {_WINDOW}
SELECT count(*) AS calls,
  CASE WHEN count(*) > 0 THEN (sum(ts_servicing_ms) + 500 * count(*)) // (1000 * count(*)) END AS talk_s,
  CASE WHEN count(*) > 0 THEN (sum(ts_waiting_ms) + 500 * count(*)) // (1000 * count(*)) END AS ivr_s,
  CASE WHEN count(*) > 0 THEN (sum(ts_polling_ms) + 500 * count(*)) // (1000 * count(*)) END AS ringing_s
FROM (SELECT DISTINCT q.* FROM queue_calls q, win
      WHERE ts_servicing_ms <> 0 AND time_start - INTERVAL 3 HOUR > win.lo
        AND time_start - INTERVAL 3 HOUR < win.hi)
"""

OUTGOING_KPI_WINDOW = f"""
WITH {_LEGS}, {_WINDOW}
SELECT count(*) AS calls FROM legs, win
WHERE action_id = 1 AND seq_order = 1 AND src_dn_type = 0 AND dst_dn_type = 13
  AND start_time + INTERVAL 3 HOUR > win.lo AND end_time + INTERVAL 3 HOUR < win.hi
"""

MISSED_KPI_WINDOW = f"""
WITH {_WINDOW}
SELECT count(*) AS calls
FROM (SELECT DISTINCT a.id FROM agent_attempts a, win
      WHERE reason_noanswerdesc NOT IN ('Answered', 'Poll expired')
        AND time_start > win.lo AND time_end < win.hi)
"""

OUTGOING_CALLS_WINDOW = f"""
WITH {_LEGS}, {_WINDOW}
SELECT leg_id, call_id, start_time + INTERVAL 3 HOUR AS start_local,
       end_time + INTERVAL 3 HOUR AS end_local, action_id AS act, src_display_name, dst_dn
FROM legs, win
WHERE action_id = 1 AND src_dn_type = 0
  AND start_time + INTERVAL 3 HOUR > win.lo AND end_time + INTERVAL 3 HOUR < win.hi
"""

OUTGOING_CALLS_COUNT_WINDOW = f"""
WITH {_LEGS}, {_WINDOW}
SELECT count(*) AS calls FROM legs, win
WHERE action_id = 1 AND src_dn_type = 0
  AND start_time - INTERVAL 3 HOUR > win.lo AND end_time - INTERVAL 3 HOUR < win.hi
"""

OUTGOING_LEGS = f"""
WITH {_LEGS}
SELECT l.leg_id, l.call_id, l.seq_order, l.action_id, l.start_time, l.end_time,
       l.src_dn, l.src_dn_type, l.src_display_name, l.dst_dn, l.dst_dn_type, l.dst_caller_number,
       ai.dn AS act_dn
FROM legs l
JOIN call_segments s ON s.id = l.leg_id
LEFT JOIN call_participants ap ON ap.id = s.action_party_id
LEFT JOIN party_info ai ON ai.id = ap.info_id
"""

OPERATOR_CHART_LISTS = f"""
WITH t AS ({CALLS_BY_OPERATOR})
SELECT coalesce(string_agg(CAST(CAST(operator AS INTEGER) AS VARCHAR), ', ' ORDER BY CAST(operator AS INTEGER), operator), '') AS operators,
       coalesce(string_agg(CAST(in_calls AS VARCHAR), ', ' ORDER BY CAST(operator AS INTEGER), operator), '') AS in_list,
       coalesce(string_agg(CAST(out_calls AS VARCHAR), ', ' ORDER BY CAST(operator AS INTEGER), operator), '') AS out_list,
       coalesce(string_agg(CAST(missed_calls AS VARCHAR), ', ' ORDER BY CAST(operator AS INTEGER), operator), '') AS missed_list
FROM t
"""

CHARTS_PAGE_LISTS = f"""
WITH o AS ({OPERATOR_CHART_LISTS}),
d AS (SELECT CAST(DateRegistered + INTERVAL 3 HOUR AS DATE) AS day, count(*) AS n FROM accounts
      WHERE StatusID = 1 AND BirthDate = TIMESTAMP '1970-01-01 00:00:00'
        AND TelephoneNumber <> 0 AND ID <> 100007 GROUP BY 1),
r AS (SELECT coalesce(string_agg(strftime(day, '%Y%m%d'), ', ' ORDER BY day), '') AS reg_days,
             coalesce(string_agg(CAST(n AS VARCHAR), ', ' ORDER BY day), '') AS reg_counts FROM d)
SELECT o.*, r.* FROM o, r
"""
