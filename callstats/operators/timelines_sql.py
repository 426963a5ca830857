"""The reports through time written as plain SQL (DuckDB dialect)."""

BALANCE_CHAIN_AUDIT = """
WITH s AS (
  SELECT *, coalesce(sum(Amount) OVER (PARTITION BY UserID ORDER BY DateCreated, id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS moved FROM user_transactions),
k AS (
  SELECT *, last_value(BeforeBalance - moved IGNORE NULLS) OVER (
    PARTITION BY UserID ORDER BY DateCreated, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + moved AS expected FROM s)
SELECT id, UserID, DateCreated, CAST(expected AS DECIMAL(20,4)) * 0.01 AS expected,
       CAST(BeforeBalance AS DECIMAL(20,4)) * 0.01 AS balance, CAST(BeforeBalance - expected AS DECIMAL(20,4)) * 0.01 AS difference
FROM k WHERE BeforeBalance <> expected
"""

_CALLS = """c AS (
  SELECT regexp_replace(regexp_replace(from_userpart, '[^0-9]', '', 'g'), '^00', '') AS number, *
  FROM (SELECT * FROM queue_calls UNION ALL SELECT * FROM hotline_calls))"""

# Days before the deposit default to 30.
DEPOSITS_AFTER_CALLS = f"""
WITH {_CALLS},
d AS (
  SELECT userid, Date AS paid_at, DepositAmount AS amount FROM first_deposits WHERE Date IS NOT NULL AND DepositAmount <> 0
  QUALIFY row_number() OVER (PARTITION BY userid ORDER BY Date, DepositAmount DESC) = 1),
p AS (SELECT DISTINCT ID, CAST(TelephoneNumber AS VARCHAR) AS number FROM accounts WHERE TelephoneNumber <> 0)
SELECT userid, paid_at AS deposited_at, CAST(amount AS DECIMAL(20,4)) * 0.01 AS amount, call_history_id, to_dn AS operator,
       time_start AS called_at
FROM d LEFT JOIN p ON p.ID = userid
LEFT JOIN c ON c.number = p.number AND ts_servicing_ms > 0 AND time_start BETWEEN paid_at - INTERVAL 720 HOUR AND paid_at
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY time_start DESC NULLS LAST, c.id DESC) = 1
"""

# The least number of expected calls defaults to 10.
SILENT_PERIODS = """
WITH c AS (SELECT DISTINCT id, time_start FROM queue_calls),
h AS (SELECT unnest(generate_series(date_trunc('hour', min(time_start)), date_trunc('hour', max(time_start)), INTERVAL 1 HOUR)) AS h FROM c),
n AS (SELECT isodow(h) AS d, hour(h) AS o, count(*) AS times FROM h GROUP BY ALL),
u AS (
  SELECT n.d, n.o, count(c.id) / any_value(n.times) AS usual
  FROM n LEFT JOIN c ON isodow(time_start) = n.d AND hour(time_start) = n.o GROUP BY ALL),
g AS (
  SELECT lag(time_start) OVER (ORDER BY time_start) AS silent_from, time_start AS silent_to
  FROM (SELECT DISTINCT time_start FROM c)),
t AS (
  SELECT silent_from, silent_to, unnest(generate_series(date_trunc('hour', silent_from), silent_to, INTERVAL 1 HOUR)) AS h
  FROM g WHERE silent_from IS NOT NULL)
SELECT silent_from, silent_to,
       sum(usual * epoch_us(least(silent_to, h + INTERVAL 1 HOUR)) / 3.6e9 - usual * epoch_us(greatest(silent_from, h)) / 3.6e9) AS expected
FROM t JOIN u ON isodow(h) = d AND hour(h) = o
GROUP BY ALL HAVING expected >= 10
"""

# The longest pause within a session defaults to 60 minutes.
OPERATOR_WORK_SESSIONS = """
WITH q AS (
  SELECT to_dn AS operator, time_start + to_milliseconds(ts_waiting_ms + ts_polling_ms) AS s, ts_servicing_ms AS ms
  FROM queue_calls WHERE ts_servicing_ms > 0),
b AS (
  SELECT operator, s, s + to_milliseconds(ms) AS e FROM q
  UNION
  SELECT i.dn, start_time, end_time FROM call_segments g
  JOIN call_participants p ON p.id IN (g.src_part_id, g.dst_part_id) JOIN party_info i ON i.id = p.info_id AND i.dn_type = 0),
r AS (
  SELECT *, max(e) OVER (PARTITION BY operator ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM b WHERE operator NOT IN ('1000', '1001', '9999') AND e > s),
n AS (
  SELECT *, count(*) FILTER (reached IS NULL OR s > reached + INTERVAL 60 MINUTE) OVER (PARTITION BY operator ORDER BY s, e) AS session
  FROM r)
SELECT operator, min(s) AS started, max(e) AS ended,
       sum(greatest(epoch_us(e) - greatest(epoch_us(s), coalesce(epoch_us(reached), 0)), 0)) / 1e6 AS busy_s,
       sum(greatest(epoch_us(e) - greatest(epoch_us(s), coalesce(epoch_us(reached), 0)), 0)) / (epoch_us(max(e)) - epoch_us(min(s))) AS busy_share
FROM n GROUP BY operator, session
"""
