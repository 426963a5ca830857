"""The table of whole customers written as plain SQL (DuckDB dialect)."""

from callstats.operators.geo_sql import IP_GEO_ENRICH

CUSTOMER_PROFILES = f"""
WITH geo AS ({IP_GEO_ENRICH}),
f AS (SELECT userid, min(Date) AS first_deposit_at FROM first_deposits WHERE Date IS NOT NULL AND DepositAmount <> 0 GROUP BY 1),
t AS (
  SELECT UserID, count(*) AS transactions, arg_max(BeforeBalance, (DateCreated, id)) FILTER (BeforeBalance IS NOT NULL) AS last
  FROM user_transactions GROUP BY 1),
c AS (
  SELECT regexp_replace(regexp_replace(from_userpart, '[^0-9]', '', 'g'), '^00', '') AS number,
         count(DISTINCT call_history_id) AS calls, max(time_start) AS last_call_at,
         count(DISTINCT call_history_id) FILTER (ts_servicing_ms > 0) AS answered_calls
  FROM (SELECT * FROM queue_calls UNION ALL SELECT * FROM hotline_calls) GROUP BY 1)
SELECT a.ID, UserName, TelephoneNumber, StatusID, DateRegistered, country, first_deposit_at,
       coalesce(transactions, 0) AS transactions, CAST(last AS DECIMAL(20,4)) * 0.01 AS balance,
       coalesce(calls, 0) AS calls, coalesce(answered_calls, 0) AS answered_calls, last_call_at
FROM accounts a JOIN geo USING (ID) LEFT JOIN f ON f.userid = a.ID LEFT JOIN t ON t.UserID = a.ID
LEFT JOIN c ON TelephoneNumber <> 0 AND c.number = CAST(TelephoneNumber AS VARCHAR)
"""
