"""The funnel reports written as plain SQL (DuckDB dialect).

"Today" defaults to the latest local registration day; the excluded test
account to 100007.
"""

_UNFINISHED = ("StatusID = 1 AND BirthDate = TIMESTAMP '1970-01-01 00:00:00' "
               "AND TelephoneNumber <> 0 AND ID <> 100007")

_TODAY = "(SELECT max(CAST(DateRegistered + INTERVAL 3 HOUR AS DATE)) FROM accounts)"

INCOMPLETE_REGS_BY_DAY = f"""
SELECT CAST(DateRegistered + INTERVAL 3 HOUR AS DATE) AS day, count(*) AS n
FROM accounts WHERE {_UNFINISHED} GROUP BY 1 ORDER BY 1
"""

INCOMPLETE_REGS_SERIES = f"""
SELECT coalesce(string_agg(strftime(day, '%Y%m%d'), ', ' ORDER BY day), '') AS reg_days,
       coalesce(string_agg(CAST(n AS VARCHAR), ', ' ORDER BY day), '') AS reg_counts
FROM ({INCOMPLETE_REGS_BY_DAY})
"""

INCOMPLETE_REGS_TODAY = f"""
SELECT ID, UserName, EMail, TelephoneNumber, DateRegistered + INTERVAL 3 HOUR AS registered_local
FROM accounts
WHERE {_UNFINISHED} AND DateRegistered + INTERVAL 3 HOUR >= CAST({_TODAY} AS TIMESTAMP)
ORDER BY ID DESC
"""

INCOMPLETE_REGS_TOTAL = f"SELECT count(*) AS n FROM ({INCOMPLETE_REGS_TODAY})"

UNVERIFIED_ACCOUNTS = f"""
SELECT ID, UserName, EMail, TelephoneNumber, StatusID, DateRegistered, FraudIndex, ActiveNotifications
FROM accounts
WHERE StatusID = 1 AND BirthDate = TIMESTAMP '1970-01-01 00:00:00'
  AND DateRegistered >= CAST({_TODAY} - 7 AS TIMESTAMP)
ORDER BY ID DESC
"""

FIRST_DEPOSIT_EXPORT = """
SELECT CAST(a.ID AS VARCHAR) AS ID, a.DateRegistered + INTERVAL 3 HOUR AS registered_local,
       CAST(a.BirthDate AS DATE) AS birth_date, f.Date + INTERVAL 3 HOUR AS ftd_local,
       CAST(CAST(f.DepositAmount AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 4)) AS ftd_amount,
       a.StatusID, p.Name AS provider, c.Name AS channel
FROM accounts a
JOIN first_deposits f ON f.userid = a.ID
LEFT JOIN payment_providers p ON p.ProviderID = f.providerid
LEFT JOIN deposit_channels c ON c.ID = f.Channel
WHERE a.StatusID = 1 AND f.Date IS NOT NULL AND f.DepositAmount <> 0
ORDER BY a.ID DESC
"""

REGISTRATION_FUNNEL_BY_DAY = f"""
WITH d AS (SELECT userid, sum(DepositAmount) AS m FROM first_deposits
           WHERE Date IS NOT NULL AND DepositAmount <> 0 GROUP BY 1)
SELECT CAST(a.DateRegistered + INTERVAL 3 HOUR AS DATE) AS day, count(*) AS registered,
       count(*) FILTER (WHERE {_UNFINISHED}) AS unfinished,
       count(*) FILTER (WHERE StatusID = 2) AS verified,
       count(d.userid) AS depositors,
       CAST(CAST(coalesce(sum(d.m), 0) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(20, 4)) AS deposit_total
FROM accounts a LEFT JOIN d ON d.userid = a.ID
GROUP BY 1 ORDER BY 1
"""

DEPOSITS_BY_PROVIDER_MONTH = """
SELECT CAST(date_trunc('month', f.Date + INTERVAL 3 HOUR) AS DATE) AS month,
       f.providerid AS provider_id, f.Channel AS channel_id, p.Name AS provider, c.Name AS channel,
       count(*) AS deposits, count(DISTINCT f.userid) AS users,
       CAST(CAST(sum(f.DepositAmount) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(20, 4)) AS amount
FROM first_deposits f
LEFT JOIN payment_providers p ON p.ProviderID = f.providerid
LEFT JOIN deposit_channels c ON c.ID = f.Channel
WHERE f.Date IS NOT NULL AND f.DepositAmount <> 0
GROUP BY 1, 2, 3, 4, 5 ORDER BY 1, 2, 3
"""
