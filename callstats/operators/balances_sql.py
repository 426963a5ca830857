"""The balance reports written as plain SQL (DuckDB dialect), one date at a time.

``hi`` defaults to the month end before the latest transaction's month and
``lo`` to 2021-01-01; the month-end list to the seven month ends up to ``hi``.
"""

_HI = """
h AS (SELECT CAST(date_trunc('month', max(DateCreated)) AS DATE) - 1 AS hi FROM user_transactions)"""

_CANDIDATES = f"""
{_HI},
c AS (SELECT t.* FROM user_transactions t, h
      WHERE BeforeBalance IS NOT NULL AND DateCreated >= TIMESTAMP '2021-01-01 00:00:00'
        AND DateCreated <= CAST(h.hi AS TIMESTAMP))"""

_AS_OF = f"""
WITH {_CANDIDATES},
r AS (SELECT *, row_number() OVER (PARTITION BY UserID ORDER BY DateCreated DESC, id DESC) AS rn FROM c)
SELECT UserID, CAST(CAST(BeforeBalance AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 4)) AS balance,
       DateCreated AS last_date
FROM r WHERE rn = 1"""

BALANCE_AS_OF = _AS_OF + "\n"

USERS_WITH_BALANCE = f"""
WITH {_CANDIDATES}
SELECT DISTINCT UserID FROM c WHERE BeforeBalance <> 0
"""

BALANCE_SNAPSHOT = f"""
WITH b AS ({_AS_OF}), u AS ({USERS_WITH_BALANCE})
SELECT * FROM b WHERE balance <> 0 AND UserID IN (SELECT UserID FROM u)
"""

BALANCE_SUMMARY = f"""
WITH u AS ({USERS_WITH_BALANCE}), s AS ({BALANCE_SNAPSHOT}), {_HI}
SELECT h.hi AS snapshot_date, strftime(h.hi, '%B %Y') AS month_label,
       (SELECT count(*) FROM u) AS users_found, (SELECT count(*) FROM s) AS nonzero_rows,
       (SELECT count(*) FROM u) - (SELECT count(*) FROM s) AS filtered_out,
       (SELECT max(UserID) FROM u) AS last_user
FROM h
"""

# Every (date, user) balance for the seven month ends, by brute force.
_PER_DATE = """
m AS (SELECT CAST(date_trunc('month', max(DateCreated)) AS DATE) AS first_of_month FROM user_transactions),
dates AS (SELECT CAST(m.first_of_month - INTERVAL (j) MONTH AS DATE) - 1 AS d FROM m, range(0, 7) t(j)),
c AS (SELECT dates.d, t.* FROM user_transactions t JOIN dates
        ON t.DateCreated <= CAST(dates.d AS TIMESTAMP)
      WHERE t.BeforeBalance IS NOT NULL AND t.DateCreated >= TIMESTAMP '2021-01-01 00:00:00'),
r AS (SELECT *, row_number() OVER (PARTITION BY d, UserID ORDER BY DateCreated DESC, id DESC) AS rn FROM c),
b AS (SELECT d, UserID, CAST(CAST(BeforeBalance AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 4)) AS balance,
             DateCreated AS last_date FROM r WHERE rn = 1),
f AS (SELECT DISTINCT d, UserID FROM c WHERE BeforeBalance <> 0)"""

MONTH_END_BALANCE_FILES = f"""
WITH {_PER_DATE}
SELECT b.d AS snapshot_date, b.UserID, b.balance, b.last_date
FROM b JOIN f USING (d, UserID) WHERE b.balance <> 0
"""

MONTH_END_SUMMARIES = f"""
WITH {_PER_DATE},
s AS (SELECT b.d, count(*) AS nonzero_rows FROM b JOIN f USING (d, UserID) WHERE b.balance <> 0 GROUP BY 1),
u AS (SELECT d, count(*) AS users_found, max(UserID) AS last_user FROM f GROUP BY 1)
SELECT dates.d AS snapshot_date, strftime(dates.d, '%B %Y') AS month_label,
       coalesce(users_found, 0) AS users_found, coalesce(nonzero_rows, 0) AS nonzero_rows,
       coalesce(users_found, 0) - coalesce(nonzero_rows, 0) AS filtered_out, last_user
FROM dates LEFT JOIN u USING (d) LEFT JOIN s USING (d)
ORDER BY 1
"""

BALANCE_MONTH_CHANGE = f"""
WITH {_PER_DATE},
pairs AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM dates),
keys AS (SELECT pairs.d, pairs.p, b.UserID FROM pairs JOIN b ON b.d IN (pairs.d, pairs.p)
         WHERE pairs.p IS NOT NULL GROUP BY ALL)
SELECT keys.d AS snapshot_date, keys.UserID, bp.balance AS prev_balance, bd.balance,
       CAST(coalesce(bd.balance, 0) - coalesce(bp.balance, 0) AS DECIMAL(21, 4)) AS change
FROM keys
LEFT JOIN b bd ON bd.d = keys.d AND bd.UserID = keys.UserID
LEFT JOIN b bp ON bp.d = keys.p AND bp.UserID = keys.UserID
"""
