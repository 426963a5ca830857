"""The IP reports written as plain SQL (DuckDB dialect) with a plain range join."""

_PARSED = """
a AS (SELECT *, nullif(trim(RegistrationIP), '') AS ip FROM accounts),
p AS (SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
                      AND CAST(split_part(ip, '.', 1) AS INTEGER) <= 255
                      AND CAST(split_part(ip, '.', 2) AS INTEGER) <= 255
                      AND CAST(split_part(ip, '.', 3) AS INTEGER) <= 255
                      AND CAST(split_part(ip, '.', 4) AS INTEGER) <= 255
                 THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216
                    + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                    + CAST(split_part(ip, '.', 3) AS BIGINT) * 256
                    + CAST(split_part(ip, '.', 4) AS BIGINT) END AS ip_num
      FROM a)"""

_GEO = """g.isp, g.org, g.country, g.region_name, g.city, g.zip,
       replace(g.lat, ',', '.') AS lat, replace(g.lon, ',', '.') AS lon"""

IP_GEO_ENRICH = f"""
WITH {_PARSED}
SELECT p.ID, p.ip, p.ip_num, {_GEO}
FROM p LEFT JOIN geo_ranges g ON p.ip_num BETWEEN g.ip_lo AND g.ip_hi
"""

# The typed-in address defaults to the newest account's valid registration address.
IP_INFO_LOOKUP = f"""
WITH {_PARSED},
one AS (SELECT ip, ip_num FROM p WHERE ip_num IS NOT NULL ORDER BY ID DESC LIMIT 1)
SELECT one.ip, one.ip_num, {_GEO}
FROM one LEFT JOIN geo_ranges g ON one.ip_num BETWEEN g.ip_lo AND g.ip_hi
"""

ACCOUNTS_SHARING_IP = f"""
WITH {_PARSED}
SELECT ip, count(*) AS accounts, count(*) FILTER (WHERE StatusID = 1) AS unfinished,
       min(DateRegistered) AS first_registered, max(DateRegistered) AS last_registered
FROM p WHERE ip_num IS NOT NULL
GROUP BY ip HAVING count(*) >= 2
ORDER BY accounts DESC, ip
"""

UNFINISHED_REGS_BY_COUNTRY = f"""
WITH {_PARSED}
SELECT g.country, count(*) AS n
FROM p LEFT JOIN geo_ranges g ON p.ip_num BETWEEN g.ip_lo AND g.ip_hi
WHERE p.StatusID = 1 AND p.BirthDate = TIMESTAMP '1970-01-01 00:00:00'
  AND p.TelephoneNumber <> 0 AND p.ID <> 100007
GROUP BY 1 ORDER BY n DESC, country NULLS LAST
"""
