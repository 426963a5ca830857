"""IPv4 range enrichment: attach provider and location from a range table.

Ranges ``[ip_lo, ip_hi]`` do not overlap, so an address can only lie in the range
that starts last before it. Distinct addresses and range starts are swept together
in order: each address is looked up once, however many rows share it and however
many ranges lie near it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstats.functions.text import blank_to_null, decimal_point, ipv4_number
from callstats.operators.sweep import last_row_before

BLOCK_BITS = 16
GEO_COLUMNS = ["isp", "org", "country", "region_name", "city", "zip", "lat", "lon"]


def with_geo(df: DataFrame, geo_ranges: DataFrame, ip_num: str = "ip_num") -> DataFrame:
    """Left-join the geo columns of the range holding ``ip_num`` (null when none)."""
    ranges = geo_ranges.select(F.col("ip_lo").alias("_at"), "ip_hi", "isp", "org", "country", "region_name", "city",
                               "zip", decimal_point("lat").alias("lat"), decimal_point("lon").alias("lon"))
    found = last_row_before(df.select(F.col(ip_num).alias("_at")), ranges, "_at", lambda at: F.shiftright(at, BLOCK_BITS))
    found = found.filter(F.col("_at") <= F.col("row.ip_hi")).select("_at", *[f"row.{c}" for c in GEO_COLUMNS])
    return df.join(found, df[ip_num] == found["_at"], "left").select(df["*"], *[found[c] for c in GEO_COLUMNS])


def registration_ip(accounts: DataFrame) -> DataFrame:
    """Accounts with ``ip`` (trimmed text, null when empty) and its number ``ip_num``."""
    ip = blank_to_null("RegistrationIP")
    return accounts.withColumn("ip", ip).withColumn("ip_num", ipv4_number(F.col("ip")))


def ip_geo_enrich(accounts: DataFrame, geo_ranges: DataFrame) -> DataFrame:
    """One row per account with its registration IP and the range's geo columns."""
    acc = registration_ip(accounts).select("ID", "ip", "ip_num")
    return with_geo(acc, geo_ranges).select("ID", "ip", "ip_num", *GEO_COLUMNS)


def ip_info_lookup(geo_ranges: DataFrame, ip_text: str) -> DataFrame:
    """One row for one typed-in address: its number and the range's geo columns.

    The address is a literal, so the range check is a filter pushed into the
    range-table scan; one global aggregate over the (at most one) matching
    range always returns exactly one row, null geo columns when none match.
    """
    ip = blank_to_null(F.lit(ip_text))
    number = ipv4_number(ip)
    hit = geo_ranges.filter((F.col("ip_lo") <= number) & (F.col("ip_hi") >= number))
    found = hit.agg(*[F.max(c).alias(c) for c in ("isp", "org", "country", "region_name", "city", "zip")],
                    F.max(decimal_point("lat")).alias("lat"), F.max(decimal_point("lon")).alias("lon"))
    return found.select(ip.alias("ip"), number.alias("ip_num"), *GEO_COLUMNS)


def accounts_sharing_ip(accounts: DataFrame) -> DataFrame:
    """Valid registration addresses used by two or more accounts."""
    acc = registration_ip(accounts).filter(F.col("ip_num").isNotNull())
    return (acc.groupBy("ip")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.count_if(F.col("StatusID") == 1).alias("unfinished"),
                 F.min("DateRegistered").alias("first_registered"),
                 F.max("DateRegistered").alias("last_registered"))
            .filter(F.col("accounts") >= 2)
            .orderBy(F.desc("accounts"), "ip"))


def unfinished_regs_by_country(accounts: DataFrame, geo_ranges: DataFrame, unfinished_rule) -> DataFrame:
    """Unfinished registrations per country of the registration address (null: unknown)."""
    acc = registration_ip(accounts.filter(unfinished_rule)).select("ID", "ip_num")
    return (with_geo(acc, geo_ranges).groupBy("country")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_last("country")))
