"""Loading raw rows into reporting tables: one row per id, derived keys, link checks.

Raw feeds repeat rows: a copy of a row (same id, equal values) must become
one row, while rows that share an id but differ are conflicts that belong in
quarantine, never in a report. Both are told apart in one pass, after rows
have been dealt by their id, which spreads evenly because ids are nearly unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callstats.functions.clock import LOCAL_OFFSET_HOURS, local_day, ts_lit
from callstats.functions.text import blank_to_null, ipv4_number, normalised_email
from callstats.operators.legs import LEG_COLUMNS

UNFILLED_BIRTH_DATE = "1970-01-01 00:00:00"
# Link checks of a call leg, in the order they are reported.
LEG_PROBLEMS = ("no source participant", "no destination participant", "no source party",
                "no destination party", "no end time")
CHECKED_COLUMNS = ("id", "call_id", "seq_order", "action_id", "start_time", "end_time", "src_dn", "dst_dn", "problem")


def counted_by_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Distinct rows of ``df`` with ``copies``, how often each occurs, and ``versions``, rows that share its key.

    Rows are dealt by their key once; both counts are made where they lie.
    """
    rows = df.repartition(key).groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return rows.withColumn("versions", F.count("*").over(Window.partitionBy(key)))


def clean_rows(counted: DataFrame) -> DataFrame:
    """One row per key whose copies are all equal."""
    return counted.filter("versions = 1").drop("copies", "versions")


def conflicting_rows(counted: DataFrame) -> DataFrame:
    """The rows of keys with different rows, each as often as it came."""
    again = counted.filter("versions > 1").withColumn("copy", F.explode(F.expr("sequence(1L, copies)")))
    return again.drop("copies", "versions", "copy")


def load_queue_calls(counted: DataFrame) -> DataFrame:
    """Queue calls, one row per id, plus ``day`` = local date of ``time_start - 3 h``."""
    return clean_rows(counted).withColumn("day", local_day("time_start", -LOCAL_OFFSET_HOURS))


def load_agent_attempts(counted: DataFrame, queue_calls: DataFrame) -> DataFrame:
    """Attempts, one row per id, plus ``day`` and whether the queue call is known.

    Known call ids are reduced to one row each before the join, so the join
    never multiplies attempts.
    """
    clean = clean_rows(counted)
    known = queue_calls.select(F.col("call_history_id").alias("q_call_history_id")).distinct() \
        .withColumn("known_call", F.lit(True))
    return (clean.join(known, "q_call_history_id", "left")
            .select(*clean.columns, F.to_date("time_start").alias("day"),
                    F.coalesce("known_call", F.lit(False)).alias("known_call")))


def checked_legs(segments: DataFrame, participants: DataFrame, party: DataFrame) -> DataFrame:
    """Each leg with the columns of its three parties and its first failing link check."""
    def side(role: str, columns: tuple[str, ...]) -> DataFrame:
        p = participants.select(F.col("id").alias(f"{role}_part_id"),
                                F.col("info_id").alias(f"_{role}_info"), F.lit(True).alias(f"_{role}_p"))
        i = party.select(F.col("id").alias(f"_{role}_info"), F.lit(True).alias(f"_{role}_i"),
                         *[F.col(c).alias(f"{role}_{c}") for c in columns])
        return p.join(i, f"_{role}_info", "left")
    act = side("act", ("dn",)).withColumnRenamed("act_part_id", "action_party_id")
    legs = (segments.join(side("src", ("dn", "dn_type", "display_name")), "src_part_id", "left")
            .join(side("dst", ("dn", "dn_type", "caller_number")), "dst_part_id", "left").join(act, "action_party_id", "left"))
    checks = [F.col("_src_p").isNull(), F.col("_dst_p").isNull(), F.col("_src_i").isNull(),
              F.col("_dst_i").isNull(), F.col("end_time").isNull()]
    problem = F.coalesce(*[F.when(failed, text) for failed, text in zip(checks, LEG_PROBLEMS)])
    return legs.withColumn("problem", problem).select("id", *LEG_COLUMNS[1:], "problem")


def load_call_legs(segments: DataFrame, participants: DataFrame, party: DataFrame) -> DataFrame:
    """Each leg with its source and destination numbers and its first failing link check."""
    no_action = segments.withColumn("action_party_id", F.lit(None).cast("long"))
    return checked_legs(no_action, participants, party).select(*CHECKED_COLUMNS)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that appear more than once."""
    return df.groupBy(key).count().filter(F.col("count") > 1).select(key)


def require_unique(df: DataFrame, key: str, name: str) -> None:
    """Raise when ``key`` repeats (one small job; stops at the first repeat found)."""
    if duplicate_keys(df, key).limit(1).count() > 0:
        raise ValueError(f"{name}: {key} appears more than once")


def load_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts with a normalised e-mail, a checked IP and a missing-birth-date flag."""
    ip = blank_to_null("RegistrationIP")
    return accounts.select(
        *accounts.columns,
        normalised_email("EMail").alias("email_norm"),
        F.when(ipv4_number(ip).isNotNull(), ip).alias("ip"),
        (F.col("BirthDate").isNull() | (F.col("BirthDate") == ts_lit(UNFILLED_BIRTH_DATE)))
        .alias("birth_missing"))


def load_user_transactions(user_transactions: DataFrame) -> DataFrame:
    """Transactions with ``month``, the first day of the stored month."""
    return user_transactions.withColumn("month", F.trunc("DateCreated", "month"))


def load_first_deposits(first_deposits: DataFrame, accounts: DataFrame, providers: DataFrame,
                        channels: DataFrame) -> DataFrame:
    """First-deposit rows with flags for unknown links and the user's row count.

    Lookups are reduced to their distinct keys before the left joins, so no
    deposit row is repeated; the per-user count is a grouped aggregate
    joined back on the user id.
    """
    acc = accounts.select(F.col("ID").alias("userid")).distinct().withColumn("account_known", F.lit(True))
    prov = providers.select(F.col("ProviderID").alias("providerid")).distinct() \
        .withColumn("provider_known", F.lit(True))
    chan = channels.select(F.col("ID").alias("Channel")).distinct().withColumn("channel_known", F.lit(True))
    per_user = first_deposits.groupBy("userid").agg(F.count(F.lit(1)).alias("user_rows"))
    rows = (first_deposits.join(acc, "userid", "left").join(prov, "providerid", "left")
            .join(chan, "Channel", "left").join(per_user, "userid", "left"))
    return rows.select("userid", "Date", "DepositAmount", "providerid", "Channel",
                       *[F.coalesce(c, F.lit(False)).alias(c)
                         for c in ("account_known", "provider_known", "channel_known")],
                       "user_rows")


def flag_counts(loaded_deposits: DataFrame) -> DataFrame:
    """One row: how many deposit rows have each flag false."""
    return loaded_deposits.agg(*[F.count_if(~F.col(c)).alias(f"{c}_false")
                                 for c in ("account_known", "provider_known", "channel_known")])

