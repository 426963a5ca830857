"""Load jobs: read raw tables with declared schemas, write the reporting tables.

Each ``load_*`` function returns the loaded rows; each ``run_load_*`` job
also publishes them as a new version of a table store partitioned by day
or month (rows of conflicting ids go to a quarantine store), so a rerun
after a stop replaces the table whole and leaves each id once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callstats.operators import loading as LD
from callstats.operators.legs import LEG_COLUMNS
from callstats.sources import store
from callstats.sources.scratch import saved
from callstats.sources.tables import SCHEMAS, Tables


def load_queue_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue calls, one row per id, with the local call day."""
    return LD.load_queue_calls(LD.counted_by_id(Tables.of(spark, tables_dir, strict=True).queue_calls))


def load_agent_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent attempts, one row per id, with day and known-call flag."""
    t = Tables.of(spark, tables_dir, strict=True)
    return LD.load_agent_attempts(LD.counted_by_id(t.agent_attempts), t.queue_calls)


def load_call_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call legs with their numbers and first failing link check."""
    t = Tables.of(spark, tables_dir, strict=True)
    return LD.load_call_legs(t.call_segments, t.call_participants, t.party_info)


def load_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with normalised e-mail and checked IP; fails on a repeated ID."""
    acc = Tables.of(spark, tables_dir, strict=True).accounts
    LD.require_unique(acc, "ID", "accounts")
    return LD.load_accounts(acc)


def load_user_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with their month; fails on a repeated id."""
    tx = Tables.of(spark, tables_dir, strict=True).user_transactions
    LD.require_unique(tx, "id", "user_transactions")
    return LD.load_user_transactions(tx)


def load_first_deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First deposits with link flags and per-user row counts."""
    t = Tables.of(spark, tables_dir, strict=True)
    return LD.load_first_deposits(t.first_deposits, t.accounts, t.payment_providers, t.deposit_channels)


def _once(df: DataFrame, name: str, **counts) -> tuple[DataFrame, dict[str, int]]:
    """``df`` written to the shared scratch folder, and ``counts`` of its rows taken on the way.

    All outputs of a load are cut from there, so its source is read once.
    """
    seen = Observation()
    rows = saved(df.observe(seen, *[F.count_if(c).alias(n) for n, c in counts.items()]), name)
    return rows, {n: seen.get[n] or 0 for n in counts}


def run_load_queue_calls(spark: SparkSession, tables_dir: str, out_root: str) -> dict:
    """Publish the queue-call table by day and its quarantine; return their folders and row counts."""
    counted, counts = _once(LD.counted_by_id(Tables.of(spark, tables_dir, strict=True).queue_calls), "queue-calls",
                            rows=F.col("versions") == 1, conflicts=F.col("versions") > 1)
    return {"table": store.publish(LD.load_queue_calls(counted), f"{out_root}/queue_calls", partition_by=["day"]),
            "quarantine": store.publish(LD.conflicting_rows(counted), f"{out_root}/queue_calls_quarantine"), **counts}


def run_load_agent_attempts(spark: SparkSession, tables_dir: str, out_root: str) -> dict:
    """Publish the agent-attempt table by day and its quarantine; return their folders and row counts."""
    t = Tables.of(spark, tables_dir, strict=True)
    counted, counts = _once(LD.counted_by_id(t.agent_attempts), "agent-attempts",
                            rows=F.col("versions") == 1, conflicts=F.col("versions") > 1)
    loaded = LD.load_agent_attempts(counted, t.queue_calls)
    return {"table": store.publish(loaded, f"{out_root}/agent_attempts", partition_by=["day"]),
            "quarantine": store.publish(LD.conflicting_rows(counted), f"{out_root}/agent_attempts_quarantine"), **counts}


def run_load_call_legs(spark: SparkSession, tables_dir: str, out_root: str) -> dict:
    """Publish checked legs by start day (legs with a broken link go to quarantine), and the
    resolved legs (each complete leg with its party columns) that leg reports can read
    instead of joining the leg tables again. The leg tables are joined once for all three."""
    t = Tables.of(spark, tables_dir, strict=True)
    problem = F.col("problem")
    legs, counts = _once(LD.checked_legs(t.call_segments, t.call_participants, t.party_info), "legs",
                         rows=problem.isNull(), conflicts=problem.isNotNull())
    checked = legs.select(*LD.CHECKED_COLUMNS)
    resolved = legs.filter(problem.isNull() | (problem == LD.LEG_PROBLEMS[-1])).withColumnRenamed("id", "leg_id").select(*LEG_COLUMNS)
    return {"table": store.publish(checked.filter(problem.isNull()).withColumn("day", F.to_date("start_time")),
                                   f"{out_root}/call_legs", partition_by=["day"]),
            "quarantine": store.publish(checked.filter(problem.isNotNull()), f"{out_root}/call_legs_quarantine"),
            "resolved": store.publish(resolved.withColumn("day", F.to_date("start_time")),
                                      f"{out_root}/legs", partition_by=["day"]), **counts}


def run_load_user_transactions(spark: SparkSession, tables_dir: str, out_root: str) -> str:
    """Publish the transaction table by month."""
    return store.publish(load_user_transactions(spark, tables_dir), f"{out_root}/user_transactions",
                         partition_by=["month"])


def run_load_first_deposits(spark: SparkSession, tables_dir: str, out_root: str) -> dict:
    """Publish first deposits with flags; return the counts of rows with each flag false."""
    loaded = load_first_deposits(spark, tables_dir)
    path = store.publish(loaded, f"{out_root}/first_deposits")
    counts = LD.flag_counts(store.read_current(spark, f"{out_root}/first_deposits")).first().asDict()
    return {"table": path, **counts}


def run_newer_rows_load(spark: SparkSession, tables_dir, name: str, out_root: str, *, key: str = "id",
                        overlap: int = 0) -> DataFrame:
    """Append the rows of table ``name`` that came since the last load; return the stored table.

    The greatest ``key`` loaded is kept as a mark beside the table, and the
    source is asked for greater ones only. A source that hands out keys before
    it commits their rows can show some late; ``overlap`` asks again for that
    many keys below the mark. Rows that are stored already, there or by a load
    that was stopped before it set its mark, are not added again.
    """
    table, marks = f"{out_root}/{name}", f"{out_root}/{name}_marks"
    mark = None
    if store.exists(spark, marks):
        mark = spark.read.schema("mark long").parquet(marks).agg(F.max("mark")).first()[0]
    since = None if mark is None else mark - overlap
    rows = Tables.of(spark, tables_dir, strict=True).newer(name, key, since)

    def stored() -> DataFrame:
        found = spark.read.schema(SCHEMAS[name]).parquet(table)
        return found if since is None else found.filter(F.col(key) > since)

    if store.exists(spark, table):
        rows = rows.join(stored().select(key), key, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(table)
    newest = stored().agg(F.max(key)).first()[0]
    if newest is not None and newest != mark:
        spark.range(1).select(F.lit(newest).cast("long").alias("mark")).coalesce(1).write.mode("append").parquet(marks)
    return spark.read.schema(SCHEMAS[name]).parquet(table)
