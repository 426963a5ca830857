"""Declared schemas of the call-centre and customer tables, and their readers.

Tables are read with their declared schema, so no file footer decides a type
and a missing column is caught by ``check_schema`` instead of surfacing as an
all-null column in a report.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # one row per pass of an incoming call through a queue
    "queue_calls": _schema(
        ("id", _L), ("call_history_id", _S), ("q_num", _S), ("time_start", _TS),
        ("time_end", _TS), ("ts_waiting_ms", _L), ("ts_polling_ms", _L),
        ("ts_servicing_ms", _L), ("count_polls", _I), ("from_userpart", _S),
        ("from_displayname", _S), ("to_dn", _S)),
    # the same for calls to the hotline
    "hotline_calls": _schema(
        ("id", _L), ("call_history_id", _S), ("q_num", _S), ("time_start", _TS),
        ("time_end", _TS), ("ts_waiting_ms", _L), ("ts_polling_ms", _L),
        ("ts_servicing_ms", _L), ("count_polls", _I), ("from_userpart", _S),
        ("from_displayname", _S), ("to_dn", _S)),
    # one row per poll of an agent that did not take the call
    "agent_attempts": _schema(
        ("id", _L), ("q_num", _S), ("ag_num", _S), ("time_start", _TS), ("time_end", _TS),
        ("ts_polling_ms", _L), ("reason_noanswercode", _I), ("reason_noanswerdesc", _S),
        ("q_call_history_id", _S)),
    # call-leg log: legs, participants, party records
    "call_segments": _schema(
        ("id", _L), ("call_id", _L), ("seq_order", _I), ("type", _I), ("src_part_id", _L),
        ("dst_part_id", _L), ("start_time", _TS), ("end_time", _TS), ("action_id", _I),
        ("action_party_id", _L)),
    "call_participants": _schema(
        ("id", _L), ("call_id", _L), ("info_id", _L), ("role", _I), ("is_inbound", _B),
        ("end_status", _I)),
    "party_info": _schema(
        ("id", _L), ("role", _I), ("dn_type", _I), ("dn", _S), ("caller_number", _S),
        ("display_name", _S)),
    # customer funnel
    "accounts": _schema(
        ("ID", _L), ("UserName", _S), ("EMail", _S), ("TelephoneNumber", _L),
        ("StatusID", _I), ("BirthDate", _TS), ("DateRegistered", _TS), ("FraudIndex", _I),
        ("ActiveNotifications", _I), ("RegistrationIP", _S)),
    "user_transactions": _schema(
        ("id", _L), ("UserID", _L), ("DateCreated", _TS), ("BeforeBalance", _L),
        ("Amount", _L), ("TypeID", _I)),
    "first_deposits": _schema(
        ("userid", _L), ("Date", _TS), ("DepositAmount", _L), ("providerid", _L),
        ("Channel", _L)),
    "payment_providers": _schema(("ProviderID", _L), ("Name", _S)),
    "deposit_channels": _schema(("ID", _L), ("Name", _S)),
    "geo_ranges": _schema(
        ("ip_lo", _L), ("ip_hi", _L), ("isp", _S), ("org", _S), ("country", _S),
        ("region_name", _S), ("city", _S), ("zip", _S), ("lat", _S), ("lon", _S)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, *, strict: bool = False) -> DataFrame:
    """Read table ``name`` under folder ``base`` with its declared schema.

    ``strict`` first compares the stored schema with the declared one (a
    footer read, no data scan) and raises on any difference.
    """
    path = table_path(base, name)
    if strict:
        check_schema(spark.read.parquet(path).schema, SCHEMAS[name], name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def check_schema(found: T.StructType, declared: T.StructType, name: str = "table") -> None:
    """Raise ``ValueError`` unless ``found`` has exactly the declared columns and types."""
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    if sorted(want) != sorted(got):
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise ValueError(f"{name}: schema differs from declared; missing {missing}, unexpected {extra}")


class Tables:
    """Lazy access to every table of one folder, each read with its declared schema.

    Subclasses read the same tables from elsewhere (see ``callstats.sources.jdbc``);
    every report entry point accepts either a folder or a ``Tables``.
    """

    # Whether queue calls and agent attempts already hold each id once.
    unique_ids = False

    def __init__(self, spark: SparkSession, base: str, *, strict: bool = False):
        self.spark, self.base, self.strict = spark, base, strict

    @classmethod
    def of(cls, spark: SparkSession, source, *, strict: bool = False) -> "Tables":
        """``source`` itself when it is a ``Tables``, else the Parquet tables of that folder."""
        return source if isinstance(source, Tables) else cls(spark, source, strict=strict)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name, strict=self.strict)

    def newer(self, name: str, column: str, mark: int | None) -> DataFrame:
        """Rows whose ``column`` exceeds ``mark``, or all rows without one."""
        rows = self.read(name)
        return rows if mark is None else rows.filter(rows[column] > mark)

    @cached_property
    def queue_calls(self) -> DataFrame:
        return self.read("queue_calls")

    @cached_property
    def hotline_calls(self) -> DataFrame:
        return self.read("hotline_calls")

    def all_incoming(self) -> DataFrame:
        """Queue and hotline calls together."""
        columns = SCHEMAS["queue_calls"].fieldNames()
        return self.queue_calls.select(*columns).union(self.hotline_calls.select(*columns))

    @cached_property
    def agent_attempts(self) -> DataFrame:
        return self.read("agent_attempts")

    @cached_property
    def call_segments(self) -> DataFrame:
        return self.read("call_segments")

    @cached_property
    def legs(self) -> DataFrame:
        """What leg reports start from: the leg log, or resolved legs where they are stored."""
        return self.call_segments

    @cached_property
    def call_participants(self) -> DataFrame:
        return self.read("call_participants")

    @cached_property
    def party_info(self) -> DataFrame:
        return self.read("party_info")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.read("accounts")

    @cached_property
    def user_transactions(self) -> DataFrame:
        return self.read("user_transactions")

    @cached_property
    def first_deposits(self) -> DataFrame:
        return self.read("first_deposits")

    @cached_property
    def payment_providers(self) -> DataFrame:
        return self.read("payment_providers")

    @cached_property
    def deposit_channels(self) -> DataFrame:
        return self.read("deposit_channels")

    @cached_property
    def geo_ranges(self) -> DataFrame:
        return self.read("geo_ranges")


class LoadedTables(Tables):
    """Tables where queue calls and agent attempts come from the loaded reporting tables.

    The load jobs keep one row per id (copies collapsed, conflicting ids in
    quarantine) and store the rows by day, so reports built over these tables
    skip their copy-removal shuffle, and reports with a time filter read only
    the day partitions it can match (the ``day`` column is kept for that).
    The other tables are read from ``raw_dir`` as usual.
    """

    unique_ids = True
    LOADED = ("queue_calls", "agent_attempts")

    def __init__(self, spark: SparkSession, loaded_root: str, raw_dir: str, *, strict: bool = False):
        super().__init__(spark, raw_dir, strict=strict)
        self.loaded_root = loaded_root.rstrip("/")

    @cached_property
    def legs(self) -> DataFrame:
        """The resolved legs stored by the leg load job, or the leg log when it has not run."""
        from callstats.sources import store
        path = store.latest_version(self.spark, f"{self.loaded_root}/legs")
        return self.call_segments if path is None else self.spark.read.parquet(path)

    def read(self, name: str) -> DataFrame:
        if name not in self.LOADED:
            return super().read(name)
        from callstats.sources import store
        path = store.latest_version(self.spark, f"{self.loaded_root}/{name}")
        if path is None:
            raise FileNotFoundError(f"no loaded {name} under {self.loaded_root}")
        return self.spark.read.parquet(path).select(*SCHEMAS[name].fieldNames(), "day")
