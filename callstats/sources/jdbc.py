"""Reading the tables straight from the source databases over JDBC.

The telephony tables live in a PostgreSQL database and the customer tables
in a MySQL database. Each table is read with a query that yields its
declared columns (durations in milliseconds, amounts in minor units); the
read is split into ``num_partitions`` ranges of a numeric column so every
executor reads its own slice, and the result is conformed to the declared
schema so every report sees the same types as from Parquet.

Without given bounds, the ranges follow the table's own key distribution:
the database counts its rows per cell of the key, and neighbouring cells make
up parts of nearly equal size, however unevenly the keys lie.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstats.sources.tables import SCHEMAS, Tables, check_schema


#: Cells of the key that one query counts, and how many times a cell with too many rows is cut again.
CELLS = 1024
CUTS = 6


@dataclass(frozen=True)
class JdbcTable:
    """Where one table comes from: a table name or a ``SELECT`` yielding its declared columns.

    With ``partition_column`` the read is split: by equal steps between
    ``lower`` and ``upper`` when both are given, else by the rows' own keys.

    ``url`` and ``properties`` name another database than the one of the
    other tables, so that one report can join both.
    """

    query: str
    partition_column: str | None = None
    lower: int | None = None
    upper: int | None = None
    num_partitions: int = 1
    fetch_size: int = 10000
    url: str | None = None
    properties: dict[str, str] | None = None


def source_of(spec: JdbcTable) -> str:
    """The table name, or the ``SELECT`` as a derived table."""
    text = spec.query.strip()
    return f"({text}) AS src" if text.lower().startswith("select") else text


def jdbc_options(url: str, spec: JdbcTable, properties: dict[str, str]) -> dict[str, str]:
    """Reader options of one table; equal steps between given bounds are part of them."""
    options = {"url": spec.url or url, "dbtable": source_of(spec), "fetchsize": str(spec.fetch_size),
               **(properties if spec.properties is None else spec.properties)}
    if spec.partition_column and (spec.lower is None) != (spec.upper is None):
        raise ValueError("a read by equal steps needs lower and upper bounds")
    if spec.partition_column and spec.lower is not None:
        options.update(partitionColumn=spec.partition_column, lowerBound=str(spec.lower),
                       upperBound=str(spec.upper), numPartitions=str(spec.num_partitions))
    return options


def newer_than(spec: JdbcTable, column: str, mark: int | None) -> JdbcTable:
    """``spec`` limited by the database itself to rows whose ``column`` exceeds ``mark``."""
    if mark is None:
        return spec
    lower = None if spec.lower is None else max(spec.lower, mark)
    upper = None if spec.upper is None else max(spec.upper, mark + 1)
    return replace(spec, query=f"SELECT * FROM {source_of(spec)} WHERE {column} > {int(mark)}", lower=lower, upper=upper)


def key_cells(run: Callable[[str], list[tuple]], source: str, column: str, parts: int) -> list[tuple[int, int]]:
    """(first key, rows) of cells of whole-number keys, in order, none with far more rows than a part.

    ``run`` sends a query to the database and returns its rows: at most CELLS
    counts. Cells with more than half a part's rows are cut again.
    """
    low, high, rows = run(f"SELECT min({column}), max({column}), count({column}) FROM {source}")[0]
    if not rows:
        return []
    most = max(int(rows) // (2 * parts), 1)

    def cut(low: int, high: int, cuts: int) -> list[tuple[int, int]]:
        width = -(-(high - low + 1) // CELLS)
        cell = f"floor(({column} - {low}) / {width})"
        counts = run(f"SELECT {cell} AS cell, count(*) AS n FROM {source} WHERE {column} BETWEEN {low} AND {high} "
                     f"GROUP BY {cell} ORDER BY 1")
        found = []
        for number, n in counts:
            first = low + int(number) * width
            again = n > most and width > 1 and cuts > 1
            found += cut(first, min(first + width - 1, high), cuts - 1) if again else [(first, int(n))]
        return found

    return cut(int(low), int(high), CUTS)


def even_predicates(cells: list[tuple[int, int]], column: str, parts: int) -> list[str]:
    """Conditions that split a table into at most ``parts`` parts of nearly equal size.

    Every row meets exactly one of them: rows without a key the first, rows
    beyond the counted keys the first or the last.
    """
    total, seen, part, starts = sum(n for _, n in cells), 0, None, []
    for first, n in cells:
        middle = (2 * seen + n) * parts // (2 * total)
        if part is not None and middle > part:
            starts.append(first)
        part = middle
        seen += n
    if not starts:
        return ["1 = 1"]
    return [f"{column} < {starts[0]} OR {column} IS NULL",
            *[f"{column} >= {a} AND {column} < {b}" for a, b in zip(starts, starts[1:])], f"{column} >= {starts[-1]}"]


def conform(df: DataFrame, name: str, *, strict: bool = False) -> DataFrame:
    """The declared columns of table ``name`` in declared order and types.

    ``strict`` first requires the source to yield exactly the declared
    columns and types.
    """
    schema = SCHEMAS[name]
    if strict:
        check_schema(df.schema, schema, name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class JdbcTables(Tables):
    """The report tables read over JDBC; pass it wherever a table folder is accepted."""

    def __init__(self, spark: SparkSession, url: str, tables: dict[str, JdbcTable],
                 properties: dict[str, str] | None = None, *, strict: bool = False):
        super().__init__(spark, url, strict=strict)
        self.url, self.tables, self.properties = url, tables, dict(properties or {})

    def read(self, name: str) -> DataFrame:
        return self._load(name, self._spec(name))

    def newer(self, name: str, column: str, mark: int | None) -> DataFrame:
        """Rows whose ``column`` exceeds ``mark``; the database sends no others."""
        return self._load(name, newer_than(self._spec(name), column, mark))

    def _spec(self, name: str) -> JdbcTable:
        if name not in self.tables:
            raise KeyError(f"no source query for table {name}")
        return self.tables[name]

    def _load(self, name: str, spec: JdbcTable) -> DataFrame:
        options = jdbc_options(self.url, spec, self.properties)
        if spec.partition_column and spec.lower is None and spec.num_partitions > 1:
            parts = even_predicates(key_cells(self._asker(options), source_of(spec), spec.partition_column, spec.num_partitions),
                                    spec.partition_column, spec.num_partitions)
            rest = {k: v for k, v in options.items() if k not in ("url", "dbtable")}
            raw = self.spark.read.jdbc(options["url"], options["dbtable"], predicates=parts, properties=rest)
        else:
            raw = self.spark.read.format("jdbc").options(**options).load()
        return conform(raw, name, strict=self.strict)

    def _asker(self, options: dict[str, str]) -> Callable[[str], list[tuple]]:
        """A function that sends one small query to the database."""
        def run(query: str) -> list[tuple]:
            asked = {k: v for k, v in options.items() if k != "dbtable"}
            return [tuple(r) for r in self.spark.read.format("jdbc").options(**asked, dbtable=f"({query}) AS asked").load().collect()]
        return run
