"""Row comparison between Spark results and SQL results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return decimal.Decimal(value).normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql):
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql, *, ordered: bool = False):
    got = spark_rows(df)
    want = sql_rows(con, sql)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
    return got
