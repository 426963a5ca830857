"""Presentation steps: pages of a sorted report and comma-joined chart lists."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGE_SIZE = 8
#: Rows that are sorted at once to find a page, and parts that more rows are cut into.
SORTED = 1_000_000
PARTS = 64
#: Types with quantiles.
RANKED = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType)
LIST_SEPARATOR = ", "


def page_number(text, pages: int) -> int:
    """The page to show for a requested page text.

    Text that is not a whole number gives page 1, a number above ``pages``
    gives the last page and a number below 1 gives page 1.
    """
    try:
        number = int(str(text).strip())
    except (TypeError, ValueError):
        return 1
    if number < 1:
        return 1
    return min(number, pages)


def _sort_cols(order: list[tuple[str, bool]], reverse: bool = False) -> list:
    cols = []
    for name, ascending in order:
        asc = ascending != reverse
        cols.append(F.asc_nulls_first(name) if asc else F.desc_nulls_last(name))
    return cols


def _tree(key: Column, bounds: list[Column], first: int = 0) -> Column:
    """2i + 1 where ``key`` is bound i, the even number between otherwise, by halving the bounds."""
    if not bounds:
        return F.lit(2 * first)
    half = len(bounds) // 2
    return F.when(key < bounds[half], _tree(key, bounds[:half], first)).when(
        key == bounds[half], F.lit(2 * (first + half) + 1)).otherwise(_tree(key, bounds[half + 1:], first + half + 1))


def _sorted_rows(df: DataFrame, order: list[tuple[str, bool]], start: int, take: int, rows: int) -> DataFrame:
    """``take`` rows from ``start`` on, as a top-k from the nearer end of the sort."""
    if start <= rows - start - take:
        return df.orderBy(*_sort_cols(order)).offset(start).limit(take)
    return df.orderBy(*_sort_cols(order, reverse=True)).offset(rows - start - take).limit(take)


def rows_from(df: DataFrame, order: list[tuple[str, bool]], start: int, take: int, rows: int, at: int = 0) -> DataFrame:
    """Rows ``start`` to ``start + take`` of ``df`` (``rows`` in all) sorted by ``order``.

    While more than SORTED rows could hold them, quantiles of the sort column
    ``at`` cut the rows into parts, and only the parts that hold the wanted
    rows are gone into. Rows that share a value are told apart by the next
    column. Columns that have no quantiles, such as text, are sorted.
    """
    if rows <= SORTED or at == len(order) or not isinstance(df.schema[order[at][0]].dataType, RANKED):
        return _sorted_rows(df, order, start, take, rows)
    name, ascending = order[at]
    key, kind = F.col(name), df.schema[name].dataType
    steps = [i / PARTS for i in range(1, PARTS)]
    found = df.agg(F.percentile_approx(name, steps, 100 * PARTS)).first()[0] or []
    bounds = [F.lit(str(b)).cast(kind) for b in dict.fromkeys(found)]
    part = F.when(key.isNull(), -1).otherwise(_tree(key, bounds))
    counts = sorted(((r[0], r[1]) for r in df.groupBy(part.alias("part")).count().collect()), reverse=not ascending)
    pieces, before = [], 0
    for number, n in counts:
        first, last = max(start, before), min(start + take, before + n)
        if first < last:
            if number < 0:
                inside = key.isNull()
            elif number % 2:
                inside = key == bounds[number // 2]
            else:
                inside = key.isNotNull()
                inside = inside & (key > bounds[number // 2 - 1]) if number else inside
                inside = inside & (key < bounds[number // 2]) if number // 2 < len(bounds) else inside
            same = number < 0 or number % 2
            pieces.append(rows_from(df.filter(inside), order, first - before, last - first, n, at + 1 if same else at))
        before += n
    return reduce(DataFrame.unionByName, pieces) if pieces else df.limit(0)


def page(df: DataFrame, order: list[tuple[str, bool]], requested="1", size: int = PAGE_SIZE) -> DataFrame:
    """Page ``requested`` of ``df`` sorted by ``order`` (a total order), plus page counts.

    Adds ``page`` (shown), ``pages`` and ``row_in_page``. The row count is one
    aggregate; the page itself is found by rank (see ``rows_from``), so no
    task sorts a large part of a long report.
    """
    rows = df.count()
    pages = max(1, math.ceil(rows / size))
    shown = page_number(requested, pages)
    start = (shown - 1) * size
    part = rows_from(df, order, start, max(0, min(size, rows - start)), rows)
    position = F.row_number().over(Window.orderBy(*_sort_cols(order)))
    return (part.withColumn("page", F.lit(shown).cast("int"))
            .withColumn("pages", F.lit(pages).cast("int"))
            .withColumn("row_in_page", position.cast("int"))
            .orderBy(*_sort_cols(order)))


def joined_list(values: F.Column, order: F.Column, where: F.Column | None = None,
                tie: F.Column | None = None) -> F.Column:
    """Aggregate: ``values`` as text joined by ', ' in ``order``; '' when empty.

    ``where`` limits the items to rows where it holds. Equal ``order`` goes by
    ``tie``, so that several lists of the same rows line up.
    """
    tie = F.lit(None) if tie is None else tie
    item = F.struct(order.alias("k"), tie.cast("string").alias("t"), values.cast("string").alias("v"))
    if where is not None:
        item = F.when(where, item)
    pairs = F.array_sort(F.collect_list(item))
    return F.array_join(F.transform(pairs, lambda p: p["v"]), LIST_SEPARATOR)
