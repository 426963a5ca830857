"""Entry points: read a folder of tables, run one report, return a DataFrame.

Each function takes ``(spark, tables_dir, **parameters)``. Parameters that a
report has no fixed default for (report day, window, month end) default to
values derived from the data by one small aggregate, so a run without
arguments reports on the latest complete period the tables hold.
"""

from __future__ import annotations

import functools

from callstats.operators.calls import ids_already_unique


def report_entry(fn):
    """Build an entry point's report under its tables' rules.

    ``tables_dir`` may be a folder or a ``Tables``; over loaded tables
    (``LoadedTables``) the report skips its copy-removal step.
    """
    @functools.wraps(fn)
    def wrapper(spark, tables_dir, *args, **kwargs):
        with ids_already_unique(bool(getattr(tables_dir, "unique_ids", False))):
            return fn(spark, tables_dir, *args, **kwargs)
    return wrapper
