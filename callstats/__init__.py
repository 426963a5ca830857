"""callstats: call-centre and customer-funnel reporting on Apache Spark.

Every report is a function from DataFrames to a lazy DataFrame built from
built-in DataFrame / SQL operations, so Catalyst prunes columns, pushes
filters into the Parquet scans and plans the joins, and the work runs on the
executors. Modules:

- ``callstats.sources``    table schemas, readers, report-file and table stores
- ``callstats.functions``  column helpers: local clock, rounding, text, IP, money
- ``callstats.operators``  the reports themselves
- ``callstats.plans``      entry points that read a table folder and run a report
- ``callstats.streaming``  continuous loads and incrementally kept reports
"""

__version__ = "0.1.0"
