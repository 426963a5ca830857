"""Table schemas, readers and stores for report outputs."""

from callstats.sources.tables import SCHEMAS, LoadedTables, Tables, check_schema, read_table

__all__ = ["SCHEMAS", "LoadedTables", "Tables", "check_schema", "read_table"]
