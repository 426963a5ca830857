"""Column helpers shared by the reports (all built-in Spark expressions)."""
