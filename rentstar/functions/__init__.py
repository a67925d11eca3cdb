"""Column expressions and whole-table column jobs, all built from Spark's own
functions so that they stay inside generated code."""
