"""Column expressions shared by the pipelines (all built-in Spark functions, no Python UDFs)."""
