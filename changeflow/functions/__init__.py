"""Column expressions used by the operators and jobs (all built-in Spark expressions)."""
