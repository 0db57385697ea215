"""Column expressions: text, dates and flags, all built-in Spark functions."""
