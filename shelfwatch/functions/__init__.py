"""Column expressions for parsing report fields, using only built-in Spark functions."""
