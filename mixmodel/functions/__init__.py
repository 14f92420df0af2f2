"""Column expressions: dates, prices, tags. All are built-in Spark functions."""
