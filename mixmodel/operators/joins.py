"""Joins to side tables.

A side table is broadcast only behind a proven bound on its rows. The bound
is either given (for tables shaped from a small sheet it follows from the
sheet's own row count, which a Parquet scan answers cheaply) or measured by
counting the table. The broadcast hint is added only within ``max_rows``;
beyond it the join is left to Spark, which plans a shuffle join (or, under
adaptive execution, a broadcast once runtime sizes are known).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a side table is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def size_checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                           row_bound: int | None = None) -> DataFrame:
    """``broadcast(df)`` when ``df`` provably has at most ``max_rows`` rows.

    ``row_bound`` is an upper bound on the rows of ``df`` known from its
    inputs; without one the rows are counted (stopping past ``max_rows``).
    """
    n = row_bound if row_bound is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
