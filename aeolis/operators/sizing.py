"""Size-checked broadcasting.

A side is shipped whole to every task only when its row count is known and
within a bound. Beyond the bound the join is left to the planner, which uses a
shuffle join, or a broadcast when adaptive execution measures the side as small
at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, known_rows: int, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when ``known_rows`` is at most ``max_rows``, else ``df``."""
    return F.broadcast(df) if known_rows is not None and known_rows <= max_rows else df


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Count at most ``max_rows + 1`` rows of ``df`` and broadcast it if it fits."""
    n = df.limit(max_rows + 1).count()
    return bounded_broadcast(df, n, max_rows)
