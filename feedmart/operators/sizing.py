"""Broadcasting only what is proven small.

A side is broadcast only after an exact row count shows it is under a limit;
above the limit it is returned unchanged and Spark plans a shuffle join.
Counts are taken only on lookup data (currencies, the FX calendar), whose
size does not grow with the order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold (each row is a few dozen bytes).
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, known_rows: int | None = None,
                       limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``limit`` rows, else ``df``.

    ``known_rows`` may carry an already proven upper bound, which saves the count.
    """
    rows = df.count() if known_rows is None else known_rows
    return F.broadcast(df) if rows <= limit else df
