"""Spreading the rows of heavy keys in joins, whatever their share of the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is heavy if it has this share of all rows, which at most ``1 / HEAVY_SHARE`` keys can, and this many rows.
HEAVY_SHARE, HEAVY_ROWS = 0.001, 1_000_000
PARTS = 64


def heavy_keys(rows: DataFrame, key: str, share: float = HEAVY_SHARE, least: int = HEAVY_ROWS) -> list:
    """The few values of ``key`` that hold a large share of ``rows``."""
    total = rows.count()
    if total < least:
        return []
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return [r[key] for r in counts.where(F.col("n") >= max(least, share * total)).collect()]


def part_of_row(key: str, row_id: str, heavy: Sequence) -> Column:
    """The part of a heavy key that a row belongs to; 0 for other keys."""
    return F.when(F.col(key).isin(*heavy), F.pmod(F.xxhash64(row_id), F.lit(PARTS))).otherwise(0).cast("int") \
        if heavy else F.lit(0)


def parts_of_key(key: str, heavy: Sequence) -> Column:
    """All parts in which the other side of the join must appear, as an array."""
    whole = F.array(F.lit(0))
    return F.when(F.col(key).isin(*heavy), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(whole) if heavy else whole
