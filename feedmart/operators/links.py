"""Clusters of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.skew import heavy_keys, part_of_row, parts_of_key
from feedmart.sources.sinks import written_once


def with_least(rows: DataFrame, least: DataFrame, key: str, row_id: str, heavy: list | None = None) -> DataFrame:
    """``rows`` joined to ``least``, which has one row per ``key``.

    Rows of keys that hold a large share of all rows are spread over several
    tasks. ``heavy`` names such keys; by default they are counted.
    """
    heavy = heavy_keys(rows, key) if heavy is None else heavy
    copies = least.withColumn("part", F.explode(parts_of_key(key, heavy)))
    return rows.withColumn("part", part_of_row(key, row_id, heavy)).join(copies, [key, "part"]).drop("part")


def clusters(links: DataFrame, heavy: list | None = None) -> DataFrame:
    """``node`` and ``cluster``, the smallest node it is linked to, for every node of ``links`` (``a``, ``b``).

    Each round hangs all neighbours of a node under its smallest one: first
    the larger neighbours, then the smaller ones. Chains shrink by a factor
    per round, and it ends once every node hangs under its cluster's smallest.
    Links of a node to itself count for nothing.
    """
    def pairs(df: DataFrame) -> DataFrame:
        one, other = df.columns
        return written_once(df.where(F.col(one) != F.col(other)).select(
            F.greatest(one, other).alias("node"), F.least(one, other).alias("cluster")).distinct(), "links")

    def summary(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "cluster").cast("decimal(38,0)"))).first()

    hung = pairs(links)
    before = None
    while (now := summary(hung)) != before:
        before = now
        down = hung.groupBy("node").agg(F.min("cluster").alias("least"))
        up = hung.select(F.col("cluster").alias("node")).distinct().select("node", F.col("node").alias("least"))
        least = down.unionByName(up).groupBy("node").agg(F.min("least").alias("least"))
        larger = with_least(hung.select(F.col("cluster").alias("node"), F.col("node").alias("other")), least, "node", "other", heavy)
        hung = pairs(larger.select("other", "least"))
        least = hung.groupBy("node").agg(F.min("cluster").alias("least"))
        smaller = with_least(hung, least, "node", "cluster", heavy)
        hung = pairs(smaller.select("cluster", "least").union(least.select("node", "least")))
    return hung
