"""Shared helpers: reading a corpus table and storing intermediate results."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.sources.sinks import work_folder

#: Most rows of a lookup table that is sent to every executor.
BROADCAST_ROWS = 50_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder, and read back.

    Later steps then read the written columns instead of computing them
    again, also when an executor is lost. Each call writes to a new folder
    below ``spark.checkpoint.dir``; it can be deleted once the results that
    were derived from it are written.
    """
    path = work_folder(df.sparkSession, "llm", f"{label}-{uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` begins with it."""
    while any(column.lower().startswith(name.lower()) for column in df.columns):
        name += "_"
    return name


def lookup(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def attached(rows: DataFrame, small: DataFrame, on: list[str], parts: int = 32) -> DataFrame:
    """``rows`` left-joined to ``small``, which has one row per key and is read twice, so store it first.

    ``small`` is broadcast if it is short. Otherwise each of its rows meets one
    in ``parts`` of the matching ``rows``, so a key with a large share of all
    rows is spread over many tasks. Keys must not be NULL.
    """
    if small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(small), on, "left")
    part = F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int")
    copies = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("_part", part).join(copies, [*on, "_part"], "left").drop("_part")
