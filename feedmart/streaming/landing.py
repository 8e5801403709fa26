"""Reading feed tables as one stream, and keeping what each micro-batch adds.

Several event tables are read with Structured Streaming in arrival order,
normalised to one wide event schema with a ``source`` column and unioned, so
a single query (and a single checkpoint) tracks the progress of all of them.

Each micro-batch reduces its own rows to a part: partial results that can be
merged with those of other batches. A part is written to a new folder and
counts once its batch id is logged, so a batch that is stopped and replayed
neither loses nor repeats rows, and its work does not depend on how much was
read before. Readers merge the parts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.sources.schemas import FEED_SCHEMAS
from feedmart.sources.sinks import append_at_once, logged

LOG_SCHEMA = "batch_id bigint, part string"


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int) -> DataFrame:
    """A streaming DataFrame over ``<folder>/<name>.parquet`` (a single file or a directory of files)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    files = spark.read.schema(FEED_SCHEMAS[name]).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(FEED_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if single:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def event_schema(names: Sequence[str]) -> T.StructType:
    """The union of the tables' columns (first type wins) plus ``source``."""
    fields: dict[str, T.DataType] = {}
    for n in names:
        for f in FEED_SCHEMAS[n].fields:
            fields.setdefault(f.name, f.dataType)
    return T.StructType([T.StructField("source", T.StringType()),
                         *[T.StructField(k, v) for k, v in fields.items()]])


def event_stream(spark: SparkSession, folder: str, names: Sequence[str], files_per_batch: int) -> DataFrame:
    """All named tables as one stream of normalised events."""
    schema = event_schema(names)
    parts = []
    for n in names:
        cols = set(FEED_SCHEMAS[n].fieldNames())
        s = stream_table(spark, folder, n, files_per_batch)
        parts.append(s.select(F.lit(n).alias("source"),
                              *[(F.col(f.name) if f.name in cols else F.lit(None).cast(f.dataType)).alias(f.name)
                                for f in schema.fields[1:]]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def events_of(batch: DataFrame, name: str) -> DataFrame:
    """The rows of one table in a micro-batch, with that table's own columns."""
    return batch.where(F.col("source") == name).select(
        *(F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_SCHEMAS[name].fields))


def parts(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The rows of all logged parts."""
    rows = logged(spark, f"{store}/parts", f"{schema}, part string")
    return rows.join(logged(spark, f"{store}/log", LOG_SCHEMA), "part", "left_semi").drop("part")


def run_stream(spark: SparkSession, folder: str, names: Sequence[str], visible: Column, work: str,
               reduce: Callable[[DataFrame], DataFrame], files_per_batch: int) -> None:
    """Read all available input and keep ``reduce(micro-batch)`` as one part per micro-batch."""
    store = f"{work}/store"

    def keep(batch: DataFrame, batch_id: int) -> None:
        log = logged(spark, f"{store}/log", LOG_SCHEMA)
        if not log.where(F.col("batch_id") == batch_id).isEmpty():
            return
        part = f"batch-{uuid4().hex}"
        reduce(batch).write.parquet(f"{store}/parts/part={part}")
        append_at_once(spark.createDataFrame([(batch_id, part)], LOG_SCHEMA), f"{store}/log")

    events = event_stream(spark, folder, names, files_per_batch).where(visible)
    (events.writeStream.foreachBatch(keep).option("checkpointLocation", f"{work}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
