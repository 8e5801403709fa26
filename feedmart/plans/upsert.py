"""Keeping a stored order table current by merging, not rewriting it.

The stored table is partitioned by the order's local placement month, which
never changes for an order. Merging the state at cutoff c compares
``stg_orders`` at c with the stored rows on ``order_id`` (full outer join):
new orders are inserted, changed rows take the new values and
``last_changed_as_of = c``, unchanged rows keep theirs, nothing is deleted.
Only the months that hold an inserted or changed order are written.

* A merge writes its months to a new folder and never replaces a file. One
  small file in the log then makes the cutoff and all its months visible, so
  a stop at any point leaves the table as it was, and the merge can be rerun.
* A month is read from the last merge that wrote it. Older folders are no
  longer read and can be deleted when no reader is left.
* A cutoff already merged is skipped; an older one, or other business rules
  than those of the stored rows, are refused.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.clock import utc_wall
from feedmart.plans.staging import ORDER_COLUMNS, FeedResolver
from feedmart.sources.feed import Feed
from feedmart.sources.sinks import append_at_once, logged

STORED_SCHEMA = ("order_id bigint, customer_id bigint, channel string, placed_at timestamp_ntz, "
                 "placed_at_utc timestamp_ntz, total_eur decimal(18,2), status string, promo_id string, "
                 "last_changed_as_of timestamp_ntz")
#: One row per month that a merge wrote, and one without a month for the merge itself.
LOG_SCHEMA = "as_of_micros bigint, rules string, part string, placed_month date"


def _log(spark: SparkSession, table: str) -> DataFrame:
    return logged(spark, f"{table}/log", LOG_SCHEMA)


def stored(spark: SparkSession, table: str) -> DataFrame:
    """The stored orders, each month from the last merge that wrote it (none before the first merge)."""
    months = (_log(spark, table).where(F.col("placed_month").isNotNull()).groupBy("placed_month")
              .agg(F.max_by("part", "as_of_micros").alias("part")).collect())
    if not months:
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(
        *(f"{table}/data/{m['part']}/placed_month={m['placed_month']}" for m in months))


def merge_orders(feed: Feed, table: str) -> None:
    """Merge ``stg_orders`` at the feed's cutoff into the stored table (idempotent)."""
    spark, as_of, rules = feed.spark, feed.as_of_micros, repr(feed.policy)
    before = _log(spark, table).agg(
        F.max("as_of_micros").alias("last"), F.count_if(F.col("as_of_micros") == as_of).alias("merged"),
        F.count_if(F.col("rules") != rules).alias("other_rules")).first()
    if before["other_rules"]:
        raise ValueError(f"{table} was built under other business rules; merge into a new table")
    if before["merged"]:
        return
    if before["last"] is not None and as_of < before["last"]:
        raise ValueError(f"{table} already holds a later cutoff; an older one would set its orders back")

    stamp = utc_wall(F.timestamp_micros(F.lit(as_of)))
    old = stored(spark, table)
    joined = old.select(*(F.col(c).alias(f"o_{c}") for c in old.columns)).join(
        FeedResolver(feed).orders, F.col("o_order_id") == F.col("order_id"), "full_outer")
    has_new = F.col("order_id").isNotNull()
    same = F.lit(True)
    for c in ORDER_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"o_{c}"))
    touched = has_new & ~same
    merged = joined.select(
        *(F.when(has_new, F.col(c)).otherwise(F.col(f"o_{c}")).alias(c) for c in ORDER_COLUMNS),
        F.when(touched, stamp).otherwise(F.col("o_last_changed_as_of")).alias("last_changed_as_of"),
        touched.alias("__touched")).withColumn("placed_month", F.trunc(F.col("placed_at").cast("date"), "month"))
    months = merged.where("__touched").select("placed_month").distinct()

    part = f"merge-{uuid4().hex}"
    (merged.join(months, "placed_month", "left_semi").drop("__touched")
     .write.partitionBy("placed_month").parquet(f"{table}/data/{part}"))
    written = (spark.read.schema(f"{STORED_SCHEMA}, placed_month date").parquet(f"{table}/data/{part}")
               .select("placed_month").distinct())
    itself = spark.range(1).select(F.lit(None).cast("date").alias("placed_month"))
    append_at_once(written.unionByName(itself).select(
        F.lit(as_of).cast("bigint").alias("as_of_micros"), F.lit(rules).alias("rules"), F.lit(part).alias("part"),
        "placed_month"), f"{table}/log")


def order_state_upsert(feed: Feed, table: str, lag_days: int = 7) -> DataFrame:
    """Merge at T minus ``lag_days`` days and then at T; return the stored table."""
    merge_orders(feed.at(feed.as_of_micros - lag_days * 86_400_000_000), table)
    merge_orders(feed, table)
    return stored(feed.spark, table)
