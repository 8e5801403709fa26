"""Small self-contained cuts of the feed, to test changes without the whole of it.

A window holds the orders of some weeks before a cutoff and of a few hours
after it, every row that belongs to them, and the accounts that share an
address with their buyers. So its orders resolve as they do in the whole feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedmart.functions.clock import local_midnight_micros
from feedmart.operators.identity import email_key
from feedmart.plans.builds import PARITY_DATES, write_marts
from feedmart.plans.marts import MART_NAMES
from feedmart.plans.staging import FeedResolver
from feedmart.policy import DEFAULT_POLICY, Policy
from feedmart.sources.feed import Feed, feed_from_frames
from feedmart.sources.schemas import FEED_SCHEMAS, FEED_TABLES, MONEY
from feedmart.sources.sinks import table_path, written_once, written_totals

HOUR = 3_600_000_000  # microseconds
HOURS_BEFORE, HOURS_AFTER = 1080, 6
#: When a row of an order's table arrives.
ARRIVAL = {"order_lines": "committed_at", "payment_events": "committed_at", "order_lifecycle_events": "committed_at",
           "order_promo_applications": "applied_at", "shipments": "committed_at"}


def window_tables(feed: Feed, cutoffs: dict[str, int]) -> dict[str, DataFrame]:
    """The feed tables of all windows, each row with the ``as_of_date`` of a window that holds it.

    ``cutoffs`` gives the cutoff of each date in microseconds. Every table is
    read once for all windows; a row in several windows appears once in each.
    """
    instant = lambda micros: F.timestamp_micros(F.lit(micros))
    first, last = min(cutoffs.values()) - HOURS_BEFORE * HOUR, max(cutoffs.values()) + HOURS_AFTER * HOUR

    def windows(at: str | None = None, since: bool = False) -> Column:
        """The windows that end after the time ``at``, and with ``since`` begin by then."""
        def holds(cutoff: int) -> Column:
            before_end = F.col(at) < instant(cutoff + HOURS_AFTER * HOUR) if at else F.lit(True)
            return before_end & (F.col(at) >= instant(cutoff - HOURS_BEFORE * HOUR)) if since else before_end
        return F.array_compact(F.array(*(F.when(holds(cutoff), F.lit(date)) for date, cutoff in cutoffs.items())))

    def held(rows: DataFrame, at: str, key: str, keys: DataFrame) -> DataFrame:
        """``rows`` once per window that ends after ``at`` and has their ``key`` in ``keys``; they are copied after the join."""
        of_key = keys.groupBy(key).agg(F.collect_set("as_of_date").alias("__windows"))
        both = F.array_intersect(windows(at), F.col("__windows"))
        return (rows.where(F.col(at) < instant(last)).join(of_key, key)
                .select(*(rows[c] for c in rows.columns), F.explode(both).alias("as_of_date")))

    placed = F.col("committed_at")
    orders = (feed["shop_orders"].where((placed >= instant(first)) & (placed < instant(last)))
              .select("*", F.explode(windows("committed_at", since=True)).alias("as_of_date")))
    orders = written_once(orders, "window_orders")
    buyers = orders.where(F.col("customer_id").isNotNull()).select("as_of_date", "customer_id").distinct()
    known = feed["customer_versions"].select("customer_id", "valid_from", email_key(F.col("email")).alias("address"))
    addresses = (held(known, "valid_from", "customer_id", buyers).select("as_of_date", "address")
                 .union(orders.where(F.col("customer_id").isNull()).select("as_of_date", email_key(F.col("guest_email"))))
                 .distinct())
    accounts = held(known, "valid_from", "address", addresses).select("as_of_date", "customer_id").union(buyers).distinct()
    accounts = written_once(accounts, "window_accounts")
    ids = orders.select("as_of_date", "order_id")
    meta = feed.spark.createDataFrame([(date, cutoff) for date, cutoff in cutoffs.items()], "as_of_date string, cutoff bigint")
    return {
        "extract_meta": meta.select(F.timestamp_micros("cutoff").alias("as_of_utc"), "as_of_date"),
        "shop_orders": orders,
        **{name: held(feed[name], at, "order_id", ids) for name, at in ARRIVAL.items()},
        "customer_versions": held(feed["customer_versions"], "valid_from", "customer_id", accounts),
        "customer_status_events": held(feed["customer_status_events"], "committed_at", "customer_id", accounts),
        **{name: feed[name].select("*", F.explode(windows()).alias("as_of_date")) for name in ("products", "currencies", "fx_daily")}}


def load_window(spark: SparkSession, out: str, date: str, policy: Policy = DEFAULT_POLICY) -> Feed:
    """The window of ``date`` from the windows written to ``out``, as a feed of its own."""
    def table(name: str) -> DataFrame:
        schema = StructType([*FEED_SCHEMAS[name], StructField("as_of_date", StringType())])
        return (spark.read.schema(schema).parquet(table_path(f"{out}/feed", name))
                .where(F.col("as_of_date") == date).drop("as_of_date"))
    return feed_from_frames(spark, {name: table(name) for name in FEED_TABLES}, policy)


def export_test_windows(feed: Feed, out: str, dates: Sequence[str] = PARITY_DATES, parallel: int = 3) -> DataFrame:
    """Write a window per date to ``out``/feed and its fifteen marts to ``out``/marts/<date>; a rerun replaces both.

    The cutoff of a window is the local midnight that starts its date. Returns
    the rows of each table and mart, and of marts the sum of their first amount.
    """
    spark = feed.spark
    cutoffs = dict(zip(dates, local_midnight_micros(list(dates), feed.policy.zone)))
    for name, rows in window_tables(feed, cutoffs).items():
        rows.write.mode("overwrite").partitionBy("as_of_date").parquet(table_path(f"{out}/feed", name))

    def counted(date: str) -> DataFrame:
        window = load_window(spark, out, date, feed.policy)
        write_marts(FeedResolver(window).with_stored_lines().staging(), f"{out}/marts/{date}", feed.policy.guest_id)
        tables = [window[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(None).cast(MONEY).alias("total_eur")) for name in FEED_TABLES]
        marts = written_totals(spark, f"{out}/marts/{date}", MART_NAMES).withColumnRenamed("mart", "table_name")
        return reduce(DataFrame.unionByName, [*tables, marts]).select(F.lit(date).cast("date").alias("as_of_date"), "*")

    with ThreadPoolExecutor(max(1, parallel)) as pool:
        return reduce(DataFrame.unionByName, pool.map(counted, cutoffs))
