"""Two order-grain results maintained continuously from the feed read as streams.

* ``feed_stream_order_status``: orders, payments, lifecycle events and account
  status events arrive as one stream; currencies and fixings are static. A
  micro-batch keeps per order the sums, first instants and latest event among
  its own rows. Merged, they give each order's settlement and status.
* ``feed_stream_line_revenue_by_day``: orders and lines arrive as one stream;
  a line may come before or long after its order. Its value depends on the
  order's day, so a micro-batch keeps how many lines of each value an order
  has; they are converted when the parts are merged.

Once every stream is drained, the results equal those of the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.money import minor_to_eur
from feedmart.operators import orders as ops
from feedmart.plans.staging import FeedResolver
from feedmart.sources.feed import Feed, load_feed
from feedmart.sources.schemas import MONEY
from feedmart.streaming.landing import events_of, parts, run_stream

STATUS_STREAMS = ("shop_orders", "payment_events", "order_lifecycle_events", "customer_status_events")
LINE_STREAMS = ("shop_orders", "order_lines")
STATUS_PART = ("order_id bigint, customer_id bigint, committed_at timestamp, captured_eur decimal(18,2), "
               "refunded_eur decimal(18,2), first_capture_at timestamp, first_fulfilled_at timestamp, "
               "first_cancelled_at timestamp, latest struct<at:timestamp,event_id:bigint,state:string>, "
               "deleted_at timestamp")
LINE_PART = "order_id bigint, committed_at timestamp, currency string, value_minor bigint, line_count bigint"


def feed_stream_order_status(spark: SparkSession, folder: str, work: str, files_per_batch: int = 100) -> DataFrame:
    """order_id, captured_eur, refunded_eur, status, maintained from the streamed feed."""
    static = load_feed(spark, folder, tables=("currencies", "fx_daily", *STATUS_STREAMS))
    rates = FeedResolver(static).rates

    def reduce(batch: DataFrame) -> DataFrame:
        tables = static.tables.replaced(**{n: events_of(batch, n) for n in STATUS_STREAMS})
        r = FeedResolver(Feed(batch.sparkSession, tables, static.as_of_micros, static.policy))
        r.rates = rates
        out = r.visible_orders.select("order_id", "customer_id", "committed_at")
        for rows in (ops.payment_rollup(r.payments_all), ops.lifecycle_rollup(r.lifecycle_visible).drop("latest_state"),
                     r.deletions):
            out = out.unionByName(rows, allowMissingColumns=True)
        return out

    run_stream(spark, folder, STATUS_STREAMS, F.col("committed_at") < static.T, work, reduce, files_per_batch)
    rows = parts(spark, f"{work}/store", STATUS_PART)
    orders = rows.where(F.col("committed_at").isNotNull()).select("order_id", "customer_id", "committed_at")
    rollup = rows.where(F.col("committed_at").isNull() & F.col("deleted_at").isNull()).groupBy("order_id").agg(
        *(F.sum(c).cast(MONEY).alias(c) for c in ("captured_eur", "refunded_eur")),
        *(F.min(c).alias(c) for c in ("first_capture_at", "first_fulfilled_at", "first_cancelled_at")),
        F.max("latest").getField("state").alias("latest_state"))
    deleted = rows.where(F.col("deleted_at").isNotNull()).select("customer_id", "deleted_at")
    deletions = ops.first_deletion_after_placement(orders, deleted).drop("customer_id")
    return (ops.with_status(orders.join(rollup, "order_id", "left").join(deletions, "order_id", "left"))
            .select("order_id", "captured_eur", "refunded_eur", "status"))


def feed_stream_line_revenue_by_day(spark: SparkSession, folder: str, work: str,
                                    files_per_batch: int = 100) -> DataFrame:
    """day, net_revenue_eur, order_count, maintained from streamed orders and lines."""
    static = load_feed(spark, folder, tables=("currencies", "fx_daily", *LINE_STREAMS))
    r = FeedResolver(static)

    def reduce(batch: DataFrame) -> DataFrame:
        lines = (events_of(batch, "order_lines")
                 .groupBy("order_id", "currency", ops.line_value_minor().alias("value_minor")).agg(F.count(F.lit(1)).alias("line_count")))
        orders = events_of(batch, "shop_orders").select("order_id", "committed_at")
        return orders.unionByName(lines, allowMissingColumns=True)

    run_stream(spark, folder, LINE_STREAMS, F.col("committed_at") < static.T, work, reduce, files_per_batch)
    rows = parts(spark, f"{work}/store", LINE_PART)
    orders = rows.where(F.col("committed_at").isNotNull()).select("order_id", F.col("committed_at").alias("placed"))
    lines = rows.where(F.col("line_count").isNotNull()).drop("committed_at").join(orders, "order_id", "inner")
    one = minor_to_eur(F.col("value_minor"), F.col("exponent"), F.col("rate"), r.policy.money_rounding)
    return (r.rates.attach(lines, "currency", r.fx_day(F.col("placed")))
            .groupBy("order_id", r.local("placed").cast("date").alias("day"))
            .agg(F.sum(one * F.col("line_count")).alias("net"))
            .groupBy("day").agg(F.sum("net").cast(MONEY).alias("net_revenue_eur"),
                                F.count(F.lit(1)).alias("order_count")))
