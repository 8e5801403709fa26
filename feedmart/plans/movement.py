"""How reported figures move after the fact.

* ``month_close_restatement``: what a closed month reported at its close, and
  what it reports now that late lines, payments and refunds are in.
* ``revenue_by_segment_then_and_now``: order value by the segment a customer
  had when ordering, against the segment the customer has today.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.clock import utc_wall
from feedmart.operators import orders as ops
from feedmart.operators.skew import heavy_keys, part_of_row, parts_of_key
from feedmart.plans.models import UNKNOWN
from feedmart.plans.staging import FeedResolver
from feedmart.sources.schemas import MONEY


def month_close_restatement(r: FeedResolver) -> DataFrame:
    """Per closed month: orders, and their gross, captured and refunded EUR at the close and now.

    Every row carries the close of its order's month, so all closes come from
    one pass; a line or payment counts at the close if it was committed by then.
    """
    month = lambda placed: F.trunc(r.local(placed).cast("date"), "month")
    close = F.convert_timezone(F.lit(r.policy.zone), F.lit("UTC"), F.add_months("month", 1).cast("timestamp_ntz"))

    def moved(rows: DataFrame, **amounts: Column) -> DataFrame:
        by_close = utc_wall("committed_at") < close
        return rows.groupBy("month").agg(*(F.sum(value).cast(MONEY).alias(f"{name}_{at}") for name, amount in amounts.items()
                                           for at, value in (("at_close", F.when(by_close, amount)), ("now", amount))))

    orders = r.visible_orders.select("order_id", month("committed_at").alias("month"))
    count = orders.groupBy("month").agg(F.count(F.lit(1)).alias("order_count")).where(close <= utc_wall(r.T))
    lines = r.lines_valued.where(F.col("__placed") < r.T).withColumn("month", month("__placed"))
    paid = r.payments_all.select("order_id", "kind", "amount_eur", "committed_at").join(orders, "order_id")
    of_kind = lambda kind: F.when(F.col("kind") == kind, F.col("amount_eur"))
    out = (count.join(moved(lines, gross=F.col("net_eur")), "month", "left")
           .join(moved(paid, captured=of_kind("capture"), refunded=of_kind("refund")), "month", "left"))
    return out.select("month", "order_count", *(
        F.coalesce(f"{name}_{at}", ops.zero_money()).alias(f"{name}_{at}")
        for name in ("gross", "captured", "refunded") for at in ("at_close", "now")))


def profile_spans(versions: DataFrame) -> DataFrame:
    """Each profile version with the UTC span ``since`` .. ``until`` in which it was the latest one."""
    one = (versions.where(F.col("customer_id").isNotNull() & F.col("valid_from").isNotNull())
           .groupBy("customer_id", utc_wall("valid_from").alias("since"))
           .agg(F.min(F.struct("email", "segment", "region")).alias("profile")))
    following = F.lead("since").over(Window.partitionBy("customer_id").orderBy("since"))
    return one.select("customer_id", "since", following.alias("until"), "profile.segment")


def revenue_by_segment_then_and_now(r: FeedResolver, heavy: list | None = None) -> DataFrame:
    """Orders and order value per pair of segments: when the order was placed, and today.

    ``heavy`` names accounts whose orders are spread over several tasks; by
    default those with a large share of all orders.
    """
    guest = r.policy.guest_id
    orders = r.orders_with("order_id", "customer_id", "placed_at_utc", "total_eur")
    heavy = heavy_keys(r.visible_orders, "customer_id") if heavy is None else heavy
    heavy = [*heavy, guest]  # unmatched guests share one id and have no profile
    spans = (profile_spans(r.feed["customer_versions"]).where(F.col("customer_id") != guest)
             .select(F.col("customer_id").alias("account"), "since", "until", F.col("segment").alias("segment_then"),
                     F.explode(parts_of_key("customer_id", heavy)).alias("account_part")))
    orders = orders.withColumn("part", part_of_row("customer_id", "order_id", heavy))
    at = F.col("placed_at_utc")
    then = ((F.col("customer_id") == F.col("account")) & (F.col("part") == F.col("account_part"))
            & (F.col("since") <= at) & (F.col("until").isNull() | (at < F.col("until"))))
    per_customer = (orders.join(spans, then, "left").groupBy("customer_id", "segment_then")
                    .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_eur").alias("total_eur")))
    now = r.customers.select("customer_id", F.col("segment").alias("segment_now"))
    label = lambda c: F.coalesce(c, F.lit(UNKNOWN)).alias(c)
    return (per_customer.join(now, "customer_id", "left").groupBy(label("segment_then"), label("segment_now"))
            .agg(F.sum("order_count").cast("bigint").alias("order_count"), F.sum("total_eur").cast(MONEY).alias("total_eur")))
