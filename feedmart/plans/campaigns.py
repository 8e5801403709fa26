"""What campaigns cost, and how soon customers buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.money import minor_to_eur
from feedmart.operators.skew import heavy_keys, part_of_row, parts_of_key
from feedmart.plans.staging import FeedResolver, Staging
from feedmart.sources.schemas import MONEY

#: Products whose categories are sent to every task, so that no line is shuffled or sorted by its SKU.
SMALL_CATALOGUE = 200_000


def discount_volume(r: FeedResolver, heavy: list | None = None) -> DataFrame:
    """Discounts and revenue per winning promo code and product category.

    Orders without a winning code and SKUs outside the catalogue are groups of
    their own (NULL). An order counts once in each of its categories. ``heavy``
    names SKUs whose lines are spread over several tasks; by default those with
    a large share of all lines, if the catalogue is too large to go to every task.
    """
    small = heavy is None and r.products.count() <= SMALL_CATALOGUE
    if heavy is None:
        heavy = [] if small else heavy_keys(r.feed["order_lines"], "sku")
    discount = minor_to_eur(F.col("discount_minor"), F.col("exponent"), F.col("rate"), r.policy.money_rounding)
    lines = (r.lines_rated.where(F.col("__placed") < r.T)
             .select("order_id", "sku", "quantity", "net_eur", discount.alias("discount_eur"),
                     part_of_row("sku", "order_line_id", heavy).alias("part")))
    catalogue = r.products.select("sku", "category", F.explode(parts_of_key("sku", heavy)).alias("part"))
    catalogue = F.broadcast(catalogue) if small else catalogue
    sums = lambda rows, *keys: rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("quantity").cast("bigint").alias("quantity"),
        *(F.sum(c).cast(MONEY).alias(c) for c in ("discount_eur", "net_eur")))
    per_order = sums(lines.join(catalogue, ["sku", "part"], "left"), "order_id", "category").drop("order_count")
    return sums(per_order.join(r.orders_with("order_id", "promo_id"), "order_id"), "promo_id", "category").select(
        "promo_id", "category", "order_count", F.col("quantity").alias("units"), "discount_eur", "net_eur")


def repeat_purchase_velocity(s: Staging, guest_id: int = 0) -> DataFrame:
    """Per month of first order: customers, those who bought again, and the median days until they did.

    Orders are first counted per customer and local day, so a customer with
    very many orders becomes a few rows before any sort. The median is the
    smallest number of days within which at least half of them came back.
    """
    days = (s.orders_with("customer_id", "placed_at").where(F.col("customer_id") != guest_id)
            .groupBy("customer_id", F.col("placed_at").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    first = (days.withColumn("second", F.when(F.col("n") > 1, F.col("day")).otherwise(following))
             .groupBy("customer_id").agg(F.min(F.struct("day", "second")).alias("first")).select("first.*"))
    to_repeat = first.select(F.trunc("day", "month").alias("cohort_month"), F.date_diff("second", "day").alias("days"))
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)")
    return to_repeat.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("customer_count"), F.count("days").alias("repeat_customers"),
        median.cast("int").alias("median_days"))
