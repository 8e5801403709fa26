"""The fifteen marts, computed from a :class:`Staging` by one definition each.

Both derivations (direct from the feed, and through the rebuilt operational
snapshot and legacy extract) call these same functions, so any difference
between their outputs comes from staging, never from the marts.
No mart column is floating point.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.money import exact_ratio
from feedmart.plans import models as m
from feedmart.plans.staging import Staging
from feedmart.sources.schemas import MONEY, RATIO

MART_NAMES = (
    "mart_daily_revenue", "mart_revenue_by_day_currency", "mart_revenue_by_region",
    "mart_customer_segment_revenue", "mart_customer_lifetime_value", "mart_customer_cohorts",
    "mart_first_order_analysis", "mart_guest_conversion", "mart_duplicate_customers",
    "mart_order_status_distribution", "mart_product_performance", "mart_promo_performance",
    "mart_refund_rate", "mart_fx_exposure", "mart_shipping_lead_times",
)


def _zero() -> F.Column:
    return F.lit(0).cast(MONEY)


def mart_daily_revenue(s: Staging, guest_id: int = 0) -> DataFrame:
    day = F.col("placed_at").cast("date").alias("day")
    per_day = s.orders_with("placed_at", "total_eur").groupBy(day).agg(F.count(F.lit(1)).alias("order_count"),
                                      F.sum("total_eur").cast(MONEY).alias("gross_revenue_eur"))
    line_day = s.lines_by_day().groupBy("day").agg(F.sum("net_eur").cast(MONEY).alias("net_revenue_eur"))
    return per_day.join(line_day, "day", "inner").select(
        "day", "gross_revenue_eur", "net_revenue_eur", "order_count")


def mart_revenue_by_day_currency(s: Staging, guest_id: int = 0) -> DataFrame:
    per_order = s.lines_by_day().groupBy("order_id", "day", "currency").agg(F.sum("net_eur").alias("r"))
    return (per_order.groupBy("day", "currency")
            .agg(F.sum("r").cast(MONEY).alias("revenue_eur"), F.count(F.lit(1)).alias("order_count")))


def mart_revenue_by_region(s: Staging, guest_id: int = 0) -> DataFrame:
    per_cust = m.per_customer_orders(s)
    cust = s.customers.select("customer_id", "region")
    labelled = per_cust.join(cust, "customer_id", "left").select(
        F.coalesce("region", F.lit(m.UNKNOWN)).alias("region"), "order_count", "spend_eur")
    return labelled.groupBy("region").agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("spend_eur").cast(MONEY).alias("revenue_eur"))


def mart_customer_segment_revenue(s: Staging, guest_id: int = 0) -> DataFrame:
    cust = s.customers.select("customer_id", "segment")
    grouped = (m.per_customer_lines(s).join(cust, "customer_id", "left").groupBy("segment")
               .agg(F.sum("line_eur").cast(MONEY).alias("revenue_eur"),
                    F.sum("line_orders").cast("bigint").alias("order_count")))
    return grouped.select(F.coalesce("segment", F.lit(m.UNKNOWN)).alias("segment"), "revenue_eur", "order_count")


def mart_customer_lifetime_value(s: Staging, guest_id: int = 0) -> DataFrame:
    per_cust = m.per_customer_orders(s)
    out = m.active_customers(s, guest_id).select("customer_id", "segment").join(per_cust, "customer_id", "left")
    n = F.coalesce("order_count", F.lit(0)).cast("bigint")
    spend = F.coalesce("spend_eur", _zero()).cast(MONEY)
    avg = F.when(n == 0, _zero()).otherwise(exact_ratio(spend, n, 2, num_scale=2))
    return out.select("customer_id", "segment", n.alias("order_count"), spend.alias("lifetime_spend_eur"),
                      avg.cast(MONEY).alias("avg_order_value_eur"))


def mart_customer_cohorts(s: Staging, guest_id: int = 0) -> DataFrame:
    return (m.first_orders(s, guest_id).groupBy("cohort_month")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sum("order_count").cast("bigint").alias("total_orders"),
                 F.sum("spend_eur").cast(MONEY).alias("total_spend_eur")))


def mart_first_order_analysis(s: Staging, guest_id: int = 0) -> DataFrame:
    firsts = m.first_orders(s, guest_id)
    return firsts.join(m.segment_of(s), "customer_id", "left").select(
        "customer_id", "order_id", "placed_at",
        F.coalesce("segment", F.lit(m.UNKNOWN)).alias("segment"), F.col("total_eur").cast(MONEY).alias("total_eur"))


def mart_guest_conversion(s: Staging, guest_id: int = 0) -> DataFrame:
    per_cust = m.per_customer_orders(s)
    known = m.active_customers(s, guest_id).select("customer_id", F.lit(True).alias("__known"))
    flagged = per_cust.join(known, "customer_id", "left").select(
        (F.col("customer_id") == guest_id).alias("is_unmatched_guest"),
        ((F.col("customer_id") > guest_id) & F.col("__known").isNull()).alias("is_guest_attributed"),
        "order_count", "spend_eur")
    return flagged.groupBy("is_unmatched_guest", "is_guest_attributed").agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("spend_eur").cast(MONEY).alias("revenue_eur"))


def mart_duplicate_customers(s: Staging, guest_id: int = 0) -> DataFrame:
    clusters = (m.active_customers(s, guest_id)
                .groupBy(F.trim(F.lower("email")).alias("k"))
                .agg(F.count(F.lit(1)).alias("accounts"), F.min("customer_id").alias("customer_id"))
                .where(F.col("accounts") >= 2))
    kept = clusters.join(m.per_customer_orders(s), "customer_id", "inner")
    return kept.agg(
        F.count(F.lit(1)).alias("duplicate_group_count"),
        F.sum("accounts").cast("bigint").alias("total_merged_accounts"),
        F.sum("order_count").cast("bigint").alias("remapped_order_count"),
        F.sum("spend_eur").cast(MONEY).alias("remapped_revenue_eur"))


def mart_order_status_distribution(s: Staging, guest_id: int = 0) -> DataFrame:
    return s.orders_with("status", "total_eur").groupBy("status").agg(F.count(F.lit(1)).alias("order_count"),
                                          F.sum("total_eur").cast(MONEY).alias("total_eur"))


def mart_product_performance(s: Staging, guest_id: int = 0) -> DataFrame:
    per_sku = s.order_lines.groupBy("sku").agg(F.sum("quantity").alias("u"), F.sum("net_eur").alias("r"))
    return per_sku.join(s.products.select("sku", "category"), "sku", "left").select(
        "sku", "category", F.col("u").cast("bigint").alias("units_sold"), F.col("r").cast(MONEY).alias("revenue_eur"))


def mart_promo_performance(s: Staging, guest_id: int = 0) -> DataFrame:
    per_order = (s.promo_applications.groupBy("promo_code", "order_id")
                 .agg(F.count_if(F.col("removed_at").isNull()).alias("active")))
    per_code = per_order.groupBy("promo_code").agg(
        F.count(F.lit(1)).alias("total_applications"), F.sum("active").cast("bigint").alias("active_applications"))
    won = (s.orders_with("promo_id", "total_eur").where(F.col("promo_id").isNotNull())
           .groupBy(F.col("promo_id").alias("promo_code"))
           .agg(F.sum("total_eur").alias("won")))
    return per_code.join(won, "promo_code", "left").select(
        "promo_code", "total_applications", "active_applications",
        F.coalesce("won", _zero()).cast(MONEY).alias("promo_revenue_eur"))


def mart_refund_rate(s: Staging, guest_id: int = 0) -> DataFrame:
    rate = F.when(F.col("captured_eur") == 0, F.lit(None).cast(RATIO)) \
        .otherwise(exact_ratio(F.col("refunded_eur"), F.col("captured_eur"), 4, num_scale=2, den_scale=2))
    return m.daily_payments(s).select("day", "captured_eur", "refunded_eur", rate.cast(RATIO).alias("refund_rate"))


def mart_fx_exposure(s: Staging, guest_id: int = 0) -> DataFrame:
    return s.payments.groupBy("currency", "kind").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("amount_eur").cast(MONEY).alias("amount_eur"))


def mart_shipping_lead_times(s: Staging, guest_id: int = 0) -> DataFrame:
    per_cust = m.shipping_by_customer(s)
    labelled = per_cust.join(m.segment_of(s), "customer_id", "left").select(
        F.coalesce("segment", F.lit(m.UNKNOWN)).alias("segment"), "order_count", "shipped_count", "lead_sum")
    grouped = labelled.groupBy("segment").agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("shipped_count").cast("bigint").alias("shipped_count"),
        F.sum("lead_sum").alias("lead_sum"))
    avg = F.when(F.col("shipped_count") == 0, _zero()).otherwise(
        exact_ratio(F.col("lead_sum"), F.col("shipped_count"), 2, num_scale=2, mode="half_up"))
    return grouped.select("segment", "order_count", "shipped_count", avg.cast(MONEY).alias("avg_hours_to_ship"))


MARTS: dict[str, Callable[[Staging, int], DataFrame]] = {
    name: globals()[name] for name in MART_NAMES
}


def build_marts(s: Staging, guest_id: int = 0) -> dict[str, DataFrame]:
    """All fifteen marts from one staging (lazy; nothing runs until written)."""
    return {name: fn(s, guest_id) for name, fn in MARTS.items()}
