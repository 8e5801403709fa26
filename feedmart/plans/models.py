"""Intermediate models: order-, line-, payment- and customer-level reports.

Every function takes a :class:`~feedmart.plans.staging.Staging` and returns a
DataFrame. ``day`` is always the local date on which the order was placed.

Joins on ``customer_id`` meet skew: guest checkouts share one id and a few
accounts place far more orders than others. Where only a customer attribute
is needed, orders are first aggregated per customer (a partial aggregate
that combines map-side), so the join sees one row per customer per side.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.clock import minute_index
from feedmart.functions.money import exact_ratio
from feedmart.plans.staging import Staging
from feedmart.sources.schemas import MONEY, RATIO
from feedmart.sources.sinks import written_once

UNKNOWN = "UNKNOWN"


def _label(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(UNKNOWN))


#: Parts over which the orders of the guest id are spread in joins on the customer.
GUEST_PARTS = 1024


def with_customer(orders: DataFrame, customers: DataFrame, cols: tuple[str, ...], guest_id: int = 0) -> DataFrame:
    """Left-join customer attributes to row-level orders. Columns: the order columns plus ``cols``.

    Guest checkouts share one customer id, often the largest single key, and
    have no attributes. A second join key spreads them over many partitions,
    where they match nothing and so get NULLs.
    """
    guest = F.col("customer_id") == guest_id
    spread = F.when(guest, F.pmod("order_id", F.lit(GUEST_PARTS))).otherwise(0).cast("int")
    dim = customers.where(~guest).select("customer_id", F.lit(0).alias("__part"), *cols)
    return orders.withColumn("__part", spread).join(dim, ["customer_id", "__part"], "left").drop("__part")


def active_customers(s: Staging, guest_id: int = 0) -> DataFrame:
    """Canonical active customers without the guest row."""
    return s.customers.where(F.col("customer_id") != guest_id)


def orders_enriched(s: Staging, guest_id: int = 0) -> DataFrame:
    """Visible orders with the current segment and region of their customer (no label)."""
    orders = s.orders_with("customer_id", "placed_at", "total_eur", "status", "promo_id")
    return with_customer(orders, s.customers, ("segment", "region"), guest_id).select(
        "order_id", "customer_id", "segment", "region", "placed_at", "total_eur", "status", "promo_id")


def orders_by_segment(s: Staging, guest_id: int = 0) -> DataFrame:
    """Every visible order with its customer's current segment, 'UNKNOWN' when none."""
    return (with_customer(s.orders_with("customer_id", "total_eur"), s.customers, ("segment",), guest_id)
            .select(_label("segment").alias("segment"), "order_id", "total_eur"))


def customer_order_summary(s: Staging, guest_id: int = 0) -> DataFrame:
    """Per customer (guest excluded): orders, spend, first and last placement."""
    return (s.orders_with("customer_id", "placed_at", "total_eur")
            .where(F.col("customer_id") != guest_id).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_eur").cast(MONEY).alias("lifetime_spend_eur"),
                 F.min("placed_at").alias("first_order_at"), F.max("placed_at").alias("last_order_at")))


def customer_totals(s: Staging) -> DataFrame:
    """Per customer id (guest included), everything that reports by customer are made of.

    Counts, sums and the first order can be merged, so totals of different
    orders give the totals of all.
    """
    orders = (shipping_lead_time_by_order(s).join(s.orders_with("total_eur"), "order_id")
              .join(per_order_lines(s).withColumn("has_lines", F.lit(1)), "order_id", "left"))
    return _totals(orders)


def _totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_eur").cast(MONEY).alias("spend_eur"),
        F.min(F.struct("placed_at", "order_id", "total_eur")).alias("first_order"),
        F.count("shipped_at").alias("shipped_count"), F.sum("lead_time_hours").cast(MONEY).alias("lead_sum"),
        F.count("has_lines").alias("line_orders"), F.sum("net_eur").cast(MONEY).alias("line_eur"))


def payments_per_order(s: Staging) -> DataFrame:
    """Per order with payments: captured (``c``) and refunded (``r``) EUR; other kinds add 0."""
    zero = F.lit(0).cast(MONEY)
    of_kind = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("amount_eur")).otherwise(zero))
    return s.payments.groupBy("order_id").agg(of_kind("capture").alias("c"), of_kind("refund").alias("r"))


def order_sums(s: Staging) -> DataFrame:
    """Every order with its first shipment and the sums of its lines and payments.

    ``lines`` holds the net value per currency and ``paid`` the result of
    ``payments_per_order``; both are NULL for orders without any.
    """
    lines = (s.order_lines.groupBy("order_id", "currency").agg(F.sum("net_eur").alias("net_eur")).groupBy("order_id")
             .agg(F.collect_list(F.struct("currency", "net_eur")).alias("lines"), F.sum("net_eur").cast(MONEY).alias("net_eur")))
    paid = payments_per_order(s).select("order_id", F.struct("c", "r").alias("paid"))
    out = s.orders_with("customer_id", "placed_at", "total_eur", "status", "promo_id")
    for rows in (s.shipments, lines, paid):
        out = out.join(rows, "order_id", "left")
    return out


def totals_of(sums: DataFrame) -> DataFrame:
    """``customer_totals`` from ``order_sums``."""
    return _totals(sums.select("*", _lead_hours(), F.when(F.col("lines").isNotNull(), 1).alias("has_lines")))


def from_sums(s: Staging, sums: DataFrame, totals: DataFrame | None) -> Staging:
    """The same staging, whose marts read ``order_sums`` and ``customer_totals`` instead of lines and payments."""
    day = F.col("placed_at").cast("date").alias("day")
    return replace(s, orders=sums, order_view=None, order_sums=sums, customer_totals=totals,
                   dated_lines=sums.select("order_id", day, F.inline("lines")))


def summed(s: Staging, stored: bool = False) -> Staging:
    """The same staging for a build of all marts, which then read sums per order and customer that are written once.

    Lines and payments meet the orders only here, so no mart shuffles them
    again. ``stored`` tells that the tables of ``s`` are files already.
    """
    sums = written_once(order_sums(s), "order_sums")
    s = s if stored else replace(s, customers=written_once(s.customers, "customers"))
    return from_sums(s, sums, written_once(totals_of(sums), "customer_totals"))


def per_customer_lines(s: Staging) -> DataFrame:
    """Per customer id (guest included): orders with visible lines and their summed line value."""
    if s.customer_totals is not None:
        return s.customer_totals.where("line_orders > 0").select("customer_id", "line_orders", "line_eur")
    return (per_order_lines(s).join(s.orders_with("customer_id"), "order_id", "inner").groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("line_orders"), F.sum("net_eur").cast(MONEY).alias("line_eur")))


def per_customer_orders(s: Staging) -> DataFrame:
    """Per customer id (guest included): order count and summed order value."""
    if s.customer_totals is not None:
        return s.customer_totals.select("customer_id", "order_count", "spend_eur")
    return s.orders_with("customer_id", "total_eur").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_eur").cast(MONEY).alias("spend_eur"))


def customer_spend_by_segment_region(s: Staging, guest_id: int = 0) -> DataFrame:
    spend = per_customer_orders(s).select("customer_id", "spend_eur")
    cust = active_customers(s, guest_id).join(spend, "customer_id", "left")
    return cust.groupBy("segment", "region").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.coalesce(F.sum(F.coalesce("spend_eur", F.lit(0).cast(MONEY))), F.lit(0).cast(MONEY))
        .cast(MONEY).alias("segment_spend_eur"))


def first_orders(s: Staging, guest_id: int = 0) -> DataFrame:
    """Per customer (guest excluded): first order by local time then order_id, and lifetime totals."""
    totals = (s.customer_totals.withColumnRenamed("first_order", "__f") if s.customer_totals is not None else
              s.orders_with("customer_id", "placed_at", "total_eur").groupBy("customer_id")
              .agg(F.min(F.struct("placed_at", "order_id", "total_eur")).alias("__f"),
                   F.count(F.lit(1)).alias("order_count"),
                   F.sum("total_eur").cast(MONEY).alias("spend_eur")))
    return (totals.where(F.col("customer_id") != guest_id)
            .select("customer_id", F.col("__f.order_id").alias("order_id"),
                    F.col("__f.placed_at").alias("placed_at"), F.col("__f.total_eur").alias("total_eur"),
                    F.trunc(F.col("__f.placed_at").cast("date"), "month").alias("cohort_month"),
                    "order_count", "spend_eur"))


def cohort_retention_by_month(s: Staging, guest_id: int = 0) -> DataFrame:
    """Customers, orders and spend per first-order cohort and months since it."""
    cohorts = first_orders(s, guest_id).select("customer_id", "cohort_month")
    month = F.trunc(F.col("placed_at").cast("date"), "month")
    per_cust_month = (s.orders_with("customer_id", "placed_at", "total_eur").where(F.col("customer_id") != guest_id)
                      .groupBy("customer_id", month.alias("order_month"))
                      .agg(F.count(F.lit(1)).alias("n"), F.sum("total_eur").alias("spend")))
    joined = per_cust_month.join(cohorts, "customer_id", "inner")
    months = F.months_between("order_month", "cohort_month").cast("int")
    return joined.groupBy("cohort_month", months.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("n").alias("order_count"),
        F.sum("spend").cast(MONEY).alias("spend_eur"))


def guest_order_classification(s: Staging, guest_id: int = 0) -> DataFrame:
    """Flags per order: unmatched guest (the guest id) or attributed to a positive id that is not active."""
    known = s.customers.select("customer_id", F.lit(True).alias("__known"))
    orders = with_customer(s.orders_with("customer_id", "total_eur"), known, ("__known",), guest_id)
    return orders.where(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", (F.col("customer_id") == guest_id).alias("is_unmatched_guest"),
        ((F.col("customer_id") > guest_id) & F.col("__known").isNull()).alias("is_guest_attributed"), "total_eur")


def order_lifecycle_summary(s: Staging) -> DataFrame:
    """Latest lifecycle state per order by local time, then event_id."""
    best = s.order_lifecycle.groupBy("order_id").agg(
        F.max(F.struct("changed_at", "event_id", "state")).alias("__l"))
    return best.select("order_id", F.col("__l.state").alias("state"), F.col("__l.changed_at").alias("changed_at"))


def line_revenue(s: Staging) -> DataFrame:
    """Lines of visible orders with the order's day."""
    return s.lines_by_day()


def per_order_lines(s: Staging) -> DataFrame:
    """Per order with lines, visible or not: summed net value (NULLs skipped)."""
    return s.order_lines.groupBy("order_id").agg(F.sum("net_eur").cast(MONEY).alias("net_eur"))


def line_net_by_day(s: Staging) -> DataFrame:
    per_order = s.lines_by_day().groupBy("order_id", "day").agg(F.sum("net_eur").alias("net_eur"))
    return (per_order.groupBy("day")
            .agg(F.sum("net_eur").cast(MONEY).alias("net_revenue_eur"),
                 F.count(F.lit(1)).alias("order_count")))


def order_line_sku_summary(s: Staging) -> DataFrame:
    return (s.lines_by_day().groupBy("order_id", "sku")
            .agg(F.sum("quantity").cast("bigint").alias("sku_quantity"),
                 F.sum("net_eur").cast(MONEY).alias("sku_net_eur")))


def order_line_discounts(s: Staging) -> DataFrame:
    """Discount over list value per line, exact half-even to 4 places; 0 when list value is 0."""
    listed = F.col("unit_price_minor").cast("decimal(38,0)") * F.col("quantity").cast("decimal(38,0)")
    ratio = exact_ratio(F.col("discount_minor"), listed, 4)
    rate = F.when(listed == 0, F.lit(0).cast(RATIO)).otherwise(ratio)
    return s.order_lines.select("order_line_id", "order_id", "sku", "quantity", "unit_price_minor",
                                "discount_minor", rate.cast(RATIO).alias("discount_rate"))


def product_category_summary(s: Staging) -> DataFrame:
    per_sku = s.order_lines.groupBy("sku").agg(F.sum("quantity").alias("u"), F.sum("net_eur").alias("r"))
    return (per_sku.join(s.products.select("sku", "category"), "sku", "inner").groupBy("category")
            .agg(F.sum("u").cast("bigint").alias("category_units"),
                 F.sum("r").cast(MONEY).alias("category_revenue_eur")))


def product_daily_sales(s: Staging) -> DataFrame:
    per = (line_revenue(s).groupBy("day", "sku")
           .agg(F.sum("quantity").alias("u"), F.sum("net_eur").alias("r")))
    return per.join(s.products.select("sku", "category"), "sku", "left").select(
        "day", "sku", "category", F.col("u").cast("bigint").alias("daily_units"),
        F.col("r").cast(MONEY).alias("daily_revenue_eur"))


def order_payment_flows(s: Staging) -> DataFrame:
    return s.payments.join(s.order_days(), "order_id", "inner").select(
        "payment_id", "order_id", "day", "currency", "kind", "amount_eur")


def fx_exposure_by_day(s: Staging) -> DataFrame:
    per_order = s.payments.groupBy("order_id", "currency", "kind").agg(F.sum("amount_eur").alias("a"))
    return (per_order.join(s.order_days(), "order_id", "inner").groupBy("day", "currency", "kind")
            .agg(F.sum("a").cast(MONEY).alias("exposure_eur")))


def currency_daily_exposure(s: Staging) -> DataFrame:
    return (fx_exposure_by_day(s).groupBy("day", "currency")
            .agg(F.sum("exposure_eur").cast(MONEY).alias("total_exposure_eur")))


def order_settlement_timing(s: Staging) -> DataFrame:
    caps = (s.payments.where(F.col("kind") == "capture").groupBy("order_id")
            .agg(F.max("amount_eur").alias("max_capture_amount")))
    orders = s.orders_with("placed_at")
    return caps.join(orders, "order_id", "inner").select(
        "order_id", "placed_at", F.col("placed_at").cast("date").alias("first_capture_day"),
        F.col("max_capture_amount").cast(MONEY).alias("max_capture_amount"))


def _lead_hours() -> Column:
    hours = exact_ratio(minute_index("shipped_at") - minute_index("placed_at"), F.lit(60), 2)
    return F.when(F.col("shipped_at").isNotNull(), hours).cast(MONEY).alias("lead_time_hours")


def shipping_lead_time_by_order(s: Staging) -> DataFrame:
    """Hours from placement to first valid shipment, on minute-truncated local clocks."""
    out = s.orders_with("customer_id", "placed_at").join(s.shipments, "order_id", "left")
    return out.select("order_id", "customer_id", "placed_at", "shipped_at",
                      F.col("shipped_at").isNotNull().alias("is_shipped"), _lead_hours())


def shipping_by_customer(s: Staging) -> DataFrame:
    """Per customer: orders, shipped orders, summed lead hours, and the list-free pieces of percentiles."""
    if s.customer_totals is not None:
        return s.customer_totals.select("customer_id", "order_count", "shipped_count", "lead_sum")
    lead = shipping_lead_time_by_order(s)
    return lead.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count("shipped_at").alias("shipped_count"),
        F.sum("lead_time_hours").alias("lead_sum"))


def segment_of(s: Staging) -> DataFrame:
    """customer_id -> segment label ('UNKNOWN' when NULL)."""
    return s.customers.select("customer_id", _label("segment").alias("segment"))


def shipping_lead_time_percentiles(s: Staging, guest_id: int = 0, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of lead hours per segment (shipped orders).

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions; its rank error is at most n / ``accuracy``.
    """
    lead = shipping_lead_time_by_order(s).where(F.col("is_shipped"))
    labelled = with_customer(lead, s.customers, ("segment",), guest_id).select(
        F.coalesce("segment", F.lit(UNKNOWN)).alias("segment"), "lead_time_hours")
    q = F.percentile_approx("lead_time_hours", [0.5, 0.9, 0.99], accuracy)
    return labelled.groupBy("segment").agg(F.count(F.lit(1)).alias("shipped_count"), q.alias("__q")).select(
        "segment", "shipped_count", *[F.col("__q")[i].cast(MONEY).alias(n)
                                      for i, n in enumerate(("p50_hours", "p90_hours", "p99_hours"))])


def distinct_buyers_by_day_approx(s: Staging, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers per local order day (guest id counted once).

    Uses the DataSketches HLL sketch: a fixed-size, mergeable summary per day
    (2^lg_config_k buckets, about 0.8% standard error at 14). Small days stay
    in the sketch's sparse coupon mode, which is practically exact, so the
    relative error stays small on quiet days too. Sketches combine partially
    before the shuffle, so no (day, customer) pair list is ever shuffled.
    """
    sketch = F.hll_sketch_agg("customer_id", lg_config_k)
    return (s.orders_with("customer_id", "placed_at").groupBy(F.col("placed_at").cast("date").alias("day"))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_buyers")))


# -- further intermediate models ---------------------------------------------
def customer_recency_frequency(s: Staging, guest_id: int = 0) -> DataFrame:
    """Every active customer with orders, spend, first and last placement (0 and 0.00 without orders)."""
    summary = customer_order_summary(s, guest_id)
    out = active_customers(s, guest_id).select("customer_id").join(summary, "customer_id", "left")
    return out.select("customer_id", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                      F.coalesce("lifetime_spend_eur", F.lit(0).cast(MONEY)).cast(MONEY).alias("lifetime_spend_eur"),
                      "first_order_at", "last_order_at")


def customer_first_order(s: Staging, guest_id: int = 0) -> DataFrame:
    """Each customer's first order by local time, then order_id."""
    return first_orders(s, guest_id).select("customer_id", "order_id", "placed_at", "total_eur")


def customer_cohort_assignment(s: Staging, guest_id: int = 0) -> DataFrame:
    """Each customer's cohort: the first day of the month of the first order."""
    return first_orders(s, guest_id).select("customer_id", "cohort_month")


def cohort_order_retention(s: Staging, guest_id: int = 0) -> DataFrame:
    """Every order of a non-guest customer tagged with the customer's cohort."""
    cohorts = customer_cohort_assignment(s, guest_id)
    return (s.orders_with("customer_id", "placed_at", "total_eur")
            .where(F.col("customer_id") != guest_id).join(cohorts, "customer_id", "inner")
            .select("order_id", "customer_id", "cohort_month", "placed_at", "total_eur"))


def duplicate_account_clusters(s: Staging, guest_id: int = 0) -> DataFrame:
    """Canonical customers grouped by trimmed, lower-cased email: cluster_key, account_count, lowest_id."""
    return (active_customers(s, guest_id).groupBy(F.trim(F.lower("email")).alias("cluster_key"))
            .agg(F.count(F.lit(1)).alias("account_count"), F.min("customer_id").alias("lowest_id")))


def duplicate_order_mapping(s: Staging, guest_id: int = 0) -> DataFrame:
    """For clusters of two or more accounts: orders and revenue of the lowest id."""
    clusters = duplicate_account_clusters(s, guest_id).where(F.col("account_count") >= 2)
    per_cust = per_customer_orders(s).withColumnRenamed("customer_id", "lowest_id")
    return clusters.join(per_cust, "lowest_id", "inner").select(
        "cluster_key", "account_count", "lowest_id", "order_count", F.col("spend_eur").alias("revenue_eur"))


def daily_order_aggregates(s: Staging) -> DataFrame:
    """Orders and order value per local order day."""
    return (s.orders_with("placed_at", "total_eur").groupBy(F.col("placed_at").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_eur").cast(MONEY).alias("total_eur")))


def orders_by_region(s: Staging, guest_id: int = 0) -> DataFrame:
    """Every visible order with its customer's current region, 'UNKNOWN' when none."""
    return (with_customer(s.orders_with("customer_id", "total_eur"), s.customers, ("region",), guest_id)
            .select(_label("region").alias("region"), "order_id", "total_eur"))


def order_line_revenue(s: Staging) -> DataFrame:
    """Lines of visible orders with the order's local day."""
    return line_revenue(s).select("order_line_id", "order_id", "day", "sku", "quantity", "currency", "net_eur")


def products_catalog(s: Staging) -> DataFrame:
    return s.products.select("sku", "name", "category")


def product_line_sales(s: Staging) -> DataFrame:
    """Every visible line with the product's name and category; unknown SKUs kept with NULLs."""
    return s.order_lines.join(s.products, "sku", "left").select(
        "order_line_id", "order_id", "sku", "name", "category", "quantity", "net_eur")


def payment_captures(s: Staging) -> DataFrame:
    return order_payment_flows(s).where(F.col("kind") == "capture")


def payment_refunds(s: Staging) -> DataFrame:
    return order_payment_flows(s).where(F.col("kind") == "refund")


def daily_payments(s: Staging) -> DataFrame:
    """Captured and refunded EUR per local order day (other kinds add 0)."""
    if s.order_sums is not None:
        per_order = (s.order_sums.where(F.col("paid").isNotNull())
                     .select(F.col("placed_at").cast("date").alias("day"), "paid.c", "paid.r"))
    else:
        per_order = payments_per_order(s).join(s.order_days(), "order_id", "inner")
    return (per_order.groupBy("day")
            .agg(F.sum("c").cast(MONEY).alias("captured_eur"), F.sum("r").cast(MONEY).alias("refunded_eur")))


def order_promos_effective(s: Staging) -> DataFrame:
    """Applications with ``is_active``: not removed as of the cutoff."""
    return s.promo_applications.select("order_id", "seq", "promo_code", "applied_at", "removed_at",
                                       F.col("removed_at").isNull().alias("is_active"))


def promo_performance_summary(s: Staging) -> DataFrame:
    """Per code: distinct orders it was applied to and applications still in force."""
    per_order = (s.promo_applications.groupBy("promo_code", "order_id")
                 .agg(F.count_if(F.col("removed_at").isNull()).alias("active")))
    return per_order.groupBy("promo_code").agg(
        F.count(F.lit(1)).alias("total_applications"), F.sum("active").cast("bigint").alias("active_applications"))


def promo_discount_rollup(s: Staging) -> DataFrame:
    """Orders and order value per winning promo code."""
    return (s.orders_with("promo_id", "total_eur").where(F.col("promo_id").isNotNull())
            .groupBy(F.col("promo_id").alias("promo_code"))
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_eur").cast(MONEY).alias("revenue_eur")))


def order_shipping_status(s: Staging) -> DataFrame:
    """Every visible order with its first valid shipment, whatever its status."""
    return s.orders_with("customer_id", "placed_at", "status").join(s.shipments, "order_id", "left").select(
        "order_id", "customer_id", "placed_at", "status", "shipped_at",
        F.col("shipped_at").isNotNull().alias("is_shipped"))


def shipping_performance_summary(s: Staging, guest_id: int = 0) -> DataFrame:
    """Lead time per order with the customer's segment ('UNKNOWN' when none)."""
    return with_customer(shipping_lead_time_by_order(s), s.customers, ("segment",), guest_id).select(
        "order_id", F.coalesce("segment", F.lit(UNKNOWN)).alias("segment"), "placed_at", "shipped_at",
        "is_shipped", "lead_time_hours")
