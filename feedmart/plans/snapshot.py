"""The second derivation: operational snapshot, legacy extract, legacy staging.

The legacy database held current-state rows in local wall-clock time. Here it
is rebuilt from the feed as of the cutoff (nine tables), the legacy extract is
taken from it exactly as the old export did (identity merged from the
snapshot's own customers, earliest valid shipment per order), and the extract
is renamed to the staging contract. Marts built from that staging must equal
the marts built directly from the feed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators import identity
from feedmart.plans.staging import FeedResolver, Staging
from feedmart.sources.sinks import written_once


def op_customers(r: FeedResolver) -> DataFrame:
    """Every account's current profile with its deletion time; unmerged, no guest row."""
    return r.accounts.select(
        F.col("customer_id").alias("id"), "email", "segment", "region",
        r.local("deleted_at").alias("deleted_at"), F.lit(None).cast("string").alias("last_login_ip"))


def op_orders(r: FeedResolver) -> DataFrame:
    """Visible orders with the raw account and guest email, total, status and promo."""
    return r.with_state(r.visible_orders, ("total_eur", "status", "promo_id")).select(
        F.col("order_id").alias("id"), "customer_id", "guest_email", F.lit(None).cast("string").alias("channel"),
        r.local("committed_at").alias("placed_at"), "total_eur", "status", "promo_id")


def op_shipments(r: FeedResolver) -> DataFrame:
    """Every committed shipment; cancellations at or after the cutoff are masked."""
    return r.shipments_visible.select(
        F.col("shipment_id").alias("id"), "order_id", r.local("shipped_at").alias("shipped_at"),
        r.local("cancelled_at").alias("cancelled_at"))


def rebuild_snapshot(r: FeedResolver) -> dict[str, DataFrame]:
    """The nine operational tables as of the cutoff (lazy)."""
    return {
        "customers": op_customers(r),
        "orders": op_orders(r),
        "order_lines": r.order_lines.withColumnRenamed("order_line_id", "id"),
        "payments": r.payments.withColumnsRenamed({"payment_id": "id", "committed_at": "recorded_at"}),
        "order_lifecycle": r.order_lifecycle.withColumnRenamed("event_id", "id"),
        "promo_applications": r.promo_applications,
        "shipments": op_shipments(r),
        "products": r.feed["products"],
        "fx_rates": r.feed["fx_daily"].withColumnRenamed("rate_date", "date"),
    }


def _snapshot_accounts(customers: DataFrame) -> DataFrame:
    return customers.select(F.col("id").alias("customer_id"), "email", "segment", "region",
                            F.col("deleted_at").isNotNull().alias("is_deleted"))


def extract_customers(customers: DataFrame, spark: SparkSession, guest_id: int = 0) -> DataFrame:
    """Canonical undeleted accounts (smallest id per lower-cased email) plus the guest row."""
    canon = identity.canonical_accounts(_snapshot_accounts(customers))
    guest = spark.range(1).select(
        F.lit(guest_id).cast("bigint").alias("id"), F.lit("guest").alias("email"),
        F.lit(None).cast("string").alias("segment"), F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("string").alias("last_login_ip"))
    return canon.select(F.col("customer_id").alias("id"), "email", "segment", "region",
                        F.lit(None).cast("string").alias("last_login_ip")).unionByName(guest)


def extract_orders(orders: DataFrame, customers: DataFrame, guest_id: int = 0) -> DataFrame:
    """Orders with the account replaced by the attributed canonical customer; no guest email."""
    accts = _snapshot_accounts(customers)
    canon = identity.canonical_accounts(accts)
    mmap = identity.merge_map(accts, canon)
    attributed = identity.attribute_orders(
        orders.select(F.col("id").alias("order_id"), "customer_id", "guest_email"), mmap, guest_id)
    return (orders.join(attributed.select(F.col("order_id").alias("id"), F.col("customer_id").alias("__cid")),
                        "id", "inner")
            .select("id", F.col("__cid").alias("customer_id"), "channel", "placed_at", "total_eur",
                    "status", "promo_id"))


def extract_shipments(shipments: DataFrame) -> DataFrame:
    """Earliest uncancelled shipment per order."""
    return (shipments.where(F.col("cancelled_at").isNull()).groupBy("order_id")
            .agg(F.min("shipped_at").alias("shipped_at")))


def legacy_extract(snapshot: Mapping[str, DataFrame], spark: SparkSession, guest_id: int = 0) -> dict[str, DataFrame]:
    """The legacy extract: three tables transformed, six copied."""
    out = dict(snapshot)
    out["customers"] = extract_customers(snapshot["customers"], spark, guest_id)
    out["orders"] = extract_orders(snapshot["orders"], snapshot["customers"], guest_id)
    out["shipments"] = extract_shipments(snapshot["shipments"])
    return out


def legacy_staging(extract: Mapping[str, DataFrame]) -> Staging:
    """Rename the extract to the staging contract (``id`` to the entity key, ``recorded_at`` to ``committed_at``).

    The legacy database kept no UTC placement time, so ``placed_at_utc``
    carries the local time; no mart reads it.
    """
    o = extract["orders"]
    return Staging(
        customers=extract["customers"].withColumnRenamed("id", "customer_id"),
        orders=o.select(F.col("id").alias("order_id"), "customer_id", "channel", "placed_at",
                        F.col("placed_at").alias("placed_at_utc"), "total_eur", "status", "promo_id"),
        order_lines=extract["order_lines"].withColumnRenamed("id", "order_line_id"),
        payments=extract["payments"].withColumnsRenamed({"id": "payment_id", "recorded_at": "committed_at"}),
        order_lifecycle=extract["order_lifecycle"].withColumnRenamed("id", "event_id"),
        promo_applications=extract["promo_applications"],
        shipments=extract["shipments"].select("order_id", "shipped_at"),
        products=extract["products"].select("sku", "name", "category"),
        fx_rates=extract["fx_rates"].select("date", "currency", "rate_to_eur"),
    )


def legacy_database_staging(tables: Mapping[str, DataFrame]) -> Staging:
    """Staging of a shop's own legacy extract (``LEGACY_SCHEMAS``), every value as stored.

    Shipments and promo applications are kept inside the orders there. The
    extract has no lifecycle events and no fixings; no mart reads them.
    """
    o = tables["legacy_orders"]
    spark = o.sparkSession
    applications = o.select(F.col("id").alias("order_id"), F.explode("promo_applications").alias("p")).select("order_id", "p.*")
    return Staging(
        customers=tables["legacy_customers"].withColumnRenamed("id", "customer_id"),
        orders=o.select(F.col("id").alias("order_id"), "customer_id", "channel", "placed_at",
                        F.col("placed_at").alias("placed_at_utc"), "total_eur", "status", "promo_id"),
        order_lines=tables["legacy_order_lines"].withColumnRenamed("id", "order_line_id"),
        payments=tables["legacy_payments"].withColumnsRenamed({"id": "payment_id", "recorded_at": "committed_at"}),
        order_lifecycle=spark.createDataFrame([], "event_id bigint, order_id bigint, state string, changed_at timestamp_ntz"),
        promo_applications=applications.where(F.col("promo_code").isNotNull()),
        shipments=o.where(F.col("shipped_at").isNotNull()).select(F.col("id").alias("order_id"), "shipped_at"),
        products=tables["products"],
        fx_rates=spark.createDataFrame([], "date date, currency string, rate_to_eur decimal(12,6)"),
    )


def snapshot_views(r: FeedResolver) -> FeedResolver:
    """A resolver whose snapshot orders and customers are written once and read back."""
    import copy
    views = copy.copy(r)
    views.__dict__["op_orders"] = written_once(r.op_orders, "op_orders")
    views.__dict__["op_customers"] = written_once(r.op_customers, "op_customers")
    return views
