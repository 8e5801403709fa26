"""Edge-case audits: counts of the situations that make migrations drift.

Each audit returns the matching rows; ``audit_summary`` unions their counts.
Unless an audit says otherwise it reads the raw feed with no cutoff. Audits
that speak of orders and customers read the rebuilt operational snapshot
(``op_orders``, ``op_customers``) at the cutoff.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.clock import local_date, local_hour
from feedmart.plans.staging import FeedResolver
from feedmart.sources.schemas import MONEY


def _deleted_customers(r: FeedResolver) -> DataFrame:
    return r.op_customers.where(F.col("deleted_at").isNotNull())


def _cancelled_of_deleted(r: FeedResolver) -> DataFrame:
    """Cancelled snapshot orders whose raw account is deleted: order_id, customer_id."""
    dead = _deleted_customers(r).select(F.col("id").alias("customer_id"))
    return (r.op_orders.where(F.col("status") == "cancelled")
            .join(dead, "customer_id", "left_semi").select(F.col("id").alias("order_id"), "customer_id"))


def audit_multi_refund(r: FeedResolver) -> DataFrame:
    p = r.feed["payment_events"]
    return (p.where((F.col("kind") == "refund") & (F.col("currency") != r.policy.base_currency))
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("refund_count"))
            .where(F.col("refund_count") >= 2))


def audit_version_at_cutoff(r: FeedResolver) -> DataFrame:
    return (r.feed["customer_versions"].where(F.col("valid_from") == r.T)
            .select("customer_id", "email", "segment", "region"))


def audit_restore_at_cutoff(r: FeedResolver) -> DataFrame:
    return (r.feed["customer_status_events"]
            .where((F.col("event_type") == "restored") & (F.col("committed_at") == r.T)).select("customer_id"))


def audit_deleted_group_root(r: FeedResolver) -> DataFrame:
    c = r.op_customers
    g = c.groupBy(F.lower("email").alias("email_key")).agg(
        F.count_if(F.col("deleted_at").isNull()).alias("active"),
        F.min(F.struct("id", F.col("deleted_at").isNotNull().alias("deleted"))).alias("root"))
    return (g.where((F.col("active") > 0) & F.col("root.deleted"))
            .select("email_key", F.col("root.id").alias("lowest_id")))


def audit_guest_email_case(r: FeedResolver) -> DataFrame:
    guests = (r.feed["shop_orders"].where(F.col("customer_id").isNull() & F.col("guest_email").isNotNull())
              .select("order_id", "guest_email", F.lower("guest_email").alias("__k")))
    versions = r.feed["customer_versions"].select("customer_id", "email", F.lower("email").alias("__k"))
    return (guests.join(versions, "__k", "inner").where(F.col("guest_email") != F.col("email"))
            .select("order_id", "customer_id", "guest_email", "email"))


def _non_base_payments(r: FeedResolver) -> DataFrame:
    return r.feed["payment_events"].where(F.col("currency") != r.policy.base_currency)


def audit_holiday_payment(r: FeedResolver) -> DataFrame:
    holidays = [F.lit(d).cast("date") for d in r.policy.fx_holidays]
    day = local_date("committed_at", r.policy.zone)
    return (_non_base_payments(r).select("payment_id", day.alias("local_date"))
            .where(F.col("local_date").isin(*holidays)))


def audit_before_fixing(r: FeedResolver) -> DataFrame:
    return (_non_base_payments(r).where(local_hour("committed_at", r.policy.zone) < r.policy.fixing_hour)
            .select("payment_id"))


def audit_deleted_account_cancelled(r: FeedResolver) -> DataFrame:
    return _cancelled_of_deleted(r)


def audit_tail_promo_removal(r: FeedResolver) -> DataFrame:
    return (r.feed["order_promo_applications"].where(F.col("removed_at") >= r.T)
            .select("order_id", "seq", "promo_code"))


def audit_tail_shipment_cancel(r: FeedResolver) -> DataFrame:
    return r.feed["shipments"].where(F.col("cancelled_at") >= r.T).select("shipment_id", "order_id")


def audit_line_straddles_fixing(r: FeedResolver) -> DataFrame:
    zone, hour = r.policy.zone, r.policy.fixing_hour
    orders = (r.feed["shop_orders"].where(local_hour("committed_at", zone) < hour).select("order_id"))
    lines = r.feed["order_lines"].where(local_hour("committed_at", zone) >= hour)
    return lines.join(orders, "order_id", "left_semi").select("order_line_id", "order_id")


def audit_capture_on_cancelled(r: FeedResolver) -> DataFrame:
    caps = r.payments.where(F.col("kind") == "capture").select("order_id", "payment_id")
    return _cancelled_of_deleted(r).select("order_id").join(caps, "order_id", "inner")


def audit_refund_fx_drift(r: FeedResolver) -> DataFrame:
    p = r.payments.where(F.col("currency") != r.policy.base_currency)
    per_order = p.groupBy("order_id").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "capture", F.col("amount_minor"))), F.lit(0)).alias("captured_minor"),
        F.coalesce(F.sum(F.when(F.col("kind") == "refund", F.col("amount_minor"))), F.lit(0)).alias("refunded_minor"))
    partial = r.op_orders.where(F.col("status") == "partially_refunded").select(F.col("id").alias("order_id"))
    return (partial.join(per_order, "order_id", "inner")
            .where((F.col("refunded_minor") >= F.col("captured_minor")) & (F.col("captured_minor") > 0))
            .select("order_id", F.col("captured_minor").cast("bigint"), F.col("refunded_minor").cast("bigint")))


def audit_deletion_isolation(r: FeedResolver) -> DataFrame:
    c = r.op_customers
    emails = c.select(F.col("id").alias("customer_id"), F.lower("email").alias("__k"))
    active = c.where(F.col("deleted_at").isNull()).select(F.col("id").alias("active_customer_id"),
                                                          F.lower("email").alias("__k"))
    return (_cancelled_of_deleted(r).join(emails, "customer_id", "inner")
            .join(active, "__k", "inner").select("order_id", "active_customer_id"))


def audit_guest_matches_deleted(r: FeedResolver) -> DataFrame:
    dead = _deleted_customers(r).select(F.lower("email").alias("__k"))
    guests = (r.op_orders.where(F.col("customer_id").isNull())
              .select(F.col("id").alias("order_id"), F.lower("guest_email").alias("__k")))
    return guests.join(dead, "__k", "left_semi").select("order_id")


def audit_shadowed_promo(r: FeedResolver) -> DataFrame:
    p = r.feed["order_promo_applications"]
    second = p.where((F.col("seq") == 2) & F.col("removed_at").isNull()).select("order_id")
    first = p.where((F.col("seq") == 1) & (F.col("removed_at") >= r.T))
    return first.join(second, "order_id", "left_semi").select("order_id", "promo_code")


def _cancelled_orders(r: FeedResolver) -> DataFrame:
    return r.op_orders.where(F.col("status") == "cancelled").select(F.col("id").alias("order_id"))


def audit_tail_fulfilment(r: FeedResolver) -> DataFrame:
    late = (r.feed["order_lifecycle_events"]
            .where((F.col("state") == "fulfilled") & (F.col("committed_at") >= r.T)).select("order_id"))
    return _cancelled_orders(r).join(late, "order_id", "left_semi")


def audit_negative_line(r: FeedResolver) -> DataFrame:
    return r.order_lines.where(F.col("net_eur") < 0).select("order_line_id", "net_eur")


def audit_promo_below_threshold(r: FeedResolver) -> DataFrame:
    small = (r.op_orders.where((F.col("total_eur") < F.lit(r.policy.threshold_minimum).cast(MONEY))
                                & F.col("promo_id").isNull()).select(F.col("id").alias("order_id")))
    codes = (r.feed["order_promo_applications"].where(F.col("promo_code").startswith(r.policy.threshold_prefix))
             .select("order_id", "seq", "promo_code"))
    return small.join(codes, "order_id", "inner")


def audit_fulfilled_yet_cancelled(r: FeedResolver) -> DataFrame:
    ev = r.lifecycle_visible.where(F.col("state") == "fulfilled").select("order_id", "event_id")
    return _cancelled_orders(r).join(ev, "order_id", "inner")


def audit_refund_over_cancel(r: FeedResolver) -> DataFrame:
    ev = r.lifecycle_visible.where(F.col("state") == "cancelled").select("order_id", "event_id")
    partial = r.op_orders.where(F.col("status") == "partially_refunded").select(F.col("id").alias("order_id"))
    return partial.join(ev, "order_id", "inner")


def audit_promo_seq_tie(r: FeedResolver) -> DataFrame:
    p = r.feed["order_promo_applications"]
    in_force = p.where((F.col("applied_at") < r.T) & (F.col("removed_at").isNull() | (F.col("removed_at") >= r.T)))
    return (in_force.groupBy("order_id", "seq").agg(F.count(F.lit(1)).alias("application_count"))
            .where(F.col("application_count") >= 2))


AUDITS: dict[str, Callable[[FeedResolver], DataFrame]] = {
    "audit_multi_refund": audit_multi_refund,
    "audit_version_at_cutoff": audit_version_at_cutoff,
    "audit_restore_at_cutoff": audit_restore_at_cutoff,
    "audit_deleted_group_root": audit_deleted_group_root,
    "audit_guest_email_case": audit_guest_email_case,
    "audit_holiday_payment": audit_holiday_payment,
    "audit_before_fixing": audit_before_fixing,
    "audit_deleted_account_cancelled": audit_deleted_account_cancelled,
    "audit_tail_promo_removal": audit_tail_promo_removal,
    "audit_tail_shipment_cancel": audit_tail_shipment_cancel,
    "audit_line_straddles_fixing": audit_line_straddles_fixing,
    "audit_capture_on_cancelled": audit_capture_on_cancelled,
    "audit_refund_fx_drift": audit_refund_fx_drift,
    "audit_deletion_isolation": audit_deletion_isolation,
    "audit_guest_matches_deleted": audit_guest_matches_deleted,
    "audit_shadowed_promo": audit_shadowed_promo,
    "audit_tail_fulfilment": audit_tail_fulfilment,
    "audit_negative_line": audit_negative_line,
    "audit_promo_below_threshold": audit_promo_below_threshold,
    "audit_fulfilled_yet_cancelled": audit_fulfilled_yet_cancelled,
    "audit_refund_over_cancel": audit_refund_over_cancel,
    "audit_promo_seq_tie": audit_promo_seq_tie,
}


def audit_summary(r: FeedResolver) -> DataFrame:
    """One row per audit with its number of matches (zeros included), as one job.

    Ten audits read the snapshot orders, which carry the whole order-status
    derivation. They are written once, so the twenty-two audits scan a stored
    table instead of deriving it again.
    """
    from feedmart.plans.snapshot import snapshot_views
    views = snapshot_views(r)
    parts = [fn(views).groupBy().agg(F.count(F.lit(1)).cast("bigint").alias("matches"))
             .select(F.lit(name).alias("audit"), "matches") for name, fn in AUDITS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
