"""Order-grain derivations: totals, settlement, milestones, promo, status.

Every child table is reduced to one row per ``order_id`` before it meets the
orders, so the final joins are between inputs hash-partitioned on the same
key and Spark adds no further exchange for them.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.sources.schemas import MONEY

STATUSES = ("refunded", "partially_refunded", "cancelled", "shipped", "paid", "pending")


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY)


def line_value_minor() -> Column:
    """A line's value in minor units of its currency, after discount."""
    return F.col("unit_price_minor") * F.col("quantity") - F.col("discount_minor")


def line_totals(lines: DataFrame) -> DataFrame:
    """Sum of rounded line values per order (NULL values skipped)."""
    return lines.groupBy("order_id").agg(F.sum("net_eur").cast(MONEY).alias("lines_eur"))


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Captured and refunded EUR and the first capture instant, per order.

    ``payments`` holds every visible payment (order_id, kind, amount_eur,
    committed_at); amount_eur is NULL where no value exists (unknown currency
    or no rate) and such rows add nothing to the sums. Kinds other than
    'capture' and 'refund' are ignored; the first capture counts any currency.
    """
    cap = F.col("kind") == "capture"
    ref = F.col("kind") == "refund"
    return payments.groupBy("order_id").agg(
        F.sum(F.when(cap, F.col("amount_eur"))).cast(MONEY).alias("captured_eur"),
        F.sum(F.when(ref, F.col("amount_eur"))).cast(MONEY).alias("refunded_eur"),
        F.min(F.when(cap, F.col("committed_at"))).alias("first_capture_at"))


def lifecycle_rollup(events: DataFrame) -> DataFrame:
    """First fulfilment, first cancellation and latest event and state per order.

    The latest state is the event with the greatest commit instant, then the
    greatest event_id. States are compared exactly as given.
    """
    return events.groupBy("order_id").agg(
        F.min(F.when(F.col("state") == "fulfilled", F.col("committed_at"))).alias("first_fulfilled_at"),
        F.min(F.when(F.col("state") == "cancelled", F.col("committed_at"))).alias("first_cancelled_at"),
        F.max(F.struct(F.col("committed_at").alias("at"), "event_id", "state")).alias("latest"),
    ).select("order_id", "first_fulfilled_at", "first_cancelled_at", "latest",
             F.col("latest.state").alias("latest_state"))


def deletion_events(status_events: DataFrame, T: Column) -> DataFrame:
    """Visible account deletions (event type exactly 'deleted'), one row per event."""
    return (status_events.where((F.col("committed_at") < T) & (F.col("event_type") == "deleted"))
            .select("customer_id", F.col("committed_at").alias("deleted_at")))


def first_deletion_after_placement(orders: DataFrame, deletions: DataFrame) -> DataFrame:
    """Per registered order, the earliest deletion of its placing account after placement.

    ``orders``: order_id, customer_id (raw, placing account), committed_at.
    Each deletion covers the placements since the account's previous one, so
    an order meets at most one of them, however often its account was deleted.
    Columns: order_id, customer_id, deleted_after (NULL-free; orders without one are absent).
    """
    previous = F.lag("deleted_at").over(Window.partitionBy("customer_id").orderBy("deleted_at"))
    spans = (deletions.where(F.col("customer_id").isNotNull()).distinct()
             .select(F.col("customer_id").alias("account"), F.col("deleted_at").alias("deleted_after"),
                     previous.alias("since")))
    placed = F.col("committed_at")
    covered = ((F.col("customer_id") == F.col("account")) & (placed < F.col("deleted_after"))
               & (F.col("since").isNull() | (placed >= F.col("since"))))
    return (orders.select("order_id", "customer_id", "committed_at").join(spans, covered, "inner")
            .select("order_id", "customer_id", "deleted_after"))


def cascades(deleted_after: Column, first_capture_at: Column, first_fulfilled_at: Column) -> Column:
    """Whether an order is cancelled by its account's deletion.

    The deletion must fall strictly after placement (``deleted_after`` is the
    earliest such one) and strictly before the first capture and the first
    fulfilment, where these exist. Testing the earliest deletion suffices: if
    it is not before both milestones, no later one is. A restore does not undo it.
    """
    bound = F.least(first_capture_at, first_fulfilled_at)
    return deleted_after.isNotNull() & (bound.isNull() | (deleted_after < bound))


def order_status(captured: Column, refunded: Column, cancelled: Column, latest_state: Column,
                 ranking: Sequence[str] = STATUSES) -> Column:
    """The six-way status; the first of ``ranking`` whose rule holds wins.

    Refunds outrank cancellation; cancellation is terminal otherwise.
    """
    holds = {"refunded": (refunded >= captured) & (captured > 0), "partially_refunded": refunded > 0,
             "cancelled": cancelled, "shipped": latest_state == "fulfilled", "paid": captured > 0, "pending": F.lit(True)}
    return F.coalesce(*(F.when(holds[status], status) for status in ranking))


def with_status(orders: DataFrame) -> DataFrame:
    """``orders`` joined to their rollups, with sums of 0.00 for none, ``cascade_at`` and ``status``."""
    cascade = cascades(F.col("deleted_after"), F.col("first_capture_at"), F.col("first_fulfilled_at"))
    return (orders.withColumns({c: F.coalesce(c, zero_money()) for c in ("captured_eur", "refunded_eur")})
            .withColumn("cascade_at", F.when(cascade, F.col("deleted_after")))
            .withColumn("status", order_status(
                F.col("captured_eur"), F.col("refunded_eur"),
                F.col("first_cancelled_at").isNotNull() | F.col("cascade_at").isNotNull(), F.col("latest_state"))))


def promo_candidates(promos: DataFrame, prefix: str) -> DataFrame:
    """Per order, the best in-force application overall and the best without a threshold code.

    ``promos``: order_id, seq, promo_code, applied_at (local), removed_at (NULL
    while in force at the cutoff). "Best" is the lowest seq, then the earliest
    local applied_at, then the smallest code. Threshold codes start with
    ``prefix`` (case-sensitive). Columns: order_id, best_any, best_plain (structs).
    """
    key = F.struct("seq", "applied_at", "promo_code")
    plain = ~F.col("promo_code").startswith(prefix)
    return (promos.where(F.col("removed_at").isNull()).groupBy("order_id")
            .agg(F.min(key).alias("best_any"), F.min(F.when(plain, key)).alias("best_plain")))


def winning_promo_of(total_eur: Column, best_any: Column, best_plain: Column, minimum: Decimal) -> Column:
    """The winner given the order total: threshold codes only count from ``minimum`` up."""
    return F.when(total_eur >= F.lit(minimum).cast(MONEY), best_any).otherwise(best_plain)


def winning_promo(promos: DataFrame, totals: DataFrame, prefix: str, minimum: Decimal) -> DataFrame:
    """The promo that applies to each order with a candidate: order_id, promo_code, seq.

    ``totals``: order_id, total_eur of the visible orders.
    """
    cand = promo_candidates(promos, prefix).join(totals.select("order_id", "total_eur"), "order_id", "inner")
    w = winning_promo_of(F.col("total_eur"), F.col("best_any"), F.col("best_plain"), minimum)
    return (cand.select("order_id", w.alias("__w")).where(F.col("__w").isNotNull())
            .select("order_id", F.col("__w.promo_code").alias("promo_code"), F.col("__w.seq").alias("seq")))
