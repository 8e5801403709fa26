"""Order status over time, without recomputing the warehouse per cutoff.

``order_status_replay`` gives each visible order's status after every instant
at which one of its payments, lifecycle events or account deletions was
committed. It is a running aggregate per order (sums, "any cancellation",
latest state) over a single union of the order's events.

``status_distribution_by_cutoff`` answers "what did the status distribution
look like at each local midnight of the last N days" from the same replay in
one pass: each order's last status of a local day is valid until its next
event day. The order joins its status on the span's first day and leaves it
after the last, so each span gives two changes however many cutoffs it covers,
and the distribution is the running sum of all changes. Order totals are
running sums of line values by their local commit day. No per-cutoff rebuild
and no cross join are needed, and the work grows linearly with the feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.clock import local_date, utc_wall
from feedmart.operators import orders as ops
from feedmart.plans.staging import FeedResolver
from feedmart.sources.schemas import MONEY


def _events(r: FeedResolver) -> DataFrame:
    """Every visible order's events: order_id, at (instant), cap, ref, cancel, life, cap_at, ful_at, del_at.

    Events committed before the order itself are moved to the order's own
    instant: they already count when the order appears. ``cap_at``, ``ful_at``
    and ``del_at`` keep the real commit instants of captures (any currency),
    fulfilments and deletions of the placing account after placement, which
    decide the deletion cascade.
    """
    orders = r.visible_orders.select("order_id", "customer_id", F.col("committed_at").alias("__placed"))
    zero = ops.zero_money()
    null_life = F.lit(None).cast("struct<at:timestamp,event_id:bigint,state:string>")
    null_ts = F.lit(None).cast("timestamp")
    placed = orders.select("order_id", F.col("__placed").alias("at"), zero.alias("cap"), zero.alias("ref"),
                           F.lit(False).alias("cancel"), null_life.alias("life"), null_ts.alias("cap_at"),
                           null_ts.alias("ful_at"), null_ts.alias("del_at"))
    pays = (r.payments_all.join(orders.select("order_id", "__placed"), "order_id", "inner")
            .select("order_id", F.greatest("committed_at", "__placed").alias("at"),
                    F.when(F.col("kind") == "capture", F.coalesce("amount_eur", zero)).otherwise(zero).alias("cap"),
                    F.when(F.col("kind") == "refund", F.coalesce("amount_eur", zero)).otherwise(zero).alias("ref"),
                    F.lit(False).alias("cancel"), null_life.alias("life"),
                    F.when(F.col("kind") == "capture", F.col("committed_at")).alias("cap_at"),
                    null_ts.alias("ful_at"), null_ts.alias("del_at")))
    life = (r.lifecycle_visible.join(orders.select("order_id", "__placed"), "order_id", "inner")
            .select("order_id", F.greatest("committed_at", "__placed").alias("at"), zero.alias("cap"),
                    zero.alias("ref"), (F.col("state") == "cancelled").alias("cancel"),
                    F.struct(F.col("committed_at").alias("at"), "event_id", "state").alias("life"),
                    null_ts.alias("cap_at"),
                    F.when(F.col("state") == "fulfilled", F.col("committed_at")).alias("ful_at"),
                    null_ts.alias("del_at")))
    dels = (orders.where(F.col("customer_id").isNotNull())
            .join(r.deletions.distinct(), "customer_id", "inner")
            .where(F.col("deleted_at") > F.col("__placed"))
            .select("order_id", F.col("deleted_at").alias("at"), zero.alias("cap"), zero.alias("ref"),
                    F.lit(False).alias("cancel"), null_life.alias("life"), null_ts.alias("cap_at"),
                    null_ts.alias("ful_at"), F.col("deleted_at").alias("del_at")))
    return placed.unionByName(pays).unionByName(life).unionByName(dels)


def replay_instants(r: FeedResolver) -> DataFrame:
    """order_id, at (instant), status after all rows committed at or before ``at``."""
    # One shuffle on order_id serves both the per-instant aggregate and the per-order windows.
    per_instant = (_events(r).repartition("order_id").groupBy("order_id", "at")
                   .agg(F.sum("cap").alias("cap"), F.sum("ref").alias("ref"),
                        F.max("cancel").alias("cancel"), F.max("life").alias("life"),
                        F.min("cap_at").alias("cap_at"), F.min("ful_at").alias("ful_at"),
                        F.min("del_at").alias("del_at")))
    w = Window.partitionBy("order_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("order_id")
    first_del = F.min("del_at").over(whole)
    cascade_at = F.when(ops.cascades(first_del, F.min("cap_at").over(whole), F.min("ful_at").over(whole)),
                        first_del)
    running = per_instant.select(
        "order_id", "at",
        F.sum("cap").over(w).cast(MONEY).alias("captured_eur"),
        F.sum("ref").over(w).cast(MONEY).alias("refunded_eur"),
        F.max("cancel").over(w).alias("any_cancel"),
        F.max("life").over(w).alias("latest"),
        cascade_at.alias("cascade_at"))
    cancelled = F.col("any_cancel") | (F.col("cascade_at").isNotNull() & (F.col("cascade_at") <= F.col("at")))
    status = ops.order_status(F.col("captured_eur"), F.col("refunded_eur"), cancelled, F.col("latest.state"))
    return running.select("order_id", "at", status.alias("status"))


def order_status_replay(r: FeedResolver) -> DataFrame:
    """order_id, event_at (UTC wall-clock), status."""
    return replay_instants(r).select("order_id", utc_wall("at").alias("event_at"), "status")


def status_distribution_by_cutoff(r: FeedResolver, days: int = 28) -> DataFrame:
    """Status distribution as of each local midnight of the last ``days`` local dates up to T.

    Columns: as_of_date, status, order_count, total_eur.
    """
    zone = r.policy.zone
    last_day = _cutoff_local_date(r)
    first_day = last_day - dt.timedelta(days=days - 1)
    lo, hi = F.lit(first_day), F.lit(last_day)

    # Status: last status of each local day per order.
    rep = replay_instants(r).withColumn("d", local_date("at", zone))
    daily = rep.groupBy("order_id", "d").agg(F.max(F.struct("at", "status")).alias("__s"))
    status_rows = daily.select("order_id", "d", F.col("__s.status").alias("status"),
                               ops.zero_money().alias("delta"))
    # Totals: line values by the line's local commit day (lines of visible orders).
    valued = r.lines_valued.select("order_id", "net_eur", local_date("committed_at", zone).alias("d"))
    visible = r.visible_orders.select("order_id")
    line_rows = (valued.join(visible, "order_id", "left_semi").groupBy("order_id", "d")
                 .agg(F.coalesce(F.sum("net_eur"), ops.zero_money()).alias("delta"))
                 .select("order_id", "d", F.lit(None).cast("string").alias("status"), "delta"))
    per_day = (status_rows.unionByName(line_rows).repartition("order_id").groupBy("order_id", "d")
               .agg(F.max("status").alias("status"), F.sum("delta").alias("delta")))
    w = Window.partitionBy("order_id").orderBy("d")
    running = per_day.select(
        "order_id", "d",
        F.last("status", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("status"),
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("total"),
        F.lead("d").over(w).alias("next_d"))
    placed = r.visible_orders.select("order_id", local_date("committed_at", zone).alias("placed_d"))
    spans = running.join(placed, "order_id", "inner").where(F.col("status").isNotNull())
    start = F.greatest(F.date_add("d", 1), F.date_add("placed_d", 1), lo)
    end = F.least(F.coalesce("next_d", hi), hi)
    change = lambda day, sign: F.struct(day.alias("d"), F.lit(sign).alias("orders"), (F.col("total") * sign).alias("total"))
    changes = (spans.where(start <= end)
               .select("status", F.inline(F.array(change(start, 1), change(F.date_add(end, 1), -1))))
               .groupBy("status", "d").agg(F.sum("orders").alias("orders"), F.sum("total").alias("total")))
    # From here on there are at most ``days`` + 1 rows per status.
    w = Window.partitionBy("status").orderBy("d")
    levels = changes.select("status", "d", F.sum("orders").over(w).alias("order_count"),
                            F.sum("total").over(w).cast(MONEY).alias("total_eur"), F.lead("d").over(w).alias("next_d"))
    return levels.where(F.col("order_count") > 0).select(
        F.explode(F.sequence("d", F.date_sub("next_d", 1))).alias("as_of_date"), "status", "order_count", "total_eur")


def _cutoff_local_date(r: FeedResolver) -> dt.date:
    """The local date that starts at T (T is expected to be a local midnight)."""
    from zoneinfo import ZoneInfo
    instant = dt.datetime.fromtimestamp(r.feed.as_of_micros / 1_000_000, tz=dt.timezone.utc)
    local = instant.astimezone(ZoneInfo(r.policy.zone))
    return local.date() if local.time() == dt.time(0) else local.date() + dt.timedelta(days=1)


def status_transition_counts(r: FeedResolver) -> DataFrame:
    """How orders move between statuses: from_status, to_status, transitions, orders.

    Consecutive replay rows of an order whose status differs form a
    transition; an order's first status counts as a transition from NULL.
    """
    rep = replay_instants(r)
    w = Window.partitionBy("order_id").orderBy("at")
    moves = rep.select("order_id", F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"))
    changed = moves.where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("order_id").alias("orders"))
