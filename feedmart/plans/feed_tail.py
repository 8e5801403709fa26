"""The feed's tail: rows committed at or after the cutoff, per event table.

The feed keeps running past the extract cutoff; these rows must be ignored
by every point-in-time job. Watching their volume and span shows how far the
feed runs ahead of the cutoff and catches a cutoff that was set too early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.clock import utc_wall
from feedmart.sources.feed import Feed

# Event tables and the instant that decides their visibility.
VISIBILITY_COLUMNS = {
    "customer_versions": "valid_from",
    "customer_status_events": "committed_at",
    "shop_orders": "committed_at",
    "order_lines": "committed_at",
    "payment_events": "committed_at",
    "order_lifecycle_events": "committed_at",
    "order_promo_applications": "applied_at",
    "shipments": "committed_at",
}


def late_arriving_rows(feed: Feed) -> DataFrame:
    """table_name, rows_total, rows_late, first_late_at, last_late_at (UTC wall-clock)."""
    parts = []
    for name, col in VISIBILITY_COLUMNS.items():
        late = F.col(col) >= feed.T
        parts.append(feed[name].agg(
            F.count(F.lit(1)).alias("rows_total"), F.count_if(late).alias("rows_late"),
            F.min(F.when(late, F.col(col))).alias("__first"), F.max(F.when(late, F.col(col))).alias("__last"))
            .select(F.lit(name).alias("table_name"), "rows_total", "rows_late",
                    utc_wall("__first").alias("first_late_at"), utc_wall("__last").alias("last_late_at")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
