"""Streamed feed: many micro-batches, out-of-order arrival, and a restart between runs."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import data
from feedmart import jobs
from feedmart.plans.marts import MART_NAMES
from feedmart.sources.schemas import FEED_SCHEMAS
from helpers import spark_bag

ALL_STREAMED = ("order_promo_applications", "shipments", "customer_versions")
STREAMED = ("shop_orders", "order_lines", "payment_events", "order_lifecycle_events", "customer_status_events")


def _split_feed(spark, source: str, target: str, parts: int, first: int, last: int, streamed=STREAMED) -> None:
    """Copy the feed with each streamed table as a folder of files, appending parts ``first``..``last``.

    Lines are split by descending order id so many arrive before their orders.
    """
    from pyspark.sql import Window
    for name, schema in FEED_SCHEMAS.items():
        df = spark.read.schema(schema).parquet(f"{source}/{name}.parquet")
        if name not in streamed:
            if first == 1:
                df.write.mode("overwrite").parquet(f"{target}/{name}.parquet")
            continue
        key = F.col("order_id") if "order_id" in schema.fieldNames() else F.col("customer_id")
        order = -key if name == "order_lines" else key
        tagged = df.withColumn("__b", F.ntile(parts).over(Window.orderBy(order)))
        for b in range(first, last + 1):
            tagged.where(F.col("__b") == b).drop("__b").coalesce(1).write.mode("append").parquet(
                f"{target}/{name}.parquet")


def test_stream_restart_matches_batch(spark, workdir):
    feed = f"{workdir}/feed"
    work = f"{workdir}/work"
    _split_feed(spark, data("sf0.001"), feed, parts=4, first=1, last=2)
    first = jobs.feed_stream_order_status(spark, feed, f"{work}/status", files_per_batch=1)
    assert spark_bag(first) == spark_bag(jobs.order_status(spark, feed))
    jobs.feed_stream_line_revenue_by_day(spark, feed, f"{work}/lines", files_per_batch=1)
    # Parts of a batch that stopped before it was logged do not count.
    parts = f"{work}/status/store/parts"
    shutil.copytree(f"{parts}/{sorted(os.listdir(parts))[0]}", f"{parts}/part=batch-stopped")
    # The rest of the files arrive; the streams resume from their checkpoints.
    _split_feed(spark, data("sf0.001"), feed, parts=4, first=3, last=4)
    status = jobs.feed_stream_order_status(spark, feed, f"{work}/status", files_per_batch=1)
    assert spark_bag(status) == spark_bag(jobs.order_status(spark, data("sf0.001")))
    lines = jobs.feed_stream_line_revenue_by_day(spark, feed, f"{work}/lines", files_per_batch=1)
    assert spark_bag(lines) == spark_bag(jobs.line_net_by_day(spark, data("sf0.001")))
    log = spark.read.parquet(f"{work}/status/store/log")
    assert log.count() == log.select("batch_id").distinct().count() > 2
    # Each batch keeps what its own rows add, however much came before: every order is in one part.
    orders = (spark.read.parquet(parts).where("committed_at is not null and part != 'batch-stopped'")
              .groupBy("part").count().collect())
    assert len(orders) == 4
    assert sum(r["count"] for r in orders) == jobs.stg_orders(spark, data("sf0.001")).count()


def _marts(spark, folder):
    return {name: spark_bag(spark.read.parquet(f"{folder}/{name}.parquet")) for name in MART_NAMES}


@pytest.mark.parametrize("source, lateness_days", [("odd", None), ("sf0.001", 400)])
def test_streamed_marts_equal_the_batch_build(spark, workdir, source, lateness_days):
    feed, streamed = f"{workdir}/feed", STREAMED + ALL_STREAMED
    run = lambda: jobs.feed_stream_marts(spark, feed, f"{workdir}/work", f"{workdir}/out", lateness_days, files_per_batch=1)
    for first, last in ((1, 2), (3, 3)):  # stopped in between, resumed with new files
        _split_feed(spark, data(source), feed, 3, first, last, streamed)
        totals = {r.mart: r.row_count for r in run().collect()}
    jobs.build_marts_from_feed(spark, data(source), f"{workdir}/batch")
    want = _marts(spark, f"{workdir}/batch")
    assert _marts(spark, f"{workdir}/out") == want
    assert totals == {name: sum(rows.values()) for name, rows in want.items()}
    assert run().collect() and _marts(spark, f"{workdir}/out") == want  # nothing new, nothing repeated


def test_closed_orders_leave_the_state_but_not_the_marts(spark, workdir):
    from feedmart.streaming.marts import StreamState
    run = lambda: jobs.feed_stream_marts(spark, data("sf0.001"), f"{workdir}/work", f"{workdir}/out", lateness_days=60)
    run()
    state = StreamState(spark, f"{workdir}/work/store")
    horizon = state.last["horizon"]
    kept = state.rows().where("source = 'shop_orders'").agg(F.min("committed_at"), F.count(F.lit(1))).first()
    assert kept[0] >= horizon and 0 < kept[1] < jobs.stg_orders(spark, data("sf0.001")).count() / 3
    jobs.build_marts_from_feed(spark, data("sf0.001"), f"{workdir}/batch")
    want = _marts(spark, f"{workdir}/batch")
    assert _marts(spark, f"{workdir}/out") == want
    # A closing that stopped before it was logged does not count, and new runs add nothing.
    shutil.copytree(f"{workdir}/work/store/states/{state.last['state']}", f"{workdir}/work/store/states/state-stopped")
    run()
    assert _marts(spark, f"{workdir}/out") == want
