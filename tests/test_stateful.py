"""Jobs that keep state between runs: the order upsert and the streamed feed."""

from conftest import data
from feedmart import jobs
from helpers import spark_bag


def test_upsert_is_idempotent_and_matches_status_at_t(spark, workdir):
    folder = data("sf0.001")
    table = f"{workdir}/orders"
    first = spark_bag(jobs.order_state_upsert(spark, folder, table))
    again = spark_bag(jobs.order_state_upsert(spark, folder, table))
    assert first == again
    stored = jobs.order_state_upsert(spark, folder, table).drop("last_changed_as_of")
    assert spark_bag(stored) == spark_bag(jobs.stg_orders(spark, folder))
    stamps = {r[0] for r in jobs.order_state_upsert(spark, folder, table).select("last_changed_as_of").distinct()
              .collect()}
    assert len(stamps) == 2


def test_streams_end_equal_to_batch(spark, workdir):
    folder = data("sf0.001")
    status = jobs.feed_stream_order_status(spark, folder, f"{workdir}/status")
    assert spark_bag(status) == spark_bag(jobs.order_status(spark, folder))
    again = jobs.feed_stream_order_status(spark, folder, f"{workdir}/status")
    assert spark_bag(again) == spark_bag(jobs.order_status(spark, folder))
    lines = jobs.feed_stream_line_revenue_by_day(spark, folder, f"{workdir}/lines")
    assert spark_bag(lines) == spark_bag(jobs.line_net_by_day(spark, folder))


def test_approximate_reports_within_bounds(spark):
    folder = data("sf0.01")
    import math
    lead = jobs.shipping_lead_time_by_order(spark, folder).where("is_shipped")
    seg = jobs.orders_by_segment(spark, folder).select("order_id", "segment")
    values = {}
    for r in lead.join(seg, "order_id").collect():
        values.setdefault(r["segment"], []).append(r["lead_time_hours"])
    for r in jobs.shipping_lead_time_percentiles(spark, folder).collect():
        v = sorted(values[r["segment"]])
        n = len(v)
        assert r["shipped_count"] == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1e-9
    from pyspark.sql import functions as F
    exact = {r["day"]: r["n"] for r in jobs.stg_orders(spark, folder)
             .selectExpr("cast(placed_at as date) day", "customer_id").groupBy("day")
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    approx = {r["day"]: r["approx_buyers"] for r in jobs.distinct_buyers_by_day_approx(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_upsert_writes_only_changed_months_and_survives_a_stop(spark, workdir):
    import os
    import shutil

    import pytest

    from feedmart.plans.upsert import merge_orders, stored
    from feedmart.sources.feed import load_feed
    feed = load_feed(spark, data("sf0.001"))
    earlier = feed.at(feed.as_of_micros - 7 * 86_400_000_000)
    table = f"{workdir}/orders"
    months = lambda part: {d for d in os.listdir(f"{table}/data/{part}") if d.startswith("placed_month=")}

    merge_orders(earlier, table)
    (first,) = os.listdir(f"{table}/data")
    before = spark_bag(stored(spark, table))
    # A merge that stopped after writing some of its months, before they were logged.
    some = sorted(months(first))[0]
    shutil.copytree(f"{table}/data/{first}/{some}", f"{table}/data/merge-stopped/{some}")
    assert spark_bag(stored(spark, table)) == before

    merge_orders(feed, table)
    (second,) = set(os.listdir(f"{table}/data")) - {first, "merge-stopped"}
    assert months(second) and len(months(second)) < len(months(first))
    assert spark_bag(stored(spark, table).drop("last_changed_as_of")) == spark_bag(
        jobs.stg_orders(spark, data("sf0.001")))

    merge_orders(earlier, table)  # merged before, so nothing happens
    assert len(os.listdir(f"{table}/data")) == 3
    with pytest.raises(ValueError, match="later cutoff"):
        merge_orders(feed.at(feed.as_of_micros - 86_400_000_000), table)
    with pytest.raises(ValueError, match="business rules"):
        merge_orders(feed.with_policy(feed.policy.with_changes(fixing_hour=15)), table)


def test_upsert_stamps_match_brute_force(spark, workdir):
    import datetime as dt
    from feedmart.plans.staging import FeedResolver
    from feedmart.sources.feed import load_feed
    folder = data("sf0.001")
    feed = load_feed(spark, folder)
    t1 = feed.as_of_micros - 7 * 86_400_000_000
    cols = ["order_id", "customer_id", "channel", "placed_at", "placed_at_utc", "total_eur", "status", "promo_id"]
    at_t1 = {r["order_id"]: tuple(r) for r in FeedResolver(feed.at(t1)).orders.select(*cols).collect()}
    at_t = {r["order_id"]: tuple(r) for r in FeedResolver(feed).orders.select(*cols).collect()}
    stamp = lambda m: dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=m)
    want = {k: stamp(feed.as_of_micros) if at_t1.get(k) != v else stamp(t1) for k, v in at_t.items()}
    got = {r["order_id"]: r["last_changed_as_of"]
           for r in jobs.order_state_upsert(spark, folder, f"{workdir}/orders").collect()}
    assert got == want
