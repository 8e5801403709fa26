"""Status history: the replay and the per-cutoff distribution against direct rebuilds."""

import datetime as dt
from collections import Counter

from conftest import data
from feedmart import jobs
from feedmart.functions.clock import local_midnight_micros
from feedmart.plans import marts
from feedmart.plans.history import status_distribution_by_cutoff
from feedmart.plans.staging import FeedResolver
from feedmart.sources.feed import load_feed


def test_replay_last_row_equals_status(spark):
    folder = data("sf0.001")
    rep = jobs.order_status_replay(spark, folder)
    last = rep.groupBy("order_id").agg({"event_at": "max"}).withColumnRenamed("max(event_at)", "event_at")
    final = {r["order_id"]: r["status"] for r in rep.join(last, ["order_id", "event_at"]).collect()}
    status = {r["order_id"]: r["status"] for r in jobs.order_status(spark, folder).collect()}
    assert final == status
    assert rep.count() == rep.select("order_id", "event_at").distinct().count()


def test_distribution_equals_rebuild_at_each_checked_cutoff(spark):
    feed = load_feed(spark, data("sf0.001"))
    dist = status_distribution_by_cutoff(FeedResolver(feed), days=28).collect()
    by_day = {}
    for r in dist:
        by_day.setdefault(r["as_of_date"], Counter())[(r["status"], r["order_count"], r["total_eur"])] += 1
    days = sorted(by_day)
    assert len(days) == 28
    for day in (days[0], days[13], days[-1]):
        micros = local_midnight_micros([day.isoformat()], "Europe/Berlin")[0]
        direct = marts.mart_order_status_distribution(FeedResolver(feed.at(micros)).staging())
        want = Counter((r["status"], r["order_count"], r["total_eur"]) for r in direct.collect())
        assert by_day[day] == want, day
    assert days[-1] == dt.date(2026, 2, 1)


def test_transition_counts_match_brute_force(spark):
    folder = data("sf0.001")
    rows = sorted(jobs.order_status_replay(spark, folder).collect(), key=lambda r: (r["order_id"], r["event_at"]))
    moves, orders, prev = Counter(), {}, {}
    for r in rows:
        before = prev.get(r["order_id"])
        if before != r["status"]:
            moves[(before, r["status"])] += 1
            orders.setdefault((before, r["status"]), set()).add(r["order_id"])
        prev[r["order_id"]] = r["status"]
    got = {(r["from_status"], r["to_status"]): (r["transitions"], r["orders"])
           for r in jobs.status_transition_counts(spark, folder).collect()}
    assert got == {k: (v, len(orders[k])) for k, v in moves.items()}
