"""Hand-made scenarios with literal expected values.

Each case isolates one rule: strict cutoff, profile versions, deletions and
restores, email groups, guest attribution, status precedence, the deletion
cascade, promo threshold and tie-breaks, as-of rates across weekends, and
exact per-line rounding. All rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from feed_builder import T, utc, write_feed
from feedmart import jobs


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed"))
    tables = {
        "customer_versions": [
            (1, "A@x.test", "standard", "EU", utc(2025, 1, 1), None),
            (1, "A@x.test", "standard", "EU", utc(2025, 1, 1), None),            # repeated row
            (1, "a@x.test", "vip", "US", T, None),                                 # starts at T: ignored
            (2, "a@x.test", "enterprise", "APAC", utc(2025, 2, 1), None),
            (3, "b@x.test", "standard", "EU", utc(2025, 1, 1), None),
            (4, " c@x.test", "vip", "EU", utc(2025, 1, 1), None),
            (5, "d@x.test", "standard", "US", utc(2025, 1, 1), utc(2025, 4, 1)),
            (5, "d@x.test", "vip", "US", utc(2025, 4, 1), None),
            (6, "e@x.test", "standard", "EU", utc(2025, 1, 1), None),
            (6, "e@x.test", "enterprise", "EU", utc(2025, 1, 1), None),           # tie: smaller attrs win
        ],
        "customer_status_events": [
            (3, "deleted", utc(2025, 6, 1, 10)), (3, "restored", utc(2025, 6, 1, 10)),  # same instant: deleted
            (5, "deleted", utc(2025, 5, 1)), (5, "restored", utc(2025, 5, 2)), (5, "restored", utc(2025, 5, 2)),
            (2, "DELETED", utc(2025, 5, 1)),                                        # not exactly 'deleted'
            (1, "restored", T),                                                     # at T: ignored
            (99, "deleted", utc(2025, 5, 1)),                                       # no profile
        ],
        "shop_orders": [
            (10, 2, None, utc(2025, 3, 8, 10)),          # merged account -> 1
            (11, None, "a@X.TEST", utc(2025, 3, 8, 11)),  # guest, case differs -> 1
            (12, None, " c@x.test", utc(2025, 3, 8, 12)),  # spaces kept -> 4
            (13, None, "c@x.test", utc(2025, 3, 8, 13)),  # no such key -> 0
            (14, 3, None, utc(2025, 5, 1)),               # placing account deleted later -> cancelled
            (15, None, None, T),                          # at T: invisible
            (16, 6, None, utc(2025, 3, 10, 9)),
            (17, 6, None, utc(2025, 3, 10, 9)),
            (18, 6, None, utc(2025, 3, 10, 9)),
            (19, 6, None, utc(2025, 3, 10, 9)),
            (20, 6, None, utc(2025, 3, 10, 9)),
            (21, 5, None, utc(2025, 3, 10, 9)),
        ],
        "order_lines": [
            # Saturday 2025-03-08 -> FX date Friday 03-07 (before 16:00) -> 0.92
            (100, 10, "SKU-1", 3, 1005, 0, "USD", utc(2025, 3, 8, 10)),
            (101, 10, "SKU-9", 1, 1000, 1500, "EUR", utc(2025, 3, 8, 10)),       # negative line
            (102, 11, "SKU-2", 1, 4000, 0, "EUR", utc(2025, 3, 8, 11)),
            (103, 11, "SKU-2", 1, 100, 0, "CHF", utc(2025, 3, 8, 11)),           # unknown currency: dropped
            (104, 12, "SKU-2", 1, 999, 0, "SEK", utc(2025, 3, 8, 12)),           # no fixing: NULL value
            (105, 14, "SKU-1", 1, 2000, 0, "EUR", utc(2025, 5, 1)),
            (106, 10, "SKU-1", 1, 500, 0, "EUR", T),                              # at T: invisible
            (107, 16, "SKU-1", 1, 5000, 0, "EUR", utc(2025, 3, 10, 9)),
            (108, 20, "SKU-1", 1, 1000, 0, "EUR", utc(2025, 3, 10, 9)),
        ],
        "payment_events": [
            (200, 16, "capture", 5000, "EUR", utc(2025, 3, 10), utc(2025, 3, 10, 10)),
            (201, 16, "refund", 5000, "EUR", utc(2025, 3, 11), utc(2025, 3, 11, 10)),   # refunded
            (202, 17, "refund", 100, "EUR", utc(2025, 3, 11), utc(2025, 3, 11, 10)),    # no capture: partial
            (203, 18, "capture", 100, "EUR", utc(2025, 3, 11), utc(2025, 3, 11, 10)),   # then cancelled
            (204, 19, "capture", 100, "EUR", utc(2025, 3, 11), utc(2025, 3, 11, 10)),   # shipped
            (205, 20, "capture", 100, "EUR", utc(2025, 3, 11), utc(2025, 3, 11, 10)),   # paid
            (206, 20, "chargeback", 100, "EUR", utc(2025, 3, 11), utc(2025, 3, 11, 10)),
            (207, 14, "capture", 2000, "EUR", utc(2025, 6, 2), utc(2025, 6, 2)),        # after deletion
        ],
        "order_lifecycle_events": [
            (300, 18, "cancelled", utc(2025, 3, 12)), (301, 18, "fulfilled", utc(2025, 3, 13)),
            (302, 19, "open", utc(2025, 3, 12)), (303, 19, "fulfilled", utc(2025, 3, 13)),
            (304, 21, "fulfilled", utc(2025, 3, 13)), (305, 21, "open", utc(2025, 3, 13)),  # tie: bigger id wins
            (306, 21, "cancelled", T),                                                      # at T: ignored
        ],
        "order_promo_applications": [
            (16, 1, "PROMO-SAVE10", utc(2025, 3, 10, 9), None),     # total 50.00 >= 40: wins
            (16, 2, "WELCOME5", utc(2025, 3, 10, 9), None),
            (20, 1, "PROMO-SAVE10", utc(2025, 3, 10, 9), None),     # total 10.00 < 40: dropped
            (20, 2, "promo-save10", utc(2025, 3, 10, 9), None),     # not a threshold code: wins
            (19, 1, "ZED", utc(2025, 3, 10, 9), utc(2025, 3, 12)),  # removed before T
            (19, 1, "BETA", utc(2025, 3, 10, 9), T),                # removed at T: still in force
            (19, 1, "ALPHA", utc(2025, 3, 10, 9), utc(2026, 2, 5)),  # same seq and time: smallest code
        ],
        "shipments": [
            (400, 19, utc(2025, 3, 13, 9, 0, 59), None, utc(2025, 3, 13, 9, 1)),
            (403, 19, utc(2025, 3, 11), utc(2025, 3, 12), utc(2025, 3, 11)),   # cancelled before T
            (401, 19, utc(2025, 3, 14, 9), None, utc(2025, 3, 14, 9)),
            (402, 16, utc(2025, 3, 12), T, utc(2025, 3, 12)),        # cancelled at T: still valid
        ],
    }
    return write_feed(spark, folder, tables)


def _rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_customers(spark, feed_dir):
    got = _rows(jobs.stg_customers(spark, feed_dir), "customer_id")
    assert set(got) == {0, 1, 4, 5, 6}
    assert (got[1]["email"], got[1]["segment"]) == ("A@x.test", "standard")
    assert got[5]["segment"] == "vip"
    assert got[6]["segment"] == "enterprise"
    assert got[0] == {"customer_id": 0, "email": "guest", "segment": None, "region": None, "last_login_ip": None}


def test_merge_map_and_attribution(spark, feed_dir):
    mm = _rows(jobs.account_merge_map(spark, feed_dir), "member_id")
    assert {k: v["canonical_id"] for k, v in mm.items()} == {1: 1, 2: 1, 4: 4, 5: 5, 6: 6}
    att = _rows(jobs.order_attribution(spark, feed_dir), "order_id")
    assert {k: v["customer_id"] for k, v in att.items()} == {
        10: 1, 11: 1, 12: 4, 13: 0, 14: 3, 16: 6, 17: 6, 18: 6, 19: 6, 20: 6, 21: 5}


def test_lines_rates_and_rounding(spark, feed_dir):
    lines = _rows(jobs.stg_order_lines(spark, feed_dir), "order_line_id")
    assert set(lines) == {100, 101, 102, 104, 105, 107, 108}
    assert lines[100]["net_eur"] == Decimal("27.74")   # 30.15 * 0.92 = 27.738
    assert lines[101]["net_eur"] == Decimal("-5.00")
    assert lines[104]["net_eur"] is None


def test_status_precedence_and_cascade(spark, feed_dir):
    st = _rows(jobs.order_status(spark, feed_dir), "order_id")
    assert {k: v["status"] for k, v in st.items()} == {
        10: "pending", 11: "pending", 12: "pending", 13: "pending", 14: "cancelled", 16: "refunded",
        17: "partially_refunded", 18: "cancelled", 19: "shipped", 20: "paid", 21: "pending"}
    assert st[17]["captured_eur"] == Decimal("0.00") and st[17]["refunded_eur"] == Decimal("1.00")
    cascade = _rows(jobs.deletion_cascade(spark, feed_dir), "order_id")
    assert {k: v["customer_id"] for k, v in cascade.items()} == {14: 3}


def test_orders_totals_and_promos(spark, feed_dir):
    o = _rows(jobs.stg_orders(spark, feed_dir), "order_id")
    assert 15 not in o
    assert o[10]["total_eur"] == Decimal("22.74")
    assert o[12]["total_eur"] == Decimal("0.00")
    assert o[10]["placed_at"] == dt.datetime(2025, 3, 8, 11) and o[10]["placed_at_utc"] == dt.datetime(2025, 3, 8, 10)
    assert {k: v["promo_id"] for k, v in o.items() if v["promo_id"]} == {16: "PROMO-SAVE10", 20: "promo-save10",
                                                                       19: "ALPHA"}


def test_shipping_lead_time(spark, feed_dir):
    s = _rows(jobs.stg_shipments(spark, feed_dir), "order_id")
    assert s[19]["shipped_at"] == dt.datetime(2025, 3, 13, 10, 0, 59)
    assert s[16]["shipped_at"] == dt.datetime(2025, 3, 12, 1, 0)
    lead = _rows(jobs.shipping_lead_time_by_order(spark, feed_dir), "order_id")
    # placed 10:00 local, shipped 10:00:59 local three days later: 4320 minutes.
    assert lead[19]["lead_time_hours"] == Decimal("72.00")
    assert lead[16]["lead_time_hours"] == Decimal("39.00")
    assert lead[10]["lead_time_hours"] is None and lead[10]["is_shipped"] is False


def test_marts_on_scenario(spark, feed_dir):
    status = _rows(jobs.mart_order_status_distribution(spark, feed_dir), "status")
    assert status["cancelled"]["order_count"] == 2 and status["pending"]["order_count"] == 5
    dup = jobs.mart_duplicate_customers(spark, feed_dir).collect()
    assert [tuple(r) for r in dup] == [(0, None, None, None)]
    fx = _rows(jobs.mart_fx_exposure(spark, feed_dir).where("kind = 'capture'"), "currency")
    assert fx["EUR"]["payment_count"] == 5


def test_replay_ends_at_status(spark, feed_dir):
    rep = jobs.order_status_replay(spark, feed_dir).collect()
    last = {}
    for r in sorted(rep, key=lambda r: (r["order_id"], r["event_at"])):
        last[r["order_id"]] = r["status"]
    st = {r["order_id"]: r["status"] for r in jobs.order_status(spark, feed_dir).collect()}
    assert last == st
    order14 = [r["status"] for r in sorted(rep, key=lambda r: r["event_at"]) if r["order_id"] == 14]
    assert order14 == ["pending", "cancelled", "cancelled"]


def test_feed_from_frames_matches_files(spark, feed_dir):
    from feedmart.plans.staging import FeedResolver
    from feedmart.sources.feed import feed_from_frames
    from feedmart.sources.schemas import FEED_TABLES
    frames = {n: spark.read.parquet(f"{feed_dir}/{n}.parquet") for n in FEED_TABLES}
    status = FeedResolver(feed_from_frames(spark, frames)).order_status.select("order_id", "status")
    want = jobs.order_status(spark, feed_dir).select("order_id", "status")
    assert sorted(map(tuple, status.collect())) == sorted(map(tuple, want.collect()))


def test_fx_calendar_fills_gaps(spark, feed_dir):
    cal = {(r["currency"], r["fx_date"]): (r["rate_date"], r["rate_to_eur"])
           for r in jobs.fx_rate_calendar(spark, feed_dir).collect()}
    days = {d for _, d in cal}
    assert min(days) == dt.date(2025, 3, 3) and max(days) == dt.date(2025, 3, 10) and len(cal) == 5 * 8
    assert cal[("USD", dt.date(2025, 3, 9))] == (dt.date(2025, 3, 7), Decimal("0.920000"))   # Sunday
    assert cal[("USD", dt.date(2025, 3, 5))] == (dt.date(2025, 3, 3), Decimal("0.900000"))
    assert cal[("JPY", dt.date(2025, 3, 10))] == (dt.date(2025, 3, 3), Decimal("0.006200"))   # no look-back limit
    assert cal[("KWD", dt.date(2025, 3, 9))] == (None, None)                                   # before first fixing
    assert cal[("SEK", dt.date(2025, 3, 10))] == (None, None)                                  # never fixed
    assert cal[("EUR", dt.date(2025, 3, 4))] == (None, Decimal("1.000000"))
