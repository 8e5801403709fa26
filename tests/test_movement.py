"""Restated months, segments over time, rollups, quarantine and rule changes; all rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest

from conftest import data
from feed_builder import T, utc, write_feed
from feedmart import jobs
from feedmart.operators.parity import diff_summary
from feedmart.plans import movement, rollups, rule_changes
from feedmart.plans.marts import build_marts
from feedmart.plans.staging import FeedResolver
from feedmart.sources.feed import load_feed
from helpers import spark_bag

TABLES = {
    "customer_versions": [
        (1, "a@x.test", "standard", "EU", utc(2025, 3, 2), None), (1, "a@x.test", "vip", "EU", utc(2025, 4, 1), None),
        (1, "a@x.test", "vip", "EU", utc(2025, 4, 1), None), (1, "b@x.test", "enterprise", "EU", utc(2025, 4, 1), None),
        (2, "A@x.test", "enterprise", "US", utc(2025, 1, 1), None), (3, "c@x.test", "standard", "US", utc(2025, 1, 1), None)],
    "customer_status_events": [(3, "deleted", utc(2025, 5, 1))],
    "shop_orders": [
        (10, 1, None, utc(2025, 3, 1, 12)),             # before the first profile version
        (11, 2, None, utc(2025, 3, 31, 21, 59)),        # last minute of March in Berlin; merged into account 1
        (12, 1, None, utc(2025, 4, 1)),                 # a version starts in this instant
        (13, 3, None, utc(2025, 4, 2)), (14, None, None, utc(2026, 1, 31, 22)),
        (15, 1, None, T)],
    "order_lines": [
        (100, 10, "SKU-1", 1, 1000, 0, "EUR", utc(2025, 3, 1, 12)),
        (101, 10, "SKU-1", 1, 500, 0, "EUR", utc(2025, 3, 31, 22)),   # exactly at the close of March
        (102, 12, "SKU-2", 1, 5000, 0, "EUR", utc(2025, 4, 1)), (103, 12, "SKU-2", 1, 0, 700, "EUR", utc(2025, 4, 1)),
        (104, 13, "SKU-9", 1, 5, 0, "USD", utc(2025, 4, 2)),          # 0.0465 EUR
        (105, 15, "SKU-1", 1, 100, 0, "EUR", utc(2025, 4, 2))],
    "payment_events": [
        (200, 10, "capture", 900, "EUR", utc(2025, 3, 2), utc(2025, 3, 31, 21, 59)),
        (201, 10, "refund", 300, "EUR", utc(2025, 3, 2), utc(2025, 6, 1)),
        (202, 12, "chargeback", 300, "EUR", utc(2025, 4, 2), utc(2025, 4, 2)),
        (203, 13, "refund", 100, "EUR", utc(2025, 4, 2), utc(2025, 7, 1))],
    "order_lifecycle_events": [
        (300, 11, "cancelled", utc(2025, 4, 1)), (301, 11, "fulfilled", utc(2025, 4, 2)),
        (302, 13, "cancelled", utc(2025, 4, 3))],
    "order_promo_applications": [
        (12, 1, "GONE", utc(2025, 4, 1), utc(2025, 4, 2)), (12, 2, "EARLY", utc(2025, 4, 1), None),
        (12, 2, "LATE", utc(2025, 4, 1, 1), None), (10, 1, "PROMO-SAVE5", utc(2025, 4, 1), None)],
    "shipments": [],
}


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    return write_feed(spark, str(tmp_path_factory.mktemp("feed")), TABLES)


def test_months_are_restated_by_what_came_after_their_close(spark, feed_dir):
    rows = {r.month: tuple(r)[1:] for r in jobs.month_close_restatement(spark, feed_dir).collect()}
    money = lambda *values: tuple(map(D, values))
    assert rows == {
        dt.date(2025, 3, 1): (2, *money("10.00", "15.00", "9.00", "9.00", "0.00", "3.00")),
        dt.date(2025, 4, 1): (2, *money("43.05", "43.05", "0.00", "0.00", "0.00", "1.00")),
        dt.date(2026, 1, 1): (1, *money("0.00", "0.00", "0.00", "0.00", "0.00", "0.00"))}  # closes exactly at the cutoff


@pytest.mark.parametrize("heavy", [None, [1]])
def test_segments_then_and_now(spark, feed_dir, heavy):
    found = movement.revenue_by_segment_then_and_now(FeedResolver(load_feed(spark, feed_dir)), heavy)
    assert {tuple(r) for r in found.collect()} == {
        ("UNKNOWN", "vip", 1, D("15.00")), ("standard", "vip", 1, D("0.00")), ("vip", "vip", 1, D("43.00")),
        ("standard", "UNKNOWN", 1, D("0.05")), ("UNKNOWN", "UNKNOWN", 1, D("0.00"))}


def test_heavy_keys_are_found_by_share(spark):
    from feedmart.operators.skew import heavy_keys
    rows = spark.range(1000).selectExpr("if(id < 300, 7, id) as k")
    assert heavy_keys(rows, "k", share=0.1, least=100) == [7]
    assert heavy_keys(rows, "k") == []


def test_days_merge_into_periods_in_any_order(spark, workdir):
    schema = "mart string, day date, currency string, order_count bigint, gross_revenue_eur decimal(18,2), " \
             "net_revenue_eur decimal(18,2), revenue_eur decimal(18,2), captured_eur decimal(18,2), refunded_eur decimal(18,2)"
    day = lambda m, d, captured, refunded: ("mart_refund_rate", dt.date(2025, m, d), "ALL", None, None, None, None,
                                            captured and D(captured), refunded and D(refunded))
    days = [day(3, 31, "3.00", "1.00"), day(4, 1, "0.00", "1.00"), day(4, 6, None, None), day(4, 7, "0.00", "5.00")]
    for part in (days[2:], days[:2], [day(4, 6, "5.00", "0.00")]):  # the last one replaces its day
        rollups.store_days(spark.createDataFrame(part, schema), workdir)
    rows = rollups.merged_periods(spark.read.schema(schema).parquet(workdir)).collect()
    assert {(r.grain, str(r.period_start), r.captured_eur, r.refunded_eur, r.refund_rate) for r in rows} == {
        ("week", "2025-03-31", D("8.00"), D("2.00"), D("0.2500")), ("week", "2025-04-07", D("0.00"), D("5.00"), None),
        ("month", "2025-03-01", D("3.00"), D("1.00"), D("0.3333")), ("month", "2025-04-01", D("5.00"), D("6.00"), D("1.2000"))}


def test_rollups_cover_all_days(spark):
    folder = data("sf0.001")
    rows = jobs.mart_rollup_by_week(spark, folder).where("mart = 'mart_daily_revenue'").groupBy("grain").agg(
        {"order_count": "sum", "net_revenue_eur": "sum"}).collect()
    total = jobs.mart_daily_revenue(spark, folder).agg({"order_count": "sum", "net_revenue_eur": "sum"}).first()
    assert len(rows) == 2 and all(tuple(r)[1:] == tuple(total) for r in rows)


def test_broken_rows_are_set_aside_with_their_rules(spark, workdir):
    line = (1, 10, "SKU-1", 1, 100, 0, "EUR", T)
    folder = write_feed(spark, f"{workdir}/feed", {
        "shop_orders": [(10, None, None, T), (10, None, None, T), (11, 1, None, T), (11, 2, None, T)],
        "order_lines": [line, line, line, (2, 12, "SKU-1", 1, 100, 0, "eur", T), (3, 11, None, 1, 100, 0, "EUR", T),
                        (None, 10, "SKU-1", 1, 100, 0, "EUR", T), (None, 11, "SKU-1", 1, 100, 0, "EUR", T)],
        "payment_events": [(5, 10, "Refund", 1, "EUR", T, T), (5, 10, "refund", 1, "EUR", T, T)]})
    for _ in range(2):  # a rerun replaces earlier output
        rows = {r.table_name: tuple(r)[1:] for r in jobs.feed_load_with_quarantine(spark, folder, f"{workdir}/out").collect()}
        assert len(rows) == 11
        assert rows["shop_orders"] == (4, 1, 2, 1) and rows["order_lines"] == (7, 2, 4, 1)
        assert rows["payment_events"] == (2, 0, 2, 0) and rows["shipments"] == (0, 0, 0, 0)
        assert rows["fx_daily"] == (6, 1, 0, 5)
    read = lambda part, name: spark.read.parquet(f"{workdir}/out/{part}/{name}.parquet")
    assert [tuple(r)[:2] for r in read("loaded", "order_lines").collect()] == [(1, 10)]
    assert sorted((str(r.order_line_id), r.order_id, r.broken_rules) for r in read("quarantine", "order_lines").collect()) == [
        ("2", 12, ["reference:currency", "reference:order_id"]), ("3", 11, ["not_null:sku"]),
        ("None", 10, ["not_null:order_line_id"]), ("None", 11, ["not_null:order_line_id"])]
    assert {tuple(r.broken_rules) for r in read("quarantine", "payment_events").collect()} == {
        ("enum:kind", "key:payment_id"), ("key:payment_id",)}


def test_marts_from_a_legacy_database(spark, workdir):
    import duckdb
    rows = {r.mart: (r.row_count, r.total_eur) for r in
            jobs.build_marts_from_legacy_extract(spark, data("sf0.001"), f"{workdir}/marts").collect()}
    assert len(rows) == 15 and rows["mart_shipping_lead_times"][1] is None
    orders = f"'{data('sf0.001')}/legacy_orders.parquet'"
    one = lambda sql: duckdb.sql(sql).fetchall()[0]
    assert rows["mart_order_status_distribution"] == one(f"select count(distinct status), sum(total_eur) from {orders}")
    assert rows["mart_promo_performance"] == one(f"""
        with codes as (select distinct p.promo_code from (select unnest(promo_applications) p from {orders})
                       where p.promo_code is not null)
        select count(*), sum(coalesce(won, 0)) from codes left join
        (select promo_id, sum(total_eur) won from {orders} group by 1) on promo_id = promo_code""")
    with pytest.raises(FileNotFoundError):
        jobs.build_marts_from_legacy_extract(spark, f"{workdir}/marts")


def test_each_broken_rule_changes_what_it_says(spark, feed_dir):
    known = rule_changes.Ingredients(load_feed(spark, feed_dir))
    orders = lambda change: {r.order_id: r for r in known.orders(change).collect()}
    default = orders(rule_changes.DEFAULT)
    changed = {}
    for name, change in rule_changes.CHANGES.items():
        found = orders(change)
        changed[name] = {(i, c): row[c] for i, row in found.items() for c in row.asDict()
                         if i not in default or row[c] != default[i][c]}
        reached = {f"orders.{c}" for _, c in changed[name]}
        assert reached <= change.reaches, name
    assert {i for i, _ in changed["at_cutoff"]} == {15}
    assert changed["utc_clock"][12, "placed_at"] == dt.datetime(2025, 4, 1)
    assert changed["no_negatives"] == {(12, "total_eur"): D("50.00")}
    assert changed["removed_promos"] == {(12, "promo_id"): "GONE"}
    assert changed["late_promo"] == {(12, "promo_id"): "LATE"}
    assert changed["no_minimum"] == {(10, "promo_id"): "PROMO-SAVE5"}
    assert changed["no_cascade"] == {} and default[13].status == "partially_refunded"
    assert changed["shipped_first"] == {(11, "status"): "shipped"}
    assert changed["cancelled_first"] == {(13, "status"): "cancelled"}
    assert changed["no_merge"] == {(11, "customer_id"): 2}


def test_changes_agree_with_builds_under_other_policies(spark):
    feed = load_feed(spark, data("odd"))
    known = rule_changes.Ingredients(feed)
    policies = {"default": {}, "half_up": {"money_rounding": "half_up"}, "no_fixing_hour": {"fixing_hour": 0}}
    for name, policy in policies.items():
        change = rule_changes.CHANGES.get(name, rule_changes.DEFAULT)
        want = build_marts(FeedResolver(feed.with_policy(feed.policy.with_changes(**policy))).staging().shared())
        for found in (build_marts(known.staging(change)), build_marts(known.summed(change))):
            for mart in want:
                row = diff_summary(mart, want[mart], found[mart]).first()
                assert (row.only_a, row.only_b) == (0, 0), (name, mart)


def test_marts_are_skipped_only_where_a_change_cannot_reach_them(spark):
    feed = load_feed(spark, data("sf0.001"))
    known = rule_changes.Ingredients(feed)
    default = known.staging(rule_changes.DEFAULT)
    for name in ("no_merge", "removed_promos", "line_time"):
        change = rule_changes.CHANGES[name]
        for mart, build in rule_changes.MARTS.items():
            if not change.reaches & rule_changes.parts_read(build, default):
                assert spark_bag(build(default, 0)) == spark_bag(build(known.staging(change), 0)), (name, mart)
