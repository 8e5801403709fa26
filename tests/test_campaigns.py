"""Discounts, repeat purchases, legacy rules and test windows; all rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest

from conftest import data
from feed_builder import BASE, T, utc, write_feed
from feedmart import jobs
from feedmart.plans.campaigns import discount_volume
from feedmart.plans.legacy_rules import legacy_rule_audit
from feedmart.plans.staging import FeedResolver
from feedmart.plans.windows import load_window
from feedmart.sources.feed import load_feed
from feedmart.sources.schemas import FEED_SCHEMAS, LEGACY_SCHEMAS
from helpers import spark_bag

TABLES = {
    "customer_versions": [(n, f"{n}@x.test", "vip", "EU", utc(2025, 1, 1), None) for n in (1, 2, 3, 4)],
    "shop_orders": [
        (10, 1, None, utc(2025, 3, 5, 22)), (11, 1, None, utc(2025, 3, 5, 23)),      # 5 and 6 March in Berlin
        (12, 2, None, utc(2025, 3, 5, 8)), (13, 2, None, utc(2025, 3, 5, 8)), (14, 2, None, utc(2025, 5, 1)),
        (15, 3, None, utc(2025, 3, 9)), (16, 3, None, utc(2025, 3, 19)),
        (17, 4, None, utc(2025, 4, 2)), (18, None, None, utc(2025, 4, 2)), (19, None, None, utc(2025, 4, 3)), (20, 4, None, T)],
    "order_lines": [
        (100, 10, "SKU-1", 2, 1000, 105, "EUR", utc(2025, 3, 5)), (101, 10, "SKU-1", 1, 500, 900, "EUR", utc(2025, 3, 5)),
        (102, 10, "SKU-2", 1, 1000, 50, "USD", utc(2025, 3, 5)),      # 0.45 and 8.55 EUR
        (103, 11, "sku-1", 3, 1000, 5, "USD", utc(2025, 3, 6)),       # 0.045 EUR: half to even
        (104, 12, "SKU-1", 1, 1000, 7, "SEK", utc(2025, 3, 6)),       # no rate
        (105, 13, "SKU-1", 1, 1000, 7, "XXX", utc(2025, 3, 6)),       # no such currency
        (106, 20, "SKU-1", 1, 1000, 7, "EUR", utc(2025, 3, 6))],      # the order comes at the cutoff
    "order_promo_applications": [(10, 1, "SPRING", utc(2025, 3, 6), None), (11, 1, "spring", utc(2025, 3, 6), None)],
}


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    return write_feed(spark, str(tmp_path_factory.mktemp("feed")), TABLES)


@pytest.mark.parametrize("heavy", [None, ["SKU-1", "sku-1"]])
def test_discounts_per_code_and_category(spark, feed_dir, heavy):
    found = discount_volume(FeedResolver(load_feed(spark, feed_dir)), heavy)
    assert {tuple(row) for row in found.collect()} == {
        ("SPRING", "gift cards", 1, 3, D("10.05"), D("14.95")), ("SPRING", "footwear", 1, 1, D("0.45"), D("8.55")),
        ("spring", None, 1, 3, D("0.04"), D("26.96")), (None, "gift cards", 1, 1, None, None)}


def test_revenue_beside_discounts_is_that_of_all_lines(spark):
    folder = data("sf0.001")
    total = lambda df: df.selectExpr("sum(net_eur)").first()[0]
    assert total(jobs.discount_volume(spark, folder)) == total(jobs.line_net_by_day(spark, folder).toDF("day", "net_eur", "n"))


def test_days_until_customers_buy_again(spark, feed_dir):
    found = {tuple(row) for row in jobs.repeat_purchase_velocity(spark, feed_dir).collect()}
    # Days to repeat in March: 1, 0 and 10.
    assert found == {(dt.date(2025, 3, 1), 3, 3, 1), (dt.date(2025, 4, 1), 1, 0, None)}


def test_repeat_cohorts_are_those_of_the_cohort_mart(spark):
    folder = data("odd")
    columns = ("cohort_month", "customer_count")
    assert spark_bag(jobs.repeat_purchase_velocity(spark, folder).select(*columns)) == spark_bag(
        jobs.mart_customer_cohorts(spark, folder).select(*columns))


def test_stored_legacy_values_are_held_against_the_rules(spark, workdir):
    morning, evening = dt.datetime(2025, 3, 10, 9), dt.datetime(2025, 3, 10, 16)
    code = lambda seq, name, at=morning, removed=None: (seq, name, at, removed)
    order = lambda id, total, status, promo, applied, at=morning: (id, 1, None, at, D(total), status, promo, None, applied)
    rows = {
        "legacy_orders": [
            order(1, "19.20", "refunded", "B", [code(None, "A"), code(2, "B"), code(1, "GONE", removed=evening), code(0, None)]),
            order(2, "9.30", "paid", "PROMO-SAVE5", [code(1, "PROMO-SAVE5")], evening),  # too small for the code
            order(3, "0.00", "partially_refunded", None, []), order(4, "40.00", "cancelled", "PROMO-SAVE5", [code(1, "PROMO-SAVE5")])],
        "legacy_order_lines": [
            (1, 1, "SKU-1", 1, 1000, 0, "USD", D("9.20")), (2, 1, "SKU-1", 1, 1000, 0, "EUR", D("10.00")),
            (3, 2, "SKU-1", 1, 1000, 0, "USD", D("9.20")),   # from 16:00 on the new rate holds: 9.30
            (4, 99, "SKU-1", 1, 1000, 0, "EUR", D("10.00")), (5, 4, "SKU-1", 1, 4000, 0, "XXX", D("40.00"))],
        "legacy_payments": [
            (1, 1, "capture", 1920, "EUR", D("19.20"), morning, morning), (2, 1, "refund", 1920, "EUR", D("19.20"), morning, morning),
            (3, 4, "capture", 4000, "EUR", D("40.00"), morning, morning), (4, 4, "refund", 100, "EUR", D("1.01"), morning, morning)]}
    tables = {name: spark.createDataFrame(found, LEGACY_SCHEMAS[name]) for name, found in rows.items()}
    tables |= {name: spark.createDataFrame(BASE[name], FEED_SCHEMAS[name]) for name in ("currencies", "fx_daily")}
    assert {tuple(row) for row in legacy_rule_audit(tables, workdir).collect()} == {
        ("line_value", "USD", 2, 0, 1, D("-0.10")), ("line_value", "EUR", 1, 1, 0, D("0.00")), ("line_value", "XXX", 0, 1, 0, D("0.00")),
        ("payment_value", "EUR", 4, 0, 1, D("0.01")), ("order_total", "ALL", 4, 0, 1, D("0.10")),
        ("order_promo", "ALL", 4, 0, 1, None), ("order_refund", "ALL", 4, 0, 2, None)}
    assert {tuple(row) for row in spark.read.parquet(f"{workdir}/broken_rows.parquet").collect()} == {
        ("line_value", 3, "9.20", "9.30"), ("payment_value", 4, "1.01", "1.00"), ("order_total", 2, "9.30", "9.20"),
        ("order_promo", 2, "PROMO-SAVE5", None), ("order_refund", 3, "partially_refunded", None),
        ("order_refund", 4, None, "partially_refunded")}


def test_a_window_resolves_its_orders_as_the_whole_feed_does(spark, workdir):
    feed, date = load_feed(spark, data("sf0.001")), "2025-07-01"
    found = {row.table_name: row for row in jobs.export_test_windows(spark, data("sf0.001"), workdir, (date,)).collect()}
    window = load_window(spark, workdir, date)
    assert len(found) == 27 and found["shop_orders"].row_count == window["shop_orders"].count() > 0
    assert found["order_lines"].total_eur is None and found["mart_daily_revenue"].total_eur > 0
    held = window["shop_orders"].select("order_id")
    whole = FeedResolver(feed.at(window.as_of_micros)).orders.join(held, "order_id", "left_semi")
    assert spark_bag(FeedResolver(window).orders) == spark_bag(whole)
    lines = spark.read.parquet(f"{workdir}/marts/{date}/mart_daily_revenue.parquet")
    assert lines.count() == found["mart_daily_revenue"].row_count


def test_windows_hold_orders_and_accounts_up_to_their_end(spark, workdir, tmp_path):
    cutoff = utc(2025, 4, 24, 22)  # 25 April in Berlin
    hours = lambda n: cutoff + dt.timedelta(hours=n)
    feed = write_feed(spark, str(tmp_path), {
        "customer_versions": [
            (1, "a@x.test", "vip", "EU", utc(2025, 1, 1), None), (2, "A@x.test", "vip", "EU", utc(2025, 1, 1), None),
            (2, "b@x.test", "vip", "EU", utc(2025, 1, 2), None), (3, "b@x.test", "vip", "EU", utc(2025, 1, 1), None),
            (4, "g@x.test", "vip", "EU", hours(5), None), (5, "a@x.test", "vip", "EU", hours(6), None)],
        "customer_status_events": [(2, "deleted", hours(5)), (2, "restored", hours(6)), (3, "deleted", hours(0))],
        "shop_orders": [(1, 1, None, hours(-1080)), (2, None, "G@x.test", hours(5)), (3, 3, None, hours(-1081)), (4, 3, None, hours(6))],
        "payment_events": [(1, 1, "capture", 1, "EUR", hours(0), hours(5)), (2, 1, "capture", 1, "EUR", hours(0), hours(6)),
                           (3, 3, "capture", 1, "EUR", hours(0), hours(0))]})
    jobs.export_test_windows(spark, feed, workdir, ("2025-04-25",))
    window = load_window(spark, workdir, "2025-04-25")
    ids = lambda name: sorted(row[0] for row in window[name].collect())
    # Account 3 shares an address with 2, but not with a buyer: one step only.
    assert ids("customer_versions") == [1, 2, 2, 4] and ids("customer_status_events") == [2]
    assert ids("shop_orders") == [1, 2] and ids("payment_events") == [1] and ids("shipments") == []
