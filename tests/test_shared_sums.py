"""Builds of all marts read lines, payments and catalogues no more often than they must."""

from conftest import data
from feedmart.plans import models, windows
from feedmart.plans.campaigns import discount_volume
from feedmart.plans.marts import MARTS
from feedmart.plans.staging import FeedResolver
from feedmart.sources.feed import load_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_marts_by_day_and_customer_read_stored_sums(spark):
    staging = models.summed(FeedResolver(load_feed(spark, data("sf0.001"))).with_stored_lines().staging())
    for name in ("mart_daily_revenue", "mart_revenue_by_day_currency", "mart_refund_rate", "mart_customer_segment_revenue",
                 "mart_shipping_lead_times", "mart_revenue_by_region"):
        plan = _plan(MARTS[name](staging, 0))
        assert not any(column in plan for column in ("quantity#", "amount_minor#", "shipment_id#", "order_line_id#")), name


def test_rows_are_copied_to_windows_after_their_orders_are_known(spark):
    feed = load_feed(spark, data("sf0.001"))
    plan = _plan(windows.window_tables(feed, {"2025-04-25": 1_745_532_000_000_000, "2025-05-20": 1_747_692_000_000_000})["order_lines"])
    assert "Generate explode" in plan and plan.index("Generate explode") < plan.index("Join")


def test_a_small_catalogue_goes_to_every_task(spark):
    plan = _plan(discount_volume(FeedResolver(load_feed(spark, data("sf0.001")))))
    assert any("Join LeftOuter" in line and "sku#" in line and "rightHint=(strategy=broadcast)" in line
               for line in plan.splitlines())
