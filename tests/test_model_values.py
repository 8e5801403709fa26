"""Models on the made-up scenario feed, with values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from feedmart import jobs
from test_scenarios import feed_dir  # the scenario feed, as a fixture

SAT, MON, MAY = dt.date(2025, 3, 8), dt.date(2025, 3, 10), dt.date(2025, 5, 1)
MARCH = dt.date(2025, 3, 1)


def eur(text: str) -> Decimal:
    return Decimal(text)


EXPECTED = {
    "active_customers": ("customer_id", {(1,), (4,), (5,), (6,)}),
    "customer_order_summary": ("customer_id order_count lifetime_spend_eur", {
        (1, 2, eur("62.74")), (3, 1, eur("20.00")), (4, 1, eur("0.00")), (5, 1, eur("0.00")), (6, 5, eur("60.00"))}),
    "stg_products": ("sku name category", {("SKU-1", "Gift card", "gift cards"), ("SKU-2", "Shoe", "footwear")}),
    "op_payments": ("id amount_eur", {
        (200, eur("50.00")), (201, eur("50.00")), (202, eur("1.00")), (203, eur("1.00")), (204, eur("1.00")),
        (205, eur("1.00")), (206, eur("1.00")), (207, eur("20.00"))}),
    "customer_first_order": ("customer_id order_id total_eur", {
        (1, 10, eur("22.74")), (3, 14, eur("20.00")), (4, 12, eur("0.00")), (5, 21, eur("0.00")),
        (6, 16, eur("50.00"))}),
    "customer_cohort_assignment": ("customer_id cohort_month", {
        (1, MARCH), (3, MAY), (4, MARCH), (5, MARCH), (6, MARCH)}),
    "cohort_order_retention": ("order_id cohort_month", {
        (10, MARCH), (11, MARCH), (12, MARCH), (14, MAY), (16, MARCH), (17, MARCH), (18, MARCH), (19, MARCH),
        (20, MARCH), (21, MARCH)}),
    "customer_recency_frequency": ("customer_id order_count lifetime_spend_eur", {
        (1, 2, eur("62.74")), (4, 1, eur("0.00")), (5, 1, eur("0.00")), (6, 5, eur("60.00"))}),
    "duplicate_account_clusters": ("cluster_key account_count lowest_id", {
        ("a@x.test", 1, 1), ("c@x.test", 1, 4), ("d@x.test", 1, 5), ("e@x.test", 1, 6)}),
    "duplicate_order_mapping": ("cluster_key", set()),
    "daily_order_aggregates": ("day order_count total_eur", {
        (SAT, 4, eur("62.74")), (MON, 6, eur("60.00")), (MAY, 1, eur("20.00"))}),
    "orders_by_region": ("order_id region", {
        (10, "EU"), (11, "EU"), (12, "EU"), (13, "UNKNOWN"), (14, "UNKNOWN"), (16, "EU"), (17, "EU"), (18, "EU"),
        (19, "EU"), (20, "EU"), (21, "US")}),
    "order_line_revenue": ("order_line_id day net_eur", {
        (100, SAT, eur("27.74")), (101, SAT, eur("-5.00")), (102, SAT, eur("40.00")), (104, SAT, None),
        (105, MAY, eur("20.00")), (107, MON, eur("50.00")), (108, MON, eur("10.00"))}),
    "product_line_sales": ("order_line_id name", {
        (100, "Gift card"), (101, None), (102, "Shoe"), (104, "Shoe"), (105, "Gift card"), (107, "Gift card"),
        (108, "Gift card")}),
    "products_catalog": ("sku name category", {("SKU-1", "Gift card", "gift cards"), ("SKU-2", "Shoe", "footwear")}),
    "payment_captures": ("payment_id day amount_eur", {
        (200, MON, eur("50.00")), (203, MON, eur("1.00")), (204, MON, eur("1.00")), (205, MON, eur("1.00")),
        (207, MAY, eur("20.00"))}),
    "payment_refunds": ("payment_id day amount_eur", {(201, MON, eur("50.00")), (202, MON, eur("1.00"))}),
    "daily_payments": ("day captured_eur refunded_eur", {
        (MON, eur("53.00"), eur("51.00")), (MAY, eur("20.00"), eur("0.00"))}),
    "order_promos_effective": ("order_id promo_code is_active", {
        (16, "PROMO-SAVE10", True), (16, "WELCOME5", True), (20, "PROMO-SAVE10", True), (20, "promo-save10", True),
        (19, "ZED", False), (19, "BETA", True), (19, "ALPHA", True)}),
    "promo_performance_summary": ("promo_code total_applications active_applications", {
        ("PROMO-SAVE10", 2, 2), ("WELCOME5", 1, 1), ("promo-save10", 1, 1), ("ZED", 1, 0), ("BETA", 1, 1),
        ("ALPHA", 1, 1)}),
    "promo_discount_rollup": ("promo_code order_count revenue_eur", {
        ("PROMO-SAVE10", 1, eur("50.00")), ("promo-save10", 1, eur("10.00")), ("ALPHA", 1, eur("0.00"))}),
    "order_shipping_status": ("order_id is_shipped", {
        (16, True), (19, True), *((n, False) for n in (10, 11, 12, 13, 14, 17, 18, 20, 21))}),
    "shipping_performance_summary": ("order_id segment lead_time_hours", {
        (10, "standard", None), (11, "standard", None), (12, "vip", None), (13, "UNKNOWN", None),
        (14, "UNKNOWN", None), (16, "enterprise", eur("39.00")), (17, "enterprise", None), (18, "enterprise", None),
        (19, "enterprise", eur("72.00")), (20, "enterprise", None), (21, "vip", None)}),
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_values(spark, feed_dir, name):
    columns, rows = EXPECTED[name]
    got = [tuple(r) for r in getattr(jobs, name)(spark, feed_dir).select(*columns.split()).collect()]
    assert len(got) == len(rows) and set(got) == rows
