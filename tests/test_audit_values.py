"""Every audit, and the plain copies in the snapshot, on a small feed with known matches. All rows are made up."""

import datetime as dt
from decimal import Decimal as D

import pytest

from feed_builder import T, utc, write_feed
from feedmart import jobs

TABLES = {
    "customer_versions": [
        (1, "A@x.test", "vip", "EU", utc(2025, 1, 1), None), (2, "a@x.test", "vip", "EU", utc(2025, 1, 1), None),
        (3, "c@x.test", "vip", "EU", utc(2025, 1, 1), None), (2, "new@x.test", "standard", "US", T, None)],
    "customer_status_events": [(1, "deleted", utc(2025, 5, 1)), (3, "deleted", utc(2025, 5, 1)), (3, "restored", T)],
    "shop_orders": [
        (10, 1, None, utc(2025, 4, 1, 10)), (11, 3, None, utc(2025, 4, 1, 10)), (12, None, "C@x.test", utc(2025, 4, 5, 9)),
        (13, 2, None, utc(2025, 3, 5)), (14, 2, None, utc(2025, 3, 28))],
    "order_lines": [(500, 10, "SKU-1", 1, 100, 0, "EUR", utc(2025, 4, 1, 14)),
                    (501, 12, "SKU-2", 1, 100, 300, "EUR", utc(2025, 4, 5, 10))],
    "payment_events": [
        (200, 11, "capture", 100, "USD", utc(2025, 6, 1), utc(2025, 6, 1, 15)),
        (201, 13, "capture", 1000, "USD", utc(2025, 3, 11), utc(2025, 3, 11, 12)),      # 9.30 EUR
        (202, 13, "refund", 500, "USD", utc(2025, 3, 6), utc(2025, 3, 6, 10)),           # 4.50 EUR
        (203, 13, "refund", 500, "USD", utc(2025, 3, 6), utc(2025, 3, 6, 10)),
        (206, 14, "chargeback", 1, "USD", utc(2025, 4, 18), utc(2025, 4, 18, 18))],
    "order_lifecycle_events": [
        (300, 13, "cancelled", utc(2025, 4, 1)), (301, 14, "cancelled", utc(2025, 4, 1)),
        (302, 14, "fulfilled", utc(2025, 4, 2)), (303, 14, "fulfilled", T)],
    "order_promo_applications": [
        (14, 1, "PROMO-SAVE5", utc(2025, 4, 1), T), (14, 2, "X", utc(2025, 4, 1), None),
        (13, 1, "PROMO-SAVE9", utc(2025, 4, 1), None),
        (12, 3, "A", utc(2025, 4, 5), None), (12, 3, "B", utc(2025, 4, 5), None)],
    "shipments": [(400, 14, utc(2025, 4, 2), T, utc(2025, 4, 2)), (401, 14, utc(2025, 4, 3), utc(2025, 4, 4), utc(2025, 4, 3))],
}
MATCHES = {
    "audit_multi_refund": {(13, 2)},
    "audit_version_at_cutoff": {(2, "new@x.test", "standard", "US")},
    "audit_restore_at_cutoff": {(3,)},
    "audit_deleted_group_root": {("a@x.test", 1)},
    "audit_guest_email_case": {(12, 3, "C@x.test", "c@x.test")},
    "audit_holiday_payment": {(206, dt.date(2025, 4, 18))},
    "audit_before_fixing": {(201,), (202,), (203,)},
    "audit_deleted_account_cancelled": {(10, 1), (11, 3)},
    "audit_tail_promo_removal": {(14, 1, "PROMO-SAVE5")},
    "audit_tail_shipment_cancel": {(400, 14)},
    "audit_line_straddles_fixing": {(500, 10)},
    "audit_capture_on_cancelled": {(11, 200)},
    "audit_refund_fx_drift": {(13, 1000, 1000)},
    "audit_deletion_isolation": {(10, 2)},
    "audit_guest_matches_deleted": {(12,)},
    "audit_shadowed_promo": {(14, "PROMO-SAVE5")},
    "audit_tail_fulfilment": {(14,)},
    "audit_negative_line": {(501, D("-2.00"))},
    "audit_promo_below_threshold": {(13, 1, "PROMO-SAVE9")},
    "audit_fulfilled_yet_cancelled": {(14, 302)},
    "audit_refund_over_cancel": {(13, 300)},
    "audit_promo_seq_tie": {(12, 3, 2)},
}


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    return write_feed(spark, str(tmp_path_factory.mktemp("feed")), TABLES)


def by_named_columns(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


@pytest.mark.parametrize("name", MATCHES)
def test_audit_finds_exactly_its_cases(spark, feed_dir, name):
    rows = [tuple(r) for r in getattr(jobs, name)(spark, feed_dir).collect()]
    assert len(rows) == len(MATCHES[name]) and set(rows) == MATCHES[name]


def test_snapshot_copies(spark, feed_dir):
    at = dt.datetime
    assert by_named_columns(jobs.op_order_lines(spark, feed_dir), "id", "order_id", "sku", "quantity", "unit_price_minor",
                            "discount_minor", "currency", "net_eur") == [
        (500, 10, "SKU-1", 1, 100, 0, "EUR", D("1.00")), (501, 12, "SKU-2", 1, 100, 300, "EUR", D("-2.00"))]
    assert by_named_columns(jobs.op_order_lifecycle(spark, feed_dir), "id", "order_id", "state", "changed_at") == [
        (300, 13, "cancelled", at(2025, 4, 1, 2)), (301, 14, "cancelled", at(2025, 4, 1, 2)),
        (302, 14, "fulfilled", at(2025, 4, 2, 2))]
    assert by_named_columns(jobs.op_promo_applications(spark, feed_dir).where("order_id = 14"), "seq", "promo_code",
                            "applied_at", "removed_at") == [
        (1, "PROMO-SAVE5", at(2025, 4, 1, 2), None), (2, "X", at(2025, 4, 1, 2), None)]
    assert by_named_columns(jobs.op_products(spark, feed_dir), "sku", "name", "category") == [
        ("SKU-1", "Gift card", "gift cards"), ("SKU-2", "Shoe", "footwear")]
    for rates in (jobs.stg_fx_rates(spark, feed_dir), jobs.op_fx_rates(spark, feed_dir)):
        assert by_named_columns(rates.where("currency != 'USD'"), "date", "currency", "rate_to_eur") == [
            (dt.date(2025, 3, 10), "KWD", D("3.050000")), (dt.date(2025, 3, 3), "JPY", D("0.006200"))]
        assert rates.count() == 6  # copies of a fixing are kept
