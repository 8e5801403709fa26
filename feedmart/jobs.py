"""Entry points: one function per job, each taking ``(spark, folder)``.

``folder`` holds the feed tables as ``<name>.parquet``. Every job reads the
feed with its declared schemas, resolves it at the cutoff in
``extract_meta`` and returns a lazy DataFrame (jobs that must write, such as
the end-to-end builds, write first and return a summary of what they wrote).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.plans import marts as M
from feedmart.plans import models as I
from feedmart.plans.staging import FeedResolver
from feedmart.sources.feed import load_feed


def _resolver(spark: SparkSession, folder: str) -> FeedResolver:
    return FeedResolver(load_feed(spark, folder))


def _staging(spark: SparkSession, folder: str):
    r = _resolver(spark, folder)
    return r.staging(), r.policy.guest_id


# -- staging ---------------------------------------------------------------
def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _resolver(spark, folder).customers


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _resolver(spark, folder).orders


def stg_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _resolver(spark, folder).order_lines


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _resolver(spark, folder).payments


def stg_order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return _resolver(spark, folder).order_lifecycle


def stg_promo_applications(spark: SparkSession, folder: str) -> DataFrame:
    return _resolver(spark, folder).promo_applications


def stg_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return _resolver(spark, folder).shipments


def account_merge_map(spark: SparkSession, folder: str) -> DataFrame:
    return _resolver(spark, folder).merge_map


def order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return _resolver(spark, folder).attribution.drop("committed_at")


def fx_rate_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return _resolver(spark, folder).fx_rate_calendar


def winning_promo(spark: SparkSession, folder: str) -> DataFrame:
    return _resolver(spark, folder).winning_promo


def deletion_cascade(spark: SparkSession, folder: str) -> DataFrame:
    return _resolver(spark, folder).cascade.select("order_id", "customer_id")


def order_milestones(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.functions.clock import utc_wall
    r = _resolver(spark, folder)
    return r.order_settlement.select(
        "order_id", utc_wall("first_capture_at").alias("first_capture_at"),
        utc_wall("first_fulfilled_at").alias("first_fulfilled_at"),
        utc_wall("first_cancelled_at").alias("first_cancelled_at"))


def order_status(spark: SparkSession, folder: str) -> DataFrame:
    return _resolver(spark, folder).order_status.select("order_id", "captured_eur", "refunded_eur", "status")


# -- models ----------------------------------------------------------------
def _model(fn):
    import inspect
    takes_guest = "guest_id" in inspect.signature(fn).parameters

    def job(spark: SparkSession, folder: str) -> DataFrame:
        s, guest = _staging(spark, folder)
        return fn(s, guest_id=guest) if takes_guest else fn(s)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


orders_enriched = _model(I.orders_enriched)
orders_by_segment = _model(I.orders_by_segment)
customer_spend_by_segment_region = _model(I.customer_spend_by_segment_region)
cohort_retention_by_month = _model(I.cohort_retention_by_month)
guest_order_classification = _model(I.guest_order_classification)
order_lifecycle_summary = _model(I.order_lifecycle_summary)
line_net_by_day = _model(I.line_net_by_day)
order_line_sku_summary = _model(I.order_line_sku_summary)
order_line_discounts = _model(I.order_line_discounts)
product_category_summary = _model(I.product_category_summary)
product_daily_sales = _model(I.product_daily_sales)
order_payment_flows = _model(I.order_payment_flows)
fx_exposure_by_day = _model(I.fx_exposure_by_day)
currency_daily_exposure = _model(I.currency_daily_exposure)
order_settlement_timing = _model(I.order_settlement_timing)
shipping_lead_time_by_order = _model(I.shipping_lead_time_by_order)

# -- marts -----------------------------------------------------------------
mart_daily_revenue = _model(M.mart_daily_revenue)
mart_revenue_by_day_currency = _model(M.mart_revenue_by_day_currency)
mart_revenue_by_region = _model(M.mart_revenue_by_region)
mart_customer_segment_revenue = _model(M.mart_customer_segment_revenue)
mart_customer_lifetime_value = _model(M.mart_customer_lifetime_value)
mart_customer_cohorts = _model(M.mart_customer_cohorts)
mart_first_order_analysis = _model(M.mart_first_order_analysis)
mart_guest_conversion = _model(M.mart_guest_conversion)
mart_duplicate_customers = _model(M.mart_duplicate_customers)
mart_order_status_distribution = _model(M.mart_order_status_distribution)
mart_product_performance = _model(M.mart_product_performance)
mart_promo_performance = _model(M.mart_promo_performance)
mart_refund_rate = _model(M.mart_refund_rate)
mart_fx_exposure = _model(M.mart_fx_exposure)
mart_shipping_lead_times = _model(M.mart_shipping_lead_times)

shipping_lead_time_percentiles = _model(I.shipping_lead_time_percentiles)
distinct_buyers_by_day_approx = _model(I.distinct_buyers_by_day_approx)


# -- operational snapshot and legacy extract -------------------------------
def op_customers(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans.snapshot import op_customers as build
    return build(_resolver(spark, folder))


def op_orders(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans.snapshot import op_orders as build
    return build(_resolver(spark, folder))


def op_shipments(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans.snapshot import op_shipments as build
    return build(_resolver(spark, folder))


def extract_customers(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans import snapshot
    r = _resolver(spark, folder)
    return snapshot.extract_customers(snapshot.op_customers(r), spark, r.policy.guest_id)


def extract_orders(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans import snapshot
    r = _resolver(spark, folder)
    return snapshot.extract_orders(snapshot.op_orders(r), snapshot.op_customers(r), r.policy.guest_id)


def extract_shipments(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans import snapshot
    return snapshot.extract_shipments(snapshot.op_shipments(_resolver(spark, folder)))


# -- history ---------------------------------------------------------------
def order_status_replay(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans.history import order_status_replay as build
    return build(_resolver(spark, folder))


def status_distribution_by_cutoff(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    from feedmart.plans.history import status_distribution_by_cutoff as build
    return build(_resolver(spark, folder), days)


# -- audits ----------------------------------------------------------------
def _audit(name):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        from feedmart.plans.audits import AUDITS
        return AUDITS[name](_resolver(spark, folder))
    job.__name__ = name
    return job


audit_multi_refund = _audit("audit_multi_refund")
audit_version_at_cutoff = _audit("audit_version_at_cutoff")
audit_restore_at_cutoff = _audit("audit_restore_at_cutoff")
audit_deleted_group_root = _audit("audit_deleted_group_root")
audit_guest_email_case = _audit("audit_guest_email_case")
audit_holiday_payment = _audit("audit_holiday_payment")
audit_before_fixing = _audit("audit_before_fixing")
audit_deleted_account_cancelled = _audit("audit_deleted_account_cancelled")
audit_tail_promo_removal = _audit("audit_tail_promo_removal")
audit_tail_shipment_cancel = _audit("audit_tail_shipment_cancel")
audit_line_straddles_fixing = _audit("audit_line_straddles_fixing")
audit_capture_on_cancelled = _audit("audit_capture_on_cancelled")
audit_refund_fx_drift = _audit("audit_refund_fx_drift")
audit_deletion_isolation = _audit("audit_deletion_isolation")
audit_guest_matches_deleted = _audit("audit_guest_matches_deleted")
audit_shadowed_promo = _audit("audit_shadowed_promo")
audit_tail_fulfilment = _audit("audit_tail_fulfilment")
audit_negative_line = _audit("audit_negative_line")
audit_promo_below_threshold = _audit("audit_promo_below_threshold")
audit_fulfilled_yet_cancelled = _audit("audit_fulfilled_yet_cancelled")
audit_refund_over_cancel = _audit("audit_refund_over_cancel")
audit_promo_seq_tie = _audit("audit_promo_seq_tie")


def edge_case_audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans.audits import audit_summary
    return audit_summary(_resolver(spark, folder))


# -- feed checks -----------------------------------------------------------
def feed_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans.feed_checks import feed_fingerprint as build
    return build(spark, folder)


def feed_contract_audit(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans.feed_checks import feed_contract_audit as build
    return build(spark, folder)


# -- builds that write -----------------------------------------------------
def _out(spark: SparkSession, folder: str, job: str, out: str | None) -> str:
    """The output folder: the given one, else a new one under the shared checkpoint folder.

    State is resumed only where the caller names its folder, so changed input,
    rules or code never meet the state of an earlier run by accident.
    """
    if out:
        return out
    from uuid import uuid4

    from feedmart.sources.sinks import work_folder
    return work_folder(spark, job, uuid4().hex)


def build_marts_from_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from feedmart.plans import builds
    return builds.build_marts_from_feed(load_feed(spark, folder), _out(spark, folder, "build_marts_from_feed", out))


def rebuild_operational_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from feedmart.plans import builds
    return builds.rebuild_operational_snapshot(
        load_feed(spark, folder), _out(spark, folder, "rebuild_operational_snapshot", out))


def build_marts_via_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from feedmart.plans import builds
    return builds.build_marts_via_snapshot(
        load_feed(spark, folder), _out(spark, folder, "build_marts_via_snapshot", out))


def derivation_parity_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from feedmart.plans import builds
    return builds.derivation_parity_report(
        load_feed(spark, folder), _out(spark, folder, "derivation_parity", out))


def derivation_row_diff(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from feedmart.plans import builds
    return builds.derivation_row_diff(load_feed(spark, folder), _out(spark, folder, "derivation_parity", out))


def rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans import builds
    return builds.rule_impact(load_feed(spark, folder))


def order_state_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    from feedmart.plans.upsert import order_state_upsert as build
    return build(load_feed(spark, folder), _out(spark, folder, "order_state_upsert", table))


def feed_stream_order_status(spark: SparkSession, folder: str, work: str | None = None,
                             files_per_batch: int = 100) -> DataFrame:
    from feedmart.streaming.jobs import feed_stream_order_status as build
    return build(spark, folder, _out(spark, folder, "feed_stream_order_status", work), files_per_batch)


def feed_stream_line_revenue_by_day(spark: SparkSession, folder: str, work: str | None = None,
                                    files_per_batch: int = 100) -> DataFrame:
    from feedmart.streaming.jobs import feed_stream_line_revenue_by_day as build
    return build(spark, folder, _out(spark, folder, "feed_stream_line_revenue_by_day", work), files_per_batch)


# -- reports beyond the marts ----------------------------------------------
def status_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans.history import status_transition_counts as build
    return build(_resolver(spark, folder))


def late_arriving_rows(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans.feed_tail import late_arriving_rows as build
    return build(load_feed(spark, folder))


# -- further intermediate models and staging projections --------------------
active_customers = _model(I.active_customers)
customer_order_summary = _model(I.customer_order_summary)
customer_recency_frequency = _model(I.customer_recency_frequency)
customer_first_order = _model(I.customer_first_order)
customer_cohort_assignment = _model(I.customer_cohort_assignment)
cohort_order_retention = _model(I.cohort_order_retention)
duplicate_account_clusters = _model(I.duplicate_account_clusters)
duplicate_order_mapping = _model(I.duplicate_order_mapping)
daily_order_aggregates = _model(I.daily_order_aggregates)
orders_by_region = _model(I.orders_by_region)
order_line_revenue = _model(I.order_line_revenue)
products_catalog = _model(I.products_catalog)
product_line_sales = _model(I.product_line_sales)
payment_captures = _model(I.payment_captures)
payment_refunds = _model(I.payment_refunds)
daily_payments = _model(I.daily_payments)
order_promos_effective = _model(I.order_promos_effective)
promo_performance_summary = _model(I.promo_performance_summary)
promo_discount_rollup = _model(I.promo_discount_rollup)
order_shipping_status = _model(I.order_shipping_status)
shipping_performance_summary = _model(I.shipping_performance_summary)


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    return _resolver(spark, folder).products


def stg_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    return _resolver(spark, folder).fx_rates


def _snapshot_table(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        from feedmart.plans.snapshot import rebuild_snapshot
        return rebuild_snapshot(_resolver(spark, folder))[name]
    job.__name__ = f"op_{name}"
    job.__doc__ = f"The operational snapshot's {name} table as of the cutoff."
    return job


op_order_lines = _snapshot_table("order_lines")
op_payments = _snapshot_table("payments")
op_order_lifecycle = _snapshot_table("order_lifecycle")
op_promo_applications = _snapshot_table("promo_applications")
op_products = _snapshot_table("products")
op_fx_rates = _snapshot_table("fx_rates")


# -- movement over time ------------------------------------------------------
def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans.movement import month_close_restatement as build
    return build(_resolver(spark, folder))


def revenue_by_segment_then_and_now(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans.movement import revenue_by_segment_then_and_now as build
    return build(_resolver(spark, folder))


def mart_rollup_by_week(spark: SparkSession, folder: str, days: str | None = None) -> DataFrame:
    from feedmart.plans.rollups import mart_rollup_by_week as build
    s, guest = _staging(spark, folder)
    return build(s, _out(spark, folder, "mart_days", days), guest)


def feed_load_with_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from feedmart.plans.quarantine import feed_load_with_quarantine as build
    return build(spark, folder, _out(spark, folder, "feed_load", out))


def build_marts_from_legacy_extract(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from feedmart.plans import builds
    return builds.build_marts_from_legacy_database(spark, folder, _out(spark, folder, "legacy_marts", out))


def parity_across_cutoffs(spark: SparkSession, folder: str, dates: tuple[str, ...] | None = None) -> DataFrame:
    from feedmart.plans import builds
    return builds.parity_across_cutoffs(load_feed(spark, folder), dates or builds.PARITY_DATES)


def rule_change_matrix(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans.rule_changes import rule_change_matrix as build
    return build(load_feed(spark, folder))


def feed_stream_marts(spark: SparkSession, folder: str, work: str | None = None, out: str | None = None,
                      lateness_days: int | None = None, files_per_batch: int = 100) -> DataFrame:
    from feedmart.streaming.marts import feed_stream_marts as build
    work = _out(spark, folder, "feed_stream_marts", work)
    return build(spark, folder, work, out or f"{work}/marts", lateness_days, files_per_batch)


def export_test_windows(spark: SparkSession, folder: str, out: str | None = None,
                        dates: tuple[str, ...] | None = None) -> DataFrame:
    from feedmart.plans import windows
    return windows.export_test_windows(load_feed(spark, folder), _out(spark, folder, "test_windows", out),
                                       dates or windows.PARITY_DATES)


# -- accounts, campaigns and the legacy database -------------------------------
def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans.accounts import linked_accounts as build
    return build(_resolver(spark, folder))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans.accounts import customer_history as build
    return build(_resolver(spark, folder))


def discount_volume(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans.campaigns import discount_volume as build
    return build(_resolver(spark, folder))


def repeat_purchase_velocity(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.plans.campaigns import repeat_purchase_velocity as build
    return build(*_staging(spark, folder))


def legacy_rule_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from feedmart.plans import legacy_rules
    from feedmart.sources.feed import load_tables
    from feedmart.sources.schemas import FEED_SCHEMAS, LEGACY_SCHEMAS
    rates = {name: FEED_SCHEMAS[name] for name in ("currencies", "fx_daily")}
    return legacy_rules.legacy_rule_audit(load_tables(spark, folder, {**LEGACY_SCHEMAS, **rates}),
                                          _out(spark, folder, "legacy_rule_audit", out))
