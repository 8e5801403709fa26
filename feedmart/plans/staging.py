"""Staging: the feed resolved as of the cutoff into nine reporting tables.

``Staging`` is the contract every model and mart reads. It can be produced
directly from the feed (:class:`FeedResolver`) or from a legacy extract
(``plans.snapshot``); the marts cannot tell the difference.

:class:`FeedResolver` builds each piece lazily and at most once per resolver,
so a query that needs only payments plans only payments.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.clock import fx_date, local_wall, utc_wall
from feedmart.functions.money import minor_to_eur
from feedmart.operators import identity, orders as ops
from feedmart.operators.fx import RateLookup, rate_calendar, rate_lookup
from feedmart.sources.feed import Feed
from feedmart.sources.schemas import MONEY
from feedmart.sources.sinks import written_once


ORDER_COLUMNS = ("order_id", "customer_id", "channel", "placed_at", "placed_at_utc", "total_eur", "status",
                 "promo_id")


@dataclass(frozen=True)
class Staging:
    """The nine staging tables. Wall-clock columns are local ``timestamp_ntz``."""

    customers: DataFrame           # customer_id, email, segment, region, last_login_ip
    orders: DataFrame              # order_id, customer_id, channel, placed_at, placed_at_utc, total_eur, status, promo_id
    order_lines: DataFrame         # order_line_id, order_id, sku, quantity, unit_price_minor, discount_minor, currency, net_eur
    payments: DataFrame            # payment_id, order_id, kind, amount_minor, currency, amount_eur, occurred_at, committed_at
    order_lifecycle: DataFrame     # event_id, order_id, state, changed_at
    promo_applications: DataFrame  # order_id, seq, promo_code, applied_at, removed_at
    shipments: DataFrame           # order_id, shipped_at
    products: DataFrame            # sku, name, category
    fx_rates: DataFrame            # date, currency, rate_to_eur
    # Cheaper ways to parts of the tables above, where the source has them.
    order_view: Callable[..., DataFrame] | None = None
    dated_lines: DataFrame | None = None
    customer_totals: DataFrame | None = None  # see plans.models.customer_totals
    order_sums: DataFrame | None = None       # see plans.models.order_sums

    def orders_with(self, *columns: str) -> DataFrame:
        """``order_id`` and the named columns of every order.

        A report that needs only an order's day then derives neither its
        customer nor its status.
        """
        return (self.order_view or self.orders.select)("order_id", *columns)

    def order_days(self) -> DataFrame:
        """order_id and the local ``day`` on which each order was placed."""
        return self.orders_with("placed_at").select("order_id", F.col("placed_at").cast("date").alias("day"))

    def lines_by_day(self) -> DataFrame:
        """The lines of visible orders with the order's ``day``."""
        if self.dated_lines is not None:
            return self.dated_lines
        return self.order_lines.join(self.order_days(), "order_id", "inner")

    def shared(self) -> "Staging":
        """The same staging with the tables that many marts read written once, for a build of several marts."""
        names = ("customers", "orders", "order_lines", "payments")
        with ThreadPoolExecutor(len(names)) as pool:
            tables = dict(zip(names, pool.map(lambda n: written_once(getattr(self, n), n), names)))
        return replace(self, order_view=None, dated_lines=None, **tables)


class FeedResolver:
    """Resolves one feed at its cutoff. Each property is planned once."""

    def __init__(self, feed: Feed):
        self.feed = feed
        self.policy = feed.policy
        self.T = feed.T

    # -- clocks -----------------------------------------------------------
    def local(self, col):
        return local_wall(col, self.policy.zone)

    def fx_day(self, instant_col):
        return fx_date(self.local(instant_col), self.policy.fixing_hour)

    # -- lookup data ---------------------------------------------------
    @cached_property
    def rates(self) -> RateLookup:
        return rate_lookup(self.feed["fx_daily"], self.feed["currencies"], self.policy.base_currency)

    @cached_property
    def fx_rate_calendar(self) -> DataFrame:
        return rate_calendar(self.feed["fx_daily"], self.feed["currencies"],
                             self.policy.base_currency, self.rates.bounds)

    # -- facts ------------------------------------------------------------
    @cached_property
    def lines_rated(self) -> DataFrame:
        """Visible lines of known orders and currencies, valued at the order's fixing, with its commit, rate and exponent."""
        lines = self.feed["order_lines"].where(F.col("committed_at") < self.T)
        placed = self.feed["shop_orders"].select("order_id", F.col("committed_at").alias("__placed"))
        joined = lines.join(placed, "order_id", "inner")
        valued = self.rates.attach(joined, "currency", self.fx_day(F.col("__placed")))
        return valued.withColumn("net_eur", minor_to_eur(
            ops.line_value_minor(), F.col("exponent"), F.col("rate"), self.policy.money_rounding))

    @cached_property
    def lines_valued(self) -> DataFrame:
        """Visible lines of known orders and currencies with their value; commit instants kept."""
        return self.lines_rated.select(
            "order_line_id", "order_id", "sku", "quantity", "unit_price_minor", "discount_minor", "currency", "net_eur",
            "committed_at", "__placed")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.lines_valued.drop("committed_at", "__placed")

    @cached_property
    def dated_lines(self) -> DataFrame:
        """Lines of visible orders with the order's local ``day``, from the join that values them."""
        return (self.lines_valued.where(F.col("__placed") < self.T)
                .withColumn("day", self.local("__placed").cast("date")).drop("committed_at", "__placed"))

    @cached_property
    def payments_all(self) -> DataFrame:
        """Every visible payment, valued at its own commit's fixing; unknown currencies kept with NULLs."""
        pays = self.feed["payment_events"].where(F.col("committed_at") < self.T)
        valued = self.rates.attach(pays, "currency", self.fx_day(F.col("committed_at")), keep_unknown=True)
        return valued.select(
            "payment_id", "order_id", "kind", "amount_minor", "currency",
            minor_to_eur(F.col("amount_minor"), F.col("exponent"), F.col("rate"),
                         self.policy.money_rounding).alias("amount_eur"),
            "occurred_at", "committed_at", F.col("exponent").isNotNull().alias("known_currency"))

    @cached_property
    def payments(self) -> DataFrame:
        return self.payments_all.where("known_currency").select(
            "payment_id", "order_id", "kind", "amount_minor", "currency", "amount_eur",
            self.local("occurred_at").alias("occurred_at"), self.local("committed_at").alias("committed_at"))

    @cached_property
    def lifecycle_visible(self) -> DataFrame:
        return self.feed["order_lifecycle_events"].where(F.col("committed_at") < self.T)

    @cached_property
    def order_lifecycle(self) -> DataFrame:
        return self.lifecycle_visible.select("event_id", "order_id", "state",
                                             self.local("committed_at").alias("changed_at"))

    @cached_property
    def promo_applications(self) -> DataFrame:
        """Applications made before T; removals at or after T are masked as still in force."""
        promos = self.feed["order_promo_applications"].where(F.col("applied_at") < self.T)
        return promos.select(
            "order_id", "seq", "promo_code", self.local("applied_at").alias("applied_at"),
            F.when(F.col("removed_at") < self.T, self.local("removed_at")).alias("removed_at"))

    @cached_property
    def shipments_visible(self) -> DataFrame:
        """Committed shipments with cancellations at or after T masked (instants)."""
        return (self.feed["shipments"].where(F.col("committed_at") < self.T)
                .withColumn("cancelled_at", F.when(F.col("cancelled_at") < self.T, F.col("cancelled_at"))))

    @cached_property
    def shipments(self) -> DataFrame:
        """Earliest valid shipment per order."""
        return (self.shipments_visible.where(F.col("cancelled_at").isNull())
                .groupBy("order_id").agg(F.min("shipped_at").alias("__first"))
                .select("order_id", self.local("__first").alias("shipped_at")))

    @cached_property
    def products(self) -> DataFrame:
        return self.feed["products"].select("sku", "name", "category")

    @cached_property
    def fx_rates(self) -> DataFrame:
        return self.feed["fx_daily"].select(F.col("rate_date").alias("date"), "currency", "rate_to_eur")

    # -- identity ---------------------------------------------------------
    @cached_property
    def accounts(self) -> DataFrame:
        return identity.accounts(self.feed["customer_versions"], self.feed["customer_status_events"], self.T)

    @cached_property
    def canonical(self) -> DataFrame:
        return identity.canonical_accounts(self.accounts)

    @cached_property
    def merge_map(self) -> DataFrame:
        return identity.merge_map(self.accounts, self.canonical)

    @cached_property
    def customers(self) -> DataFrame:
        guest = self.feed.spark.range(1).select(
            F.lit(self.policy.guest_id).cast("bigint").alias("customer_id"), F.lit("guest").alias("email"),
            F.lit(None).cast("string").alias("segment"), F.lit(None).cast("string").alias("region"),
            F.lit(None).cast("string").alias("last_login_ip"))
        canon = self.canonical.select("customer_id", "email", "segment", "region",
                                      F.lit(None).cast("string").alias("last_login_ip"))
        return canon.unionByName(guest)

    # -- orders -----------------------------------------------------------
    @cached_property
    def visible_orders(self) -> DataFrame:
        return self.feed["shop_orders"].where(F.col("committed_at") < self.T)

    @cached_property
    def attribution(self) -> DataFrame:
        return identity.attribute_orders(self.visible_orders, self.merge_map, self.policy.guest_id,
                                         keep=("committed_at",))

    @cached_property
    def attribution_with_deletions(self) -> DataFrame:
        """``attribution`` with each order's ``deleted_after``, from the same join."""
        return identity.attribute_orders(self.visible_orders, self.merge_map, self.policy.guest_id,
                                         keep=("committed_at",), deletions=self.deletions)

    @cached_property
    def deletions(self) -> DataFrame:
        return ops.deletion_events(self.feed["customer_status_events"], self.T)

    def settled(self, orders: DataFrame) -> DataFrame:
        """``orders`` (visible ones) with their settlement, milestones, deletion cascade and status.

        Payments, lifecycle events and the account's first deletion after
        placement are aggregated per ``order_id`` and then left joined; the
        joins share one partitioning and add no further exchange. Orders that
        already know their ``deleted_after`` keep it.
        """
        pay = ops.payment_rollup(self.payments_all)
        life = ops.lifecycle_rollup(self.lifecycle_visible)
        if "deleted_after" not in orders.columns:
            dels = ops.first_deletion_after_placement(self.visible_orders, self.deletions).drop("customer_id")
            orders = orders.join(dels, "order_id", "left")
        return ops.with_status(orders.join(pay, "order_id", "left").join(life, "order_id", "left"))

    @cached_property
    def order_rollup(self) -> DataFrame:
        return self.settled(self.visible_orders)

    @cached_property
    def order_settlement(self) -> DataFrame:
        """Alias of the rollup without totals: settlement, milestones, cascade and status."""
        return self.order_rollup

    @cached_property
    def order_status(self) -> DataFrame:
        return self.order_rollup

    @cached_property
    def cascade(self) -> DataFrame:
        """Orders cancelled by their placing account's deletion: order_id, customer_id, cascade_at."""
        return self.order_rollup.where(F.col("cascade_at").isNotNull()).select("order_id", "customer_id", "cascade_at")

    @cached_property
    def order_totals(self) -> DataFrame:
        """Visible orders with their total (0.00 without lines)."""
        totals = ops.line_totals(self.order_lines)
        return (self.visible_orders.select("order_id").join(totals, "order_id", "left")
                .select("order_id", F.coalesce("lines_eur", ops.zero_money()).alias("total_eur")))

    @cached_property
    def winning_promo(self) -> DataFrame:
        return ops.winning_promo(self.promo_applications, self.order_totals,
                                 self.policy.threshold_prefix, self.policy.threshold_minimum)

    def with_state(self, orders: DataFrame, columns: Collection[str]) -> DataFrame:
        """``orders`` with those of ``status``, ``total_eur`` and ``promo_id`` that ``columns`` names.

        Every child table is joined at order grain, and only where it is needed.
        """
        out = self.settled(orders) if "status" in columns else orders
        if "total_eur" in columns or "promo_id" in columns:
            out = (out.join(ops.line_totals(self.order_lines), "order_id", "left")
                   .withColumn("total_eur", F.coalesce("lines_eur", ops.zero_money()).cast(MONEY)))
        if "promo_id" in columns:
            promos = ops.promo_candidates(self.promo_applications, self.policy.threshold_prefix)
            winner = ops.winning_promo_of(F.col("total_eur"), F.col("best_any"), F.col("best_plain"),
                                          self.policy.threshold_minimum)
            out = out.join(promos, "order_id", "left").withColumn("promo_id", winner.promo_code)
        return out

    def orders_with(self, *columns: str) -> DataFrame:
        """The named columns of the visible orders (see ``ORDER_COLUMNS``), deriving only these."""
        placed = (self.visible_orders if "customer_id" not in columns
                  else self.attribution_with_deletions if "status" in columns else self.attribution)
        derived = {"channel": F.lit(None).cast("string"), "placed_at": self.local("committed_at"),
                   "placed_at_utc": utc_wall("committed_at")}
        return self.with_state(placed, columns).select(*(derived.get(c, F.col(c)).alias(c) for c in columns))

    @cached_property
    def orders(self) -> DataFrame:
        return self.orders_with(*ORDER_COLUMNS)

    # -- operational snapshot views (used by the snapshot build and the audits)
    @cached_property
    def op_orders(self) -> DataFrame:
        from feedmart.plans.snapshot import op_orders
        return op_orders(self)

    @cached_property
    def op_customers(self) -> DataFrame:
        from feedmart.plans.snapshot import op_customers
        return op_customers(self)

    def staging(self) -> Staging:
        return Staging(
            customers=self.customers, orders=self.orders, order_lines=self.order_lines,
            payments=self.payments, order_lifecycle=self.order_lifecycle,
            promo_applications=self.promo_applications, shipments=self.shipments,
            products=self.products, fx_rates=self.fx_rates,
            order_view=self.orders_with, dated_lines=self.dated_lines)

    def with_stored_lines(self) -> "FeedResolver":
        """This resolver with its lines valued and written once, in the columns that order totals and marts read."""
        out = copy(self)
        out.order_lines = written_once(self.order_lines.select("order_id", "sku", "quantity", "currency", "net_eur"), "order_lines")
        return out
