"""Which marts depend on which business rule, found by breaking one rule at a time.

Everything the rules decide on is gathered once: lines and payments with their
value under each way of converting them, and orders with the sums, instants
and promo candidates that their status, total and promo follow from. A changed
rule is then another expression over these stored rows.

Each mart is asked which staging columns it reads, and is built again only for
changes that reach one of them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.clock import utc_wall
from feedmart.functions.money import minor_to_eur
from feedmart.operators import identity, orders as ops, parity
from feedmart.plans.marts import MART_NAMES, MARTS
from feedmart.plans.models import from_sums, totals_of
from feedmart.plans.staging import ORDER_COLUMNS, FeedResolver, Staging
from feedmart.sources.feed import Feed
from feedmart.sources.schemas import MONEY
from feedmart.sources.sinks import written_once

NO_MINIMUM = Decimal("-9999999999999999.99")


@dataclass(frozen=True)
class Change:
    """A broken rule: what it puts in the place of a default, and the staging columns it reaches."""

    reaches: frozenset[str]
    value: str = "default"                    # how lines and payments are valued
    total: str | None = None                  # which order total; by default that of ``value``
    promos: str = "default"                   # which promo candidates
    minimum: Decimal | None = None
    ranking: tuple[str, ...] = ops.STATUSES
    cascade: bool = True
    at_cutoff: bool = False
    utc_clock: bool = False
    customer: str = "customer_id"
    customers: str = "customers"
    shipments: str = "shipments"


def _reaches(*columns: str) -> frozenset[str]:
    return frozenset(columns)


_ORDERS = _reaches(*(f"orders.{c}" for c in (*ORDER_COLUMNS, "rows")))
_VALUES = _reaches("order_lines", "payments", "orders.total_eur", "orders.status", "orders.promo_id")
_R = ops.STATUSES
CHANGES: dict[str, Change] = {
    "at_cutoff": Change(_ORDERS, at_cutoff=True),
    "utc_clock": Change(_reaches("orders.placed_at"), utc_clock=True),
    "no_fixing_hour": Change(_VALUES, value="no_fixing_hour"),
    "half_up": Change(_VALUES, value="half_up"),
    "line_time": Change(_reaches("order_lines", "orders.total_eur", "orders.promo_id"), value="line_time"),
    "no_negatives": Change(_reaches("orders.total_eur", "orders.promo_id"), total="no_negatives"),
    "removed_promos": Change(_reaches("orders.promo_id"), promos="removed_promos"),
    "no_minimum": Change(_reaches("orders.promo_id"), minimum=NO_MINIMUM),
    "late_promo": Change(_reaches("orders.promo_id"), promos="late_promo"),
    "no_cascade": Change(_reaches("orders.status"), cascade=False),
    "shipped_first": Change(_reaches("orders.status"), ranking=(*_R[:2], _R[3], _R[2], *_R[4:])),
    "cancelled_first": Change(_reaches("orders.status"), ranking=(_R[0], _R[2], _R[1], *_R[3:])),
    "keep_deleted": Change(_reaches("customers"), customers="with_deleted"),
    "no_merge": Change(_reaches("orders.customer_id"), customer="unmerged_id"),
    "no_guest_match": Change(_reaches("orders.customer_id"), customer="unmatched_id"),
    "cancelled_shipments": Change(_reaches("shipments"), shipments="all_shipments"),
}
DEFAULT = Change(frozenset())


class Ingredients:
    """What the rules decide on, resolved from one feed and stored."""

    def __init__(self, feed: Feed):
        r = self.r = FeedResolver(feed)
        self.policy = r.policy
        self.lines, self.payments = self._stored(lines=self._lines(), payments=self._payments())
        with_deleted = identity.canonical_accounts(r.accounts.withColumn("is_deleted", F.lit(False)))
        guest = r.customers.where(F.col("customer_id") == self.policy.guest_id)
        all_shipments = (r.shipments_visible.groupBy("order_id").agg(F.min("shipped_at").alias("first"))
                         .select("order_id", r.local("first").alias("shipped_at")))
        shipments = dict(shipments=r.shipments, all_shipments=all_shipments)
        tables = dict(orders=self._orders(shipments), customers=r.customers, **shipments,
                      with_deleted=guest.unionByName(with_deleted.drop("email_key"), allowMissingColumns=True))
        self.tables = dict(zip(tables, self._stored(**tables)))

    @staticmethod
    def _stored(**tables: DataFrame) -> list[DataFrame]:
        with ThreadPoolExecutor(len(tables)) as pool:
            return list(pool.map(written_once, tables.values(), tables))

    def _valued(self, rows: DataFrame, amount: Column, instants: dict[str, Column], keep_unknown: bool) -> DataFrame:
        """``rows`` with a struct ``value`` of their EUR values: by default, rounded half up, and for other FX dates."""
        r, values = self.r, []
        for name, day in instants.items():
            rows = r.rates.attach(rows, "currency", day, keep_unknown).withColumnsRenamed(
                {"exponent": f"exponent_{name}", "rate": f"rate_{name}"})
            ways = {"default": self.policy.money_rounding, "half_up": "half_up"} if name == "default" else {
                name: self.policy.money_rounding}
            values += [minor_to_eur(amount, F.col(f"exponent_{name}"), F.col(f"rate_{name}"), mode).alias(way)
                       for way, mode in ways.items()]
        return rows.withColumn("value", F.struct(*values))

    def _lines(self) -> DataFrame:
        r = self.r
        placed = r.feed["shop_orders"].select("order_id", F.col("committed_at").alias("placed"))
        lines = r.feed["order_lines"].where(F.col("committed_at") < r.T).join(placed, "order_id")
        return self._valued(lines, ops.line_value_minor(), {
            "default": r.fx_day(F.col("placed")), "no_fixing_hour": r.local("placed").cast("date"),
            "line_time": r.fx_day(F.col("committed_at"))}, keep_unknown=False)

    def _payments(self) -> DataFrame:
        r = self.r
        payments = r.feed["payment_events"].where(F.col("committed_at") < r.T)
        return self._valued(payments, F.col("amount_minor"), {
            "default": r.fx_day(F.col("committed_at")), "no_fixing_hour": r.local("committed_at").cast("date")},
            keep_unknown=True).withColumn("known_currency", F.col("exponent_default").isNotNull())

    def _sums(self) -> list[DataFrame]:
        """Per order, under each way of valuing: ``lines``, the sums per currency, and ``paid``, what marts read of payments."""
        ways = lambda rows: [f.name for f in rows.schema["value"].dataType]
        sums = F.struct(*(F.sum(F.col("value")[way]).alias(way) for way in ways(self.lines)))
        lines = (self.lines.groupBy("order_id", "currency").agg(sums.alias("value")).groupBy("order_id")
                 .agg(F.collect_list(F.struct("currency", "value")).alias("lines")))
        of_kind = lambda kind, way: F.sum(F.when(F.col("kind") == kind, F.col("value")[way]).otherwise(ops.zero_money()))
        paid = self.payments.where("known_currency").groupBy("order_id").agg(F.struct(*(
            F.struct(of_kind("capture", way).alias("c"), of_kind("refund", way).alias("r")).alias(way)
            for way in ways(self.payments))).alias("paid"))
        return [lines, paid]

    def _orders(self, shipments: dict[str, DataFrame]) -> DataFrame:
        """Orders up to and at the cutoff with everything that their columns and sums follow from."""
        r, guest = self.r, F.lit(self.policy.guest_id).cast("bigint")
        placed = r.feed["shop_orders"].where(F.col("committed_at") <= r.T)
        of_kind = lambda kind, way: F.sum(F.when(F.col("kind") == kind, F.col("value")[way]))
        paid = self.payments.groupBy("order_id").agg(
            F.min(F.when(F.col("kind") == "capture", F.col("committed_at"))).alias("first_capture_at"),
            *(F.struct(of_kind("capture", way).cast(MONEY).alias("captured"), of_kind("refund", way).cast(MONEY).alias("refunded"))
              .alias(f"paid_{way}") for way in ("default", "half_up", "no_fixing_hour")))
        value = F.col("value")
        totals = self.lines.groupBy("order_id").agg(
            *(F.sum(value[way]).cast(MONEY).alias(f"total_{way}") for way in ("default", "half_up", "no_fixing_hour", "line_time")),
            F.sum(F.greatest(value["default"], F.when(value["default"].isNotNull(), ops.zero_money())))
            .cast(MONEY).alias("total_no_negatives"))
        micros = F.expr("-timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', applied_at)")
        applied = r.promo_applications
        promos = {"default": applied, "late_promo": applied.withColumn("applied_at", micros),
                  "removed_promos": applied.withColumn("removed_at", F.lit(None).cast("timestamp_ntz"))}
        out = identity.attribute_orders(placed, r.merge_map, self.policy.guest_id, keep=("committed_at",))
        deleted = ops.first_deletion_after_placement(placed, r.deletions).drop("customer_id")
        shipped = [rows.withColumnRenamed("shipped_at", name) for name, rows in shipments.items()]
        for rows in (paid, totals, ops.lifecycle_rollup(r.lifecycle_visible), deleted, *self._sums(), *shipped):
            out = out.join(rows, "order_id", "left")
        for name, rows in promos.items():
            best = ops.promo_candidates(rows, self.policy.threshold_prefix).select(
                "order_id", *(F.col(f"{c}.promo_code").alias(f"{c}_{name}") for c in ("best_any", "best_plain")))
            out = out.join(best, "order_id", "left")
        registered = F.col("raw_customer_id").isNotNull()
        return out.withColumns({"unmerged_id": F.when(registered, F.col("raw_customer_id")).otherwise(F.col("customer_id")),
                                "unmatched_id": F.when(registered, F.col("customer_id")).otherwise(guest)})

    def orders(self, change: Change) -> DataFrame:
        return self.order_sums(change).select(*ORDER_COLUMNS)

    def order_sums(self, change: Change) -> DataFrame:
        """The orders under ``change`` with their sums, as ``models.order_sums`` has them."""
        r, rows = self.r, self.tables["orders"]
        rows = rows if change.at_cutoff else rows.where(F.col("committed_at") < r.T)
        none = ops.zero_money()
        # Line times change no payment, so these keep their default values.
        paid = F.col(f"paid_{change.value if change.value != 'line_time' else 'default'}")
        total = F.coalesce(F.col(f"total_{change.total or change.value}"), none).cast(MONEY)
        cancelled = F.col("first_cancelled_at").isNotNull()
        if change.cascade:
            cancelled |= ops.cascades(F.col("deleted_after"), F.col("first_capture_at"), F.col("first_fulfilled_at"))
        status = ops.order_status(F.coalesce(paid["captured"], none), F.coalesce(paid["refunded"], none), cancelled,
                                  F.col("latest_state"), change.ranking)
        minimum = self.policy.threshold_minimum if change.minimum is None else change.minimum
        promo = ops.winning_promo_of(total, F.col(f"best_any_{change.promos}"), F.col(f"best_plain_{change.promos}"), minimum)
        clock = utc_wall if change.utc_clock else r.local
        way, paid_way = change.value, change.value if change.value != "line_time" else "default"
        lines = F.transform("lines", lambda x: F.struct(x["currency"].alias("currency"), x["value"][way].alias("net_eur")))
        line_sum = F.aggregate(lines, F.lit(None).cast(MONEY), lambda total, x: F.coalesce(
            (total + x["net_eur"]).cast(MONEY), total, x["net_eur"].cast(MONEY)))
        return rows.select(
            "order_id", F.col(change.customer).alias("customer_id"), F.lit(None).cast("string").alias("channel"),
            clock("committed_at").alias("placed_at"), utc_wall("committed_at").alias("placed_at_utc"),
            total.alias("total_eur"), status.alias("status"), promo.alias("promo_id"), lines.alias("lines"),
            line_sum.alias("net_eur"), F.col("paid")[paid_way].alias("paid"), F.col(change.shipments).alias("shipped_at"))

    def staging(self, change: Change) -> Staging:
        r, way = self.r, change.value
        paid = way if way != "line_time" else "default"
        return Staging(
            customers=self.tables[change.customers], orders=self.orders(change),
            order_lines=self.lines.withColumn("net_eur", F.col("value")[way]),
            payments=self.payments.where("known_currency").withColumn("amount_eur", F.col("value")[paid]),
            order_lifecycle=r.order_lifecycle, promo_applications=r.promo_applications,
            shipments=self.tables[change.shipments], products=r.products, fx_rates=r.fx_rates)

    def summed(self, change: Change, by_customer: bool = True) -> Staging:
        """``staging`` whose marts read sums; those per customer are written once, if they are asked for."""
        sums = self.order_sums(change)
        return from_sums(self.staging(change), sums, written_once(totals_of(sums), "customer_totals") if by_customer else None)


@dataclass
class Recorder:
    """Stands in for a staging and notes which parts a mart reads."""

    staging: Staging
    read: set[str] = field(default_factory=set)

    def __getattr__(self, name: str):
        self.read.add(name)
        return getattr(self.staging, name)

    def orders_with(self, *columns: str) -> DataFrame:
        self.read |= {"orders.rows", *(f"orders.{c}" for c in columns)}
        return self.staging.orders_with(*columns)

    def order_days(self) -> DataFrame:
        return Staging.order_days(self)

    def lines_by_day(self) -> DataFrame:
        self.read.add("order_lines")
        return self.staging.order_lines.join(self.order_days(), "order_id", "inner")


def parts_read(mart: Callable, staging: Staging, guest_id: int = 0) -> set[str]:
    """The staging tables, and the columns of orders, that ``mart`` is built from."""
    recorder = Recorder(staging)
    mart(recorder, guest_id)
    return recorder.read


def changed_marts(feed: Feed, changes: dict[str, Change], parallel: int = 8) -> DataFrame:
    """Per change and mart: rows only under the default rules, rows only under the changed one, changed."""
    guest = feed.policy.guest_id
    known = Ingredients(feed)
    reads = {name: parts_read(MARTS[name], known.staging(DEFAULT), guest) for name in MART_NAMES}
    reached = [name for name in MART_NAMES if any(change.reaches & reads[name] for change in changes.values())]

    needs_customers = {name for name in MART_NAMES if "orders.customer_id" in reads[name]}

    def staging_of(change: Change) -> Staging:
        return known.summed(change, any(change.reaches & reads[name] for name in needs_customers))

    def compare(pair: tuple[str, str]) -> tuple:
        change, name = pair
        if not changes[change].reaches & reads[name]:
            return change, name, 0, 0, False
        row = parity.diff_summary(name, before[name], MARTS[name](changed[change], guest)).first()
        return change, name, row["only_a"], row["only_b"], bool(row["only_a"] or row["only_b"])

    with ThreadPoolExecutor(max(1, parallel)) as pool:
        default = known.summed(DEFAULT)
        before = dict(zip(reached, pool.map(lambda name: written_once(MARTS[name](default, guest), name), reached)))
        changed = dict(zip(changes, pool.map(staging_of, changes.values())))
        rows = list(pool.map(compare, [(change, name) for change in changes for name in MART_NAMES]))
    return feed.spark.createDataFrame(
        rows, "change string, mart string, only_default bigint, only_alternative bigint, changed boolean")


def rule_change_matrix(feed: Feed) -> DataFrame:
    """``changed_marts`` for each of ``CHANGES``."""
    return changed_marts(feed, CHANGES)
