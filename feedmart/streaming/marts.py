"""The fifteen marts kept current from the feed read as event streams.

The state has two layers.

* *Open* orders keep their rows, so that a row that arrives later can still
  change an order's value, status or customer in every mart.
* *Closed* orders are reduced to sums: per account, and per key of the marts
  that know no customer. Accounts stay open, so a merged or deleted account
  still moves the sums of its closed orders.

An order closes once the stream has moved on by the allowed lateness since its
placement. Each closing writes a new state and makes it visible with one small
log file; a run that stops before that is simply repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.money import exact_ratio
from feedmart.operators import identity
from feedmart.plans import marts as M
from feedmart.plans import models as m
from feedmart.plans.staging import FeedResolver, Staging
from feedmart.sources.feed import Feed, load_feed
from feedmart.sources.schemas import MONEY, RATIO
from feedmart.sources.sinks import append_at_once, logged, write_tables, written_once, written_totals
from feedmart.streaming.landing import LOG_SCHEMA, event_schema, events_of, run_stream

ORDER_STREAMS = ("shop_orders", "order_lines", "payment_events", "order_lifecycle_events", "order_promo_applications",
                 "shipments")
STREAMS = (*ORDER_STREAMS, "customer_versions", "customer_status_events")
CLOSING_SCHEMA = "closing bigint, state string, last_batch bigint, horizon timestamp"
#: Micro-batches after which their rows are written together, even if no order closes.
MOST_PARTS = 50


def units_sold(s: Staging) -> DataFrame:
    return s.order_lines.groupBy("sku").agg(F.sum("quantity").alias("units_sold"), F.sum("net_eur").cast(MONEY).alias("revenue_eur"))


#: Results that are sums per key, with their keys. Those of different orders add up.
SUMS: dict[str, tuple[Callable[[Staging], DataFrame], tuple[str, ...]]] = {
    "day_orders": (m.daily_order_aggregates, ("day",)),
    "day_lines": (lambda s: m.line_net_by_day(s).drop("order_count"), ("day",)),
    "day_currency": (M.mart_revenue_by_day_currency, ("day", "currency")),
    "day_payments": (m.daily_payments, ("day",)),
    "status": (M.mart_order_status_distribution, ("status",)),
    "units": (units_sold, ("sku",)),
    "exposure": (M.mart_fx_exposure, ("currency", "kind")),
    "promo_use": (m.promo_performance_summary, ("promo_code",)),
    "promo_wins": (lambda s: m.promo_discount_rollup(s).drop("order_count"), ("promo_code",)),
}


def partial_results(r: FeedResolver) -> dict[str, DataFrame]:
    """The results of ``SUMS``, and ``accounts``: customer totals by the account that placed the orders."""
    r.attribution = r.visible_orders.select("order_id", "committed_at", identity.order_account().alias("customer_id"))
    r.attribution_with_deletions = r.attribution
    s = r.staging().shared()
    return {**{name: build(s) for name, (build, _) in SUMS.items()}, "accounts": m.customer_totals(s)}


def merged(parts: list[dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """Partial results of different orders as those of all, stored."""
    def add(name: str, keys: tuple[str, ...]) -> DataFrame:
        rows = reduce(DataFrame.unionByName, (part[name] for part in parts))
        values = [(c, kind) for c, kind in rows.dtypes if c not in keys]
        return rows.groupBy(*keys).agg(*((F.min(c) if kind.startswith("struct") else F.sum(c).cast(kind)).alias(c)
                                         for c, kind in values))
    keys = {name: keys for name, (_, keys) in SUMS.items()} | {"accounts": ("customer_id",)}
    with ThreadPoolExecutor(len(keys)) as pool:
        return dict(zip(keys, pool.map(lambda name: written_once(add(name, keys[name]), name), keys)))


def marts_of(sums: dict[str, DataFrame], r: FeedResolver) -> dict[str, DataFrame]:
    """The fifteen marts from merged partial results and the accounts as of the cutoff."""
    guest = r.policy.guest_id
    own_id = F.when(F.col("key").startswith("i:"), F.substring("key", 3, 20).cast("bigint"))
    accounts = (sums["accounts"].withColumnRenamed("customer_id", "key")
                .join(identity.identity_lookup(r.merge_map), "key", "left")
                .withColumn("customer_id", F.coalesce("canonical_id", own_id, F.lit(guest))).drop("key", "canonical_id"))
    totals = accounts.groupBy("customer_id").agg(*(
        (F.min(c) if kind.startswith("struct") else F.sum(c).cast(kind)).alias(c)
        for c, kind in accounts.dtypes if c != "customer_id"))
    s = Staging(customers=r.customers, orders=None, order_lines=None, payments=None, order_lifecycle=None,
                promo_applications=None, shipments=None, products=r.products, fx_rates=None, customer_totals=totals)
    by_customer = ("mart_revenue_by_region", "mart_customer_segment_revenue", "mart_customer_lifetime_value",
                   "mart_customer_cohorts", "mart_first_order_analysis", "mart_guest_conversion",
                   "mart_duplicate_customers", "mart_shipping_lead_times")
    captured, refunded = F.col("captured_eur"), F.col("refunded_eur")
    return {
        **{name: M.MARTS[name](s, guest) for name in by_customer},
        "mart_daily_revenue": sums["day_orders"].join(sums["day_lines"], "day").select(
            "day", F.col("total_eur").alias("gross_revenue_eur"), "net_revenue_eur", "order_count"),
        "mart_revenue_by_day_currency": sums["day_currency"],
        "mart_order_status_distribution": sums["status"],
        "mart_product_performance": sums["units"].join(r.products.select("sku", "category"), "sku", "left").select(
            "sku", "category", "units_sold", "revenue_eur"),
        "mart_promo_performance": sums["promo_use"].join(sums["promo_wins"], "promo_code", "left").select(
            "promo_code", "total_applications", "active_applications",
            F.coalesce("revenue_eur", F.lit(0).cast(MONEY)).alias("promo_revenue_eur")),
        "mart_refund_rate": sums["day_payments"].withColumn(
            "refund_rate", exact_ratio(refunded, captured, 4, num_scale=2, den_scale=2).cast(RATIO)),
        "mart_fx_exposure": sums["exposure"],
    }


class StreamState:
    """Open rows and closed sums in ``folder``, as of the last closing and the batches since."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.last = logged(spark, f"{folder}/closings", CLOSING_SCHEMA).orderBy(F.desc("closing")).first()
        after = self.last["last_batch"] if self.last else -1
        self.batches = logged(spark, f"{folder}/log", LOG_SCHEMA).where(F.col("batch_id") > after).collect()

    def rows(self) -> DataFrame:
        """The rows of open orders and of all accounts. Rows of orders that came too late are left out."""
        schema = event_schema(STREAMS)
        new = (self.spark.read.schema(schema).parquet(*(f"{self.folder}/parts/part={b['part']}" for b in self.batches))
               if self.batches else self.spark.createDataFrame([], schema))
        if not self.last:
            return new
        if self.last["horizon"] is not None:
            new = new.where(~F.col("source").isin(*ORDER_STREAMS) | (event_time() >= F.lit(self.last["horizon"])))
        return self.spark.read.schema(schema).parquet(f"{self.folder}/states/{self.last['state']}/open").unionByName(new)

    def closed(self) -> list[dict[str, DataFrame]]:
        """The sums of closed orders, if there are any."""
        if not self.last or self.last["horizon"] is None:
            return []
        return [{name: self.spark.read.parquet(f"{self.folder}/states/{self.last['state']}/{name}.parquet")
                 for name in (*SUMS, "accounts")}]


def event_time() -> F.Column:
    """When a row took place by the feed's clock."""
    return F.coalesce("committed_at", "applied_at", "valid_from")


def close_orders(state: StreamState, resolver: Callable[[DataFrame], FeedResolver], lateness_days: int | None) -> StreamState:
    """Reduce orders placed more than ``lateness_days`` before the latest row to sums, and write the rest together."""
    spark, rows, name = state.spark, state.rows(), f"state-{uuid4().hex}"
    path, before = f"{state.folder}/states/{name}", state.last["horizon"] if state.last else None
    horizon = before
    if lateness_days is not None:
        reached = rows.select((F.max(event_time()) - F.make_dt_interval(F.lit(lateness_days))).alias("t")).first()["t"]
        horizon = max((t for t in (before, reached) if t is not None), default=None)
    if horizon is not None:
        placed = F.max(F.when(F.col("source") == "shop_orders", F.col("committed_at")))
        # All rows of an order leave together; those whose order never came leave by their own time.
        over = (rows.where(F.col("source").isin(*ORDER_STREAMS)).groupBy("order_id")
                .agg(F.coalesce(placed, F.max(event_time())).alias("t")).where(F.col("t") < F.lit(horizon)).select("order_id"))
        accounts = ~F.col("source").isin(*ORDER_STREAMS)
        leaving = rows.where(~accounts).join(over, "order_id", "left_semi").unionByName(rows.where(accounts))
        write_tables(merged([partial_results(resolver(leaving)), *state.closed()]), path)
        rows = rows.where(~accounts).join(over, "order_id", "left_anti").unionByName(rows.where(accounts))
    rows.write.parquet(f"{path}/open")
    number = state.last["closing"] + 1 if state.last else 0
    last = max([b["batch_id"] for b in state.batches] + ([state.last["last_batch"]] if state.last else [-1]))
    append_at_once(spark.createDataFrame([(number, name, last, horizon)], CLOSING_SCHEMA), f"{state.folder}/closings")
    return StreamState(spark, state.folder)


def feed_stream_marts(spark: SparkSession, folder: str, work: str, out: str, lateness_days: int | None = None,
                      files_per_batch: int = 100) -> DataFrame:
    """Read what is new in the eight event tables and write the fifteen marts to ``out``: mart, row_count, total_eur.

    ``lateness_days`` bounds the state: rows of an order that arrive when the
    stream is further past its placement are left out. By default no row is
    too late. The state in ``work`` is resumed.
    """
    static = load_feed(spark, folder)
    rates = FeedResolver(static).rates

    def resolver(rows: DataFrame) -> FeedResolver:
        r = FeedResolver(Feed(spark, static.tables.replaced(**{n: events_of(rows, n) for n in STREAMS}),
                              static.as_of_micros, static.policy))
        r.rates = rates
        return r

    # The value of a line depends on its order's time, also where the order itself comes after the cutoff.
    matters = (event_time() < static.T) | (F.col("source") == "shop_orders")
    run_stream(spark, folder, STREAMS, matters, work, lambda batch: batch, files_per_batch)
    state = StreamState(spark, f"{work}/store")
    if state.batches and (lateness_days is not None or len(state.batches) > MOST_PARTS):
        state = close_orders(state, resolver, lateness_days)
    rows = state.rows()
    accounts = resolver(rows)
    accounts.customers, accounts.merge_map = (written_once(df, "accounts") for df in (accounts.customers, accounts.merge_map))
    marts = marts_of(merged([partial_results(resolver(rows)), *state.closed()]), accounts)
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda name: write_tables({name: marts[name]}, out), marts))
    return written_totals(spark, out, M.MART_NAMES)
