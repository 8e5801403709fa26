"""Stored values of a legacy extract checked against the written business rules.

A shop's old reports become the baseline of its migration; this shows where
the amounts, promo codes and refund statuses they rest on break the rules.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.clock import fx_date
from feedmart.functions.money import minor_to_eur
from feedmart.operators import orders as ops
from feedmart.operators.fx import rate_lookup
from feedmart.policy import DEFAULT_POLICY, Policy
from feedmart.sources.schemas import MONEY
from feedmart.sources.sinks import write_table, written_once

REFUND_STATUSES = ("refunded", "partially_refunded")


def best_application(applications: Column, prefix: str | None = None) -> Column:
    """The code of an order's first application in force, without codes that start with ``prefix``.

    Entries without a code are ignored; a missing sequence number or time sorts last.
    """
    counts = lambda p: (p.promo_code.isNotNull() & p.removed_at.isNull()
                        & (~p.promo_code.startswith(prefix) if prefix else F.lit(True)))
    ranked = lambda p: F.struct(p.seq.isNull().alias("no_seq"), p.seq.alias("seq"), p.applied_at.isNull().alias("no_time"),
                                p.applied_at.alias("applied_at"), p.promo_code.alias("promo_code"))
    return F.array_min(F.transform(F.filter(applications, counts), ranked)).promo_code


def stored_and_expected(tables: Mapping[str, DataFrame], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every stored value with the one the rules give: rule, currency, id, stored, expected, difference_eur, known.

    ``known`` is false where no expected value can be computed. Values are text.
    """
    orders, lines, payments = (tables[f"legacy_{t}"] for t in ("orders", "order_lines", "payments"))
    rates = rate_lookup(tables["fx_daily"], tables["currencies"], policy.base_currency)

    def rule(name: str, rows: DataFrame, stored: Column, expected: Column, currency: Column = F.lit("ALL"),
             money: bool = True, known: Column | None = None) -> DataFrame:
        difference = stored - expected if money else F.lit(None)
        return rows.select(F.lit(name).alias("rule"), currency.alias("currency"), "id", stored.cast("string").alias("stored"),
                           expected.cast("string").alias("expected"), difference.cast(MONEY).alias("difference_eur"),
                           (F.lit(True) if known is None else known).alias("known"))

    def converted(name: str, rows: DataFrame, amount: Column, stored: str, at: str) -> DataFrame:
        valued = rates.attach(rows, "currency", fx_date(at, policy.fixing_hour), keep_unknown=True)
        value = minor_to_eur(amount, F.col("exponent"), F.col("rate"), policy.money_rounding)
        expected = F.when(F.col(at).isNotNull(), value)
        return rule(name, valued, F.col(stored), expected, F.col("currency"), known=expected.isNotNull())

    placed = orders.select(F.col("id").alias("order_id"), "placed_at")
    per_order = lambda rollup: orders.join(rollup.withColumnRenamed("order_id", "id"), "id", "left")
    paid = per_order(ops.payment_rollup(payments.withColumnRenamed("recorded_at", "committed_at")))
    captured, refunded = (F.coalesce(c, ops.zero_money()) for c in ("captured_eur", "refunded_eur"))
    refund_only = lambda status: F.when(status.isin(*REFUND_STATUSES), status)
    winner = F.when(F.col("total_eur") >= F.lit(policy.threshold_minimum).cast(MONEY), best_application(F.col("promo_applications"))
                    ).otherwise(best_application(F.col("promo_applications"), policy.threshold_prefix))
    return reduce(DataFrame.unionByName, [
        converted("line_value", lines.join(placed, "order_id", "left"), ops.line_value_minor(), "net_eur", "placed_at"),
        converted("payment_value", payments, F.col("amount_minor"), "amount_eur", "recorded_at"),
        rule("order_total", per_order(ops.line_totals(lines)), F.col("total_eur"), F.coalesce("lines_eur", ops.zero_money())),
        rule("order_promo", orders, F.col("promo_id"), winner, money=False),
        rule("order_refund", paid, refund_only(F.col("status")),
             refund_only(ops.order_status(captured, refunded, F.lit(False), F.lit(None).cast("string"))), money=False)])


def legacy_rule_audit(tables: Mapping[str, DataFrame], out: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per rule and currency: rows checked, not checkable and broken, and by how much they differ in sum.

    Broken rows are written to ``out`` as ``broken_rows`` with rule, id, stored
    and expected value; a rerun replaces them.
    """
    rows = written_once(stored_and_expected(tables, policy), "legacy_rules")
    broken = F.col("known") & ~F.col("stored").eqNullSafe(F.col("expected"))
    write_table(rows.where(broken).select("rule", "id", "stored", "expected"), out, "broken_rows")
    amount = F.coalesce(F.sum(F.when(F.col("known"), F.col("difference_eur"))), ops.zero_money()).cast(MONEY)
    return rows.groupBy("rule", "currency").agg(
        F.count_if("known").alias("rows_checked"), F.count_if(~F.col("known")).alias("rows_unchecked"),
        F.count_if(broken).alias("rows_broken"),
        F.when(~F.col("rule").isin("order_promo", "order_refund"), amount).alias("difference_eur"))
