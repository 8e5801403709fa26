"""FX: the rate calendar and the backward as-of rate lookup.

A fixing is in force from its date until the day before the next fixing of
the same currency, with no look-back limit. Instead of a correlated "latest
fixing on or before" subquery (an inequality join), the fixings are expanded
once into a dense calendar, one row per currency and day, and facts find
their rate with an equi-join. The calendar is bounded by currencies x days
of the fixing history, not by the number of facts, so it is broadcast after
its size is checked and the facts are never shuffled for the lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from feedmart.sources.schemas import RATE


@dataclass(frozen=True)
class FxBounds:
    first_date: object  # datetime.date or None when there are no fixings
    last_date: object
    currencies: int

    @property
    def days(self) -> int:
        if self.first_date is None:
            return 0
        return (self.last_date - self.first_date).days + 1


def fx_bounds(fx_daily: DataFrame) -> FxBounds:
    """First and last fixing date and the number of fixed currencies (one small job)."""
    row = fx_daily.agg(F.min("rate_date").alias("lo"), F.max("rate_date").alias("hi"),
                       F.countDistinct("currency").alias("n")).collect()[0]
    return FxBounds(row["lo"], row["hi"], int(row["n"]))


def distinct_fixings(fx_daily: DataFrame) -> DataFrame:
    """One fixing per currency and date (repeated rows are identical copies)."""
    return (fx_daily.where(F.col("rate_date").isNotNull() & F.col("currency").isNotNull())
            .groupBy("currency", "rate_date").agg(F.max("rate_to_eur").alias("rate_to_eur")))


def filled_rates(fx_daily: DataFrame, bounds: FxBounds, base_currency: str) -> DataFrame:
    """(currency, fx_date, rate_date, rate_to_eur) from each currency's first fixing to the last date.

    Each fixing is given the span up to the day before the next one (``lead``)
    and exploded into days; the last fixing runs to the overall last date.
    """
    if bounds.first_date is None:
        return fx_daily.sparkSession.createDataFrame(
            [], "currency string, fx_date date, rate_date date, rate_to_eur decimal(12,6)")
    w = Window.partitionBy("currency").orderBy("rate_date")
    spans = (distinct_fixings(fx_daily)
             .where(F.col("currency") != F.lit(base_currency))
             .withColumn("next_date", F.lead("rate_date").over(w)))
    end = F.coalesce(F.date_sub("next_date", 1), F.lit(bounds.last_date))
    return spans.select(
        "currency", F.explode(F.sequence("rate_date", end)).alias("fx_date"),
        "rate_date", "rate_to_eur")


def rate_calendar(fx_daily: DataFrame, currencies: DataFrame, base_currency: str,
                  bounds: FxBounds | None = None) -> DataFrame:
    """The rate in force for every currency code and every date of the fixing history.

    The base currency has rate 1 and no rate date; other codes have the latest
    fixing on or before the date, or NULLs before their first fixing.
    """
    bounds = bounds or fx_bounds(fx_daily)
    if bounds.first_date is None:
        return fx_daily.sparkSession.createDataFrame(
            [], "currency string, fx_date date, rate_date date, rate_to_eur decimal(12,6)")
    codes = currencies.select(F.col("code").alias("currency")).where(F.col("currency").isNotNull()).distinct()
    days = codes.select("currency", F.explode(F.sequence(
        F.lit(bounds.first_date), F.lit(bounds.last_date))).alias("fx_date"))
    filled = filled_rates(fx_daily, bounds, base_currency)
    joined = days.join(filled, ["currency", "fx_date"], "left")
    is_base = F.col("currency") == F.lit(base_currency)
    return joined.select(
        "currency", "fx_date",
        F.when(is_base, F.lit(None).cast("date")).otherwise(F.col("rate_date")).alias("rate_date"),
        F.when(is_base, F.lit(1).cast(RATE)).otherwise(F.col("rate_to_eur")).alias("rate_to_eur"))


@dataclass(frozen=True)
class RateLookup:
    """Everything a fact needs to be valued: exponents and the filled rates."""

    currencies: DataFrame  # code, exponent (broadcast when small)
    rates: DataFrame       # currency, fx_date, rate_to_eur (broadcast when small)
    bounds: FxBounds
    base_currency: str

    def attach(self, facts: DataFrame, currency: str, fx_date: Column, keep_unknown: bool = False) -> DataFrame:
        """Add ``exponent`` and ``rate`` to facts.

        Facts whose currency is not a known code are dropped, or kept with
        NULL exponent and rate when ``keep_unknown``. The base currency has
        rate 1; a date after the last fixing uses the last one; a date before
        a currency's first fixing gives a NULL rate.
        """
        cur = self.currencies.select(F.col("code").alias("__code"), F.col("exponent"))
        how = "left" if keep_unknown else "inner"
        out = facts.join(cur, facts[currency] == cur["__code"], how)
        key = (F.least(fx_date, F.lit(self.bounds.last_date))
               if self.bounds.last_date is not None else fx_date)
        out = out.withColumn("__fx_key", key)
        rates = self.rates.select(F.col("currency").alias("__rc"), F.col("fx_date").alias("__rd"),
                                  F.col("rate_to_eur").alias("__rate"))
        out = out.join(rates, (out[currency] == rates["__rc"]) & (out["__fx_key"] == rates["__rd"]), "left")
        rate = (F.when(F.col("__code").isNull(), F.lit(None).cast(RATE))
                .when(F.col(currency) == F.lit(self.base_currency), F.lit(1).cast(RATE))
                .otherwise(F.col("__rate")))
        return out.withColumn("rate", rate).drop("__code", "__fx_key", "__rc", "__rd", "__rate")


def rate_lookup(fx_daily: DataFrame, currencies: DataFrame, base_currency: str) -> RateLookup:
    """Exponents and filled rates, each broadcast only after its size is known.

    The fixing range, the number of fixed currencies and the number of
    currency codes come from one small job over the two lookup tables.
    """
    stats = (fx_daily.agg(F.min("rate_date").alias("lo"), F.max("rate_date").alias("hi"),
                          F.countDistinct("currency").alias("n"), F.lit(None).cast("bigint").alias("codes"))
             .unionByName(currencies.agg(F.lit(None).cast("date").alias("lo"), F.lit(None).cast("date").alias("hi"),
                                         F.lit(None).cast("bigint").alias("n"),
                                         F.count(F.lit(1)).alias("codes"))).collect())
    fx_row = next(r for r in stats if r["codes"] is None)
    codes = next(r["codes"] for r in stats if r["codes"] is not None)
    bounds = FxBounds(fx_row["lo"], fx_row["hi"], int(fx_row["n"]))
    rates = filled_rates(fx_daily, bounds, base_currency).select("currency", "fx_date", "rate_to_eur")
    # The filled table has at most (fixed currencies) x (days of history) rows;
    # it is kept once per lookup so every fact table reuses it.
    known = bounds.currencies * bounds.days
    rates = broadcast_if_small(rates.persist() if known <= DEFAULT_BROADCAST_ROWS else rates, known_rows=known)
    cur = currencies.where(F.col("code").isNotNull()).select("code", "exponent")
    return RateLookup(broadcast_if_small(cur, known_rows=int(codes)), rates, bounds, base_currency)
