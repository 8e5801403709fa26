"""Weeks and months from daily marts, by way of stored partial results per day.

A day's partial result holds counts and sums only, so days can be merged in any
order, and a day that is computed again replaces just its own folder. Ratios
are derived from the merged sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.money import exact_ratio
from feedmart.plans import marts
from feedmart.plans.staging import Staging
from feedmart.sources.schemas import MONEY, RATIO

DAILY_MARTS = ("mart_daily_revenue", "mart_revenue_by_day_currency", "mart_refund_rate")
SUMS = {"order_count": "bigint", **dict.fromkeys(
    ("gross_revenue_eur", "net_revenue_eur", "revenue_eur", "captured_eur", "refunded_eur"), MONEY)}
ALL = "ALL"


def daily_partials(s: Staging, guest_id: int = 0) -> DataFrame:
    """The sums of every daily mart: mart, day, currency (``ALL`` where it has none) and ``SUMS``."""
    def partial(name: str) -> DataFrame:
        daily = marts.MARTS[name](s, guest_id)
        column = lambda c, missing: F.col(c) if c in daily.columns else missing
        return daily.select(F.lit(name).alias("mart"), "day", column("currency", F.lit(ALL)).alias("currency"),
                            *(column(c, F.lit(None)).cast(kind).alias(c) for c, kind in SUMS.items()))
    return reduce(DataFrame.unionByName, map(partial, DAILY_MARTS))


def store_days(partials: DataFrame, folder: str) -> None:
    """Write each day to its own folder; days that ``partials`` doesn't hold stay as they are."""
    (partials.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(folder))


def merged_periods(days: DataFrame) -> DataFrame:
    """Weeks (from Monday) and months of stored days."""
    grains = F.explode(F.array(*(F.struct(F.lit(g).alias("grain"), F.trunc("day", g).alias("period_start"))
                                 for g in ("week", "month"))))
    merged = (days.withColumn("day", F.col("day").cast("date")).select("*", grains.alias("period"))
              .groupBy("mart", "period.grain", "period.period_start", "currency")
              .agg(*(F.sum(c).cast(kind).alias(c) for c, kind in SUMS.items())))
    rate = exact_ratio(F.col("refunded_eur"), F.col("captured_eur"), 4, num_scale=2, den_scale=2)
    return merged.withColumn("refund_rate", rate.cast(RATIO))


def mart_rollup_by_week(s: Staging, folder: str, guest_id: int = 0) -> DataFrame:
    """Weekly and monthly rollups, merged from the days stored in ``folder``."""
    partials = daily_partials(s, guest_id)
    store_days(partials, folder)
    return merged_periods(partials.sparkSession.read.schema(partials.schema).parquet(folder))
