"""Exact money arithmetic agrees with Python's Decimal."""

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmart.functions.money import exact_ratio, minor_to_eur


def _eur(minor, exponent, rate):
    return (Decimal(minor) / Decimal(10) ** exponent * rate).quantize(Decimal("0.01"), ROUND_HALF_EVEN)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.sampled_from([0, 1, 2, 3]),
                          st.decimals(Decimal("0.000001"), Decimal("999.999999"), places=6)),
                min_size=1, max_size=60))
def test_minor_to_eur_is_half_even_per_row(spark, rows):
    df = spark.createDataFrame(rows, "m long, e int, r decimal(12,6)")
    got = [r["v"] for r in df.select(minor_to_eur(F.col("m"), F.col("e"), F.col("r")).alias("v")).collect()]
    assert got == [_eur(m, e, r) for m, e, r in rows]


def test_minor_to_eur_ties_and_nulls(spark):
    rows = [(5, 3, Decimal("1")), (15, 3, Decimal("1")), (25, 3, Decimal("1")), (-25, 3, Decimal("1")),
            (100, 2, None), (7, 0, Decimal("0.005"))]
    df = spark.createDataFrame(rows, "m long, e int, r decimal(12,6)")
    got = [r["v"] for r in df.select(minor_to_eur(F.col("m"), F.col("e"), F.col("r")).alias("v")).collect()]
    assert got == [Decimal("0.00"), Decimal("0.02"), Decimal("0.02"), Decimal("-0.02"), None, Decimal("0.04")]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**14, 10**14), st.integers(-10**9, 10**9)), min_size=1, max_size=60),
       st.sampled_from([2, 4]), st.sampled_from(["half_even", "half_up"]))
def test_exact_ratio_matches_decimal(spark, rows, scale, mode):
    df = spark.createDataFrame([(Decimal(n) / 100, d) for n, d in rows], "n decimal(18,2), d long")
    out = df.select(exact_ratio(F.col("n"), F.col("d"), scale, num_scale=2, mode=mode).alias("q")).collect()
    rounding = ROUND_HALF_EVEN if mode == "half_even" else ROUND_HALF_UP
    q = Decimal(1).scaleb(-scale)
    want = [None if d == 0 else (Decimal(n) / 100 / Decimal(d)).quantize(q, rounding) for n, d in rows]
    assert [r["q"] for r in out] == want
