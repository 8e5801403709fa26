"""Exact money arithmetic.

Amounts are held as decimals; nothing passes through floating point.

* Converting minor units to EUR multiplies an exact ``decimal(20,0)`` amount
  by an exact unit factor (1, 0.1, 0.01 or 0.001) and a ``decimal(12,6)``
  rate. The product is an exact ``decimal(38,9)``; it is rounded once, to
  cents, per row and before any sum.
* Ratios (averages, refund rates, discount shares) are computed on scaled
  integers: quotient and remainder decide the rounding, so there is no
  double rounding and no loss of scale.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
_INT38 = T.DecimalType(38, 0)

# Minor-unit exponents the exact conversion supports: 10^-exponent as decimal(4,3).
SUPPORTED_EXPONENTS = (0, 1, 2, 3)


def unit_factor(exponent: Column) -> Column:
    """10^-exponent as an exact decimal(4,3); an unsupported exponent fails the job."""
    dtype = T.DecimalType(4, 3)
    chain = None
    for e in SUPPORTED_EXPONENTS:
        value = F.lit(Decimal(1).scaleb(-e)).cast(dtype)
        chain = F.when(exponent == e, value) if chain is None else chain.when(exponent == e, value)
    failure = F.raise_error(F.concat(F.lit("unsupported currency exponent "),
                                     exponent.cast("string"))).cast(dtype)
    return F.when(exponent.isNull(), F.lit(None).cast(dtype)).otherwise(chain.otherwise(failure))


def round_money(value: Column, scale: int = 2, mode: str = "half_even") -> Column:
    if mode == "half_even":
        return F.bround(value, scale)
    if mode == "half_up":
        return F.round(value, scale)
    raise ValueError(f"unknown rounding mode {mode!r}")


def minor_to_eur(amount_minor: Column, exponent: Column, rate: Column,
                 mode: str = "half_even") -> Column:
    """EUR value of an amount in minor units, rounded to cents; NULL rate gives NULL."""
    exact = (amount_minor.cast(T.DecimalType(20, 0)) * unit_factor(exponent)
             * rate.cast(T.DecimalType(12, 6)))
    return round_money(exact, 2, mode).cast(MONEY)


def _unscaled(value: Column, scale: int) -> Column:
    """|value| * 10^scale as an integral decimal(38,0) (exact for values of that scale)."""
    shifted = F.abs(value).cast(T.DecimalType(38, scale)) * F.lit(10 ** scale).cast(T.DecimalType(38, 0))
    return shifted.cast(_INT38)


def exact_ratio(num: Column, den: Column, scale: int, num_scale: int = 0, den_scale: int = 0,
                mode: str = "half_even") -> Column:
    """num / den rounded to ``scale`` places, exactly; NULL when den is 0 or NULL.

    ``num_scale`` and ``den_scale`` are the decimal places the operands carry.
    With A = |num| * 10^(scale + den_scale + num_scale) / 10^num_scale and
    B = |den| * 10^num_scale (both integers), q = A div B and r = A mod B; the
    result rounds q up when 2r > B, and on a tie when q is odd (half-even) or
    always (half-up). The sign is restored last.
    """
    a = _unscaled(num, num_scale) * F.lit(10 ** (scale + den_scale)).cast(_INT38)
    b = _unscaled(den, den_scale) * F.lit(10 ** num_scale).cast(_INT38)
    a = a.cast(_INT38)
    b = b.cast(_INT38)
    safe_b = F.when(b == 0, F.lit(1).cast(_INT38)).otherwise(b)
    r = (a % safe_b).cast(_INT38)
    q = ((a - r) / safe_b).cast(_INT38)
    twice = (r * 2).cast(_INT38)
    if mode == "half_even":
        up = (twice > safe_b) | ((twice == safe_b) & ((q % 2) == 1))
    elif mode == "half_up":
        up = twice >= safe_b
    else:
        raise ValueError(f"unknown rounding mode {mode!r}")
    magnitude = (q + F.when(up, 1).otherwise(0)).cast(_INT38)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (magnitude != 0), -magnitude).otherwise(magnitude)
    result = (signed.cast(T.DecimalType(38, scale)) /
              F.lit(10 ** scale).cast(T.DecimalType(38, 0))).cast(T.DecimalType(18, scale))
    return F.when(den.isNull() | num.isNull() | (b == 0), F.lit(None).cast(T.DecimalType(18, scale))) \
        .otherwise(result)
