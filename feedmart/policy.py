"""Business rules of the shop, gathered in one immutable value.

Every job takes a :class:`Policy` so that a rule change (for example the
minimum order value of threshold promo codes) can be evaluated by building
the marts twice and comparing them (see ``plans.reports.rule_impact``).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    # Wall-clock zone of the legacy database and of every report day.
    zone: str = "Europe/Berlin"
    # Local hour at which the daily FX fixing is published; an instant before
    # it uses the previous day's fixing.
    fixing_hour: int = 16
    # Currency whose rate is 1 and which has no fixings.
    base_currency: str = "EUR"
    # Rounding of money to cents: "half_even" (banker's) or "half_up".
    money_rounding: str = "half_even"
    # Promo codes with this prefix only apply from this order total upwards.
    threshold_prefix: str = "PROMO-SAVE"
    threshold_minimum: Decimal = Decimal("40.00")
    # Customer id of unmatched guest checkouts.
    guest_id: int = 0
    # Operating days without an FX fixing besides weekends (ISO dates), which
    # the holiday-payment audit looks for.
    fx_holidays: tuple[str, ...] = (
        "2025-04-18", "2025-04-21", "2025-05-01", "2025-12-25", "2025-12-26", "2026-01-01")

    def with_changes(self, **changes) -> "Policy":
        return replace(self, **changes)


DEFAULT_POLICY = Policy()
