"""Pay parameters.

A ``PayPolicy`` holds everything that prices a person-day: the hourly rate,
the evening premium, the length of the base (quarter hours paid without
overtime), the widths and multipliers of the overtime tiers, and the
``corrected`` option.  All money is ``Decimal`` so that pay stays exact until
it is rounded once, to cents, at the end.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class PayPolicy:
    """Rates and thresholds of one pay policy.

    ``corrected`` switches on two fixes: a late shift (starting at or after
    18:00 and running past 06:00 next day) counts time after the second
    18:00 only as evening time, and regular time is floored at zero.
    """

    hourly_rate: Decimal = Decimal("3.75")
    evening_premium: Decimal = Decimal("1.15")
    base_qh: int = 32
    tier1_qh: int = 8
    tier2_qh: int = 8
    tier1_multiplier: Decimal = Decimal("1.25")
    tier2_multiplier: Decimal = Decimal("1.5")
    tier3_multiplier: Decimal = Decimal("2")
    corrected: bool = False
    policy_id: int = 1

    # Prices of one quarter hour of each kind of time.
    @property
    def regular_rate(self) -> Decimal:
        return self.hourly_rate / 4

    @property
    def evening_rate(self) -> Decimal:
        return (self.hourly_rate + self.evening_premium) / 4

    @property
    def tier1_rate(self) -> Decimal:
        return self.hourly_rate * self.tier1_multiplier / 4

    @property
    def tier2_rate(self) -> Decimal:
        return self.hourly_rate * self.tier2_multiplier / 4

    @property
    def tier3_rate(self) -> Decimal:
        return self.hourly_rate * self.tier3_multiplier / 4

    @property
    def rates(self) -> dict[str, Decimal]:
        return {"regular": self.regular_rate, "evening": self.evening_rate,
                "ot25": self.tier1_rate, "ot50": self.tier2_rate, "ot100": self.tier3_rate}

    @property
    def money_scale(self) -> int:
        """Decimal places that hold every quarter-hour price exactly (at least 6)."""
        scale = 6
        for rate in self.rates.values():
            exponent = rate.normalize().as_tuple().exponent
            scale = max(scale, -exponent if isinstance(exponent, int) else 0)
        return scale

    def with_corrections(self) -> "PayPolicy":
        return PayPolicy(**{**self.__dict__, "corrected": True, "policy_id": 2})


STANDARD = PayPolicy()
CORRECTED = STANDARD.with_corrections()
