"""Rating-tiered courier payouts.

A courier's monthly average rating ``r`` picks a tier; each delivery of amount
``s`` then earns a share of ``s`` with a minimum. Tiers are data, and both the
tier test and the payout are generated from them.

The tier test never divides: ``r = rate_sum / rated`` is compared with a
rational bound ``p/q`` as ``rate_sum * q`` against ``p * rated``, so an
average such as 4.8965... is never rounded into the next tier.

Two rule sets exist. ``as_written`` reproduces the source system's payout
statement literally: its second tier requires ``4 <= r < 4``, an average of
exactly 4.9 matches no tier, and a share exactly equal to the minimum pays
nothing. ``corrected`` closes those gaps: contiguous tiers and
``greatest(share, minimum)``.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from settleflow.functions.money import dec


@dataclass(frozen=True)
class Tier:
    share: str
    minimum: str
    lower: Fraction | None = None
    lower_inclusive: bool = True
    upper: Fraction | None = None
    upper_inclusive: bool = False


@dataclass(frozen=True)
class PayoutRules:
    name: str
    tiers: tuple[Tier, ...]
    # True: pay the share when above the minimum, the minimum when below, and
    # nothing when they are equal (the source's two strict comparisons).
    strict_minimum: bool

    def in_tier(self, tier: Tier, rate_sum: Column, rated: Column) -> Column:
        """Whether ``rate_sum / rated`` lies in the tier; false when nothing was rated."""
        cond = rated > 0
        if tier.lower is not None:
            lhs, rhs = rate_sum * tier.lower.denominator, rated * tier.lower.numerator
            cond = cond & ((lhs >= rhs) if tier.lower_inclusive else (lhs > rhs))
        if tier.upper is not None:
            lhs, rhs = rate_sum * tier.upper.denominator, rated * tier.upper.numerator
            cond = cond & ((lhs <= rhs) if tier.upper_inclusive else (lhs < rhs))
        return cond

    def by_tier(self, values: list[Column], rate_sum: Column, rated: Column) -> Column:
        """The value of the tier that the average rating falls in; 0 when it falls in none."""
        picked = F
        for tier, value in zip(self.tiers, values):
            picked = picked.when(self.in_tier(tier, rate_sum, rated), value)
        return picked.otherwise(dec("0"))

    def delivery_payout(self, tier: Tier, amount: Column) -> Column:
        """Unrounded payout of one delivery under a tier; 0 for a missing amount."""
        share = amount * dec(tier.share)
        minimum = dec(tier.minimum)
        if self.strict_minimum:
            pay = (F.when(share > minimum, share)
                   .when(share < minimum, minimum)
                   .otherwise(dec("0")))
        else:
            pay = F.greatest(share, minimum)
        return F.when(amount.isNull(), dec("0")).otherwise(pay)


_4 = Fraction(4)
_45 = Fraction(9, 2)
_49 = Fraction(49, 10)

# Tiers as the source system writes them: (share, minimum) per rating band.
AS_WRITTEN = PayoutRules(
    name="as_written",
    strict_minimum=True,
    tiers=(
        Tier("0.05", "100", upper=_4),
        Tier("0.07", "150", lower=_4, upper=_4),
        Tier("0.08", "175", lower=_45, upper=_49),
        Tier("0.10", "200", lower=_49, lower_inclusive=False),
    ),
)

# Corrected tiers: <4 (5%, 100), [4, 4.5) (7%, 150), [4.5, 4.9) (8%, 175), >=4.9 (10%, 200).
CORRECTED = PayoutRules(
    name="corrected",
    strict_minimum=False,
    tiers=(
        Tier("0.05", "100", upper=_4),
        Tier("0.07", "150", lower=_4, upper=_45),
        Tier("0.08", "175", lower=_45, upper=_49),
        Tier("0.10", "200", lower=_49),
    ),
)

RULES = {AS_WRITTEN.name: AS_WRITTEN, CORRECTED.name: CORRECTED}


def payout_rules(name: str) -> PayoutRules:
    try:
        return RULES[name]
    except KeyError:
        raise ValueError(f"unknown payout rules {name!r}; use one of {sorted(RULES)}") from None
