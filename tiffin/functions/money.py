"""Payout rules. Amounts stay exact decimals and are rounded once, at the end."""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Casting to these types rounds half away from zero and raises on overflow.
MONEY_TYPE = "decimal(14,2)"
MONEY_TOTAL_TYPE = "decimal(24,2)"


@dataclass(frozen=True)
class PayoutTier:
    """Courier payout terms for ratings of ``from_rating`` and above."""

    from_rating: float
    share: Decimal
    minimum: Decimal

    def pay(self, order_total: Column) -> Column:
        """Return the greater of the tier's share of ``order_total`` and its minimum payout."""
        return F.greatest(order_total * self.share, F.lit(self.minimum))


@dataclass(frozen=True)
class Tariff:
    """Commercial terms used by both marts. ``tiers`` must be in ascending order of rating."""

    processing_fee: Decimal
    tip_share: Decimal
    tiers: tuple[PayoutTier, ...]

    def fee(self, revenue: Column) -> Column:
        """Return the platform's processing fee on a restaurant's revenue."""
        return revenue * self.processing_fee

    def restaurant_reward(self, revenue: Column, bonus_payments: Column) -> Column:
        """Return the amount owed to the restaurant, which can be negative."""
        return revenue - self.fee(revenue) - bonus_payments

    def tip_pay(self, tips: Column) -> Column:
        """Return the courier's share of the tips."""
        return tips * self.tip_share

    def by_tier(
        self, mean_rating: Column, value_fn: Callable[[PayoutTier], Column]
    ) -> Column:
        """Apply ``value_fn`` to the tier matching ``mean_rating``. Lower bounds are inclusive."""
        # Floating-point error can put a mean just below a tier boundary that it should equal.
        rating = F.round(mean_rating, 10)
        result = value_fn(self.tiers[0])
        for tier in self.tiers[1:]:
            result = F.when(rating >= tier.from_rating, value_fn(tier)).otherwise(
                result
            )
        return result

    def share(self, mean_rating: Column) -> Column:
        """Return the courier's share of the order total for ``mean_rating``."""
        return self.by_tier(mean_rating, lambda tier: F.lit(tier.share))


# Processing fee on revenue, the courier's share of tips, and courier payout tiers by mean rating.
STANDARD_TARIFF = Tariff(
    processing_fee=Decimal("0.25"),
    tip_share=Decimal("0.95"),
    tiers=(
        PayoutTier(0.0, Decimal("0.05"), Decimal("100")),
        PayoutTier(4.0, Decimal("0.07"), Decimal("150")),
        PayoutTier(4.5, Decimal("0.08"), Decimal("175")),
        PayoutTier(4.9, Decimal("0.10"), Decimal("200")),
    ),
)


def whole_units(price: Column) -> Column:
    """Truncate a price toward zero to a whole number."""
    return price.cast("bigint").cast(MONEY_TYPE)


def sum_money(amount: Column | str, alias: str | None = None) -> Column:
    """Sum amounts that are already rounded. ``alias`` defaults to the input column name."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE).alias(alias or amount)
