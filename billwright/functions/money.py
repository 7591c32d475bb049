"""Exact decimal prices, discounts and VAT. Amounts are rounded to cents, half away from zero."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from billwright.schemas import AMOUNT, AMOUNT_SUM, PERCENT

# Volume discounts as (minimum quantity of one product, percent off the whole line).
DISCOUNT_TIERS = ((Decimal(5), Decimal(5)), (Decimal(10), Decimal(10)))
VAT_RATE = Decimal("0.21")


@dataclass(frozen=True)
class Tariff:
    """Pricing configuration: volume discount tiers and the VAT rate."""

    discount_tiers: tuple[tuple[Decimal, Decimal], ...] = DISCOUNT_TIERS
    vat_rate: Decimal = VAT_RATE

    def __post_init__(self) -> None:
        numbers = [
            self.vat_rate,
            *(number for tier in self.discount_tiers for number in tier),
        ]
        if not all(
            isinstance(number, Decimal | int) and number >= 0 for number in numbers
        ):
            raise ValueError(
                "tiers and VAT rate must be Decimal or int values of at least zero"
            )
        if any(percent > 100 for _, percent in self.discount_tiers):
            raise ValueError("a discount cannot exceed 100 percent")

    def discount_pct(self, quantity: Column) -> Column:
        """Return the discount percentage of the highest tier the quantity qualifies for, or 0."""
        percent = lit(0)
        for threshold, tier_percent in sorted(self.discount_tiers):
            percent = when(quantity >= threshold, lit(tier_percent)).otherwise(percent)
        return percent.cast(PERCENT)

    def vat(self, net_total: Column) -> Column:
        return F.round(net_total * lit(self.vat_rate), 2)


STANDARD_TARIFF = Tariff()


def line_subtotal(quantity: Column, unit_price: Column, discount_pct: Column) -> Column:
    """Compute the discounted line subtotal exactly, rounding once at the end."""
    return F.round(
        quantity * unit_price * ((100 - discount_pct) * lit(Decimal("0.01"))), 2
    )


def overflows(amount: Column) -> Column:
    """Check whether an amount overflows the decimal type used for invoice amounts."""
    return F.abs(amount) >= 10 ** (AMOUNT.precision - AMOUNT.scale)


def or_zero(total: Column | str) -> Column:
    """Coalesce a null total to 0.00 and cast it to `AMOUNT_SUM`."""
    return coalesce(total, lit(0)).cast(AMOUNT_SUM)
