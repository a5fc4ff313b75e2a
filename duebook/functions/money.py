"""Exact money arithmetic.

Amounts stay decimal and are rounded to cents only once, half away from zero, by the final cast.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.schemas import MONEY, MONEY_TOTAL

CENT = Decimal("0.01")
PLAIN_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0, preserving its decimal type."""
    return F.coalesce(amount, F.lit(Decimal(0)))


def round_total(amount: Column | str) -> Column:
    """Round an amount to cents as `MONEY_TOTAL`, treating null as 0."""
    return coalesce_zero(amount).cast(MONEY_TOTAL)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return round_total(F.sum(amount))


def percent_of(amount: Column, percent: Column) -> Column:
    """Return the given percentage of the amount, without rounding."""
    return amount * percent * CENT


def divide_amount(amount: Column, divisor: Column) -> Column:
    """Divide the amount by an integer and round to cents. Return null if the divisor is 0."""
    # Decimal division keeps more digits than the divisor has, so the cast can't cause a double-rounding error.
    return F.try_divide(amount, divisor).cast(MONEY)


def exact_mean(amount: Column | str) -> Column:
    """Return the group mean rounded to cents. `avg` rounds to six places first and can be off by a cent."""
    return divide_amount(F.sum(amount), F.count(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is null or 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def to_cents(amount: Column | str) -> Column:
    """Convert to integer cents, treating null as 0. Integers sum faster than decimals over many small groups."""
    return (coalesce_zero(amount) * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a `MONEY_TOTAL` amount."""
    return round_total(cents * CENT)


def parse_money(text: Column) -> Column:
    """Trim and parse a price string as `MONEY`. Return null if it isn't a plain number or overflows the type."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_NUMBER_PATTERN), trimmed.try_cast(MONEY))
