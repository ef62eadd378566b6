"""Rounding, currency conversion and exact sums for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide

MONEY_TYPE = "decimal(20,2)"


def round_two_places(value: Column) -> Column:
    """Round a double to two decimal places: scale by 100, round half to even, scale back.

    Spark's `round` and `bround` use a double's decimal string representation and differ by a cent for values
    such as 1.015. Adding 0.0 normalizes negative zero.
    """
    return rint(value * 100) / 100 + 0.0


def convert(amount: Column, rate: Column) -> Column:
    """Convert an amount at the given exchange rate, rounding to cents before and after."""
    return round_two_places(round_two_places(amount) * rate)


def growth_factor(percent: Column) -> Column:
    """Convert a percentage change to a multiplier, which is below 1 when prices fall."""
    return 1 + percent / 100


def uplift(price_index: Column, base_index: Column) -> Column:
    """Return the inflation adjustment factor from `price_index` to `base_index`."""
    return try_divide(base_index, price_index)


def cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents. Integer sums are exact in any order and far cheaper than decimal sums."""
    amount = col(amount) if isinstance(amount, str) else amount
    return rint(amount * 100).cast("bigint")


def cents_to_decimal(amount_cents: Column | str) -> Column:
    """Convert integer cents to a decimal amount."""
    amount_cents = col(amount_cents) if isinstance(amount_cents, str) else amount_cents
    return (amount_cents.cast("decimal(20,0)") / 100).cast(MONEY_TYPE)


def total_cents(amount: Column | str) -> Column:
    """Aggregate amounts to an exact sum in cents, or 0 if there are no non-null values."""
    return coalesce(F.sum(cents(amount)), lit(0))


def total(amount: Column | str) -> Column:
    """Aggregate amounts to an exact decimal sum, or 0 if there are no non-null values."""
    return cents_to_decimal(total_cents(amount))
