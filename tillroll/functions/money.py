"""Exact money arithmetic.

Measures are doubles holding amounts with two decimals. Summing doubles loses
cents on long inputs and makes results depend on summation order, so every
sum here accumulates whole cents as 64-bit integers (exact, order
independent, overflow-checked under ANSI mode, and as cheap as a double sum)
and turns the total into a two-decimal ``DECIMAL`` once per group. Rounding
half away from zero happens only at the end. Means are computed from the
exact cent total and the row count with integer arithmetic, so a mean that
lands exactly on half a cent always rounds away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-decimal money values as DECIMAL; totals widen to 38 digits.
MONEY = "decimal(18,2)"
CENT = Decimal("0.01")


def zero_if_missing(c: Column) -> Column:
    """NULL or NaN become 0.0; every other double is kept."""
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def cents(c: Column) -> Column:
    """A NaN-free two-decimal double as whole cents (64-bit integer)."""
    return F.rint(c * 100.0).cast("long")


def from_cents(total: Column) -> Column:
    """Whole cents back to an exact two-decimal DECIMAL."""
    return total.cast("decimal(35,0)") * F.lit(CENT)


def money(c: Column) -> Column:
    """A NaN-free double measure as an exact two-decimal value."""
    return from_cents(cents(c))


def money_sum(c: Column) -> Column:
    """Exact decimal sum of a double measure (NULL over no rows)."""
    return from_cents(F.sum(cents(c)))


def rounded(c: Column, places: int = 2) -> Column:
    """Round half away from zero and return a double."""
    return F.round(c, places).cast("double")


def sum2(c: Column) -> Column:
    """Exact sum of a measure, rounded to two places, as a double."""
    return rounded(money_sum(c))


def mean_of_cents(total: Column, n: Column) -> Column:
    """``total`` cents over ``n`` rows, rounded half away from zero to two places (NULL for no rows).

    Rounding uses ``(2|cents| + n) div 2n`` in integers, so no intermediate scale
    can move a value across a half cent.
    """
    whole = F.call_function("div", F.abs(total) * 2 + n, n * 2)
    signed = F.when(total < 0, -whole).otherwise(whole)
    return F.when(n > 0, signed.cast("double") / 100.0)


def exact_mean(c: Column) -> Column:
    """Mean of a measure rounded half away from zero to two places."""
    return mean_of_cents(F.sum(cents(c)), F.count(c))


def percent(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``round(numerator / denominator * 100, places)``; NULL for a zero divisor."""
    return F.round(F.try_divide(numerator, denominator) * 100.0, places)


def growth_percent(current: Column, previous: Column) -> Column:
    """``round(100 * (current - previous) / previous, 2)``; NULL when previous is NULL or 0."""
    return F.round(F.try_divide((current - previous) * 100.0, previous), 2)
