"""Numeric expressions with the rounding and null handling shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(28,2)"


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale the double, round half to even and scale back, as NumPy does.

    Spark's ``round`` and ``bround`` use the value's decimal string representation and differ at halfway points.
    """
    scale = float(10**decimals)
    return F.rint(value * scale) / scale


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Apply min-max scaling to [0, 1]. A zero-width range yields 0, and nulls stay null."""
    return F.when(high > low, (value - low) / (high - low)).when(value.isNotNull(), 0.0)


def sum_money(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of the amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def sum_counts(count: Column | str) -> Column:
    """Aggregate function: return the sum of partial counts, or 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))


def avg_money(amount: Column | str) -> Column:
    """Aggregate function: return the mean amount as a double. A decimal ``avg`` would keep only six decimal places."""
    return safe_divide(F.sum(amount), F.count(amount))
