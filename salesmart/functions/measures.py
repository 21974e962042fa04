"""Column expressions shared by the views and reports.

Money is summed as exact decimals. Ratios and means are computed from the
exact sums cast to double, so every report divides the same numbers in the
same order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def mean(c: str | Column) -> Column:
    """Mean of the non-NULL values: exact sum divided by their count."""
    x = col(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))


def per_thousand(amount: str | Column, population: str | Column) -> Column:
    """amount per 1,000 people; NULL when the population is 0 or NULL."""
    return ratio(amount, population) * F.lit(1000.0)


def growth_percent(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) / previous x 100; NULL when previous is 0 or NULL."""
    return ratio(col(current) - col(previous), previous) * F.lit(100.0)
