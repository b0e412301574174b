"""Exact decimal arithmetic for rates and percentages.

Rates are published as exact quotients rounded half-up; doing them in
doubles gives different last digits (23/160 as a percentage is 14.375, which
a double rounds down), so these helpers stay in integers and decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_20(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half-up to 20 places, as decimal(24,20).

    NULL when the denominator is NULL or not above 0, or the numerator is
    NULL.  A decimal(19,9) divided by an int (decimal(10,0)) gets exactly 20
    fractional digits, so the division itself does the single rounding.
    """
    quotient = numerator.cast("decimal(19,9)") / denominator.cast("int")
    return F.when(denominator > 0, quotient.cast("decimal(24,20)"))


def percent_2(count: Column, total: Column) -> Column:
    """count / total * 100 rounded half-up to 2 places, as decimal(5,2); NULL when total is 0.

    Computed in integers: floor((20000 k + n) / 2n) hundredths, exact for k >= 0.
    """
    k = count.cast("long")
    n = total.cast("long")
    hundredths = F.floor((k * 20000 + n) / (n * 2))
    return F.when(n > 0, (hundredths.cast("decimal(20,0)") / 100).cast("decimal(5,2)"))


def mean_1(total: Column, count: Column) -> Column:
    """total / count rounded half away from zero to 1 place, as decimal(11,1); NULL when count is 0."""
    s = total.cast("long")
    n = count.cast("long")
    tenths = F.floor((F.abs(s) * 20 + n) / (n * 2)) * F.signum(s)
    return F.when(n > 0, (tenths.cast("decimal(20,0)") / 10).cast("decimal(11,1)"))
