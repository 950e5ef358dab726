"""Exact rounding of means and ratios to a fixed number of decimals.

Spark's ``round`` on a double rounds the binary value, and ``avg`` of a
decimal is already rounded at six places, so rounding either again can land
on the wrong side of a half. These helpers keep the numerator and the
denominator as integers (or exact decimals) and round the true quotient,
halves away from zero, with one integral division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rounded_units(num: Column, den: Column, places: int) -> Column:
    """round(num / den * 10**places), halves away from zero, as an exact integral value.

    Uses |q| = floor((2 * 10**p * |num| + |den|) / (2 * |den|)), which is
    floor(|num / den| * 10**p + 1/2), then restores the sign.
    """
    scale = 10**places
    a = F.abs(num)
    b = F.abs(den)
    top = (F.lit(2 * scale) * a + b).cast("decimal(38,0)")
    bottom = (F.lit(2) * b).cast("decimal(38,0)")
    # Exact floor division: the remainder is removed first, so the quotient is whole.
    units = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    negative = (num < 0) != (den < 0)
    return F.when(negative, -units).otherwise(units)


def ratio_half_away(num: Column, den: Column, places: int = 2) -> Column:
    """num / den rounded to ``places`` decimals, halves away from zero, as a double.

    NULL when either side is NULL or the denominator is 0. The numerator and
    denominator must be integral (counts or sums of integers).
    """
    units = _rounded_units(num.cast("decimal(38,0)"), den.cast("decimal(38,0)"), places)
    return F.when(den != 0, units.cast("double") / F.lit(float(10**places)))


def mean_half_away(total: Column, count: Column, places: int = 2) -> Column:
    """Mean of integers from their sum and count, rounded like ``ratio_half_away``."""
    return ratio_half_away(total, count, places)


def mean_cents_to_decimal(total: Column, count: Column) -> Column:
    """Mean of ``decimal(_, 2)`` values from their exact sum and count, as ``decimal(18,2)``.

    The sum is scaled to cents, divided exactly and rounded halves away from
    zero, so the result never depends on intermediate rounding.
    """
    cents = (total * F.lit(100)).cast("decimal(38,0)")
    units = _rounded_units(cents, count.cast("decimal(38,0)"), 0)
    return F.when(count != 0, (units.cast("decimal(38,0)") / F.lit(100)).cast("decimal(18,2)"))
