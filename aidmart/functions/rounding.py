"""Exact half-up rounding of ratios.

Percentages and means in the reports are rounded half-up from the exact ratio.
Rounding a double (or a decimal quotient Spark already cut to six places) can land
on the wrong side of a tie, so the ratio is rounded with integer arithmetic on
decimal(38,0): for n / d at ``scale`` places the result is
``sign * floor((2*|n|*10^scale + |d|) / (2*|d|)) / 10^scale``.
Callers pass integer-valued numerators and denominators (money in cents).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def scaled_half_up(num: Column, den: Column, scale: int) -> Column:
    """round_half_up(num / den, scale) * 10^scale as decimal(38,0), however large; NULL when den is 0 or NULL."""
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    top = F.abs(n) * F.lit(2 * 10**scale).cast(_WIDE) + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast(_WIDE)
    quotient = ((top - top % bottom) / bottom).cast(_WIDE)
    return F.when(d != 0, F.when((n < 0) != (d < 0), -quotient).otherwise(quotient))


def half_up_ratio(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half-up to ``scale`` places, as double."""
    return scaled_half_up(num, den, scale).cast("double") / F.lit(float(10**scale))


def half_up_decimal(num: Column, den: Column, scale: int, precision: int) -> Column:
    """num / den rounded half-up to ``scale`` places, as decimal(precision, scale); NULL if it does not fit."""
    return (scaled_half_up(num, den, scale) / F.lit(10**scale).cast(_WIDE)).try_cast(f"decimal({precision},{scale})")


def cents(amount: Column) -> Column:
    """A decimal(.,2) money amount as an integer number of cents."""
    return (amount * F.lit(100)).cast(_WIDE)


def percent_of(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 * part / whole, half-up to ``scale`` places, for integer-valued columns."""
    return half_up_ratio(part.cast(_WIDE) * F.lit(100), whole, scale)
