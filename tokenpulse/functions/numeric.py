"""Exact rates and rounding.

Ratios of counts are rounded half up with integer arithmetic, so results do
not depend on binary floating point; means are taken in decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_half_up(num: Column, den: Column, places: int = 2) -> Column:
    """``round_half_up(100 * num / den, places)`` for non-negative counts; null when den is 0."""
    scale = 10 ** places
    # floor((200 * scale * num + den) / (2 * den)) computed exactly: subtract
    # the remainder first, so the decimal division has an integral result.
    x = (num.cast("decimal(38,0)") * F.lit(200 * scale) + den.cast("decimal(38,0)"))
    d = den.cast("decimal(38,0)") * F.lit(2)
    q = (x - F.pmod(x, d)) / d
    return F.when(den > 0, (q / F.lit(scale)).cast("double"))


def percent(num: Column, den: Column, zero=None) -> Column:
    """``100 * num / den`` as a double, unrounded; ``zero`` when den is 0."""
    value = F.lit(100.0) * num.cast("double") / den.cast("double")
    return F.when(den != 0, value).otherwise(F.lit(zero).cast("double"))


def mean_half_up(values: Column, places: int = 2) -> Column:
    """Mean of double values taken in decimal, rounded half up (an aggregate)."""
    return F.round(F.avg(values.cast("decimal(28,9)")), places).cast("double")


def decimal_sum(values: Column, precision: int = 25, scale: int = 2) -> Column:
    """Exact sum of a decimal column as ``decimal(precision, scale)`` (an aggregate)."""
    return F.sum(values).cast(f"decimal({precision},{scale})")


def divide_half_up(num: Column, den: Column, places: int = 2) -> Column:
    """``round_half_up(num / den, places)`` exactly, as ``decimal(38, places)``.

    ``num`` is a decimal with at most 6 places (or integral) and ``den`` a
    count; halves round away from zero. Null when ``den`` is 0 or null.
    With ``n = |num| * 10**(places + 6)`` (an integer), the result is
    ``floor((2n + den * 10**6) / (2 * den * 10**6)) / 10**places``.
    """
    scale = 10 ** places
    n = (F.abs(num).cast("decimal(38,6)") * F.lit(scale * 1_000_000)).cast("decimal(38,0)")
    den = den.cast("decimal(38,0)")
    x = n * F.lit(2) + den * F.lit(1_000_000)
    d = den * F.lit(2_000_000)
    q = (x - F.pmod(x, d)) / d
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(den > 0, (signed / F.lit(scale)).cast(f"decimal(38,{places})"))
