"""Exact money and ratio arithmetic.

Spark's decimal division keeps six fractional digits and rounds them before
``round(..., 2)`` applies, which rounds twice (0.004999975 becomes 0.01).  The
helpers here divide whole numbers exactly and round once, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
WHOLE = "decimal(38,0)"


def as_money(col: Column) -> Column:
    """Cast a decimal amount or sum to ``decimal(38,2)``."""
    return col.cast(MONEY)


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY)


def unscaled(col: Column, scale: int = 2) -> Column:
    """The value times ``10**scale`` as an exact whole number."""
    return (col * F.lit(Decimal(10) ** scale)).cast(WHOLE)


def exact_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` must hold whole numbers (integers or ``decimal(p,0)``).
    NULL when ``den`` is NULL or zero.  The quotient is formed with an exact
    integer division: ``(2*|n|*10^s + |d|) div (2*|d|)``.
    """
    n = num.cast(WHOLE)
    d = den.cast(WHOLE)
    a = F.abs(n) * F.lit(Decimal(2 * 10**scale)) + F.abs(d)
    b = F.abs(d) * F.lit(Decimal(2))
    q = ((a - a % b) / b).cast(WHOLE)
    magnitude = q * F.lit(Decimal(1).scaleb(-scale))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed).cast(f"decimal(38,{scale})")


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 * part / whole`` for counts, rounded exactly."""
    return exact_ratio(part.cast(WHOLE) * F.lit(Decimal(100)), whole, scale)


def exact_mean(total: Column, count: Column, input_scale: int = 2, scale: int = 2) -> Column:
    """Mean from a sum with ``input_scale`` decimals and a count, rounded exactly."""
    return exact_ratio(unscaled(total, input_scale), count.cast(WHOLE) * F.lit(Decimal(10) ** input_scale), scale)


def growth_pct(current: Column, previous: Column, scale: int = 2) -> Column:
    """Percentage change of a money value on the previous one; NULL if that is NULL or 0."""
    return exact_ratio(unscaled(current - previous) * F.lit(Decimal(100)), unscaled(previous), scale)
