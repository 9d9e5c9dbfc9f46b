"""Exact, NULL-safe ratios rounded half away from zero.

Reports publish percentages, means and rates rounded to a fixed number of places.  Dividing
doubles loses ties (23 / 80 * 100 is 28.749999... as a double, so ``round`` gives 28.7 instead
of 28.8), and Spark's decimal division rounds its quotient before ``round`` sees it.  Both
are avoided by rounding in integer arithmetic::

    q = (2 * |n| * 10^(places + shift) + d) div (2 * d)
    result = sign(n) * q / 10^places

which is floor(x + 1/2) for x = |n| * 10^shift / d * 10^places, i.e. half away from zero.
Everything stays a JVM expression inside whole-stage code generation.  Overflow is not
silent: with ANSI mode on, Spark raises instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str, places: int,
          shift: int = 0) -> Column:
    """Round ``numerator * 10**shift / denominator`` half away from zero to ``places``.

    Both operands must be integral (counts, or money already converted to cents).  The
    result is a double holding the correctly rounded decimal; it is NULL when either
    operand is NULL or the denominator is 0.  ``places + shift`` must not be negative.
    """
    if places < 0 or places + shift < 0:
        raise ValueError("places and places + shift must be >= 0")
    n = _col(numerator).cast("long")
    d = F.nullif(_col(denominator).cast("long"), F.lit(0))
    factor = F.lit(2 * 10 ** (places + shift)).cast("long")
    quotient = F.call_function("div", F.abs(n) * factor + d, d * F.lit(2).cast("long"))
    return (F.signum(n) * quotient / F.lit(float(10 ** places))).cast("double")


def pct(numerator: Column | str, denominator: Column | str, places: int = 1) -> Column:
    """Percentage ``100 * numerator / denominator`` rounded to ``places`` (default 1)."""
    return ratio(numerator, denominator, places, shift=2)


def money_ratio(amount: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """``amount / denominator`` for a decimal amount with two places (such as a revenue sum),
    rounded to ``places``.  The amount is converted to whole cents exactly before dividing."""
    cents = (_col(amount) * F.lit(100)).cast("long")
    return ratio(cents, denominator, places, shift=-2)
