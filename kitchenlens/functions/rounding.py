"""Exact decimal rounding for report figures.

Report shares and averages are ratios of integers. Rounding them as doubles can
land on the wrong side of a half, so these helpers round the exact rational
number with long arithmetic, halves to even, and only then produce a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio_half_even(num: Column, den: Column) -> Column:
    """Nearest integer to num / den (den > 0), halves to even, as a long.

    Null when den is null or not positive.
    """
    num = num.cast("long")
    den = den.cast("long")
    rem = F.pmod(num, den)
    quo = F.call_function("div", num - rem, den)
    twice = rem * 2
    up = (twice > den) | ((twice == den) & (F.pmod(quo, F.lit(2)) == 1))
    return F.when(den > 0, F.when(up, quo + 1).otherwise(quo))


def hundredths(c: Column) -> Column:
    """A two-decimal double as an exact count of hundredths."""
    return F.rint(c * 100).cast("long")


def mean_of_hundredths(total_hundredths: Column, count: Column) -> Column:
    """Exact mean of values given as a sum of hundredths, to 2 decimals, halves to even.

    Null when count is 0.
    """
    return round_ratio_half_even(total_hundredths, count) / 100


def percent_2dp(part: Column, whole: Column, when_zero: float | None = 0.0) -> Column:
    """100 * part / whole to 2 decimals, halves to even; ``when_zero`` when whole is 0."""
    exact = round_ratio_half_even(part.cast("long") * 10000, whole) / 100
    if when_zero is None:
        return exact
    return F.when(whole == 0, F.lit(when_zero)).otherwise(exact)


def round_half_even_2dp(c: Column) -> Column:
    """Round a double to 2 decimals, halves to even, as pandas does (rint of x * 100)."""
    return F.rint(c * 100) / 100


def zero_fill_count(c: Column) -> Column:
    """An unmatched (null) count after a left join becomes 0, as a long."""
    return F.coalesce(c, F.lit(0)).cast("long")
