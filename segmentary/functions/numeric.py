"""Rounding and money helpers.

Money is summed as DECIMAL so that totals do not depend on partitioning, then rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: Column | str, scale: int) -> Column:
    """Round half to even (banker's rounding), the rounding of NumPy and of the reports."""
    return F.bround(_col(c), scale)


def money_double(c: Column | str, scale: int = 2) -> Column:
    """Round an exact DECIMAL sum half to even and expose it as DOUBLE."""
    return F.bround(_col(c), scale).cast("double")


def pct(part: Column | str, whole: Column | str, scale: int = 1) -> Column:
    """``100 * part / whole`` rounded half to even; NULL when ``whole`` is zero."""
    return F.bround(F.try_divide(_col(part) * F.lit(100.0), _col(whole)).cast("double"), scale)


def ratio_half_even(num: Column | str, den: Column | str, scale: int) -> Column:
    """``num / den`` rounded half to even at ``scale`` decimals, exactly, as DOUBLE.

    ``num`` and ``den`` must be non-negative whole numbers (counts, sums of days, sums of cents). Integer
    division avoids the double rounding of a decimal average followed by a second rounding.
    """
    n = _col(num).cast("decimal(38,0)") * F.lit(10 ** scale).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    quotient = F.floor(F.try_divide(n, d)).cast("decimal(38,0)")
    # try_divide rounds; correct the quotient so that 0 <= remainder < d.
    quotient = F.when(quotient * d > n, quotient - 1).otherwise(quotient)
    quotient = F.when((quotient + 1) * d <= n, quotient + 1).otherwise(quotient)
    rem = n - quotient * d
    up = F.when(rem * 2 > d, 1).when((rem * 2 == d) & (F.pmod(quotient, F.lit(2)) == 1), 1).otherwise(0)
    return F.when(d > 0, ((quotient + up) / F.lit(10 ** scale)).cast("double"))


def cents(c: Column | str) -> Column:
    """A two-decimal amount as a whole number of cents."""
    return (_col(c).cast(MONEY) * F.lit(100)).cast("decimal(38,0)")
