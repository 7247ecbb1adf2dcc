"""Exact ratios and rounding.

Reports round means and ratios to a few places with a stated tie rule. Doing
that on doubles decides ties by representation error (1.005 is stored as
1.00499...). These helpers divide whole numbers instead: the quotient is split
into an integer part and a remainder, and the tie rule looks at twice the
remainder against the divisor, so a tie is a tie exactly.

Inputs are integral columns; decimals are scaled to integers first (km with two
places becomes hundredths). A zero or NULL divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rounded_quotient(num: Column, den: Column, half_even: bool) -> Column:
    """round(num / den) to a whole number; num and den are bigint, den may be negative."""
    negative = (num < 0) != (den < 0)
    a = F.abs(num)
    b = F.abs(F.when(den != 0, den))  # NULL divisor instead of a division error
    rem = a % b
    # a - rem is an exact multiple of b, so the decimal quotient is a whole number.
    whole = ((a - rem).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("bigint")
    twice_rem = rem * 2
    if half_even:
        up = (twice_rem > b) | ((twice_rem == b) & (whole % 2 == 1))
    else:
        up = twice_rem >= b
    magnitude = whole + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.when(negative, -magnitude).otherwise(magnitude)


def round_ratio(
    num: Column, den: Column, places: int = 0, *, half_even: bool = False
) -> Column:
    """num / den rounded to ``places`` decimals, as double when places > 0 else bigint.

    ``half_even`` picks the tie rule: halves to even, otherwise halves away from zero.
    """
    scale = 10**places
    n = num.cast("bigint") * F.lit(scale)
    r = _rounded_quotient(n, den.cast("bigint"), half_even)
    if places == 0:
        return r
    return r.cast("double") / F.lit(float(scale))


def to_hundredths(c: Column) -> Column:
    """A decimal with at most two places as a whole number of hundredths."""
    return (c * 100).cast("bigint")
