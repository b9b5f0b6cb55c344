"""Exact money arithmetic on decimals.

Averages of money are rounded to cents with halves away from zero. Dividing two
decimals in Spark first rounds the quotient to a fixed scale and would round
twice, so the rounding is done on whole numbers of the amount's smallest unit.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def div_round_half_away(amount: Column | str, count: Column | str, scale: int = 2,
                        amount_scale: int = 4) -> Column:
    """``round(amount / count, scale)`` with halves away from zero, computed exactly.

    ``amount`` is a decimal with ``amount_scale`` fractional digits, ``count`` a
    positive integer. Returns ``DECIMAL(38, scale)``; null when ``count`` is 0 or null.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    n = F.col(count) if isinstance(count, str) else count
    units = (a * F.lit(10 ** amount_scale)).cast("decimal(38,0)")
    step = F.lit(10 ** (amount_scale - scale)).cast("decimal(38,0)")
    n_dec = n.cast("decimal(38,0)")
    denom = step * n_dec * F.lit(2)
    # floor((2|u| + step*n) / (2*step*n)) is |u| / (step*n) rounded half up; the
    # remainder is taken off first so the decimal division is exact.
    num = F.abs(units) * F.lit(2) + step * n_dec
    q = ((num - num % denom) / denom).cast("decimal(38,0)")
    signed = F.when(units < 0, -q).otherwise(q)
    result = (signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(38,{scale})")
    return F.when(n.isNull() | (n == 0), F.lit(None).cast(f"decimal(38,{scale})")).otherwise(result)
