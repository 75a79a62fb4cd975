"""Exact rounding of ratios.

Report percentages and means are rounded half away from zero from the exact
rational value. Dividing in floating point first can land just below a tie
(``100 * 23 / 4000`` is 0.57499...), so the helpers round with integer
arithmetic and only convert to double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Integer division of two integral columns, truncating toward zero."""
    return F.call_function("div", a, b)


def round_ratio(num: Column, den: Column, scale: int = 1, dp: int = 2) -> Column:
    """``round(scale * num / den, dp)`` half away from zero, exactly; NULL when ``den`` is 0 or NULL.

    ``num`` and ``den`` must be integral; the result is a double.
    """
    unit = 10**dp
    n = num.cast("long") * F.lit(scale * unit)
    d = den.cast("long")
    q = int_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(unit)))


def pct(num: Column, den: Column, dp: int = 2) -> Column:
    """``100 * num / den`` to ``dp`` decimals, NULL when ``den`` is 0 (the reports' NULLIF guard)."""
    return round_ratio(num, den, 100, dp)


def mean_ratio(total: Column, count: Column, divisor: int = 1, dp: int = 1) -> Column:
    """Mean ``total / count`` divided by ``divisor`` and rounded to ``dp``, exactly.

    Used for mean engagement seconds: the mean of millisecond sums over 1000.
    """
    return round_ratio(total, count.cast("long") * F.lit(divisor), 1, dp)
