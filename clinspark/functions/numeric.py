"""Numeric helpers: exact rounding of ratios and reading validity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c) -> Column:
    """True when a double is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def floor_div(a, b) -> Column:
    """Integer division rounded down (exact for 64-bit integers, negative values included)."""
    a, b = _col(a), _col(b)
    return F.call_function("div", a - F.pmod(a, b), b)


def ceil_div(a, b) -> Column:
    """Integer division rounded up (exact for 64-bit integers)."""
    return -floor_div(-_col(a), b)


def rounded_ratio(num, den, factor: int = 1, scale: int = 0) -> Column:
    """``factor * num / den`` rounded half away from zero to 2 decimals, exactly.

    ``num`` and ``den`` are exact numbers: integers, or decimals whose values
    have at most ``scale`` decimals (they are multiplied by ``10**scale`` to
    become integers). Integer arithmetic on ``decimal(38,0)`` avoids the
    binary rounding of ``round(double)``. NULL when ``den`` is 0 or NULL.
    """
    dec = "decimal(38,0)"
    n = (_col(num) * F.lit(10 ** scale)).cast(dec)
    d = _col(den).cast(dec) * F.lit(10 ** scale).cast(dec)
    # floor((200 * factor * |n| + d) / (2 * d)) is 100 * factor * |n| / d rounded
    # half up; a - pmod(a, b) is divisible by b, so the division is exact.
    a = F.lit(200 * factor).cast(dec) * F.abs(n) + d
    b = F.lit(2).cast(dec) * d
    whole = ((a - F.pmod(a, b)) / b).cast(dec) * F.signum(n).cast(dec)
    denominator = F.lit(100)
    return F.when(d != 0, (whole / denominator).cast("double"))


def rounded_mean(total, count, scale: int = 0) -> Column:
    """Mean ``total / count`` rounded half away from zero to 2 decimals."""
    return rounded_ratio(total, count, 1, scale)


def rounded_percentage(part, whole) -> Column:
    """``100 * part / whole`` rounded half away from zero to 2 decimals."""
    return rounded_ratio(part, whole, 100)
