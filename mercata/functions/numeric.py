"""Exact ratios and rounding.

Spark's ``avg`` over integers is a double and over decimals keeps only four extra
digits, so a mean rounded afterwards can land on the wrong side of a half. These
helpers divide exact decimal sums instead and round half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(num: str | Column, den: str | Column, digits: int | None = 2,
                num_type: str = "decimal(22,0)", den_type: str = "decimal(20,0)") -> Column:
    """``num / den`` as a double, rounded half away from zero to ``digits``.

    NULL when either side is NULL or ``den`` is 0. ``digits=None`` leaves the
    quotient unrounded (exact to 16 places before the conversion to double).
    """
    q = F.try_divide(_col(num).cast(num_type), _col(den).cast(den_type))
    if digits is not None:
        q = F.round(q, digits)
    return q.cast("double")


def exact_percent(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero."""
    return exact_ratio(_col(num).cast("decimal(20,0)") * 100, den, digits)


def exact_quotient(num: str | Column, den: str | Column, num_type: str, den_type: str) -> Column:
    """Unrounded ``num / den`` computed in decimals, then as a double; NULL on a zero divisor."""
    return F.try_divide(_col(num).cast(num_type), _col(den).cast(den_type)).cast("double")


def rounded(c: str | Column, digits: int = 2) -> Column:
    """Round half away from zero to ``digits`` places, as a double."""
    return F.round(_col(c), digits).cast("double")
