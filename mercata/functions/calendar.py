"""Calendar parts and English names that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Sunday first (Spark's dayofweek numbering).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")
# English month names, January first.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")
NAME_WIDTH = 9


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _names(values: tuple[str, ...], pad: bool) -> Column:
    return F.array(*[F.lit(v.ljust(NAME_WIDTH) if pad else v) for v in values])


def weekday_name(c: str | Column, pad: bool = True) -> Column:
    """English weekday name, blank-padded to 9 characters by default."""
    return F.element_at(_names(WEEKDAY_NAMES, pad), F.dayofweek(_col(c)))


def month_name(c: str | Column, pad: bool = True) -> Column:
    """English month name of a date, blank-padded to 9 characters by default."""
    return month_name_of_number(F.month(_col(c)), pad)


def month_name_of_number(m: str | Column, pad: bool = True) -> Column:
    """English name of month number 1-12, blank-padded to 9 characters by default."""
    return F.element_at(_names(MONTH_NAMES, pad), _col(m).cast("int"))


def weekday_sunday0(c: str | Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def parse_day_month_year(c: str | Column, pivot_year: int = 70) -> Column:
    """Parse 'd/m/yy' (one or two digits per field) to a date; NULL when invalid.

    Two-digit years from ``pivot_year`` up are 19yy, the rest 20yy.
    """
    c = _col(c)
    pattern = r"^(\d{1,2})/(\d{1,2})/(\d{1,2})$"
    day = F.regexp_extract(c, pattern, 1)
    month = F.regexp_extract(c, pattern, 2)
    yy = F.regexp_extract(c, pattern, 3).try_cast("int")
    year = F.when(yy >= pivot_year, yy + 1900).otherwise(yy + 2000)
    text = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(c.rlike(pattern), text.try_cast("date"))
