"""Cleaning of text typed by staff or exported by source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that stand for a missing modifier in the order lines.
MISSING_TOKENS = ("", "null", "NaN")

# Cancellation texts of the dispatch table and their codes.
CANCELLATION_CODES = {"Restaurant Cancellation": "rc", "Customer Cancellation": "cc"}

_PICKUP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: str | Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL for the exact missing-value texts, the text itself otherwise."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def is_present(c: str | Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when a modifier holds something other than a missing-value text."""
    c = _col(c)
    return F.coalesce(~c.isin(*tokens), F.lit(False))


def distance_km(c: str | Column) -> Column:
    """'12.4km', '12.4 KM', '12.4' -> 12.400; 'null' or other text -> NULL."""
    stripped = F.trim(F.rtrim(F.lower(_col(c)), F.lit("km")))
    return stripped.try_cast("decimal(12,3)")


def duration_mins(c: str | Column) -> Column:
    """The whole number formed by every digit of the text ('25 mins' 25, '25.5' 255)."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("decimal(12,3)"))


def cancellation_code(c: str | Column, codes: dict[str, str] = CANCELLATION_CODES) -> Column:
    """Code of a trimmed cancellation text; NULL (delivered) for anything else."""
    trimmed = F.trim(_col(c))
    out = None
    for text, code in codes.items():
        out = (F.when if out is None else out.when)(trimmed == text, F.lit(code))
    return out


def pickup_timestamp(c: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' as timestamp_ntz; any other text gives NULL."""
    c = _col(c)
    return F.when(c.rlike(_PICKUP_PATTERN), c.try_cast("timestamp_ntz"))


def minute_field(start: str | Column, end: str | Column) -> Column:
    """Minutes field of ``end - start``: whole minutes modulo 60 (75 minutes gives 15)."""
    return (F.timestamp_diff("MINUTE", _col(start), _col(end)) % 60).cast("int")


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, seconds dropped toward zero."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def tokens(c: str | Column) -> Column:
    """Comma-separated pieces of a list typed as text, untrimmed; NULL stays NULL."""
    return F.split(_col(c), ",")


def trimmed_tokens(c: str | Column) -> Column:
    """Comma-separated pieces of a list typed as text, each trimmed of blanks."""
    return F.transform(tokens(c), lambda t: F.trim(t))
