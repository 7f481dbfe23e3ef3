"""Cleaning rules against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from mercata.functions.calendar import parse_day_month_year
from mercata.functions.cleaning import cancellation_code, distance_km, duration_mins, missing_to_null

_NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def expected_distance(text):
    if text is None:
        return None
    t = text.lower().rstrip("km").strip(" ")
    if not _NUMBER.match(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal("1e9") else None


def expected_duration(text):
    if text is None:
        return None
    digits = "".join(c for c in text if c.isdigit() and c.isascii())
    if not digits or len(digits.lstrip("0")) > 9:
        return None
    return Decimal(digits).quantize(Decimal("0.001"))


def expected_code(text):
    if text is None:
        return None
    return {"Restaurant Cancellation": "rc", "Customer Cancellation": "cc"}.get(text.strip(" "))


def expected_date(text):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{1,2})", text or "")
    if not m:
        return None
    d, mo, y = (int(g) for g in m.groups())
    try:
        return dt.date(1900 + y if y >= 70 else 2000 + y, mo, d)
    except ValueError:
        return None


distances = st.one_of(
    st.none(),
    st.builds(lambda n, u, s: f"{n}{s}{u}", st.decimals(min_value=0, max_value=999, places=2).map(str),
              st.sampled_from(["km", "KM", "Km", "", "kmk", "m", "mk"]), st.sampled_from(["", " ", "  "])),
    st.sampled_from(["null", "NaN", "", " ", "km", "12.4 km ", "1e3", "-4km", ".5km", "7.", "abc"]),
    st.text(alphabet="0123456789.kmKM n-", max_size=8),
)
durations = st.one_of(st.none(), st.text(alphabet="0123456789.minutes ", max_size=12),
                      st.sampled_from(["null", "25 minutes", "25mins", "25.5", "", "mins", "0"]))
cancellations = st.one_of(st.none(), st.sampled_from(
    ["Restaurant Cancellation", " Customer Cancellation ", "customer cancellation", "", "null", "NaN", "none",
     "Customer  Cancellation", "\tCustomer Cancellation"]))
week_dates = st.one_of(
    st.builds(lambda d, m, y: f"{d}/{m}/{y}", st.integers(0, 35), st.integers(0, 14), st.integers(0, 99)),
    st.sampled_from(["2/3/20", "02/03/20", "31/2/20", "1/1/1", "2-3-20", "2/3/2020", " 2/3/20", "", "x"]))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(distances, durations, cancellations), min_size=1, max_size=40))
def test_dispatch_text_rules(spark, rows):
    df = spark.createDataFrame(rows, "distance string, duration string, cancellation string")
    out = df.select(distance_km("distance"), duration_mins("duration"), cancellation_code("cancellation")).collect()
    for (dist, dur, canc), got in zip(rows, out):
        assert got[0] == expected_distance(dist), dist
        assert got[1] == expected_duration(dur), dur
        assert got[2] == expected_code(canc), canc


@settings(max_examples=40, deadline=None)
@given(st.lists(week_dates, min_size=1, max_size=40))
def test_week_date_parsing(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r[0] for r in df.select(parse_day_month_year("t")).collect()]
    assert out == [expected_date(t) for t in texts]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(["", "null", "NaN", "nan", "NULL", " ", "1, 2", "4"])),
                min_size=1, max_size=20))
def test_missing_modifiers(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r[0] for r in df.select(missing_to_null("t")).collect()]
    assert out == [None if t in (None, "", "null", "NaN") else t for t in texts]
