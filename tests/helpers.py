"""Shared test helpers: DuckDB runs over the raw tables and bag comparison of results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from mercata.sources.tables import RAW_SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every raw table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _is_num(v) -> bool:
    return isinstance(v, (int, float, Decimal)) and not isinstance(v, bool)


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif _is_num(v):
            out.append((1, round(float(v), 4)))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, str(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if _is_num(a) and _is_num(b):
        if isinstance(a, float) or isinstance(b, float):
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        return Decimal(a) == Decimal(b)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_bag(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    """Rows equal as a multiset, numbers compared with a small tolerance."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"{label}: row width differs"
        if not all(_same(x, y) for x, y in zip(ra, re_)):
            raise AssertionError(f"{label}: row {i} differs:\n  got      {ra}\n  expected {re_}")


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def frame(spark, table: str, rows: list[tuple]):
    """A DataFrame of raw table ``table`` built from literal rows."""
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])
