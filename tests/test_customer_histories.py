"""Hand-worked histories: plan survival, overdrafts, cohorts and revenue movement."""

import datetime as dt
from decimal import Decimal

import pytest

from mercata.operators import banking, subscriptions
from tests.helpers import frame, spark_rows


def _day(month: int, day: int) -> dt.date:
    return dt.date(2020, month, day)


def _events(*rows: tuple[int, int, dt.date]) -> list[tuple]:
    """Made-up subscription events (customer, plan, start) at list price."""
    prices = {0: "0.00", 1: "9.00", 2: "18.00", 3: "180.00"}
    return [(c, p, "any", Decimal(prices[p]) if p in prices else None, d) for c, p, d in rows]


def test_open_periods_count_as_at_risk(spark):
    # periods on the basic plan: 10 days, 20 days, 20 days still open, 30 days, 40 days still open
    rows = _events((1, 1, _day(1, 1)), (1, 4, _day(1, 11)), (2, 1, _day(1, 1)), (2, 4, _day(1, 21)), (3, 1, _day(1, 21)),
                   (4, 1, _day(1, 1)), (4, 4, _day(1, 31)), (5, 1, _day(1, 1)), (6, 0, _day(2, 10)))
    found = subscriptions.plan_survival(frame(spark, "subscriptions", rows)).orderBy("days").collect()
    assert [tuple(r)[2:5] for r in found] == [(10, 5, 1), (20, 4, 1), (30, 2, 1)]
    assert [r.survival for r in found] == pytest.approx([4 / 5, 4 / 5 * 3 / 4, 4 / 5 * 3 / 4 * 1 / 2])


def test_overdraft_spells(spark):
    rows = [(1, _day(1, 1), "deposit", 10), (1, _day(1, 3), "purchase", 30), (1, _day(1, 5), "withdrawal", 5), (1, _day(1, 8), "deposit", 25),
            (1, _day(1, 9), "purchase", 1), (1, _day(1, 9), "deposit", None), (2, _day(1, 2), "purchase", 4), (2, _day(1, 2), "deposit", 4),
            (2, _day(1, 12), "deposit", 1)]
    found = banking.overdraft_spells(frame(spark, "customer_transactions", rows)).orderBy("start_date")
    assert spark_rows(found) == [(1, _day(1, 3), _day(1, 7), 5, -25), (1, _day(1, 9), None, 4, -1)]


def test_retention_on_each_customers_own_dates(spark):
    # 1 pays after a month and has left after three; 2 leaves and returns; 3 starts on the last day of January
    rows = _events((1, 0, _day(1, 1)), (1, 1, _day(1, 8)), (1, 4, _day(3, 1)), (2, 0, _day(1, 5)), (2, 4, _day(1, 12)), (2, 3, _day(4, 5)),
                   (3, 0, _day(1, 31)), (3, 1, _day(2, 29)), (4, 1, _day(1, 1)), (4, 4, _day(5, 1)))
    found = subscriptions.customer_cohort_retention(frame(spark, "subscriptions", rows * 2))
    assert spark_rows(found) == [(_day(1, 1), 3, 66.67, 66.67, None)]


def test_revenue_movement(spark):
    rows = _events((1, 1, _day(1, 3)), (1, 2, _day(2, 3)), (1, 1, _day(3, 3)), (1, 4, _day(4, 3)), (1, 3, _day(6, 3)), (2, 1, _day(6, 1)), (2, 4, _day(6, 2)))
    found = subscriptions.recurring_revenue_movement(frame(spark, "subscriptions", rows)).orderBy("month_start")
    assert [tuple(map(int, r[1:])) for r in found.collect()] == [
        (0, 9, 0, 0, 0, 0, 9), (9, 0, 0, 9, 0, 0, 18), (18, 0, 0, 0, 9, 0, 9), (9, 0, 0, 0, 0, 9, 0), (0, 0, 0, 0, 0, 0, 0), (0, 0, 15, 0, 0, 0, 15)]
