"""Results worked out by hand from made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from mercata.operators import retail, subscriptions
from mercata.streaming.orders import hourly_order_counts
from tests.helpers import frame


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_order_hours_are_those_of_the_clock_in_every_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # New York skips the hour from 02:00 on this day.
        times = [dt.datetime(2020, 3, 8, 2, 30), dt.datetime(2020, 3, 8, 3, 10), dt.datetime(2020, 3, 8, 18, 5)]
        lines = spark.sql("SELECT * FROM VALUES " + ", ".join(
            f"({i}L, 1L, TIMESTAMP_NTZ'{t}')" for i, t in enumerate(times)) + " AS t(order_id, pizza_id, order_time)")
        hours = hourly_order_counts(lines).selectExpr("cast(window_start AS string)").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(r[0] for r in hours) == ["2020-03-08 02:00:00", "2020-03-08 03:00:00", "2020-03-08 18:00:00"]


def test_first_weeks_belong_to_their_iso_years(spark):
    rows = [(day, "USA", "Retail", "C1", 10, 100) for day in ("1/1/18", "31/12/18", "30/12/19")]
    found = retail.weekly_sales_yoy(retail.clean_weekly_sales(frame(spark, "weekly_sales", rows))).collect()
    assert sorted((r.iso_year, r.week_number, r.sales, r.prev_year_sales) for r in found) == [
        (2018, 1, 100, None), (2019, 1, 100, 100), (2020, 1, 100, 100)]


def test_monthly_revenue_of_a_plan_that_ends(spark):
    rows = [(1, 1, "basic monthly", Decimal("9.00"), dt.date(2020, 1, 10)), (1, 4, "churn", None, dt.date(2020, 3, 5)),
            (2, 1, "basic monthly", Decimal("9.00"), dt.date(2020, 1, 20)), (2, 4, "churn", None, dt.date(2020, 1, 25))]
    paid = subscriptions.payment_schedule(frame(spark, "subscriptions", rows))
    found = subscriptions.monthly_payment_revenue(paid).orderBy("month_start").collect()
    assert [(r.month_start, r.payments, r.paying_customers, r.revenue) for r in found] == [
        (dt.date(2020, 1, 1), 2, 2, Decimal("18.00")), (dt.date(2020, 2, 1), 1, 1, Decimal("9.00"))]
