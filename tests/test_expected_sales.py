"""The sales forecast: better than last year's sales, and blind to what happens after the change."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mercata.operators import retail
from mercata.sources import read_table
from tests.helpers import frame

PIVOT = dt.date(2020, 6, 15)


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_error_is_below_the_naive_forecast(spark, data_dir, dataset):
    clean = retail.clean_weekly_sales(read_table(spark, os.path.join(data_dir, dataset), "weekly_sales"))
    found = retail.expected_sales_after_change(clean).collect()
    sold = {(r[0], r[1], r[2]): r[3] or 0 for r in clean.groupBy("region", "platform", "week_date").agg(F.sum("sales")).collect()}
    weeks = {w for _, _, w in sold if w and PIVOT < w <= PIVOT + dt.timedelta(84)}
    assert {r[:3] for r in found} == {(*pair, w) for pair in {k[:2] for k in sold} for w in weeks}
    assert all(r.actual_sales == sold.get(r[:3], 0) and r.expected_sales >= 0 for r in found)
    naive = sum(abs(sold.get((r.region, r.platform, r.week_date - dt.timedelta(364)), 0) - r.actual_sales) for r in found)
    assert sum(abs(r.expected_sales - r.actual_sales) for r in found) <= naive


def test_later_sales_change_no_expectation(spark, data_dir):
    clean = retail.clean_weekly_sales(read_table(spark, os.path.join(data_dir, "sf0.001"), "weekly_sales"))
    later = clean.withColumn("sales", F.when(F.col("week_date") >= PIVOT, F.col("sales") * 9 + 5).otherwise(F.col("sales")))
    first, second = ({r[:3]: r.expected_sales for r in retail.expected_sales_after_change(rows).collect()} for rows in (clean, later))
    assert first == second


def test_worked_example(spark):
    # made-up weeks: four of the last half year, one a year earlier, and the week to forecast
    weeks = [("1/6/20", 10), ("25/5/20", 20), ("18/5/20", 40), ("11/5/20", 1000), ("24/6/19", 70), ("22/6/20", 5)]
    rows = [(w, "ASIA", "Retail", "C1", 1, s) for w, s in weeks] + [("15/6/20", "USA", "Shopify", "C1", 1, 8)]
    found = retail.expected_sales_after_change(retail.clean_weekly_sales(frame(spark, "weekly_sales", rows))).collect()
    day = dt.date(2020, 6, 22)
    assert {tuple(r) for r in found} == {("ASIA", "Retail", day, 5, (70 + 30) / 2), ("USA", "Shopify", day, 0, 0.0)}
