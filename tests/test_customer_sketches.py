"""Customers counted from stored sketches: the same for any split into batches, and close to the exact number."""

import os

import pytest
from pyspark.sql import functions as F

from mercata.operators.subscriptions import customer_sketches, customers_of_sketches


@pytest.fixture(scope="module")
def events(spark):
    """Made-up events: 60,000 customers in one month, 500 in the next, some of them repeated."""
    ids = spark.range(90_000).select((F.col("id") % 60_000).alias("customer_id"), F.lit("2021-01-05").cast("date").alias("start_date"))
    return ids.union(spark.range(500).selectExpr("id", "date'2021-02-28'")).union(spark.range(9).selectExpr("id", "cast(null as date)"))


def test_any_split_gives_the_same_estimate(spark, events):
    found = []
    for batches in (1, 3, 8):
        split = events.withColumn("part", F.pmod("customer_id", F.lit(batches)))
        sketches = [customer_sketches(split.where(F.col("part") == i)) for i in range(batches)]
        together = sketches[0]
        for sketch in sketches[1:]:
            together = together.union(sketch)
        found.append({str(r[0]): r[1] for r in customers_of_sketches(together).collect()})
    assert found[0] == found[1] == found[2]
    assert found[0]["2021-02-01"] == 500
    assert abs(found[0]["2021-01-01"] - 60_000) < 0.05 * 60_000
