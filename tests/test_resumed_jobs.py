"""Jobs with a state folder go on where their last run stopped."""

from __future__ import annotations

import os

import pytest
from mercata.plans import delivery, streams
from mercata.sources import read_table
from mercata.streaming.dispatch import status_counts
from tests.helpers import assert_same_bag, spark_rows


def test_courier_status_counts_each_row_once_over_two_runs(spark, data_dir, scratch):
    rows = read_table(spark, os.path.join(data_dir, "sf0.001"), "runner_orders")
    tables, state = f"{scratch}/tables", f"{scratch}/state"
    early = rows.where("order_id % 2 = 0")
    early.write.parquet(f"{tables}/runner_orders.parquet")
    first = streams.streaming_runner_status(spark, tables, state)
    assert_same_bag(spark_rows(first), spark_rows(status_counts(early)), "first run")
    rows.where("order_id % 2 <> 0 or order_id is null").write.mode("append").parquet(f"{tables}/runner_orders.parquet")
    for run in ("second run", "run without new files"):
        again = streams.streaming_runner_status(spark, tables, state)
        assert_same_bag(spark_rows(again), spark_rows(status_counts(rows)), run)


def test_ratings_store_keeps_each_delivery_once(spark, scratch):
    tables, state = f"{scratch}/tables", f"{scratch}/state"
    spark.createDataFrame([(1, 5), (2, None)], "order_id bigint, rating int").write.parquet(f"{tables}/ratings.parquet")
    for name in ("monday", "monday", "tuesday"):
        stored = delivery.ratings_table(spark, tables, state, name)
    assert sorted(spark_rows(stored), key=str) == [(1, 5), (1, 5), (2, None), (2, None)]
    with pytest.raises(ValueError):
        delivery.ratings_table(spark, tables, state)
