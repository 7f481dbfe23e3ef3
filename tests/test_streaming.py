"""Streams over files that arrive out of order, with stops, restarts and replayed epochs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from mercata.operators import banking, delivery
from mercata.sources import read_table
from mercata.streaming import dispatch, ledger, orders
from tests.helpers import assert_same_bag, spark_rows


def _land(df, folder: str, parts: list) -> list[str]:
    """Write each filtered slice of ``df`` as its own file under ``folder``; returns the file folders."""
    paths = []
    for i, cond in enumerate(parts):
        path = os.path.join(folder, f"part-{i}")
        df.where(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_files(spark, src_folder: str, landing: str) -> None:
    """Publish the Parquet files of ``src_folder`` into the stream's landing folder."""
    os.makedirs(landing, exist_ok=True)
    for name in sorted(os.listdir(src_folder)):
        if name.endswith(".parquet"):
            os.rename(os.path.join(src_folder, name), os.path.join(landing, f"{os.path.basename(src_folder)}-{name}"))


def test_balances_count_late_transactions_across_restarts(spark, data_dir, scratch):
    txns = read_table(spark, os.path.join(data_dir, "sf0.01"), "customer_transactions")
    # latest months arrive first; the earliest months arrive last, after a restart
    m = F.month("txn_date")
    staged = _land(txns, f"{scratch}/staged", [m >= 9, (m >= 5) & (m < 9), m < 5])
    landing, table, cp = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/cp"
    for path in staged[:2]:
        _move_files(spark, path, landing)
    ledger.start(spark, landing, table, cp, max_files_per_trigger=1)
    _move_files(spark, staged[2], landing)
    ledger.start(spark, landing, table, cp, max_files_per_trigger=1)
    got = ledger.balances(spark, table)
    assert_same_bag(spark_rows(got), spark_rows(banking.closing_balances(txns)), "streamed balances")


def test_replayed_epoch_is_applied_once(spark, data_dir, scratch):
    from mercata.sources.store import TableStore
    txns = read_table(spark, os.path.join(data_dir, "sf0.001"), "customer_transactions")
    store = TableStore(spark, f"{scratch}/table")
    ledger._apply(store, txns, "epoch-000000000000")
    ledger._apply(store, txns, "epoch-000000000000")
    got = ledger.balances(spark, f"{scratch}/table")
    assert_same_bag(spark_rows(got), spark_rows(banking.closing_balances(txns)), "replayed epoch")


def test_hourly_volume_counts_late_lines(spark, data_dir, scratch):
    lines = read_table(spark, os.path.join(data_dir, "sf0.01"), "customer_orders")
    h = F.hour("order_time")
    staged = _land(lines, f"{scratch}/staged", [h >= 18, h < 18])
    landing = f"{scratch}/landing"
    for p in staged:
        _move_files(spark, p, landing)
    orders.start(spark, landing, f"{scratch}/table", f"{scratch}/cp", max_files_per_trigger=1)
    got = orders.hourly_volume(spark, f"{scratch}/table")
    expected = lines.groupBy(F.date_trunc("HOUR", "order_time").alias("window_start")).agg(
        F.count("pizza_id").alias("pizzas"), F.count_distinct("order_id").alias("orders"))
    assert_same_bag(spark_rows(got), spark_rows(expected), "hourly volume")


def test_runner_status_state_survives_a_stop(spark, data_dir, scratch):
    ro = read_table(spark, os.path.join(data_dir, "sf0.01"), "runner_orders")
    staged = _land(ro, f"{scratch}/staged", [F.col("order_id") % 2 == 0, F.col("order_id") % 2 == 1])
    landing, table, cp = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/cp"
    _move_files(spark, staged[0], landing)
    dispatch.start(spark, landing, table, cp)
    _move_files(spark, staged[1], landing)
    dispatch.start(spark, landing, table, cp)
    got = dispatch.status(spark, table)
    code = delivery.clean_deliveries(ro)
    expected = code.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("dispatched"), F.count_if(F.col("cancellation").isNull()).alias("delivered"),
        F.count_if(F.col("cancellation") == "rc").alias("restaurant_cancelled"),
        F.count_if(F.col("cancellation") == "cc").alias("customer_cancelled"))
    assert_same_bag(spark_rows(got), spark_rows(expected), "runner status")
