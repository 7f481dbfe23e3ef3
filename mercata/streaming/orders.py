"""Hourly pizza and order counts from the order-line stream, late lines included.

Each epoch counts its lines per (hour, order) and adds them to the stored
counts; the report sums pizzas and counts orders per hour. Keeping one row per
(hour, order) makes the distinct order count exact without holding state in
memory, and a line arriving after later hours still lands in its own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.sources.store import BUCKET_COLUMN, TableStore, merge_buckets, read_buckets
from mercata.streaming.common import epoch_writer, read_stream, run

TABLE = "hourly_order_lines"
SCHEMA = "window_start timestamp_ntz, order_id bigint, pizzas bigint"
# Partitioned by a hash bucket of order_id; an epoch rewrites only the buckets it touches.
# A large bucket is merged and written by several tasks.
BUCKETS = 32


def hourly_order_counts(lines: DataFrame) -> DataFrame:
    """Lines with a pizza per (clock hour, order) of a batch of lines, as the clock showed it in any session time zone."""
    day = F.col("order_time").cast("date").cast("timestamp_ntz")
    hour = F.timestamp_add("HOUR", F.hour("order_time"), day)
    return lines.groupBy(hour.alias("window_start"), "order_id").agg(
        F.count("pizza_id").alias("pizzas"))


def _merge(previous: DataFrame, changes: DataFrame) -> DataFrame:
    return previous.unionByName(changes).groupBy(BUCKET_COLUMN, "window_start", "order_id").agg(
        F.sum("pizzas").cast("bigint").alias("pizzas"))


def _apply(store: TableStore, batch: DataFrame, tag: str) -> None:
    merge_buckets(store, TABLE, SCHEMA, hourly_order_counts(batch), "order_id", BUCKETS, _merge, tag)


def start(spark: SparkSession, source: str, store_root: str, checkpoint: str, available_now: bool = True,
          max_files_per_trigger: int | None = None):
    """Start the order-line stream from the files at ``source``."""
    stream = read_stream(spark, "customer_orders", source, max_files_per_trigger)
    return run(stream, epoch_writer(store_root, _apply), checkpoint, available_now)


def hourly_volume(spark: SparkSession, store_root: str) -> DataFrame:
    """Pizzas and distinct orders per clock hour from the stored counts."""
    t = read_buckets(TableStore(spark, store_root), TABLE, SCHEMA, BUCKETS)
    return t.groupBy("window_start").agg(F.sum("pizzas").cast("bigint").alias("pizzas"),
                                         F.count(F.lit(1)).alias("orders"))
