"""Month-end balances kept current from a stream of bank transactions.

Each epoch nets its transactions per (customer, month) and adds them to the
stored monthly nets; balances are the running totals of those nets. Because
nets are added, a transaction that arrives after later-dated ones still lands
in its own month and moves every later balance. No watermark is used: late
rows may be arbitrarily late, and the state lives in the stored table rather
than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import Window

from mercata.operators.banking import monthly_nets
from mercata.sources.store import BUCKET_COLUMN, TableStore, merge_buckets, read_buckets
from mercata.streaming.common import epoch_writer, read_stream, run

TABLE = "closing_balances"
SCHEMA = "customer_id bigint, month_end date, month_net bigint, closing_balance bigint"
# The table is partitioned by a hash bucket of customer_id; an epoch rewrites only its buckets.
# A large bucket is merged and written by several tasks.
BUCKETS = 32


def _merge(previous: DataFrame, changes: DataFrame) -> DataFrame:
    keys = (BUCKET_COLUMN, "customer_id")
    nets = previous.select(*keys, "month_end", "month_net").unionByName(changes).groupBy(
        *keys, "month_end").agg(F.sum("month_net").cast("bigint").alias("month_net"))
    w = Window.partitionBy(*keys).orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return nets.select(*keys, "month_end", "month_net", F.sum("month_net").over(w).cast("bigint").alias("closing_balance"))


def _apply(store: TableStore, batch: DataFrame, tag: str) -> None:
    merge_buckets(store, TABLE, SCHEMA, monthly_nets(batch), "customer_id", BUCKETS, _merge, tag)


def start(spark: SparkSession, source: str, store_root: str, checkpoint: str, available_now: bool = True,
          max_files_per_trigger: int | None = None):
    """Start the balance stream from the transaction files at ``source``."""
    stream = read_stream(spark, "customer_transactions", source, max_files_per_trigger)
    return run(stream, epoch_writer(store_root, _apply), checkpoint, available_now)


def balances(spark: SparkSession, store_root: str) -> DataFrame:
    """The stored month-end balances: one row per customer and active month."""
    table = read_buckets(TableStore(spark, store_root), TABLE, SCHEMA, BUCKETS)
    return table.select("customer_id", "month_end", "closing_balance")
