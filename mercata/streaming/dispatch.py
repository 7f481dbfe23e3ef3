"""Live per-courier dispatch counts from a stream of dispatch rows.

Counting is a Structured Streaming aggregation: its state (one row per
courier) is kept in the checkpoint across stops, and each epoch's updated
rows replace the matching rows of the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions.cleaning import cancellation_code
from mercata.sources.store import TableStore
from mercata.streaming.common import epoch_writer, read_stream, run

TABLE = "runner_status"
SCHEMA = ("runner_id bigint, dispatched bigint, delivered bigint, restaurant_cancelled bigint, "
          "customer_cancelled bigint")


def status_counts(dispatch: DataFrame) -> DataFrame:
    """Dispatched, delivered and cancelled rows per courier (a streaming aggregation)."""
    code = cancellation_code("cancellation")
    return dispatch.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("dispatched"), F.count_if(code.isNull()).alias("delivered"),
        F.count_if(code == "rc").alias("restaurant_cancelled"), F.count_if(code == "cc").alias("customer_cancelled"))


def _apply(store: TableStore, updated: DataFrame, tag: str) -> None:
    if store.has_tag(TABLE, tag):
        return
    previous = store.read(TABLE, SCHEMA)
    kept = previous.join(updated.select("runner_id"), "runner_id", "left_anti")
    store.write(TABLE, kept.unionByName(updated.select(*previous.columns)), tag=tag)


def start(spark: SparkSession, source: str, store_root: str, checkpoint: str, available_now: bool = True,
          max_files_per_trigger: int | None = None):
    """Start the dispatch stream from the files at ``source``; state and table survive stops."""
    stream = read_stream(spark, "runner_orders", source, max_files_per_trigger)
    return run(status_counts(stream), epoch_writer(store_root, _apply), checkpoint, available_now, update=True)


def status(spark: SparkSession, store_root: str) -> DataFrame:
    """The stored per-courier counts."""
    return TableStore(spark, store_root).read(TABLE, SCHEMA)
