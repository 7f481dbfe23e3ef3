"""A typed, append-only store of customer ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.sources.store import TableStore

RATINGS_SCHEMA = "order_id bigint, rating int"
_TABLE = "ratings"


def append_ratings(store: TableStore, batch: DataFrame, batch_id: str) -> DataFrame:
    """Create the store when absent, append ``batch`` at most once, and read the store back.

    A delivery is known by its ``batch_id``: sent again under the same id it is
    stored once, while equal rows under another id are a delivery of their own.

    Nothing is validated away: out-of-range, NULL and repeated ratings are kept.
    """
    if not store.exists(_TABLE):
        store.append(_TABLE, batch.sparkSession.createDataFrame([], RATINGS_SCHEMA), "created")
    typed = batch.select(F.col("order_id").cast("bigint"), F.col("rating").cast("int"))
    store.append(_TABLE, typed, batch_id)
    return store.read_all(_TABLE, RATINGS_SCHEMA)
