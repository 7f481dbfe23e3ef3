"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mercata.sources.store import TableStore
from mercata.sources.tables import RAW_SCHEMAS


def file_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a single file can serve as a stream source."""
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, table: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source`` (a folder new files land in, or a glob) as raw ``table`` rows."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def epoch_writer(store_root: str, apply: Callable[[TableStore, DataFrame, str], None]):
    """A ``foreachBatch`` function that applies each epoch once to the table store at ``store_root``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        store = TableStore(batch.sparkSession, store_root)
        apply(store, batch, f"epoch-{epoch_id:012d}")

    return write


def run(stream: DataFrame, writer, checkpoint: str, available_now: bool = True,
        processing_time: str | None = None, update: bool = False):
    """Start the stream; with ``available_now`` process everything present, then stop."""
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if update:
        w = w.outputMode("update")
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    query = w.start()
    if available_now:
        query.awaitTermination()
    return query
