"""Shifts from pickup times, in one go and from a stream with late rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from mercata.operators.delivery import courier_shifts
from mercata.sources.tables import RAW_SCHEMAS
from tests.helpers import frame


def _trips(*pickups: str, runner: int = 1, day: str = "2021-01-01") -> list[tuple]:
    """Made-up deliveries of 1.5 km each."""
    return [(i, runner, f"{day} {at}:00", "1.5km", "10 mins", None) for i, at in enumerate(pickups)]


def _at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2021, 1, 1, hour, minute)


def test_shifts_split_at_the_gap(spark):
    rows = [*_trips("08:00", "10:00", "12:01", "12:01", "20:00"), *_trips("09:00", runner=2),
            (9, 1, "null", "null", "null", "Customer Cancellation"), (10, 1, "soon", "1km", "5", None)]
    found = courier_shifts(frame(spark, "runner_orders", rows)).orderBy("runner_id", "first_pickup").collect()
    assert [(r[0], r[1], r[2], r[3], float(r[4])) for r in found] == [
        (1, _at(8), _at(10), 2, 3.0), (1, _at(12, 1), _at(12, 1), 2, 3.0), (1, _at(20), _at(20), 1, 1.5), (2, _at(9), _at(9), 1, 1.5)]


def test_late_pickup_joins_its_shift(spark, scratch):
    source = os.path.join(scratch, "trips")
    # made-up deliveries; the third lot arrives late and closes the gap between the first two pickups
    for n, rows in enumerate([_trips("08:00", "11:00"), _trips("18:00"), _trips("09:30"), _trips("08:00", day="2021-01-09")]):
        frame(spark, "runner_orders", rows).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(RAW_SCHEMAS["runner_orders"]).parquet(source)
        query = courier_shifts(stream).writeStream.outputMode("append").option("checkpointLocation", os.path.join(scratch, "state")).format(
            "parquet").trigger(availableNow=True).start(os.path.join(scratch, "shifts"))
        query.awaitTermination()
    found = spark.read.parquet(os.path.join(scratch, "shifts")).orderBy("first_pickup")
    assert [tuple(r) for r in found.select("first_pickup", "last_pickup", F.col("pickups").cast("int")).collect()] == [
        (_at(8), _at(11), 3), (_at(18), _at(18), 1)]
