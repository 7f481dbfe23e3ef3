"""Distributed row numbering equals a global ordered numbering."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mercata.operators.common import with_row_id


@pytest.mark.parametrize("collapse", [True, False])
def test_numbering_matches_a_global_window(spark, collapse):
    # a heavily repeated row, NULLs and many distinct keys spread over partitions
    rows = [(7, "a")] * 500 + [(i % 97, None if i % 11 == 0 else f"v{i % 13}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(7)
    order = [F.col("k").asc_nulls_last(), F.col("v").asc_nulls_last()]
    got = with_row_id(df, order, "rid", partitions=5, collapse=collapse)
    want = df.withColumn("rid", F.row_number().over(Window.orderBy(*order)))
    def key(r):
        return (r["rid"], r["k"], r["v"] or "")

    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))
    assert got.agg(F.min("rid"), F.max("rid"), F.count_distinct("rid")).first() == (1, len(rows), len(rows))


def test_copies_of_a_repeated_row_are_numbered_by_several_tasks(spark):
    rows = [(7, None)] * 4000 + [(None, "x")] * 3 + [(i, "v") for i in range(1000)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(8)
    order = [F.col("k").asc_nulls_last(), F.col("v").asc_nulls_last()]
    got = with_row_id(df, order, "rid", partitions=5, collapse=False).withColumn("task", F.spark_partition_id())
    copies = got.where("k = 7 and v is null").agg(F.min("rid"), F.max("rid"), F.count_distinct("rid"), F.count_distinct("task")).first()
    assert copies[:3] == (9, 4008, 4000) and copies[3] > 1
    assert sorted(r["rid"] for r in got.where("k is null").collect()) == [5001, 5002, 5003]
    assert with_row_id(df.where("false"), order, collapse=False).count() == 0


def test_expand_copies_in_chunks(spark):
    from mercata.operators.common import expand_copies
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 7), ("d", 0)], "k string, n bigint")
    got = sorted((r["k"], r["i"]) for r in expand_copies(df, "n", index="i", chunk=3).collect())
    assert got == [("a", 0), ("b", 0), ("b", 1)] + [("c", i) for i in range(7)]


def test_numbering_with_more_copies_than_a_chunk(spark):
    from mercata.operators.common import COPY_CHUNK
    rows = [(1, "same")] * (COPY_CHUNK + 5) + [(0, "first"), (2, "last")]
    df = spark.createDataFrame(rows, "k int, v string")
    got = with_row_id(df, [F.col("k").asc(), F.col("v").asc()], "rid", partitions=3)
    ids = {r["v"]: r["rid"] for r in got.where("v <> 'same'").collect()}
    assert ids == {"first": 1, "last": len(rows)}
    same = got.where("v = 'same'").agg(F.min("rid"), F.max("rid"), F.count_distinct("rid")).first()
    assert tuple(same) == (2, len(rows) - 1, COPY_CHUNK + 5)
