"""The versioned table store: atomic replace, batch tags and partition replacement."""

from __future__ import annotations

import os
from pathlib import Path

from mercata.operators.ratings import append_ratings
from mercata.sources.store import TableStore


def test_uncommitted_version_is_invisible(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.createDataFrame([(1,)], "x int"))
    # an interrupted write: data files but no commit marker, and newer by name
    spark.createDataFrame([(2,)], "x int").write.parquet(f"{scratch}/t/v-99999999999999999999-partial")
    os.remove(f"{scratch}/t/v-99999999999999999999-partial/_SUCCESS")
    assert [r.x for r in store.read("t").collect()] == [1]


def test_rewrite_replaces_instead_of_appending(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.createDataFrame([(1,), (2,)], "x int"))
    store.write("t", spark.createDataFrame([(3,)], "x int"), tag="second")
    assert [r.x for r in store.read("t").collect()] == [3]
    assert store.tags("t") == {"second"}


def test_partitions_replace_only_their_keys(spark, scratch):
    store = TableStore(spark, scratch)
    store.write_partitions("p", spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), "k")
    store.write_partitions("p", spark.createDataFrame([("b", 20), ("b", 21)], "k string, v int"), "k")
    assert sorted(r.v for r in store.read_partitions("p", "v int").collect()) == [1, 20, 21]


def test_ratings_batch_is_stored_once(spark, scratch):
    store = TableStore(spark, scratch)
    # made-up ratings, including values outside 1-5 and a NULL, which must be kept
    batch = spark.createDataFrame([(1, 5), (1, 5), (2, 0), (3, None), (4, 10)], "order_id bigint, rating int")
    first = sorted(tuple(r) for r in append_ratings(store, batch, "monday").collect())
    again = sorted(tuple(r) for r in append_ratings(store, batch, "monday").collect())
    assert first == again == sorted(tuple(r) for r in batch.collect())


def test_equal_deliveries_with_their_own_ids_are_both_kept(spark, scratch):
    store = TableStore(spark, scratch)
    batch = spark.createDataFrame([(1, 5)], "order_id bigint, rating int")  # a made-up rating
    append_ratings(store, batch, "monday")
    append_ratings(store, batch, "tuesday")
    assert append_ratings(store, batch, "tuesday").count() == 2


def test_large_partitions_are_written_by_several_tasks(spark, scratch):
    store = TableStore(spark, scratch)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "200k")
    try:
        rows = spark.range(0, 200_000, 1, 4).selectExpr("if(id < 100, 'small', 'large') k", "xxhash64(id) v")
        path = store.write_partitions("p", rows, "k")
    finally:
        spark.conf.set(size, before)
    files = {k: len(list(Path(path, f"k={k}").glob("*.parquet"))) for k in ("small", "large")}
    assert files["small"] == 1 and files["large"] > 2
    assert store.read_partitions("p", "v bigint").count() == 200_000
