"""Versioned tables under one root folder, for jobs that must publish atomically.

Every write goes to a new version folder ``<root>/<table>/v-<run id>[--<tag>]``.
Spark's job commit writes the ``_SUCCESS`` marker only after every task has
committed, so a version without the marker is an interrupted write. Readers take
the newest committed version: they never see a partial table, a rerun replaces
the table instead of appending to it, and nothing is ever deleted in place.

Tags record which input batch or stream epoch a version already contains, so a
job replayed after a stop can skip work that is already published.

Partitioned tables (``write_partitions``) keep each partition key's newest
committed copy, so a batch replaces only the keys it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercata.session import new_run_id

_SUCCESS = "_SUCCESS"
_TAG_SEP = "--"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path_cls(self.root).getFileSystem(conf)

    # ---- file system helpers -------------------------------------------------
    def _children(self, path: str) -> list[str]:
        p = self._path_cls(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())

    def _committed(self, path: str) -> bool:
        return bool(self._fs.exists(self._path_cls(f"{path}/{_SUCCESS}")))

    # ---- whole-table versions ----------------------------------------------
    def versions(self, name: str) -> list[str]:
        """Committed version folder names of ``name``, oldest first."""
        base = f"{self.root}/{name}"
        return [v for v in self._children(base) if v.startswith("v-") and self._committed(f"{base}/{v}")]

    def tags(self, name: str) -> set[str]:
        """Tags of all committed versions of ``name``."""
        return {v.split(_TAG_SEP, 1)[1] for v in self.versions(name) if _TAG_SEP in v}

    def has_tag(self, name: str, tag: str) -> bool:
        """Whether a committed version of ``name`` carries ``tag`` (one listing, few checks)."""
        base = f"{self.root}/{name}"
        return any(self._committed(f"{base}/{v}") for v in self._children(base)
                   if v.startswith("v-") and v.endswith(f"{_TAG_SEP}{tag}"))

    def read_tag(self, name: str, tag: str) -> DataFrame | None:
        """The newest committed version of ``name`` that carries ``tag``; None if there is none."""
        base = f"{self.root}/{name}"
        for v in reversed([c for c in self._children(base) if c.startswith("v-") and c.endswith(f"{_TAG_SEP}{tag}")]):
            if self._committed(f"{base}/{v}"):
                return self.spark.read.parquet(f"{base}/{v}")
        return None

    def exists(self, name: str) -> bool:
        try:
            self.path(name)
        except FileNotFoundError:
            return False
        return True

    def write(self, name: str, df: DataFrame, tag: str | None = None,
              partition_by: tuple[str, ...] = ()) -> str:
        """Publish ``df`` as the new version of ``name``; returns its folder.

        ``partition_by`` lays the version out in folders by those columns, so
        readers filtering on them read only the matching folders.
        """
        version = f"v-{new_run_id()}" + (f"{_TAG_SEP}{tag}" if tag else "")
        path = f"{self.root}/{name}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def path(self, name: str) -> str:
        """Folder of the newest committed version (checked newest first)."""
        base = f"{self.root}/{name}"
        for v in reversed([c for c in self._children(base) if c.startswith("v-")]):
            if self._committed(f"{base}/{v}"):
                return f"{base}/{v}"
        raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Newest committed version of ``name``; an empty frame of ``schema`` if none."""
        if schema is not None and not self.exists(name):
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.parquet(self.path(name))
        if schema is not None:
            df = df.select(*[f.name for f in self.spark.createDataFrame([], schema).schema.fields])
        return df

    # ---- append-only tables ---------------------------------------------------
    def append(self, name: str, df: DataFrame, batch_id: str) -> bool:
        """Append ``df`` as batch ``batch_id`` unless that batch is already committed.

        Returns whether the batch was written. Batches are separate committed
        folders, so an interrupted append leaves nothing visible.
        """
        if self.has_tag(name, batch_id):
            return False
        self.write(name, df, tag=batch_id)
        return True

    def read_all(self, name: str, schema: str) -> DataFrame:
        """Union of every committed batch of an append-only table."""
        base = f"{self.root}/{name}"
        paths = [f"{base}/{v}" for v in self.versions(name)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # ---- partition-replacing tables -----------------------------------------
    def write_partitions(self, name: str, df: DataFrame, key: str, tag: str | None = None) -> str:
        """Publish the partitions of ``df`` (by column ``key``), replacing only those keys.

        Rows of a key are brought together before they are written, so that there are
        few files; a key with much data is split over several tasks by its measured size.
        """
        from pyspark.sql import functions as F

        version = f"v-{new_run_id()}" + (f"{_TAG_SEP}{tag}" if tag else "")
        path = f"{self.root}/{name}/{version}"
        df.hint("rebalance", F.col(key)).write.mode("errorifexists").partitionBy(key).parquet(path)
        return path

    def partition_paths(self, name: str, keys: set[str] | None = None) -> dict[str, str]:
        """Newest committed folder of every partition of ``name`` (or of the ``keys`` given).

        Versions are visited newest first; with ``keys`` the walk stops as soon
        as each key is found, so it does not grow with the table's history.
        """
        newest: dict[str, str] = {}
        base = f"{self.root}/{name}"
        for version in reversed([c for c in self._children(base) if c.startswith("v-")]):
            if keys is not None and keys <= newest.keys():
                break
            if not self._committed(f"{base}/{version}"):
                continue
            for part in self._children(f"{base}/{version}"):
                if "=" in part and part not in newest and (keys is None or part in keys):
                    newest[part] = f"{base}/{version}/{part}"
        return newest

    def read_partitions(self, name: str, schema: str, keys: set[str] | None = None) -> DataFrame:
        """Rows of the newest copy of every partition (or of ``keys``), without the key column."""
        paths = sorted(self.partition_paths(name, keys).values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


BUCKET_COLUMN = "bucket"


def bucket_of(key: str, buckets: int):
    """Stable hash bucket 0..buckets-1 of column ``key``."""
    from pyspark.sql import functions as F
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def merge_buckets(store: TableStore, name: str, schema: str, changes: DataFrame, key: str, buckets: int,
                  merge, tag: str) -> None:
    """Merge ``changes`` into a bucket-partitioned table, rewriting only the buckets they touch.

    ``merge(previous, changes)`` returns the new rows of the touched buckets.
    Both inputs carry the ``bucket`` column, a function of ``key``. Merges group
    by their own keys, so the number of buckets bounds what a change rewrites,
    not how many tasks do it.
    The version is tagged, so a replayed ``tag`` is skipped. Only the ids of
    the touched buckets (at most ``buckets`` small numbers) reach the driver.
    """
    if store.has_tag(name, tag):
        return
    changes = changes.withColumn(BUCKET_COLUMN, bucket_of(key, buckets))
    touched = {f"{BUCKET_COLUMN}={r[0]}" for r in changes.select(BUCKET_COLUMN).distinct().collect()}
    if not touched:
        return
    previous = store.read_partitions(name, schema, touched).withColumn(BUCKET_COLUMN, bucket_of(key, buckets))
    merged = merge(previous, changes)
    store.write_partitions(name, merged, BUCKET_COLUMN, tag=tag)


def read_buckets(store: TableStore, name: str, schema: str, buckets: int) -> DataFrame:
    """Every bucket of a bucket-partitioned table, newest copy of each."""
    return store.read_partitions(name, schema, {f"{BUCKET_COLUMN}={b}" for b in range(buckets)})
