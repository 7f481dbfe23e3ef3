"""What the corpus operators share: table readers and intermediate tables."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.session import run_folder
from mercata.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


@lru_cache
def _archive() -> str:
    """A zip file of this package."""
    package = Path(__file__).parents[1]
    return shutil.make_archive(f"{tempfile.mkdtemp(prefix='run-')}/{package.name}", "zip", package.parent, package.name)


def ship(spark: SparkSession) -> None:
    """Send this package to the executors, so that their Python workers can import it."""
    if not any(path.endswith(Path(_archive()).name) for path in spark.sparkContext.listFiles):
        spark.sparkContext.addPyFile(_archive())


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` with its declared schema."""
    ship(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


#: Tables that ``saved`` writes for the innermost ``settled``, with their file systems.
_passing: ContextVar[list | None] = ContextVar("passing", default=None)
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(parts: list[DataFrame], name: str) -> DataFrame:
    spark, schema = parts[0].sparkSession, parts[0].schema
    path = run_folder(spark, name)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        for part in parts:
            part.write.mode("append").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.deleteOnExit(folder)
    if (passing := _passing.get()) is not None:
        passing.append((system, folder))
    return spark.read.schema(schema).parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Cuts the lineage: later steps read the files, so a lost executor costs no
    recomputation and random choices cannot change between two readings. What
    was shuffled for it goes once it is written, the files when the application
    ends.
    """
    return _written([df], name)


def saved_in_passes(make: Callable[[DataFrame], DataFrame], df: DataFrame, key: str, name: str, passes: int = 2) -> DataFrame:
    """``saved`` rows that ``make`` gives for ``df``, a share of the values of ``key`` at a time.

    Only one share is shuffled at once, so a shuffle of whole texts takes that
    much less disk; ``df`` is read once for each.
    """
    share = F.pmod(F.xxhash64(key), F.lit(passes))
    return _written([make(df.where(share == i)) for i in range(passes)], name)


def settled(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """``saved`` result of ``make``, without the tables that ``make`` saved on the way."""
    token = _passing.set([])
    try:
        df, passing = make(), _passing.get()
    finally:
        _passing.reset(token)
    result = saved(df, name)
    for system, folder in passing:
        system.delete(folder, True)
    return result
