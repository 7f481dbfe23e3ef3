"""Where jobs that store tables keep them."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from mercata.session import shared_dir
from mercata.sources.store import TableStore
from mercata.sources.tables import table_path


def warehouse(spark: SparkSession, source_folder: str) -> TableStore:
    """The table store for results derived from the raw tables in ``source_folder``.

    It lives in the session's shared folder, one root per source folder, so a
    rerun on the same input publishes a new version of the same tables.
    """
    digest = hashlib.sha1(source_folder.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{shared_dir(spark)}/mercata/warehouse/{digest}")


def source_state(spark: SparkSession, source_folder: str, name: str) -> str:
    """A digest of the files that raw table ``name`` consists of now: their names, sizes and times of change.

    Tables derived from a raw table carry it as their tag, so a report can tell
    whether a stored table still belongs to its input. The files are listed, not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(source_folder, name))
    digest, count = files.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length")), F.count("path")).first()
    return f"{count}-{(digest or 0) % 2**64:016x}"
