"""Session-level helpers: the shared scratch folder and run identifiers."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and job-owned tables, taken from ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor and the
    driver can reach, so it is read from the session (or the checkpoint folder
    already given to the SparkContext) rather than invented. Only a local
    session without either gets a fresh private folder.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        value = tempfile.mkdtemp(prefix="run-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def new_run_id() -> str:
    """Sortable, unique identifier: UTC microseconds then random hex."""
    return f"{int(time.time() * 1_000_000):020d}-{uuid.uuid4().hex[:10]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/mercata/{job}/{new_run_id()}"


# Settings for large inputs, applied only where the session leaves them unset:
# adaptive execution re-plans joins and partition counts from runtime sizes,
# splits skewed join partitions, and sizes shuffle partitions by bytes.
SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def apply_scale_defaults(spark: SparkSession) -> None:
    """Set each of ``SCALE_DEFAULTS`` that the session has not set explicitly."""
    conf = spark.sparkContext.getConf()
    for key, value in SCALE_DEFAULTS.items():
        if not conf.contains(key):
            spark.conf.set(key, value)
