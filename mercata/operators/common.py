"""Operators shared by the domains: extremes with ties, row numbering, copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.session import shared_dir

def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def rows_at_extreme(df: DataFrame, keys: Sequence[str], value: str, largest: bool = False) -> DataFrame:
    """Rows whose ``value`` is the smallest (or largest) of their ``keys`` group, ties kept.

    The extreme is found by an aggregate (partial then final, so a hot key costs
    one partial row per task), then joined back on the keys *and* the value. The
    composite join key spreads a hot group over its many values instead of
    sending all of its rows to one task, which a window over ``keys`` would do.
    NULL values never qualify; NULL keys form a group.
    """
    agg = F.max(value) if largest else F.min(value)
    ext = df.groupBy(*keys).agg(agg.alias("__extreme"))
    on = _null_safe_on(df, ext, keys) & (df[value] == ext["__extreme"])
    return df.join(ext, on, "left_semi")


# Copies of one row are expanded at most this many at a time.
COPY_CHUNK = 4096


def _chunk_starts(count: Column, chunk: int) -> Column:
    """0-based offsets 0, chunk, 2*chunk, ... below ``count`` (an array of count / chunk elements)."""
    return F.sequence(F.lit(0).cast("bigint"), count.cast("bigint") - 1, F.lit(chunk).cast("bigint"))


def _chunk_members(start: Column, count: Column, chunk: int) -> Column:
    """0-based copy numbers start .. min(start + chunk, count) - 1 (at most ``chunk`` elements)."""
    return F.sequence(start, F.least(start + chunk, count.cast("bigint")) - 1)


def expand_copies(df: DataFrame, count: str, index: str | None = None, chunk: int = COPY_CHUNK) -> DataFrame:
    """One row per copy: a row whose ``count`` is n becomes n rows (``index`` numbers them 0..n-1).

    No array longer than ``chunk`` is built: each row is first split into
    chunks of at most ``chunk`` copies, the chunks are spread over tasks by a
    hash of the row and chunk, and only then expanded. One heavily repeated row
    therefore neither builds a huge array nor holds up a single task; the
    shuffle moves the reduced rows, not the copies. Rows with a count below 1
    give nothing.
    """
    n = F.col(count)
    chunks = df.where(n >= 1).withColumn("__start", F.explode(_chunk_starts(n, chunk)))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("__start")))
    out = spread.withColumn("__i", F.explode(_chunk_members(F.col("__start"), n, chunk))).drop("__start")
    return out.withColumnRenamed("__i", index) if index else out.drop("__i")


def with_row_id(df: DataFrame, order: Sequence[Column], id_col: str = "record_id",
                partitions: int | None = None, collapse: bool = True) -> DataFrame:
    """Number rows 1..n in the total order ``order``, without a single-partition window.

    ``order`` must cover every column, so that rows tied in it are identical and
    interchangeable. Rows are range-partitioned and sorted. A row's number is its
    position in its partition plus the number of rows in all earlier partitions,
    which needs one small row per partition.

    With ``collapse``, identical rows are first counted, which is a shuffle of its
    own, and expanded again in place, in chunks of at most ``COPY_CHUNK`` so no
    large array is built. Without it, all rows cross one shuffle, where the copies
    of a row are dealt by the input partition they come from, so that they spread
    over tasks. This computes ``df`` twice (once to find the ranges) and suits
    tables that are read as they are.

    The positioned rows are checkpointed to the shared folder so that the count
    and the numbering read the same split even if an executor is lost.
    """
    spark = df.sparkSession
    shared_dir(spark)  # the checkpoint below needs the session's shared folder
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = df.columns
    local_bits = (1 << 33) - 1  # monotonically_increasing_id keeps the in-partition index here
    if collapse:
        counted = df.groupBy(*names).agg(F.count(F.lit(1)).alias("__copies"))
        ordered = (
            counted.repartitionByRange(partitions, *order)
            .sortWithinPartitions(*order)
            .withColumn("__chunk", F.explode(_chunk_starts(F.col("__copies"), COPY_CHUNK)))
            .withColumn("__copy", F.explode(_chunk_members(F.col("__chunk"), F.col("__copies"), COPY_CHUNK)))
        )
    else:
        sourced = df.withColumn("__source", F.spark_partition_id())
        ordered = sourced.repartitionByRange(partitions, *order, F.col("__source")).sortWithinPartitions(*order)
    positioned = (
        ordered.withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id().bitwiseAND(F.lit(local_bits)))
        .select(*names, "__part", "__pos")
    ).checkpoint(eager=True)
    sizes = positioned.groupBy("__part").agg((F.max("__pos") + 1).alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    return (
        positioned.join(F.broadcast(offsets), "__part")
        .select(*names, (F.col("__offset") + F.col("__pos") + 1).cast("bigint").alias(id_col))
    )
