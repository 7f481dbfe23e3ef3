"""Exact likeness of given pairs of documents, on their full sets of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.llm.shingles import by_size, sets


def shingle_sets(docs: DataFrame, id_col: str, text: str, width: int = 5) -> DataFrame:
    """(id, shingles): the sorted distinct shingle hashes of each text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_size(batches):
            hashes = pa.array([s.view("i8") for s in sets(rows["text"], width)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(rows["id"], pa.int64()), hashes], ["id", "shingles"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text).alias("text")).mapInArrow(hashed, "id bigint, shingles array<bigint>")


def sets_of(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = 5) -> DataFrame:
    """``shingle_sets`` of the documents that ``ids`` names, in its first column.

    Both sides grow with the corpus, so the join is a shuffle at any size.
    """
    named = ids.select(F.col(ids.columns[0]).alias(id_col)).distinct().hint("merge")
    return shingle_sets(docs.select(id_col, text).join(named, id_col, "left_semi"), id_col, text, width)


def share(left: Column, right: Column, percent: int) -> Column:
    """Whether two sets of shingles have ``percent`` or more of their union in common."""
    common = F.size(F.array_intersect(left, right))
    return common * 100 >= (F.size(left) + F.size(right) - common) * percent


def alike(pairs: DataFrame, sets: DataFrame, percent: int = 75) -> DataFrame:
    """The ``pairs`` (a, b) of ids whose ``sets`` (id, shingles) share ``percent`` of their union or more."""
    left, right = sets.toDF("a", "left").hint("merge"), sets.toDF("b", "right").hint("merge")
    return pairs.select("a", "b").join(left, "a").join(right, "b").where(share(F.col("left"), F.col("right"), percent)).select("a", "b")
