"""MinHash fingerprints of documents, and the similar documents that they find.

A fingerprint holds, for each of 128 universal hash functions, 16 bits of the
shingle that the function puts first. The share of places in which two
fingerprints agree estimates the share of 5-word shingles that two texts have in
common, with a standard error of at most 4.4 points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.common import saved_in_passes
from mercata.llm.near_dedup import near_duplicates
from mercata.llm.shingles import Permutations, U, by_size, mix, shingles

HASHES, BANDS = 128, 32
LOWEST = -(1 << 63)
COMPARED = ("doc_id bigint, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def signatures(texts: list[str | None], functions: Permutations) -> np.ndarray:
    """A row of ``HASHES`` 16-bit numbers for each text; texts without words get equal rows."""
    return mix(functions.minima(*shingles(texts))).astype(np.uint16)


def _hex(rows: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in rows.astype(">u2")]


def _places(docs: DataFrame, buckets: int) -> DataFrame:
    """``docs`` (id, text) with ``bucket``, a range of ids, and ``borrowed``.

    The first document of each range is repeated in the range before it (that of
    the first range in the last), where it is marked as borrowed: so each range
    has the next document of all its own.
    """
    order = F.coalesce("id", F.lit(LOWEST))  # a null id comes first
    shares = F.array(*[F.lit(i / buckets) for i in range(buckets)])
    picked = docs.select(F.percentile_approx(order, shares, 20 * buckets)).first()[0]
    starts = np.unique(np.array(picked or [LOWEST], np.int64))

    @F.arrow_udf("array<struct<bucket:int,borrowed:boolean>>")
    def places(ids: pa.Array) -> pa.Array:
        keys = ids.to_numpy()
        own = np.searchsorted(starts, keys, "right") - 1
        found = [[{"bucket": b, "borrowed": False}] + [{"bucket": (b - 1) % len(starts), "borrowed": True}] * bool(first)
                 for b, first in zip(own.tolist(), starts[own] == keys)]
        return pa.array(found, pa.list_(pa.struct([("bucket", pa.int32()), ("borrowed", pa.bool_())])))

    return docs.select("id", order.alias("order"), "text", F.explode(places(order)).alias("place")).select(
        "id", "order", "text", "place.*")


def _half_replaced(text: str, following: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compared_with_edits(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                        stored: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Fingerprints of each text and of an edited copy, with their likeness and that to the next text.

    The edited copy has the last half of the characters replaced by the first as
    many of the next document by id; the last document is followed by the first.
    Rows with null or equal ids are ordered by text, null ids first. A null text
    is empty. ``near_edited`` and ``near_next`` run from 0 to 1; texts without
    words are alike. A single document follows itself. What ``stored`` picks from
    the result, if given, is saved in passes over ranges of ids, so that only a
    share of the texts is shuffled at once.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = _places(rows, min(4 * partitions, 20_000))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        functions = Permutations(HASHES)
        waiting: dict[str, list] = {n: [] for n in ("id", "text", "borrowed")}  # the last row, until the next one is there
        for rows in by_size(batches):
            ids, texts, borrowed = (waiting[n] + rows[n] for n in ("id", "text", "borrowed"))
            waiting = {"id": ids[-1:], "text": texts[-1:], "borrowed": borrowed[-1:]}
            own = np.flatnonzero(~np.array(borrowed[:-1], bool))
            edited = [_half_replaced(texts[i], texts[i + 1]) for i in own]
            plain, changed = signatures(texts, functions), signatures(edited, functions)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([ids[i] for i in own], pa.int64()),
                "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
                "edited": pa.array(edited, pa.string()),
                "fingerprint": pa.array(_hex(plain[own]), pa.string()),
                "edited_fingerprint": pa.array(_hex(changed), pa.string()),
                "near_edited": (plain[own] == changed).mean(axis=1),
                "near_next": (plain[own] == plain[own + 1]).mean(axis=1),
            })

    def compared(placed: DataFrame) -> DataFrame:
        ordered = placed.repartition(partitions, "bucket").sortWithinPartitions("bucket", "borrowed", "order", "text")
        return ordered.select("id", "text", "borrowed").mapInArrow(compare, COMPARED)

    if stored is None:
        return compared(placed)
    return saved_in_passes(lambda share: stored(compared(share)), placed, "bucket", "fingerprints")


def _bands(minima: np.ndarray) -> np.ndarray:
    """A number for each four places of a fingerprint, different ones for each band."""
    fours = mix(minima).astype(np.uint16).view(U)
    return mix(fours * U(0x9E3779B97F4A7C15) + np.arange(BANDS, dtype=U))


def similar_documents(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(a, b): each document ``b`` that is similar to earlier ones, with the smallest id ``a`` of its group.

    Documents whose fingerprints agree in a band of four places meet there. Two
    that share ``percent`` of their full sets of shingles are linked, whichever
    others they meet; a group is what links reach. Documents without words, or
    with a null id, are left out.
    """
    groups = near_duplicates(docs, percent, id_col, text, _bands)
    return groups.where(F.col("component_id") < F.col(id_col)).select(
        F.col("component_id").alias("a"), F.col(id_col).alias("b")).distinct()
