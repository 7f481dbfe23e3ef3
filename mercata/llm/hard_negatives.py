"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Every anchor meets every row, block by block. The components of several rows are
packed into one wide integer each, so one multiplication scores them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.llm.common import saved, ship

#: Rows in a block, on average; a task holds one block of anchors and one of rows.
BLOCK = 8192
#: Anchors scored at a time.
SLICE = 256
#: Bits of a wide integer: floating-point sums are exact up to 53, and the rest leaves room to order ties.
WORD = 48

VECTORS = "row bigint, id bigint, label bigint, vector array<bigint>"
FOUND = "row bigint, id bigint, at int, bar bigint, bar_id bigint, other bigint, score bigint"


def products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of each anchor with each row, exact for any integers.

    A bias makes all components non-negative. Those of several rows then fill
    separate fields of one number, wide enough that no sum reaches the next field.
    Where a field would not fit into a machine word, Python's integers take over.
    """
    size = anchors.shape[1]
    lift_a, lift_r = (max(1, int(m.max(initial=0)), -int(m.min(initial=0))) for m in (anchors, rows))
    width = (4 * size * lift_a * lift_r + 1).bit_length()
    fields, kind = (WORD // width, np.float64) if width <= WORD else (8, object)
    if kind is object:
        anchors, rows = anchors.astype(object), rows.astype(object)
    packed = np.zeros((-(-len(rows) // fields) * fields, size), kind)
    packed[:len(rows)] = rows + lift_r
    words = sum(packed[f::fields] * 2 ** (width * f) for f in range(fields))
    total = (anchors + lift_a).astype(kind) @ words.T
    if kind is not object:
        total = total.astype(np.int64)
    lifted = np.stack([total >> width * f & 2**width - 1 for f in range(fields)], axis=2).reshape(len(anchors), -1)[:, :len(rows)]
    return lifted - lift_r * anchors.sum(1)[:, None] - lift_a * rows.sum(1)[None] - size * lift_a * lift_r


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows of ``size`` components; shorter ones end in zeros."""
    lists = column.combine_chunks()
    lengths = np.asarray(lists.value_lengths(), np.int64)
    out = np.zeros((len(lists), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(anchors: pa.Table, rows: pa.Table, same: bool, n: int, share: tuple[int, int]) -> pa.Table:
    """The ``n`` best rows of this block for each bar of each anchor."""
    kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.int64()] * 4]
    names = ["row", "id", "at", "bar", "bar_id", "other", "score"]
    rows = rows.sort_by([("id", "descending")])  # null ids go last in either order
    ids = rows["id"].combine_chunks()
    first = np.flatnonzero(np.asarray(ids.is_null()))
    order = np.concatenate([first, np.setdiff1d(np.arange(len(ids)), first)])
    rows, ids = rows.take(order), ids.take(order)
    size = max(int(np.max(t["vector"].combine_chunks().value_lengths().to_numpy(), initial=0)) for t in (anchors, rows))
    candidates, labels, numbers = _matrix(rows["vector"], size), rows["label"].to_numpy(), rows["row"].to_numpy()
    places = np.arange(len(ids))
    out = []
    for start in range(0, len(anchors), SLICE):
        part = anchors.slice(start, SLICE)
        scores = products(_matrix(part["vector"], size), candidates)
        fit = (part["label"].to_numpy()[:, None] == labels) == same
        fit &= part["row"].to_numpy()[:, None] != numbers
        ranked = scores * len(ids) + places  # no two alike: of equal scores, the smaller id is the greater
        bars = part["bars"].to_pylist()
        for at in range(max(map(len, bars))):
            who = np.array([i for i, b in enumerate(bars) if at < len(b)])
            bar = [bars[i][at] for i in who]
            within = fit[who]
            if not same:
                low, high = (np.array([side(b["score"]) for b in bar], scores.dtype)[:, None]
                             for side in (lambda s: -(-s * share[0] // 100), lambda s: s * share[1] // 100))
                within &= (low <= scores[who]) & (scores[who] <= high)
            value = np.where(within, ranked[who], ranked.min() - 1)
            top = np.argpartition(value, max(0, len(ids) - n), axis=1)[:, -n:]
            i, j = np.nonzero(np.take_along_axis(within, top, 1))
            j = top[i, j]
            score = np.clip(scores[who[i], j], -2**63, 2**63 - 1).astype(np.int64)
            taken = part.take(who[i])
            out.append(pa.table([taken["row"], taken["id"], np.full(len(i), at), pa.array([bar[x]["score"] for x in i], pa.int64()),
                                 pa.array([bar[x]["id"] for x in i], pa.int64()), ids.take(j), score], names))
    return pa.concat_tables(out).cast(pa.schema(list(zip(names, kinds)))) if out else pa.schema(list(zip(names, kinds))).empty_table()


def _search(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], same: bool, n: int, share: tuple[int, int]) -> DataFrame:
    """The ``n`` best rows over all blocks for each bar of each anchor, with their ``rank`` from 1."""
    def own(count: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<bigint>"))

    asked = anchors.withColumn("left", own(blocks[0])).withColumn("right", every(blocks[1]))
    given = rows.withColumn("right", own(blocks[1])).withColumn("left", every(blocks[0]))
    given = given.toDF(*given.columns)  # names of their own, as both sides may read one table
    keys = ["left", "right"]
    found = asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInArrow(
        lambda a, r: _best(a, r, same, n, share), FOUND)
    order = Window.partitionBy("row", "at").orderBy(F.col("score").desc(), F.col("other").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, share: tuple[int, int] = (50, 95),
                   scale: int = 256, id_col: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of two vectors whose components are multiplied
    by ``scale`` and rounded down. For each row that meets the condition
    ``anchor``, its ``positives`` best rows of the same label are found, then for
    each of these the ``negatives`` best rows of other labels whose score is
    between the two percentages ``share`` of the positive's. Equal scores go by
    the smaller id, null ids last.

    Rows with a null label, a null vector, or a null or non-finite component take
    no part. A row that repeats another counts as one more row. Components that a
    shorter vector lacks count as zero; scaled components and scores beyond 64
    bits count as the largest such number. Other columns play no part.
    """
    spark = rows.sparkSession
    ship(spark)
    parts = F.col(vector).cast("array<double>")
    unusable = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col(label).isNotNull() & F.col(vector).isNotNull() & ~unusable)
    known = saved(usable.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
        F.transform(parts, lambda x: F.floor(x * scale)).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("asked")), "hard-negatives")
    anchors = known.where("asked")
    blocks = tuple(-(-max(1, n) // BLOCK) for n in known.agg(F.count_if("asked"), F.count("*")).first())
    known = known.drop("asked")

    any_score = F.array(F.struct(F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("bigint").alias("score")))
    best = saved(_search(anchors.drop("asked").withColumn("bars", any_score), known, blocks, True, positives, share), "hard-negatives")
    bars = best.groupBy("row").agg(F.collect_list(F.struct(F.col("other").alias("id"), "score")).alias("bars"))
    found = _search(known.join(bars, "row"), known, blocks, False, negatives, share)
    return found.select(F.col("id").alias("anchor_id"), F.col("bar_id").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
                        F.col("bar").alias("positive_score"), F.col("score").alias("negative_score"))
