"""Deal documents into shards of equal row counts that keep linked documents together.

Documents with equal texts are linked. Each starts in a shard given by a hash of
its id. Groups that are large beside a shard are packed first, into as few shards
as hold them. The others gather by label propagation: in each round, documents
look where their neighbours are now and ask to move to the shard that holds most
of them. A shard admits as many as it has room for, counting those that leave it
in the same round. At the end every shard gives up what it holds beyond its
quota, documents without links first, to shards below theirs.

Groups are counted by cell (a group's documents with one id hash), so a group of
any size takes part as a bounded number of rows and can be split.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.llm.common import saved

CELLS_PER_SHARD = 64
ROWS_PER_BIN = 20_000
SLACK = 1.05  # what a shard may hold of its room while groups gather, so that they can move between full shards


def measured(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, text_hash): what sharding needs of each document. A null text counts as empty."""
    words = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(words) + 8).cast("bigint").alias("size"),
        F.crc32(words.cast("binary")).alias("text_crc32"),
        F.xxhash64(words).alias("text_hash"),
    )


def _packed(large: list[tuple[int, int]], room: list[int]) -> list[dict]:
    """Pieces (text_hash, first, end, shard) of ``large`` groups, in as few shards as hold them; takes their rows from ``room``."""
    pieces = []
    for text_hash, copies in sorted(large, key=lambda group: (-group[1], group[0])):
        at = 0
        while at < copies:
            shard = min(range(len(room)), key=lambda s: (room[s] < copies - at, room[s] if room[s] >= copies - at else -room[s]))
            end = min(copies, at + room[shard])
            pieces.append({"text_hash": text_hash, "first": at, "end": end, "shard": shard})
            room[shard] -= end - at
            at = end
    return pieces


def _admitted(asked: dict[tuple[int, int], int], room: list[float]) -> list[float]:
    """The share of those who ask for each shard that it can take, given how many rows ``asked`` to move from and to each."""
    shards = range(len(room))
    wanted = [sum(asked.get((s, t), 0) for s in shards) for t in shards]
    share = [1.0] * len(room)
    for _ in range(100):  # fewer admitted elsewhere means fewer leave, so shares only fall
        leaving = [sum(asked.get((s, t), 0) * share[t] for t in shards) for s in shards]
        share = [min(1.0, max(0.0, room[t] + leaving[t]) / wanted[t]) if wanted[t] else 1.0 for t in shards]
    return share


def _gathered(units: DataFrame, room: list[float], rounds: int) -> DataFrame:
    """``units`` (text_hash, start, n, shard) after label propagation; ``room`` is what each shard can hold of them.

    A unit is the part of a group that started in one shard. It weighs a shard by
    its neighbours there now, times the share of askers that the shard admitted
    in the last round. A shard that holds too much is no choice for so many of its
    groups; those with no choice left ask for any shard with room. All parts of a
    group that ask for one shard are admitted together.
    """
    shards = range(len(room))
    share = [1.0] * len(room)

    def draw(turn: int, what: str) -> Column:
        return F.pmod(F.xxhash64("text_hash", F.lit(turn), F.lit(what)), F.lit(1 << 20)) / float(1 << 20)

    for turn in range(rounds):
        near = units.groupBy("text_hash", F.col("shard").alias("to")).agg(F.sum("n").alias("there"))
        held = {r["to"]: r["n"] for r in near.groupBy("to").agg(F.sum("there").alias("n")).collect()}
        left = [room[s] - held.get(s, 0) for s in shards]
        free = F.array(*[F.lit(s) for s in shards if left[s] > 0] or [F.lit(s) for s in shards])
        any_free = F.get(free, F.pmod(F.xxhash64("text_hash", F.lit(turn)), F.size(free)).cast("int"))
        fits = F.array(*[F.lit(min(1.0, room[s] / max(1, held.get(s, 0)))) for s in shards])
        hope = F.when(F.col("to") == F.col("shard"), (draw(turn, "stay") < F.get(fits, F.col("to"))).cast("double")).otherwise(
            F.get(F.array(*map(F.lit, share)), F.col("to")))
        best = F.max(F.struct((F.col("there") * hope).alias("weight"), F.xxhash64("text_hash", "to").alias("tie"), "to"))
        asking = units.join(near, "text_hash").groupBy("text_hash", "start", "n", "shard").agg(best.alias("best"))
        asking = saved(asking.select("text_hash", "start", "n", "shard", F.when(
            F.col("best.weight") > 0, F.col("best.to")).otherwise(any_free).alias("to")), "sharding")
        flows = asking.where("shard <> to").groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()  # at most one row for two shards
        settled = not flows and min(share) == 1  # nobody held back after a refusal
        share = _admitted({(r["shard"], r["to"]): r["n"] for r in flows}, left)
        moves = draw(turn, "move") < F.get(F.array(*map(F.lit, share)), F.col("to"))
        units = asking.select("text_hash", "start", "n", F.when(moves, F.col("to")).otherwise(F.col("shard")).alias("shard"))
        if settled:
            break
    return units


def _positions(rows: DataFrame, group: str, order: list[Column], bins: Column) -> DataFrame:
    """``rows`` with ``position``, from 0 in each ``group``, by ``bins`` and then ``order``.

    Rows are numbered within bins of bounded size; the rows before each bin come
    from a running sum over one row for each bin.
    """
    rows = rows.withColumn("bin", bins)
    sizes = rows.groupBy(group, "bin").agg(F.count("*").alias("n"))
    before = Window.partitionBy(group).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy(group, "bin").orderBy(*order)) - 1
    return rows.withColumn("position", within).join(starts, [group, "bin"]).withColumn(
        "position", F.col("first") + F.col("position")).drop("first", "bin")


def balanced_shards(docs: DataFrame, shards: int = 24, rounds: int = 8,
                    id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): a shard for each row, from 0, and its place there, from 0.

    Row counts of shards differ by one at most. ``size`` is the text's UTF-8
    bytes and 8 more. A null text is an empty one. Rows with a null or repeated
    id are documents like any others; equal rows are interchangeable. A group of
    equal texts that exceeds a shard fills several. An empty table gives no rows. Propagation ends
    after ``rounds`` rounds, or when nobody asks to move.
    """
    rows = saved(measured(docs, id_col, text), "sharding")
    total = rows.count()
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(shards * CELLS_PER_SHARD)).cast("int")
    rows = rows.withColumn("cell", cell)
    groups = rows.groupBy("text_hash", "cell").agg(F.count("*").alias("n"))
    linked = groups.groupBy("text_hash").agg(F.sum("n").alias("copies")).where("copies > 1")
    cells = groups.join(linked, "text_hash").withColumn("shard", F.pmod("cell", F.lit(shards)))
    cells = saved(cells.withColumn("large", F.col("copies") * (shards * CELLS_PER_SHARD) > total), "sharding")

    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    room = list(quotas)
    large = cells.where("large").select("text_hash", "copies").distinct().collect()  # fewer than there are cells
    pieces = docs.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(_packed([tuple(g) for g in large], room))), "array<struct<text_hash:bigint,first:bigint,end:bigint,shard:int>>")))
    before = Window.partitionBy("text_hash").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    parts = cells.where("large").select("text_hash", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("at"))
    parts = parts.join(F.broadcast(pieces), "text_hash").where("first <= at and at < end").select("text_hash", "cell", "shard", F.lit(True).alias("large"))

    small = cells.where("not large").select("text_hash", "cell", "n", F.col("shard").alias("start"))
    units = small.groupBy("text_hash", "start").agg(F.sum("n").alias("n")).withColumn("shard", F.col("start"))
    near = _gathered(units, [n * SLACK for n in room], rounds).select("text_hash", "start", "shard")
    cells = parts.union(small.join(near, ["text_hash", "start"]).select("text_hash", "cell", "shard", F.lit(False)))

    placed = rows.join(cells.select("text_hash", "cell", F.col("shard").alias("near"), "large"), ["text_hash", "cell"], "left")
    placed = placed.withColumn("shard", F.coalesce("near", F.pmod("cell", F.lit(shards))))
    alone = F.col("near").isNull().cast("int")
    bins = max(1, total // (shards * ROWS_PER_BIN))
    where = F.pmod(F.xxhash64("text_hash", F.when(F.col("large"), F.pmod("cell", F.lit(CELLS_PER_SHARD)))), F.lit(bins))
    order = [F.col(c) for c in ("text_hash", "doc_id", "size", "text_crc32")]
    held = saved(_positions(placed, "shard", order, alone * bins + where), "sharding")

    counts = {r["shard"]: r["n"] for r in held.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    quota = F.element_at(F.array(*map(F.lit, quotas)), F.col("shard") + 1)
    kept = held.where(F.col("position") < quota).select("doc_id", "size", "text_crc32", "shard", F.col("position").alias("slot"))

    spare = _positions(held.where(F.col("position") >= quota).drop("position").withColumn("pool", F.lit(0)), "pool",
                       order, F.pmod(F.xxhash64("text_hash"), F.lit(bins * shards)))
    filled = [min(counts.get(s, 0), quotas[s]) for s in range(shards)]
    firsts = [sum(quotas[:s]) - sum(filled[:s]) for s in range(shards)]  # number of the first spare row of each shard
    to = F.size(F.filter(F.array(*map(F.lit, firsts)), lambda first: first <= F.col("position"))) - 1
    spare = spare.withColumn("shard", to)
    slot = F.col("position") + F.element_at(F.array(*[F.lit(a - b) for a, b in zip(filled, firsts)]), F.col("shard") + 1)
    return kept.unionByName(spare.select("doc_id", "size", "text_crc32", "shard", slot.cast("bigint").alias("slot")))
