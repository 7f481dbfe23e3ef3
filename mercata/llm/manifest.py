"""A Merkle manifest: one root digest that vouches for every row of a table.

Each row is a leaf. The leaves of one group form a tree of their own, whose top
is the group's digest; the groups' digests form the tree that leads to the root.
Whoever holds the root can check a single row with the digests beside its way up,
without reading any other row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.llm.common import saved
from mercata.operators.common import with_row_id

#: As many neighbouring nodes share a parent.
FANOUT = 16


def leaf(*values: str | Column) -> Column:
    """SHA-256 of a row's values in the order given.

    Every value counts with its length in bytes, so no two rows read alike; a
    null is told apart from an empty text.
    """
    def part(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*map(part, values)), 256)


def folded(digest: str | Column, path: str | Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the joined digests ``before`` and ``after`` each node within its run.

    A run never leaves the window, so no window holds more than ``FANOUT`` rows,
    however large a group is.
    """
    run, slot = F.floor(F.col("position") / FANOUT), F.col("position") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("n") - run * FANOUT)
    within = Window.partitionBy("tree", "run").orderBy("position")
    back = [F.when(F.col("slot") >= k, F.lag("digest", k).over(within)) for k in range(FANOUT - 1, 0, -1)]
    ahead = [F.when(F.col("slot") + k < F.col("length"), F.lead("digest", k).over(within)) for k in range(1, FANOUT)]
    placed = nodes.withColumns({"run": run, "slot": slot, "length": length})
    return placed.withColumns({"before": F.concat_ws("", *back), "after": F.concat_ws("", *ahead)})


def _levels(leaves: DataFrame, largest: int) -> list[DataFrame]:
    """The nodes of every level, from the leaves to the level where each tree has one node.

    ``leaves`` has the columns tree, position (from 0), n (nodes of the tree) and
    digest; ``largest`` is the greatest n. A tree that is down to one node keeps it.
    """
    levels = [leaves]
    while largest > 1:
        first = _with_siblings(levels[-1]).where("slot = 0")
        parent = F.when(F.col("n") > 1, F.sha2(F.concat("digest", "after"), 256)).otherwise(F.col("digest"))
        levels.append(saved(first.select("tree", F.col("run").alias("position"), F.ceil(F.col("n") / FANOUT).alias("n"),
                                         parent.alias("digest")), "manifest"))
        largest = -(-largest // FANOUT)
    return levels


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the columns of their tree's row in ``tops`` and the siblings on their ``path``, lowest first."""
    above = tops.withColumn("run", F.lit(0).cast("bigint"))
    for depth, nodes in enumerate(reversed(levels[:-1])):
        step = F.when(F.col("n") > 1, F.array(F.struct("before", "after"))).otherwise(F.array())
        found = _with_siblings(nodes).join(above.withColumnRenamed("path", "higher"), ["tree", "run"])
        found = found.withColumn("path", F.concat(step, "higher")).drop("higher", "before", "after", "slot", "length", "run")
        if depth == len(levels) - 2:
            return found
        above = found.withColumnRenamed("position", "run").drop("n", "digest")
    return levels[0].join(above.drop("run"), "tree")


def manifest(rows: DataFrame, values: Sequence[str], key: str, group: str, carry: Sequence[str] = ()) -> DataFrame:
    """(key, *carry, leaf, subroot, root, path) of each row.

    ``leaf`` digests the columns ``values``. Leaves stand in order of ``key``
    within each ``group``; groups stand in their own order; nulls come first in
    both. ``FANOUT`` neighbours at a time are digested together until one node is
    left: a group's ``subroot``, and above the groups the ``root``. ``path`` lists
    the siblings ``before`` and ``after`` the row's nodes up to the root.

    Rows that repeat a key stand in order of their digests, and equal rows each
    have a leaf. An empty table gives no rows. Other columns play no part.
    """
    table = rows.select(F.col(group).alias("of"), F.col(key).alias("key"), leaf(*values).alias("digest"),
                        F.struct(key, *carry).alias("row"))
    numbered = with_row_id(table, [F.col("of").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest"), F.col("row")], "number")
    trees = saved(numbered.groupBy("of").agg(F.min("number").alias("tree"), F.count("*").alias("n")), "manifest")
    n_trees, largest = trees.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()

    placed = numbered.join(trees, numbered["of"].eqNullSafe(trees["of"]))
    levels = _levels(placed.select("tree", (F.col("number") - F.col("tree")).alias("position"), "n", "digest", "row"), largest)
    subroots = levels[-1].select(F.col("tree").alias("group"), F.col("digest").alias("subroot"))
    if largest == 1:
        subroots = saved(subroots, "manifest")
    tops = with_row_id(subroots, [F.col("group"), F.col("subroot")], "number").select(
        F.lit(0).alias("tree"), (F.col("number") - 1).alias("position"), F.lit(n_trees).cast("bigint").alias("n"),
        F.col("subroot").alias("digest"), "group")
    upper = _levels(tops, n_trees)
    no_steps = F.array().cast("array<struct<before string, after string>>")
    root = upper[-1].select("tree", F.col("digest").alias("root"), no_steps.alias("path"))
    groups = _paths(upper, root).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    found = _paths(levels, saved(groups, "manifest"))
    return found.select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "path")
