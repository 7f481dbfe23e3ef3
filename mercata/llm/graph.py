"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable over ``links`` (a, b), for each id that a link names.

    Each round joins every id to its smallest neighbour and keeps the links that
    are left between joined ids, so the links shrink quickly. Ids with many
    links cost one partly aggregated row in each task.
    """
    links = saved(links.where("a <> b").select("a", "b").distinct(), "components")
    found = links.select("a").union(links.select("b")).distinct().select(F.col("a").alias("id"), F.col("a").alias("component"))
    while links.limit(1).count():
        ways = links.union(links.select("b", "a"))
        smallest = ways.groupBy("a").agg(F.min("b").alias("b"))
        to = saved(smallest.select(F.col("a").alias("old"), F.least("a", "b").alias("new")), "components")
        found = found.join(to, found["component"] == to["old"], "left").select(
            "id", F.coalesce("new", "component").alias("component"))
        found = saved(found, "components")
        left, right = to.toDF("a", "x"), to.toDF("b", "y")
        links = links.join(left, "a").join(right, "b").where("x <> y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        links = saved(links, "components")
    return found
