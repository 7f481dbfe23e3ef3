"""Approximate results stay within their stated error of the exact ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from mercata.operators import banking, subscriptions
from mercata.sources import read_table


def test_approx_percentiles_rank_within_one_percent(spark, data_dir):
    nodes = read_table(spark, os.path.join(data_dir, "sf0.01"), "customer_nodes")
    tenures = banking.node_tenures(nodes, ("customer_id", "region_id", "node_id"))
    approx = {r["region_id"]: r for r in banking.approx_node_tenure_percentiles(nodes).collect()}
    values = {}
    for r in tenures.select("region_id", "tenure").collect():
        values.setdefault(r["region_id"], []).append(r["tenure"])
    assert set(approx) == set(values)
    for region, vs in values.items():
        vs.sort()
        n = len(vs)
        assert approx[region]["tenures"] == n
        for col, p in (("median", 0.5), ("eighty_perc", 0.8), ("ninety_fifth_perc", 0.95)):
            v = approx[region][col]
            ranks = [i for i, x in enumerate(vs) if x == v]
            assert ranks, f"{col} of region {region} is not a tenure"
            target = p * (n - 1)
            assert min(abs(i - target) for i in ranks) <= 0.01 * n + 1


def test_approx_monthly_customers_within_five_percent(spark, data_dir):
    subs = read_table(spark, os.path.join(data_dir, "sf0.01"), "subscriptions")
    approx = {(r["year"], r["month"]): r["approx_customers"]
              for r in subscriptions.approx_monthly_customers(subs).collect()}
    exact = {(r["year"], r["month"]): r["n"] for r in subs.groupBy(
        F.year("start_date").alias("year"), F.month("start_date").alias("month")).agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n
