"""Packed products are exact, and rows with odd vectors have a defined part."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercata.llm.hard_negatives import hard_negatives, products


@pytest.mark.parametrize("limit", [1, 200, 10**6, 2**62])
def test_products_are_exact(limit):
    pick = np.random.default_rng(5)
    a, b = (pick.integers(-limit, limit, (n, 7), endpoint=True) for n in (5, 11))
    assert products(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]


def test_odd_vectors(spark):
    rows = [  # made-up vectors
        (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.9], 2), (3, [0.9, 0.0], 2), (4, [0.99, 0.0], 2), (5, [0.1, 0.0], 2),
        (6, None, 2), (7, [0.9, None], 2), (8, [0.9, float("nan")], 2), (9, [0.9, 0.0], None), (None, [0.9, 0.0], 2), (10, [], 2),
    ]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").withColumns(
        {name: F.lit("x") for name in ("row", "id", "rank", "score", "vector", "asked")})
    found = hard_negatives(table, F.col("vec_id") == 0, negatives=4).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, rank, i, 65536, 58880) for rank, i in ((1, 2), (2, 3), (3, None))]
    assert hard_negatives(table.where("false"), F.col("vec_id") == 0).count() == 0
    huge = table.withColumn("embedding", F.transform("embedding", lambda x: x * F.lit(1e30)))
    assert {r.positive_score for r in hard_negatives(huge, F.col("vec_id") == 0).collect()} <= {2**63 - 1}
