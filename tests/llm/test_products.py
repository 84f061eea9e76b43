"""Exact search for the largest products, compared with all products, on vectors made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from geodissolve.llm import products


def brute_force(rows, queries, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return out


def found(table, k=10):
    rows = products.top_products(table, F.col("vec_id") % 10 == 0, k).orderBy("query_id", "rank").collect()
    return [tuple(r) for r in rows]


@pytest.mark.parametrize(("part", "seeds", "sharp"), [(8192, 1024, 0.7), (40, 30, 0.3), (40, 5, 0.9)])
def test_products_match_brute_force(spark, monkeypatch, part, seeds, sharp):
    for name, value in (("PART", part), ("SEEDS", seeds), ("SHARP", sharp)):
        monkeypatch.setattr(products, name, value)
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, 5))
    points = middles[rng.integers(6, size=400)] + rng.normal(size=(400, 5)) * 0.1
    points *= rng.choice([0.01, 1, 1, 1, 30], size=(400, 1))
    points[100:160] = points[100]
    points[7] = 0
    points[10] = 0
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(400, [1.5]), (401, [])]
    odd = [(900, None), (910, [float("nan")] * 5), (920, [1.0, None]), (930, [float("inf")] * 5), (None, [1.0] * 5), rows[0], rows[100]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    assert found(table) == brute_force(rows, range(0, 401, 10), 10)


def test_large_numbers_stay_exact(spark):
    rows = [(0, [2.0e6, 1.0]), (1, [2.0e6, 2.0]), (2, [2.0e6, 3.0]), (3, [-2.0e6, 1e3])]
    assert found(spark.createDataFrame(rows, "vec_id long, embedding array<double>")) == brute_force(rows, [0], 10)
    assert found(spark.createDataFrame([], "vec_id long, embedding array<double>")) == []
    assert found(spark.createDataFrame([(10, [1e100]), (1, [1e100])], "vec_id long, embedding array<double>")) == [(10, 1, 1, 2**63 - 1)]
