"""Dissolve properties and report sums against brute force."""

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geodissolve.functions import geometry as G
from geodissolve.operators import dissolve as D

from shapes import polygon, square

cells = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 5), st.integers(0, 5)), min_size=1, max_size=20)


def measure(df):
    return sorted(
        (r["k"], r["p"], round(r["a"], 9))
        for r in df.select("k", G.nparts("g").alias("p"), G.area("g").alias("a")).collect()
    )


@settings(max_examples=15, deadline=None)
@given(cells, st.integers(1, 5))
def test_dissolve_ignores_order_partitioning_and_staging(spark, picks, nparts):
    rows = [(k, polygon(square(-120 + x * 0.003, 37 + y * 0.003, 0.003))) for k, x, y in picks]
    df = spark.createDataFrame(rows, "k int, g binary")
    single = measure(D.dissolve(df, ["k"], "g", levels=()))
    staged = measure(D.dissolve(df.repartition(nparts), ["k"], "g", levels=(0.004, 0.01)))
    shuffled = measure(D.dissolve(df.orderBy(F.rand(7)), ["k"], "g"))
    assert single == staged == shuffled
    twice = D.dissolve(D.dissolve(df, ["k"], "g"), ["k"], "g")
    assert measure(twice) == single
    for k, _, a in single:
        cells_k = {(x, y) for kk, x, y in picks if kk == k}
        assert abs(a - len(cells_k) * 0.003 ** 2) < 1e-12
