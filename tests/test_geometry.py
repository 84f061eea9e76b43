"""Geometry functions on hand-made shapes."""

import math
import time

import pytest
from pyspark.sql import functions as F

from geodissolve.functions import geometry as G
from geodissolve.operators import dissolve as D

from shapes import BOWTIE, EMPTY_MULTI, TRUNCATED, multipolygon, polygon, rect, square


def one(spark, col, g):
    return spark.createDataFrame([(g,)], "g binary").select(col.alias("v")).first()["v"]


def test_validity_and_parse(spark):
    df = spark.createDataFrame(
        [(1, polygon(square(0, 0))), (2, BOWTIE), (3, EMPTY_MULTI), (4, TRUNCATED), (5, None)], "id int, g binary"
    )
    got = {r["id"]: (r["v"], r["p"]) for r in df.select("id", G.is_valid("g").alias("v"), G.parseable("g").alias("p")).collect()}
    assert got == {1: (True, True), 2: (False, True), 3: (True, True), 4: (None, False), 5: (None, None)}


def test_repair_recipes_on_bowtie(spark):
    nightly = one(spark, G.area(G.repair_invalid("g", zero_buffer=True)), BOWTIE)
    release = one(spark, G.area(G.repair_invalid("g", zero_buffer=False)), BOWTIE)
    assert release == pytest.approx(2.0)
    assert nightly == pytest.approx(1.0)
    assert one(spark, G.nparts(G.repair_invalid("g", zero_buffer=False)), BOWTIE) == 2


def test_valid_shapes_keep_coordinates(spark):
    g = polygon(rect(0, 0, 3, 1), square(1, 0.25, 0.5))
    out = one(spark, G.repair_invalid("g"), g)
    assert one(spark, G.npoints("g"), out) == 10
    assert one(spark, G.area("g"), out) == pytest.approx(2.75)
    assert one(spark, G.geom_type("g"), out) == "MultiPolygon"


def test_vertex_counts_include_closing_points(spark):
    g = multipolygon([square(0, 0)], [rect(5, 5, 2, 2), square(5.5, 5.5, 0.5)])
    assert one(spark, G.npoints("g"), g) == 15
    assert one(spark, G.nrings("g"), g) == 3
    assert one(spark, G.nparts("g"), g) == 2
    assert one(spark, G.nholes("g"), g) == 1


def test_projection_check_values(spark):
    tiny = 1e-7
    g = polygon(rect(-120, 37, tiny, tiny))
    env = one(spark, G.envelope(G.transform_3310("g")), g)
    assert env[0] == pytest.approx(0.0, abs=1e-3)
    assert env[1] == pytest.approx(-112982.409, abs=1e-3)
    g2 = polygon(rect(-122, 38, tiny, tiny))
    env2 = one(spark, G.envelope(G.transform_3310("g")), g2)
    assert env2[0] == pytest.approx(-175382.984, abs=1e-3)
    assert env2[1] == pytest.approx(30.640, abs=1e-3)


def test_acres_of_empty_and_null(spark):
    assert one(spark, G.acres("g"), EMPTY_MULTI) == 0
    assert one(spark, G.acres("g"), None) is None


def test_shrink_rectangle_and_erase_thin(spark):
    f = 0.00001
    w, h = 0.001, 0.0005
    area = one(spark, G.area(G.buffer("g", -f)), polygon(rect(-120, 37, w, h)))
    assert area == pytest.approx((w - 2 * f) * (h - 2 * f), rel=1e-9)
    thin = polygon(rect(-120, 37, 0.001, 1.5 * f))
    assert one(spark, G.area(G.buffer("g", -f)), thin) == 0
    assert one(spark, G.is_empty(G.buffer("g", -f)), thin)


def test_grow_area_is_offset_area(spark):
    import math

    f = 0.00001
    w, h = 0.001, 0.0005
    grown = one(spark, G.area(G.buffer("g", f)), polygon(rect(-120, 37, w, h)))
    exact = w * h + 2 * f * (w + h) + math.pi * f * f
    assert grown == pytest.approx(exact, rel=1e-4)


def _dissolve(spark, shapes, levels):
    df = spark.createDataFrame([(1, g) for g in shapes], "k int, g binary")
    r = D.dissolve(df, ["k"], "g", levels=levels).select(G.nparts("g").alias("p"), G.area("g").alias("a")).first()
    return r["p"], r["a"]


@pytest.mark.parametrize("levels", [(), (0.01,), (0.5, 2.0)])
def test_union_merges_edges_keeps_corners_apart(spark, levels):
    assert _dissolve(spark, [polygon(square(0, 0)), polygon(square(1, 0))], levels) == (1, pytest.approx(2.0))
    assert _dissolve(spark, [polygon(square(0, 0)), polygon(square(1, 1))], levels) == (2, pytest.approx(2.0))
    assert _dissolve(spark, [polygon(square(0, 0)), polygon(square(0.5, 0))], levels) == (1, pytest.approx(1.5))


def test_union_ignores_unusable_shapes(spark):
    df = spark.createDataFrame(
        [(1, polygon(square(0, 0))), (1, None), (1, TRUNCATED), (1, EMPTY_MULTI), (2, None)], "k int, g binary"
    )
    rows = {r["k"]: r["g"] for r in D.dissolve(df, ["k"], "g").collect()}
    assert rows[2] is None
    assert one(spark, G.area("g"), rows[1]) == pytest.approx(1.0)


def test_closing_fills_slivers_not_wide_gaps(spark):
    f = 0.00001
    a = polygon(rect(-120, 37, 0.001, 0.001))
    sliver = polygon(rect(-120 + 0.001 + 0.4 * f, 37, 0.001, 0.001))
    wide = polygon(rect(-120 + 0.001 + 5 * f, 37, 0.001, 0.001))
    df = spark.createDataFrame([(1, a), (1, sliver), (2, a), (2, wide)], "k int, g binary")
    parts = {r["k"]: r["p"] for r in D.dissolve_closing(df, ["k"], "g", f).select("k", G.nparts("g").alias("p")).collect()}
    assert parts == {1: 1, 2: 2}


def test_shapes_with_many_holes_are_buffered_like_others(spark):
    # 900 holes; in each row of them, every second one is a sliver that closes when the shape grows.
    holes = [rect(2 * x + 1, 2 * y + 1, 0.1 if x % 2 else 1, 1) for x in range(30) for y in range(30)]
    islands = [(square(2 * x + 1.4, 1.4, 0.2),) for x in range(0, 30, 2)]
    shape = multipolygon((square(0, 0, 62), *holes), *islands)
    row = spark.createDataFrame([(shape,)], "g binary")

    def measured(column):
        return row.select(column.alias("g")).select(G.is_valid("g"), G.nparts("g"), G.nholes("g"), G.area("g")).first()

    assert tuple(measured(G.buffer("g", 0.0)))[:3] == (True, 16, 900)
    assert measured(G.buffer("g", 0.0))[3] == pytest.approx(62**2 - 450 - 45 + 15 * 0.04)
    grown = measured(G.buffer("g", 0.1))
    assert tuple(grown)[:3] == (True, 16, 450)
    # Square holes shrink to squares; the outer corners and those of the islands are round.
    round_corners = math.pi * 0.01
    assert grown[3] == pytest.approx(62**2 + 4 * 6.2 + round_corners - 450 * 0.64 + 15 * (0.04 + 0.08 + round_corners), rel=1e-4)
    shrunk = measured(G.buffer("g", -0.05))
    assert tuple(shrunk)[:3] == (True, 16, 900)
    corners = math.pi * 0.0025
    assert shrunk[3] == pytest.approx(61.9**2 - 450 * (1.2 + corners) - 450 * (0.1 + 0.11 + corners) + 15 * 0.01, rel=1e-4)


def test_simplifying_takes_time_by_vertices_not_by_holes_times_vertices(spark):
    # 62,500 square holes, each with a point that lies almost on one side. Comparing all with all takes minutes.
    n = 250
    hole = [(0.2, 0.2), (0.5, 0.2001), (0.8, 0.2), (0.8, 0.8), (0.2, 0.8), (0.2, 0.2)]
    holes = [[(x + dx, y + dy) for dx, dy in hole] for x in range(n) for y in range(n)]
    row = spark.createDataFrame([(multipolygon((square(0, 0, n), *holes)),)], "g binary")
    start = time.monotonic()
    simple = row.select(G.simplify("g", 0.001).alias("g")).select(G.is_valid("g"), G.nholes("g"), G.npoints("g"), G.area("g")).first()
    assert time.monotonic() - start < 30
    assert tuple(simple)[:3] == (True, n * n, 5 + 5 * n * n)
    assert simple[3] == pytest.approx(n * n * 0.64)


def test_union_takes_time_by_what_meets_not_by_all_holes(spark):
    # 200,000 holes in one row; the second shape touches the end of the row, and the third lies in a hole.
    n = 200_000
    strip = multipolygon((rect(0, 0, n, 1), *[square(x + 0.25, 0.25, 0.5) for x in range(n)]))
    rows = [(1, strip), (1, multipolygon((square(n, 0),))), (1, multipolygon((square(7.4, 0.4, 0.2),)))]
    start = time.monotonic()
    whole = D.dissolve(spark.createDataFrame(rows, "k int, g binary"), ["k"], "g", levels=None)
    found = whole.select(G.is_valid("g"), G.nparts("g"), G.nholes("g"), G.area("g")).first()
    assert time.monotonic() - start < 30
    assert tuple(found)[:3] == (True, 2, n)
    assert found[3] == pytest.approx(0.75 * n + 1 + 0.04)


def test_union_overlays_a_large_polygon_once_not_for_each_small_one(spark):
    # A comb of 600,000 points and 20,000 squares away from it; the second shape touches the comb's end.
    n = 150_000
    comb = [(0, 0), (n, 0), *[p for x in range(n, 0, -1) for p in ((x, 2), (x - 0.5, 2), (x - 0.5, 1), (x - 1, 1))]]
    squares = [(square(2 * x, 10 + 2 * y),) for x in range(200) for y in range(100)]
    rows = [(1, multipolygon((comb,), *squares[::2])), (1, multipolygon((square(n, 0),), *squares[1::2]))]
    df = spark.createDataFrame(rows, "k int, g binary")
    df.count()
    start = time.monotonic()
    found = D.dissolve(df, ["k"], "g", levels=None).select(G.is_valid("g"), G.nparts("g"), G.area("g")).first()
    assert time.monotonic() - start < 10
    assert tuple(found)[:2] == (True, 20_001)
    assert found[2] == pytest.approx(1.5 * n + 1 + 20_000)
