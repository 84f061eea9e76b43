"""Shared ground, gaps, merged uploads and yearly history, against plain ways to get them."""

import datetime as dt
import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from geodissolve.functions import geometry as G
from geodissolve.plans import reports
from geodissolve.plans.context import Build
from geodissolve.sources import uploads

from shapes import BOWTIE, EMPTY_MULTI, TRUNCATED, multipolygon, polygon, rect, square


def test_a_cut_shape_keeps_its_area_and_lies_in_its_cells(spark):
    shape = multipolygon([square(-0.5, -0.5, 3), square(0, 0, 1)], [rect(7, 7, 1, 0.25)])
    rows = spark.createDataFrame([(shape,)], "g binary").select(F.inline(G.cells("g", 1.0)))
    rows = rows.select("*", G.area("piece").alias("area"), G.envelope("piece").alias("box")).collect()
    assert sum(r.area for r in rows) == pytest.approx(8.25)
    assert len({(r.cell_x, r.cell_y) for r in rows}) == len(rows) == 16
    assert all(r.cell_x <= r.box[0] <= r.box[2] <= r.cell_x + 1 and r.cell_y <= r.box[1] <= r.box[3] <= r.cell_y + 1 for r in rows)


def test_narrow_gaps_are_found_and_wide_ones_are_not(spark):
    f, x, y = 1e-5, -120.0, 37.0
    open_gap = multipolygon([rect(x, y, 1e-3, 1e-3)], [rect(x + 1e-3 + 4e-6, y, 1e-3, 1e-3)])
    enclosed = polygon(square(x, y, 2e-3), rect(x + 1e-3, y + 5e-4, 4e-6, 1e-3), rect(x + 5e-4, y + 5e-4, 3e-5, 1e-3))
    corner = multipolygon([square(x, y, 1e-3)], [square(x + 1e-3, y + 1e-3, 1e-3)])
    rows = spark.createDataFrame([(1, open_gap), (2, enclosed), (3, corner), (4, None), (5, EMPTY_MULTI)], "id int, g binary")
    pieces = rows.select("id", F.explode(G.gaps("g", f)).alias("gap")).select("id", G.area("gap").alias("area"), G.area_3310("gap").alias("m2"))
    found = pieces.where("m2 >= 10").collect()
    assert sorted(r.id for r in found) == [1, 2]
    assert all(r.area == pytest.approx(4e-9, rel=0.01) for r in found)


def mercator(points):
    r = 6378137.0
    return [(r * math.radians(x), r * math.log(math.tan(math.pi / 4 + math.radians(y) / 2))) for x, y in points]


def test_uploads_win_by_time_and_unusable_ones_are_told_apart(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 9)]
    old, new = polygon(square(-120, 37, 0.01)), polygon(mercator(square(-121, 38, 0.01)))
    holdings = [(1, 10, 0, old, day[3]), (2, 10, 0, old, None), (3, 10, 0, old, day[5]), (4, None, None, TRUNCATED, None), (1, 9, 0, old, day[1])]
    sent = [("a", 1, 1, 11, 1, new, day[3]), ("a", 2, 2, 12, 1, new, day[0]), ("a", 3, 3, 13, 1, new, day[4]), ("b", 1, 2, 14, None, new, day[0])]
    sent += [("a", 9, 2, 15, 1, new, day[0]), ("b", 2, 0, 1, 1, new, day[7]), ("b", 3, None, 1, 1, None, day[7]), ("b", 4, 1, 1, 1, None, day[7])]
    sent += [("b", 5, 1, 1, 1, TRUNCATED, day[7]), ("b", 6, 1, 1, 1, EMPTY_MULTI, day[7]), ("b", 7, 1, 1, 1, old, day[7]), ("b", 8, 7, 1, 1, BOWTIE, day[7])]
    columns = "upload_file string, record_no long, holding_id long, unit_id long, cff int, geometry binary, loaded_at timestamp_ntz"
    placed = uploads.place_uploads(spark.createDataFrame(sent, columns)).cache()
    reasons = {(r.upload_file, r.record_no): r.reason for r in placed.collect() if r.reason}
    expected = ["no_id", "no_id", "null", "unparseable", "empty", "off_map", "off_map"]
    assert reasons == {("b", i): reason for i, reason in enumerate(expected, 2)}
    table = spark.createDataFrame(holdings, "holding_id long, unit_id long, cff int, wkb_geometry binary, edited_at timestamp_ntz")
    merged = uploads.merge_uploads(table, placed).select("*", G.envelope("wkb_geometry").alias("box")).orderBy("holding_id").collect()
    assert [(r.holding_id, r.unit_id, r.source) for r in merged] == [(1, 11, "upload"), (2, 14, "upload"), (3, 10, "holdings"), (4, None, "holdings")]
    assert merged[0].box == pytest.approx([-121, 38, -120.99, 38.01])
    assert bytes(merged[3].wkb_geometry) == TRUNCATED


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_each_year_equals_the_reports_over_its_holdings(spark, monkeypatch, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    tables = Build(spark, folder).tables
    rows = {r.stats_date.year: r for r in reports.backfill_yearly_history(spark, folder).collect()}
    years = [r[0] for r in tables.holdings.select(F.year("edited_at")).distinct().collect() if r[0]]
    assert sorted(rows) == list(range(min(years), max(years) + 1))
    for year in (min(years), sorted(years)[len(years) // 2], max(years)):
        known = tables.holdings.where(F.coalesce(F.year("edited_at") <= year, F.lit(True)))
        monkeypatch.setattr(reports, "Build", lambda s, f, known=known: _with_holdings(Build(s, f), known))
        total = reports.total_holding_acres(spark, folder).first()[0]
        assert abs(float(total) - rows[year].total_acres) <= 0.5
        for report in (reports.acres_by_access_class, reports.acres_by_agency_level):
            row = report(spark, folder).first().asDict()
            assert row == {c: rows[year][c] for c in row}


def _with_holdings(build, holdings):
    build.tables._cache["holdings"] = holdings
    return build


def test_no_edit_times_give_no_years(spark):
    t = Build(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).tables
    undated = t.holdings.withColumn("edited_at", F.lit(None).cast("timestamp_ntz"))
    assert reports.yearly_history(undated, t.unit_attrs, t.agencies).count() == 0
