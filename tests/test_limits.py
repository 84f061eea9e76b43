"""Cases where a size, a zone or the layout of a table once changed the result."""

import datetime as dt
import random
import struct
from decimal import Decimal

from pyspark.sql import functions as F

from geodissolve.functions import geometry as G
from geodissolve.plans.reports import total_holding_acres
from geodissolve.streaming.units_stream import stream_units_acreage
from shapes import polygon, square


def test_holdings_stream_alike_from_a_file_and_a_folder(spark, sf0001, tmp_path):
    one = stream_units_acreage(spark, sf0001)
    holdings = spark.read.parquet(f"{sf0001}/holdings.parquet")
    holdings.repartition(3).write.parquet(str(tmp_path / "holdings.parquet"))
    several = stream_units_acreage(spark, str(tmp_path))
    assert one.count() > 0
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, several.collect()), key=repr)


def test_total_acres_are_rounded_after_summing(spark, tmp_path):
    shape = polygon(square(-120.0, 37.0, 1e-5))
    rows = [(i, 1, 0, shape, dt.datetime(2024, 1, 1)) for i in range(1000)]
    schema = "holding_id long, unit_id long, cff int, wkb_geometry binary, edited_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "holdings.parquet"))
    one = spark.range(1).select(G.unrounded_acres(F.lit(shape))).first()[0]
    assert 0 < one < Decimal("0.0005")
    assert total_holding_acres(spark, str(tmp_path)).first()[0] == (one * 1000).quantize(Decimal("0.001"))


def test_an_empty_polygon_has_no_parts(spark):
    empty = struct.pack("<BII", 1, 3, 0)
    parts = F.expr("geo_nparts(geo_to_multi(g))")
    assert spark.createDataFrame([(empty,)], "g binary").select(parts).first()[0] == 0
