"""One check per deliberate behaviour of the build."""

import os

import pytest
from pyspark.sql import functions as F

from geodissolve.functions import geometry as G
from geodissolve.plans import catalog
from geodissolve.plans.context import Build

from shapes import polygon, rect


def folder(sf="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def test_unshrunk_variant_has_no_label(spark):
    su = catalog.build_superunits_unshrunk(spark, folder())
    assert "label_name" not in su.columns
    assert "label_name" in catalog.build_superunits(spark, folder()).columns


def test_unit_ids_repeat_once_per_cff(spark):
    u = Build(spark, folder("sf0.01")).units
    per = u.groupBy("unit_id").agg(F.count_distinct("cff").alias("c"), F.count(F.lit(1)).alias("n"))
    assert per.filter(F.col("c") > 1).count() > 0
    assert u.groupBy("unit_id", "cff", "unit_name", "access_typ").count().filter("count > 1").count() == 0


def test_units_describe_owner_superunits_manager(spark):
    b = Build(spark, folder("sf0.01"))
    ag = b.tables.agencies.select("agncy_id", F.col("agncy_name").alias("_n"))
    owners = b.units.join(ag, "agncy_id").filter(F.col("agncy_name") != F.col("_n")).count()
    assert owners == 0
    mgr = b.tables.agencies.select(F.col("agncy_id").alias("manager_id"), F.col("agncy_name").alias("_n"))
    su = b.superunits.join(mgr, "manager_id").filter(~F.col("agncy_name").eqNullSafe(F.col("_n")))
    assert su.count() == 0


def test_acres_use_the_us_survey_acre(spark):
    df = spark.createDataFrame([(polygon(rect(-120, 37, 0.01, 0.01)),)], "g binary")
    r = df.select(G.area_3310("g").alias("m2"), G.acres("g").alias("ac")).first()
    assert float(r["ac"]) == pytest.approx(r["m2"] / 4046.872609874252, abs=5e-4)
    assert float(r["ac"]) != pytest.approx(r["m2"] / 4046.8564224, abs=5e-4)
