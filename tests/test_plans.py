"""What the jobs read, and shapes whose stored form is unusual."""

import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodissolve.functions import geometry as G
from geodissolve.plans import catalog, reports
from shapes import BOWTIE, polygon, square


@pytest.mark.parametrize(
    "job",
    [
        reports.owner_agency_count,
        reports.product_row_counts,
        catalog.units_with_manager,
        catalog.superunit_stable_ids,
        catalog.units_with_label,
        catalog.unregistered_superunit_keys,
        catalog.distinct_superunit_keys,
        catalog.fill_unit_attributes,
        catalog.release_duplicate_keys,
    ],
)
def test_key_and_count_jobs_read_no_shapes(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "wkb_geometry" not in "\n".join(line for line in plan.splitlines() if "Relation" not in line)


def test_a_lone_bow_tie_keeps_both_lobes(spark):
    lone = spark.createDataFrame([(BOWTIE,)], "g binary").select(F.expr("geo_union_agg(g)").alias("g"))
    row = lone.select(F.expr("geo_is_valid(g)"), F.expr("geo_area(g)"), F.expr("geo_nparts(g)")).first()
    assert row[0] and row[1] == pytest.approx(2.0) and row[2] == 2


def test_an_unclosed_ring_is_invalid_and_keeps_its_vertex_count(spark):
    points = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]
    ring = struct.pack("<I", 4) + b"".join(struct.pack("<2d", *p) for p in points)
    rows = [(struct.pack("<BII", 1, 3, 1) + ring,), (polygon(square(0, 0)),)]
    found = spark.createDataFrame(rows, "g binary").select(G.is_valid("g"), G.npoints("g")).collect()
    assert [tuple(r) for r in found] == [(False, 4), (True, 5)]
