"""Per-holding jobs: validity, repair, offsets, projection and measures.

Each job is one narrow pass over the holdings table (no shuffle unless it
needs the current version of each parcel), with every geometry call made in
the JVM inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodissolve.functions import geometry as G
from geodissolve.operators.dissolve import DEFAULT_FUZZ
from geodissolve.plans.context import Build

FUZZ = DEFAULT_FUZZ

# SQL text computing the per-holding measures with the registered functions.
SQL_GEOMETRY_MEASURES = """
SELECT holding_id,
       edited_at,
       geo_is_valid(wkb_geometry) AS is_valid,
       geo_npoints(wkb_geometry) AS vertices,
       geo_acres(wkb_geometry) AS acres
FROM holdings
"""


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return Build(spark, folder).holdings


def holding_validity(spark: SparkSession, folder: str) -> DataFrame:
    """OGC validity and WKB well-formedness of every stored holdings row."""
    h = _rows(spark, folder)
    return h.select("holding_id", "edited_at", G.is_valid("wkb_geometry").alias("is_valid"),
                    G.parseable("wkb_geometry").alias("parseable"))


def repair_holdings_release_recipe(spark: SparkSession, folder: str) -> DataFrame:
    """Make-valid repair of every row, keeping all polygonal pieces."""
    h = _rows(spark, folder)
    fixed = G.repair_invalid("wkb_geometry", zero_buffer=False)
    return h.select(
        "holding_id",
        "edited_at",
        (~G.is_valid("wkb_geometry")).alias("changed"),
        fixed.alias("_g"),
    ).select(
        "holding_id",
        "edited_at",
        "changed",
        G.nparts("_g").alias("parts"),
        G.area("_g").alias("area_deg2"),
        F.col("_g").alias("wkb_geometry"),
    )


def _offset(h: DataFrame, distance: float, empty_area_null: bool) -> DataFrame:
    area = G.area("_g")
    if empty_area_null:
        area = F.when(~F.col("_empty"), area)
    return h.select(
        "holding_id",
        "edited_at",
        G.is_empty("wkb_geometry").alias("_empty"),
        G.buffer("wkb_geometry", distance).alias("_g"),
    ).select(
        "holding_id",
        "edited_at",
        G.nparts("_g").alias("parts"),
        area.alias("area_deg2"),
        F.col("_g").alias("wkb_geometry"),
    )


def grow_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Every row grown by the tolerance, round joins."""
    return _offset(_rows(spark, folder), FUZZ, empty_area_null=True)


def shrink_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Every row shrunk by the tolerance; thin shapes become empty."""
    return _offset(_rows(spark, folder), -FUZZ, empty_area_null=False)


def holdings_to_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Every row promoted to MultiPolygon with its coordinates unchanged."""
    h = _rows(spark, folder)
    m = h.select("holding_id", "edited_at", G.to_multi("wkb_geometry").alias("_g"))
    return m.select(
        "holding_id",
        "edited_at",
        G.geom_type("_g").alias("geom_type"),
        G.npoints("_g").alias("vertices"),
        F.col("_g").alias("wkb_geometry"),
    )


def transform_holdings_3310(spark: SparkSession, folder: str) -> DataFrame:
    """Every row projected to California Albers, with its projected bounds."""
    h = _rows(spark, folder)
    p = h.select("holding_id", "edited_at", G.transform_3310("wkb_geometry").alias("_g"))
    p = p.withColumn("_e", G.envelope("_g"))
    return p.select(
        "holding_id",
        "edited_at",
        F.when(F.col("_e").isNotNull(), G.npoints("_g")).alias("vertices"),
        F.col("_e")[0].alias("min_x"),
        F.col("_e")[1].alias("min_y"),
        F.col("_e")[2].alias("max_x"),
        F.col("_e")[3].alias("max_y"),
        F.col("_g").alias("wkb_geometry"),
    )


def holding_area_3310(spark: SparkSession, folder: str) -> DataFrame:
    """Projected planar area of every stored row in square metres."""
    h = _rows(spark, folder)
    return h.select("holding_id", "edited_at", G.area_3310("wkb_geometry").alias("area_m2"))


def holding_vertex_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex, ring and part counts of every stored row."""
    h = _rows(spark, folder)
    return h.select(
        "holding_id",
        "edited_at",
        G.npoints("wkb_geometry").alias("vertices"),
        G.nrings("wkb_geometry").alias("rings"),
        G.nparts("wkb_geometry").alias("parts"),
    )


def holding_acres(spark: SparkSession, folder: str) -> DataFrame:
    """Acreage of each current holding as stored."""
    return Build(spark, folder).current.select("holding_id", G.acres("wkb_geometry").alias("acres"))


def latest_holding_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every holding, all columns."""
    return Build(spark, folder).current


def repair_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly repair of the current holdings, written as a new table, with what changed."""
    b = Build(spark, folder)
    cur = b.current
    rep = cur.select(
        "holding_id",
        G.is_valid("wkb_geometry").alias("was_valid"),
        G.repair_invalid("wkb_geometry", zero_buffer=True).alias("wkb_geometry"),
    )
    stored = b.store(rep, "repaired_holdings")
    return stored.select(
        "holding_id",
        "was_valid",
        G.nparts("wkb_geometry").alias("parts"),
        G.npoints("wkb_geometry").alias("vertices"),
        G.acres("wkb_geometry").alias("acres"),
        "wkb_geometry",
    )


def sql_geometry_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Validity, vertex count and acres per holdings row, computed from SQL text."""
    b = Build(spark, folder)
    b.holdings.createOrReplaceTempView("holdings")
    return spark.sql(SQL_GEOMETRY_MEASURES)


# Quarantine reasons, the first that applies, in check order.
QUARANTINE_REASONS = ["null_geometry", "unparseable", "empty", "not_polygonal", "null_unit", "unknown_unit", "invalid"]


def classify_holdings(holdings: DataFrame, unit_attrs: DataFrame) -> DataFrame:
    """Every holdings row with ``reason``: the first failed check, or NULL when clean.

    The unit lookup is a left semi-join on the distinct unit ids, so a unit
    listed twice does not repeat a row.
    """
    known = unit_attrs.select(F.col("unit_id").alias("_uid")).distinct().withColumn("_known", F.lit(True))
    h = holdings.join(known, holdings["unit_id"] == known["_uid"], "left").drop("_uid")
    g = F.col("wkb_geometry")
    reason = (
        F.when(g.isNull(), "null_geometry")
        .when(~G.parseable(g), "unparseable")
        .when(G.is_empty(g), "empty")
        .when(~G.is_polygonal(g), "not_polygonal")
        .when(F.col("unit_id").isNull(), "null_unit")
        .when(F.col("_known").isNull(), "unknown_unit")
        .when(~G.is_valid(g), "invalid")
    )
    return h.withColumn("reason", reason).drop("_known")


def validate_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of unusable holdings rows with a reason; clean rows go to their own table."""
    b = Build(spark, folder)
    checked = b.store(classify_holdings(b.holdings, b.tables.unit_attrs), "checked_holdings")
    b.store(checked.filter(F.col("reason").isNull()).drop("reason"), "clean_holdings")
    quarantine = b.store(checked.filter(F.col("reason").isNotNull()), "quarantined_holdings")
    return quarantine.select("holding_id", "edited_at", "reason")


# Expected-result SQL (DuckDB dialect): the latest version of every holding.
LATEST_HOLDING_VERSIONS_SQL = """
SELECT holding_id, unit_id, cff, wkb_geometry, edited_at FROM (
  SELECT *, row_number() OVER (PARTITION BY holding_id ORDER BY edited_at DESC NULLS LAST) AS rn
  FROM holdings) WHERE rn = 1
"""
