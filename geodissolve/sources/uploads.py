"""Loading uploaded shapefile records, and merging them into the holdings.

Loaded records keep their coordinates: they are promoted to MultiPolygon and
labelled with the upload's SRID (EPSG:3857, web Mercator metres), not
reprojected. Unusable records go to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodissolve.functions import geometry as G
from geodissolve.operators.versions import latest_versions

UPLOAD_SRID = 3857


def classify_uploads(uploads: DataFrame) -> DataFrame:
    """Every upload record with ``reason`` (NULL when usable) and its MultiPolygon shape."""
    g = F.col("geometry")
    reason = (
        F.when(g.isNull(), "null")
        .when(~G.parseable(g), "unparseable")
        .when(G.is_empty(g), "empty")
        .when(~G.is_polygonal(g), "not_polygonal")
    )
    return uploads.withColumn("reason", reason)


def load_uploads(uploads: DataFrame, srid: int = UPLOAD_SRID) -> DataFrame:
    """Usable records as holdings-shaped rows with ``srid``, part and vertex counts."""
    ok = uploads.filter(F.col("reason").isNull()).withColumn("wkb_geometry", G.to_multi("geometry"))
    return ok.select(
        "upload_file",
        "record_no",
        "loaded_at",
        "holding_id",
        "unit_id",
        "cff",
        "wkb_geometry",
        F.lit(srid).cast("int").alias("srid"),
        G.nparts("wkb_geometry").alias("parts"),
        G.npoints("wkb_geometry").alias("vertices"),
    )


# Where uploaded parcels can lie, in degrees: longitude from and to, latitude from and to.
MAP = (-125.0, -114.0, 32.0, 43.0)


def place_uploads(uploads: DataFrame, bounds: tuple[float, float, float, float] = MAP) -> DataFrame:
    """Every upload record with its shape in longitude/latitude and ``reason``, the first check it fails, or NULL."""
    west, east, south, north = bounds
    placed = uploads.withColumn("wkb_geometry", G.to_multi(G.from_mercator("geometry")))
    box = G.envelope("wkb_geometry")
    inside = (box[0] >= west) & (box[2] <= east) & (box[1] >= south) & (box[3] <= north)
    reason = (
        F.when(F.coalesce("holding_id", F.lit(0)) == 0, "no_id")
        .when(F.col("geometry").isNull(), "null")
        .when(~G.parseable("geometry"), "unparseable")
        .when(G.is_empty("geometry"), "empty")
        .when(~F.coalesce(inside, F.lit(False)), "off_map")
    )
    return placed.withColumn("reason", reason)


def merge_uploads(holdings: DataFrame, placed: DataFrame) -> DataFrame:
    """The latest version of each parcel among holdings and usable uploads, with its ``source``.

    An upload counts as edited when it was loaded. At equal times it beats a holding; of two uploads the one with
    the greatest file name wins, then the greatest record number. A missing edit time is the oldest.
    """
    columns = ["holding_id", "unit_id", "cff", "edited_at", "source", "wkb_geometry", "upload_file", "record_no"]
    kept = holdings.withColumns({"source": F.lit("holdings"), "upload_file": F.lit(None).cast("string"), "record_no": F.lit(None).cast("long")})
    new = placed.where("reason is null").withColumns({"source": F.lit("upload"), "edited_at": F.col("loaded_at")})
    both = kept.select(*columns).unionByName(new.select(*columns))
    return latest_versions(both, "holding_id", ["edited_at", "source", "upload_file", "record_no"]).drop("upload_file", "record_no")
