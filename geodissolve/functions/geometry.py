"""Geometry functions as Spark Columns.

Each function is a thin Column wrapper over a ``geo_*`` SQL function that
runs in the JVM (see ``geodissolve.session``), so it stays inside Spark's
execution and never ships rows to Python. Geometry is little-endian WKB in a
``binary`` column. NULL in gives NULL out; unparseable bytes count as NULL.
Call ``geodissolve.session.register_sql_functions(spark)`` once per session
before using them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# US survey acre in square metres, the divisor used for all acreage.
SQ_M_PER_ACRE = 4046.872609874252


def _c(x: ColumnOrName) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _call(name: str, *cols) -> Column:
    return F.call_function(name, *[_c(c) if not isinstance(c, (int, float)) else F.lit(c) for c in cols])


def parseable(g: ColumnOrName) -> Column:
    """True when the bytes are well-formed WKB; NULL for NULL."""
    return _call("geo_parseable", g)


def is_valid(g: ColumnOrName) -> Column:
    """OGC validity; true for empty; NULL for NULL or unparseable."""
    return _call("geo_is_valid", g)


def geom_type(g: ColumnOrName) -> Column:
    """OGC type name such as 'Polygon' or 'MultiPolygon'."""
    return _call("geo_type", g)


def is_empty(g: ColumnOrName) -> Column:
    return _call("geo_is_empty", g)


def is_polygonal(g: ColumnOrName) -> Column:
    return _call("geo_is_polygonal", g)


def to_multi(g: ColumnOrName) -> Column:
    """Polygon to one-part MultiPolygon; coordinates unchanged."""
    return _call("geo_to_multi", g)


def make_valid(g: ColumnOrName) -> Column:
    """Repair a shape keeping every polygonal piece (a bow-tie keeps both lobes)."""
    return _call("geo_make_valid", g)


def repair_invalid(g: ColumnOrName, zero_buffer: bool = True) -> Column:
    """Change invalid shapes only; valid ones keep their coordinates.

    With ``zero_buffer`` (the nightly recipe) an invalid shape is buffered by
    zero and then made valid, so a bow-tie keeps one lobe. Without it (the
    release recipe) it is only made valid, keeping both lobes.
    """
    return _call("geo_repair_nightly" if zero_buffer else "geo_repair_release", g)


def buffer(g: ColumnOrName, distance: float, valid: bool = False) -> Column:
    """Grow (> 0), clean (0) or shrink (< 0) in coordinate units, round joins,
    8 segments per quarter circle; the result is valid and MultiPolygon. With
    ``valid``, shapes are taken to be valid, as the results of unions are."""
    return _call("geo_buffer_valid" if valid else "geo_buffer", g, F.lit(float(distance)))


def simplify(g: ColumnOrName, tolerance: float) -> Column:
    """Douglas-Peucker simplification that keeps each shape's topology."""
    return _call("geo_simplify", g, F.lit(float(tolerance)))


def close_gaps(g: ColumnOrName, fuzz: float) -> Column:
    """Finish a grown union: make valid, shrink by ``fuzz``, make valid,
    simplify at ``fuzz``. Gaps narrower than ``2 * fuzz`` stay closed."""
    return _call("geo_close", g, F.lit(float(fuzz)))


def npoints(g: ColumnOrName) -> Column:
    """Vertex count, each ring's closing point included."""
    return _call("geo_npoints", g)


def nparts(g: ColumnOrName) -> Column:
    """Number of polygons."""
    return _call("geo_nparts", g)


def nholes(g: ColumnOrName) -> Column:
    """Number of interior rings."""
    return _call("geo_nholes", g)


def nrings(g: ColumnOrName) -> Column:
    """Number of rings, shells and holes."""
    return _call("geo_nrings", g)


def area(g: ColumnOrName) -> Column:
    """Planar area in coordinate units squared: shells minus holes."""
    return _call("geo_area", g)


def area_3310(g: ColumnOrName) -> Column:
    """Planar area in square metres after projecting longitude/latitude to EPSG:3310."""
    return _call("geo_area_3310", g)


def acres(g: ColumnOrName) -> Column:
    """EPSG:3310 area in US survey acres as decimal(15,3); NULL stays NULL, empty is 0."""
    return _call("geo_acres_raw", g).cast("decimal(15,3)")


def unrounded_acres(g: ColumnOrName) -> Column:
    """Acres to twelve decimals, to be summed before rounding; sums do not depend on the order of rows."""
    return _call("geo_acres_raw", g).cast("decimal(28,12)")


def transform_3310(g: ColumnOrName) -> Column:
    """Project every vertex from longitude/latitude to EPSG:3310 metres."""
    return _call("geo_transform_3310", g)


def envelope(g: ColumnOrName) -> Column:
    """array(min_x, min_y, max_x, max_y); NULL for NULL or empty."""
    return _call("geo_envelope", g)


def from_mercator(g: ColumnOrName) -> Column:
    """Turn every vertex from spherical Mercator metres (EPSG:3857) into longitude/latitude."""
    return _call("geo_from_mercator", g)


def intersection(a: ColumnOrName, b: ColumnOrName) -> Column:
    """The ground that two valid shapes share, as MultiPolygon; empty if they only touch."""
    return _call("geo_intersection", a, b)


def near(a: ColumnOrName, b: ColumnOrName, distance: float) -> Column:
    """True when the shapes share a point or lie less than ``distance`` apart; false if either is empty."""
    return _call("geo_near", a, b, F.lit(float(distance)))


def alike(a: ColumnOrName, b: ColumnOrName, distance: float) -> Column:
    """True when no point of either valid shape lies farther than ``distance`` from the other; false if one is empty."""
    return _call("geo_alike", a, b, F.lit(float(distance)))


def cells(g: ColumnOrName, size: float) -> Column:
    """A valid shape cut along a grid: array of (cell_x, cell_y, piece), one for each cell it covers."""
    return _call("geo_cells", g, F.lit(float(size)))


def gaps(g: ColumnOrName, distance: float) -> Column:
    """What growing by ``distance`` and shrinking back adds to a valid shape: an array of connected pieces."""
    return _call("geo_gaps", g, F.lit(float(distance)))


def union_agg(g: ColumnOrName, parts: bool = False) -> Column:
    """Aggregate: point-set union of a group's shapes as one MultiPolygon.

    NULL, empty and unparseable shapes contribute nothing; a group without a
    usable shape gives NULL. Has a partial (map-side) phase. With ``parts``, shapes are
    taken to be valid, as the results of earlier unions are.
    """
    return F.call_function("geo_union_parts_agg" if parts else "geo_union_agg", _c(g))


def intersects(a: ColumnOrName, b: ColumnOrName) -> Column:
    """True when the shapes share at least one point; false if either is empty."""
    return _call("geo_intersects", a, b)
