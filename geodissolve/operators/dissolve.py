"""Polygon dissolve: point-set union of shapes grouped by key columns.

The union is an aggregate with a partial phase (``geo_union_agg``), so rows
are combined map-side before the shuffle, like a sum. On top of that, a
group is first unioned per grid cell of its shapes' bounding-box centres and
only then per key. Neighbours meet in the same cell, so inner borders vanish
early, and one very large group (a park with a third of all parcels) is
spread over many tasks instead of one. The final per-key step then merges
one partial per occupied cell. Shrinking and simplifying happen only after
the last union; done earlier they would reopen gaps at cell borders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodissolve.functions import geometry as G

# Grid cell sizes, in coordinate units, for the staged union: cells of about
# a kilometre, then of about ten, so the last per-key step of a park that
# spans many cells merges one partial per coarse cell.
DEFAULT_LEVELS: tuple[float, ...] = (0.01, 0.1)

# Gap-closing tolerance in degrees (about a metre).
DEFAULT_FUZZ = 0.00001


def _cell(env: Column, size: float) -> Column:
    cx = F.floor(((env[0] + env[2]) / 2) / F.lit(size))
    cy = F.floor(((env[1] + env[3]) / 2) / F.lit(size))
    return F.when(env.isNull(), F.lit(None)).otherwise(F.concat_ws(":", cx.cast("string"), cy.cast("string")))


def dissolve(
    df: DataFrame,
    keys: Sequence[str],
    g: str = "wkb_geometry",
    out: str | None = None,
    levels: Sequence[float] | None = DEFAULT_LEVELS,
) -> DataFrame:
    """Union ``g`` per ``keys`` as one MultiPolygon per group.

    Overlaps count once and shared borders vanish; NULL, empty and
    unparseable shapes contribute nothing, and a group with no usable shape
    gets NULL. NULL key values group together. ``levels`` lists grid cell
    sizes for the staged union (coarser and coarser); ``None`` or ``()``
    unions in one step. Returns ``keys`` plus ``out`` (default ``g``).
    """
    out = out or g
    keys = list(keys)
    cur = df.select(*keys, F.col(g).alias("_g"))
    levels = list(levels or ())
    if levels:
        cur = cur.withColumn("_env", G.envelope("_g"))
        for i, size in enumerate(levels):
            cur = cur.withColumn("_cell", _cell(F.col("_env"), size))
            cur = cur.groupBy(*keys, "_cell").agg(G.union_agg("_g", parts=i > 0).alias("_g"))
            if i + 1 < len(levels):
                cur = cur.drop("_cell").withColumn("_env", G.envelope("_g"))
    return cur.groupBy(*keys).agg(G.union_agg("_g", parts=bool(levels)).alias(out))


def dissolve_clean(df: DataFrame, keys: Sequence[str], g: str = "wkb_geometry", **kw) -> DataFrame:
    """Union, then zero-width buffer and make-valid, as MultiPolygon."""
    d = dissolve(df, keys, g, **kw)
    return d.withColumn(g, G.buffer(g, 0.0, valid=True))


def dissolve_buffered(
    df: DataFrame, keys: Sequence[str], g: str = "wkb_geometry", fuzz: float = DEFAULT_FUZZ, valid: bool = False, **kw
) -> DataFrame:
    """Grow each shape by ``fuzz`` before the shuffle, then union and make valid.

    Gaps narrower than ``2 * fuzz`` close; the result stays enlarged. With ``valid``,
    the shapes are taken to be valid, as units are.
    """
    grown = df.withColumn(g, G.buffer(g, fuzz, valid))
    return dissolve(grown, keys, g, **kw).withColumn(g, G.make_valid(g))


def dissolve_closing(
    df: DataFrame, keys: Sequence[str], g: str = "wkb_geometry", fuzz: float = DEFAULT_FUZZ, valid: bool = False, **kw
) -> DataFrame:
    """Grow by ``fuzz``, union, then shrink back by ``fuzz`` and simplify at ``fuzz``.

    Closes gaps and holes narrower than ``2 * fuzz``; wider ones stay. A
    shape that shrinks away stays as an empty MultiPolygon. With ``valid``, the shapes
    are taken to be valid, as units are.
    """
    grown = df.withColumn(g, G.buffer(g, fuzz, valid))
    return dissolve(grown, keys, g, **kw).withColumn(g, G.close_gaps(g, fuzz))
