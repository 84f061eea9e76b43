"""Statistics and acreage reports over the products and the history.

Every figure is an aggregate with a partial (map-side) phase; one-row
results are assembled from scalar subqueries. History jobs read a table
that holds a few rows per run and does not grow with the parcel data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geodissolve.functions import geometry as G
from geodissolve.operators import history as H
from geodissolve.operators import relational as R
from geodissolve.operators import stats as S
from geodissolve.operators.versions import latest_versions
from geodissolve.plans import products as P
from geodissolve.plans.context import Build


def total_holding_acres(spark: SparkSession, folder: str) -> DataFrame:
    """Summed acreage of current holdings, rounded once after summing; overlaps count twice."""
    cur = Build(spark, folder).current
    return cur.agg(F.sum(G.unrounded_acres("wkb_geometry")).cast("decimal(18,3)").alias("total_acres"))


def product_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of current holdings, units and super-units."""
    b = Build(spark, folder)
    inputs = P.superunit_inputs(b.unit_rows, b.tables.agencies, b.tables.su_registry)
    superunits = R.distinct_keys(inputs, P.SUPERUNIT_KEYS)
    return S.combine_scalars(
        spark,
        holding_count=S.row_count(b.current),
        unit_count=S.row_count(b.unit_rows),
        su_nma_count=S.row_count(superunits),
    )


def owner_agency_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct owning agencies among units."""
    u = Build(spark, folder).unit_rows
    return u.agg(F.count_distinct("agncy_id").alias("agency_count"))


def product_vertex_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Summed vertex counts of the holdings view, units and super-units."""
    b = Build(spark, folder)
    return S.combine_scalars(
        spark,
        holding_verts=S.total_vertices(b.view),
        unit_verts=S.total_vertices(b.units),
        su_nma_verts=S.total_vertices(b.superunits),
    )


def acres_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings-view acreage per managing agency."""
    v = Build(spark, folder).view_rows
    return S.acres_by(v, ["agncy_id", "agncy_name"])


def acres_by_access_class(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings-view acreage per access class; other and missing values count as unknown."""
    v = Build(spark, folder).view_rows
    access = F.lower(F.trim(F.col("access_typ")))
    return S.acres_by_category(v, access, S.ACCESS_CLASSES, other="unknown_access")


def acres_by_agency_level(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings-view acreage per level of the managing agency."""
    b = Build(spark, folder)
    lev = b.tables.agencies.select("agncy_id", "agncy_lev")
    v = b.view_rows.join(lev, "agncy_id", "left")
    return S.acres_by_category(v, F.col("agncy_lev"), S.AGENCY_LEVELS)


def top_managers_by_acres(spark: SparkSession, folder: str) -> DataFrame:
    """The ten managing agencies with the most release acreage."""
    rel = Build(spark, folder).release
    return R.top_by(rel, "mng_agncy", "gis_acres", k=10)


def named_agency_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings-view rows managed by one of the named agencies."""
    v = Build(spark, folder).view_rows
    return R.filter_in(v, "agncy_name", list(S.NAMED_AGENCIES.values())).select(
        "holding_id", "agncy_id", "agncy_name", "gis_acres"
    )


def _units_by(b: Build, keys: list[str]) -> DataFrame:
    return b.units.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("units"), F.sum("acres").cast("decimal(25,3)").alias("acres")
    )


def acres_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Unit counts and acreage per county and access value."""
    return _units_by(Build(spark, folder), ["county", "access_typ"])


def acres_by_designation(spark: SparkSession, folder: str) -> DataFrame:
    """Unit counts and acreage per designation type and owning agency level."""
    return _units_by(Build(spark, folder), ["p_des_tp", "agncy_lev"])


def snapshot(b: Build) -> DataFrame:
    """The one-row totals of a build: acreage, owner count, row and vertex counts.

    One aggregate per input (current holdings, view, units, super-units),
    each read as a single scalar subquery, so no input is scanned twice.
    """
    verts = F.sum(F.coalesce(G.npoints("wkb_geometry"), F.lit(0)))
    cur = b.current.select(
        F.struct(
            S.round_half_away(F.sum(G.acres("wkb_geometry"))).alias("acres"), F.count(F.lit(1)).alias("rows")
        )
    ).scalar()
    view = b.view.select(verts).scalar()
    units = b.units.select(
        F.struct(
            F.count_distinct("agncy_id").alias("owners"), F.count(F.lit(1)).alias("rows"), verts.alias("verts")
        )
    ).scalar()
    su = b.superunits.select(F.struct(F.count(F.lit(1)).alias("rows"), verts.alias("verts"))).scalar()
    return b.spark.range(1).select(
        cur["acres"].alias("total_acres"),
        units["owners"].alias("agency_count"),
        cur["rows"].alias("holding_count"),
        units["rows"].alias("unit_count"),
        su["rows"].alias("su_nma_count"),
        view.alias("holding_verts"),
        units["verts"].alias("unit_verts"),
        su["verts"].alias("su_nma_verts"),
    )


def stats_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row of totals over current holdings, units and super-units."""
    return snapshot(Build(spark, folder))


# Column order of the named-agency report.
AGENCY_REPORT_ORDER = ["cdpr", "cdfw", "slc", "blm", "usfws", "usfs", "nps"]


def _named(b: Build) -> dict[str, str]:
    return {k: S.NAMED_AGENCIES[k] for k in AGENCY_REPORT_ORDER}


def agency_acreage(spark: SparkSession, folder: str) -> DataFrame:
    """Acreage of the seven named agencies, summed over every id bearing each name."""
    b = Build(spark, folder)
    return S.agency_acreage(b.view_rows, _named(b))


def agency_acreage_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Named-agency acreage assigned to columns by sorted position."""
    b = Build(spark, folder)
    return S.agency_acreage_positional(b.view_rows, _named(b))


def _yearly_changes(holdings: DataFrame, first_year: int) -> DataFrame:
    """What each year adds to and takes from each unit, from the versions of its holdings.

    A version counts from its year until the year of the next one; a missing edit time is the first year.
    So every version is measured once, however many years it lasts. Acres come as stored, and repaired
    and rounded as in the holdings view, with the number of holdings that have any.
    """
    dated = holdings.withColumn("year", F.coalesce(F.year("edited_at"), F.lit(first_year)))
    last = latest_versions(dated, ["holding_id", "year"], "edited_at")
    until = F.lead("year").over(Window.partitionBy("holding_id").orderBy("year"))
    measured = last.select(
        "unit_id",
        "year",
        until.alias("until"),
        G.unrounded_acres("wkb_geometry").alias("stored"),
        G.acres(G.repair_invalid("wkb_geometry")).alias("viewed"),
    )
    turn = F.array(F.struct(F.col("year"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("year"), F.lit(-1).alias("sign")))
    turns = measured.select("unit_id", "stored", "viewed", F.inline(turn)).where("year is not null")

    def total(c: str) -> list[Column]:
        return [F.sum(F.col("sign") * F.col(c)).alias(c), F.sum(F.when(F.col(c).isNotNull(), F.col("sign"))).alias(f"{c}_rows")]

    return turns.groupBy("unit_id", "year").agg(F.sum("sign").alias("holdings"), *total("stored"), *total("viewed"))


def yearly_history(holdings: DataFrame, unit_attrs: DataFrame, agencies: DataFrame) -> DataFrame:
    """The acreage history at the end of each year from the first to the last edit, from all versions of the holdings.

    Units and agencies count as they are today. Sums are rounded once, half away from zero; NULL when no row counts.
    """
    first, last = holdings.agg(F.min(F.year("edited_at")), F.max(F.year("edited_at"))).first()
    changes = _yearly_changes(holdings, first or 0)
    attrs = unit_attrs.select("unit_id", F.lower(F.trim("access_typ")).alias("access"), F.col("mng_ag_id").alias("agncy_id"))
    # Rows of the holdings view: a unit listed twice counts twice, one that is not listed counts without attributes.
    viewed = changes.join(attrs, "unit_id", "left").join(agencies.select("agncy_id", "agncy_lev"), "agncy_id", "left")
    classes = {c: F.col("access") == value for c, value in S.ACCESS_CLASSES.items()}
    classes["unknown_access"] = ~F.coalesce(F.col("access").isin([v for c, v in S.ACCESS_CLASSES.items() if c != "unknown_access"]), F.lit(False))
    classes |= {c: F.col("agncy_lev") == value for c, value in S.AGENCY_LEVELS.items()}
    sums = [F.sum(F.when(rule, F.col(x))).alias(y) for c, rule in classes.items() for x, y in (("viewed", c), ("viewed_rows", f"{c}_rows"))]
    whole = changes.groupBy("year").agg(
        F.sum("holdings").alias("holding_count"), F.sum("stored").alias("total_acres"), F.sum("stored_rows").alias("total_acres_rows")
    )
    years = holdings.sparkSession.range(first or 0, (last or -1) + 1).select(F.col("id").cast("int").alias("year"))
    yearly = years.join(whole, "year", "left").join(viewed.groupBy("year").agg(*sums), "year", "left")
    so_far = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)  # one row a year

    def state(c: str) -> Column:
        return F.when(F.sum(f"{c}_rows").over(so_far) > 0, S.round_half_away(F.sum(c).over(so_far))).alias(c)

    return yearly.select(
        F.expr("make_timestamp_ntz(year, 12, 31, 23, 59, 59)").alias("stats_date"),
        state("total_acres"),
        F.sum("holding_count").over(so_far).alias("holding_count"),
        *map(state, classes),
    )


def backfill_yearly_history(spark: SparkSession, folder: str) -> DataFrame:
    """Acreage and access and agency-level columns for every year that holdings were edited in."""
    t = Build(spark, folder).tables
    return yearly_history(t.holdings, t.unit_attrs, t.agencies)


def history_compact_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One merged history row per run."""
    return H.compact_runs(Build(spark, folder).tables.stats_history)


def history_acreage_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Changes between consecutive history rows carrying totals."""
    return H.acreage_deltas(Build(spark, folder).tables.stats_history)


def history_latest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The newest history row carrying totals."""
    return H.latest_totals(Build(spark, folder).tables.stats_history)


# Expected-result SQL (DuckDB dialect) for the history jobs.
HISTORY_LATEST_TOTALS_SQL = """
SELECT * FROM stats_history WHERE total_acres IS NOT NULL
ORDER BY stats_date DESC, total_acres DESC LIMIT 1
"""

HISTORY_ACREAGE_DELTAS_SQL = """
SELECT stats_date, total_acres,
       lag(total_acres) OVER w AS prev_total_acres,
       total_acres - lag(total_acres) OVER w AS delta_acres,
       unit_count,
       unit_count - lag(unit_count) OVER w AS delta_units
FROM stats_history WHERE total_acres IS NOT NULL
WINDOW w AS (ORDER BY stats_date, total_acres)
"""
