"""Product jobs and the attribute, key and registry jobs around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geodissolve.operators import relational as R
from geodissolve.plans import products as P
from geodissolve.plans.context import Build
from geodissolve.plans.dissolves import unit_shapes
from geodissolve.functions import geometry as G


def build_holdings_view(spark: SparkSession, folder: str) -> DataFrame:
    """The holdings view, written as a table replaced in full."""
    return Build(spark, folder).view


def build_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units, written as a table replaced in full."""
    return Build(spark, folder).units


def build_superunits(spark: SparkSession, folder: str) -> DataFrame:
    """Super-units closing slivers, written as a table replaced in full."""
    return Build(spark, folder).superunits


def build_superunits_unshrunk(spark: SparkSession, folder: str) -> DataFrame:
    """Super-units left enlarged by the tolerance, without label."""
    b = Build(spark, folder)
    t = b.tables
    return P.build_superunits(b.units, t.agencies, t.su_registry, b.fuzz, shrink=False, levels=b.levels)


def units_with_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Dissolved units with their unit attributes and owning agency; unmatched drop."""
    b = Build(spark, folder)
    d = unit_shapes(b).select("unit_id", "cff", G.acres("wkb_geometry").alias("acres"))
    t = b.tables
    j = R.attach_owner(d, t.unit_attrs, t.agencies)
    return j.select("unit_id", "cff", "sub_name", "access_typ", "agncy_id", "agncy_name", "agncy_lev", "acres")


def units_with_manager(spark: SparkSession, folder: str) -> DataFrame:
    """Units with their managing agency; unknown managers give NULL fields."""
    b = Build(spark, folder)
    j = R.attach_manager(b.unit_rows, b.tables.agencies, "mng_ag_id")
    return j.select("unit_id", "cff", "mng_ag_id", "agncy_name", "agncy_lev", "layer")


def superunit_stable_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Registered super-unit id of each unit by name, manager and access."""
    b = Build(spark, folder)
    j = R.attach_stable_id(b.unit_rows, b.tables.su_registry)
    return j.select("unit_id", "cff", "unit_name", "mng_ag_id", "access_typ", "suid_nma", "su_status")


def fill_unit_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Release units with placeholder attributes overwritten from the unit table."""
    b = Build(spark, folder)
    return P.release_unit_rows(b.holdings, b.tables.unit_attrs).select(
        "unit_id", "park_name", "access_typ", "manager_id", "park_url"
    )


def _unit_keys(b: Build) -> DataFrame:
    return b.unit_rows.select(
        F.col("unit_name").alias("park_name"), F.col("mng_ag_id").alias("manager_id"), "access_typ"
    )


def unregistered_superunit_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Super-unit keys of the units that the registry definitely lacks."""
    b = Build(spark, folder)
    return R.unregistered_keys(_unit_keys(b), b.tables.su_registry, P.REGISTRY_KEY)


def assign_stable_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The registry with a fresh id for every new key of the units, as a new version."""
    b = Build(spark, folder)
    reg = R.register_new_keys(_unit_keys(b), b.tables.su_registry, P.REGISTRY_KEY)
    return b.store(reg, "registry_next")


def duplicate_unit_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Unit ids listed more than once, with counts and their access values."""
    ua = Build(spark, folder).tables.unit_attrs
    return (
        ua.groupBy("unit_id")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("access_typ")).alias("access_values"))
        .filter(F.col("n") > 1)
    )


def distinct_superunit_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (name, manager, access) keys of the units, with unit counts."""
    b = Build(spark, folder)
    return R.distinct_keys(_unit_keys(b), ["park_name", "manager_id", "access_typ"], count_col="n_units")


def orphan_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Current holdings whose (unit_id, cff) group makes no unit, with the reason."""
    b = Build(spark, folder)
    t = b.tables
    cur = b.current.select("holding_id", "unit_id", "cff")
    owned = (
        t.unit_attrs.join(t.agencies.select("agncy_id"), "agncy_id", "left_semi")
        .select("unit_id")
        .distinct()
        .withColumn("_owned", F.lit(True))
    )
    listed = t.unit_attrs.select("unit_id").distinct().withColumn("_listed", F.lit(True))
    j = cur.join(listed, "unit_id", "left").join(owned, "unit_id", "left")
    reason = (
        F.when(F.col("unit_id").isNull(), "null_unit")
        .when(F.col("_listed").isNull(), "unknown_unit")
        .when(F.col("_owned").isNull(), "unknown_owner")
    )
    return j.select("holding_id", "unit_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def superunits_without_id(spark: SparkSession, folder: str) -> DataFrame:
    """Super-units that found no registered id."""
    su = Build(spark, folder).superunits
    return su.filter(F.col("suid_nma").isNull()).select(
        "park_name", "access_typ", "manager_id", "park_url", "label_name", "acres"
    )


def superunit_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Registered super-units added, retired or kept since the previous release, with their change in acres."""
    b = Build(spark, folder)
    t = b.tables

    def acres(df: DataFrame, column: str, name: str) -> DataFrame:
        total = F.coalesce(F.sum(column), F.lit(0)).cast("double").alias(name)
        return df.filter(F.col("suid_nma").isNotNull()).groupBy("suid_nma").agg(total, F.min("park_name").alias(f"{name}_of"))

    before = acres(t.previous_release, "gis_acres", "acres_before")
    now = acres(b.superunits, "acres", "acres_now")
    names = t.su_registry.select("suid_nma", F.col("park_name").alias("registered"))
    change = F.when(F.col("acres_before").isNull(), "added").when(F.col("acres_now").isNull(), "retired").otherwise("kept")
    difference = F.coalesce("acres_now", F.lit(0.0)) - F.coalesce("acres_before", F.lit(0.0))
    return before.join(now, "suid_nma", "full").join(names, "suid_nma", "left").select(
        "suid_nma",
        F.coalesce("registered", "acres_before_of").alias("park_name"),
        change.alias("change"),
        "acres_before",
        "acres_now",
        difference.alias("acres_change"),
    )


def suggest_registry_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Registered ids for unregistered keys that differ from them only in case or white space."""
    b = Build(spark, folder)
    keys = R.unregistered_keys(_unit_keys(b), b.tables.su_registry, P.REGISTRY_KEY)

    def plain(column: str) -> Column:
        return F.lower(F.trim(F.regexp_replace(column, r"(?U)\s+", " ")))

    registered = b.tables.su_registry.select(
        F.col("manager_id").alias("_manager"),
        plain("park_name").alias("_name"),
        plain("access_typ").alias("_access"),
        "suid_nma",
        F.col("park_name").alias("registered_name"),
        F.col("access_typ").alias("registered_access"),
        "su_status",
    )
    alike = (keys["manager_id"] == registered["_manager"]) & (plain("park_name") == registered["_name"])
    found = keys.join(registered, alike & (plain("access_typ") == registered["_access"]))
    return found.select("park_name", "manager_id", "access_typ", *registered.columns[3:])


def units_with_label(spark: SparkSession, folder: str) -> DataFrame:
    """Units with their map label by exact park name; unlabelled units drop."""
    b = Build(spark, folder)
    pn = b.tables.park_names.select(F.col("sub_name").alias("_name"), F.col("label_name").alias("label"))
    u = b.unit_rows
    return u.join(pn, u["unit_name"] == pn["_name"], "inner").select("unit_id", "cff", "unit_name", "label")


def build_release(spark: SparkSession, folder: str) -> DataFrame:
    """Release super-units after registering new keys; written as the release table.

    The duplicate-key report of the same run is written beside it.
    """
    b = Build(spark, folder)
    rel = b.store(b.release, "release")
    b.store(R.duplicate_keys(rel, ["park_name", "manager_id", "access_typ"]), "release_duplicate_keys")
    return rel


def release_registry_update(spark: SparkSession, folder: str) -> DataFrame:
    """The registry after a release, written as a new version."""
    return Build(spark, folder).release_registry


def release_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Registry keys held by more than one release super-unit."""
    keys = Build(spark, folder).release_keys
    d = R.duplicate_keys(keys, ["park_name", "manager_id", "access_typ"])
    return d.select("n", "park_name", "manager_id", "access_typ")


# Expected-result SQL (DuckDB dialect) over the input tables, stating what the
# key and count jobs return without any geometry work. A unit row exists per
# (unit_id, cff) group of current holdings, whatever its shapes.
UNIT_ROWS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY holding_id ORDER BY edited_at DESC NULLS LAST) AS rn
    FROM holdings) WHERE rn = 1
), grp AS (
  SELECT DISTINCT unit_id, cff FROM cur WHERE unit_id IS NOT NULL
), units AS (
  SELECT g.unit_id, g.cff, u.sub_name AS unit_name, u.access_typ, u.mng_ag_id, u.park_url,
         u.county, u.own_type, u.p_des_tp, u.agncy_id, u.label_name
  FROM grp g JOIN unit_attrs u ON g.unit_id = u.unit_id JOIN agencies a ON u.agncy_id = a.agncy_id
)
"""

ORPHAN_HOLDINGS_SQL = UNIT_ROWS_SQL + """
SELECT c.holding_id, c.unit_id,
       CASE WHEN c.unit_id IS NULL THEN 'null_unit'
            WHEN NOT EXISTS (SELECT 1 FROM unit_attrs u WHERE u.unit_id = c.unit_id) THEN 'unknown_unit'
            ELSE 'unknown_owner' END AS reason
FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM units x WHERE x.unit_id = c.unit_id AND x.cff IS NOT DISTINCT FROM c.cff)
"""

OWNER_AGENCY_COUNT_SQL = UNIT_ROWS_SQL + "SELECT count(DISTINCT agncy_id) AS agency_count FROM units"

DISTINCT_SUPERUNIT_KEYS_SQL = UNIT_ROWS_SQL + """
SELECT unit_name AS park_name, mng_ag_id AS manager_id, access_typ, count(*) AS n_units
FROM units GROUP BY ALL
"""

UNREGISTERED_SUPERUNIT_KEYS_SQL = UNIT_ROWS_SQL + """
SELECT DISTINCT unit_name AS park_name, mng_ag_id AS manager_id, access_typ FROM units k
WHERE unit_name IS NOT NULL AND mng_ag_id IS NOT NULL AND access_typ IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM su_registry r
    WHERE NOT (coalesce(r.park_name <> k.unit_name, false)
               OR coalesce(r.manager_id <> k.mng_ag_id, false)
               OR coalesce(r.access_typ <> k.access_typ, false)))
"""

UNITS_WITH_MANAGER_SQL = UNIT_ROWS_SQL + """
SELECT u.unit_id, u.cff, u.mng_ag_id, a.agncy_name, a.agncy_lev, a.layer
FROM units u LEFT JOIN agencies a ON u.mng_ag_id = a.agncy_id
"""

SUPERUNIT_STABLE_IDS_SQL = UNIT_ROWS_SQL + """
SELECT u.unit_id, u.cff, u.unit_name, u.mng_ag_id, u.access_typ, r.suid_nma, r.su_status
FROM units u LEFT JOIN su_registry r
  ON u.unit_name = r.park_name AND u.mng_ag_id = r.manager_id AND u.access_typ = r.access_typ
"""

UNITS_WITH_LABEL_SQL = UNIT_ROWS_SQL + """
SELECT u.unit_id, u.cff, u.unit_name, p.label_name AS label
FROM units u JOIN park_names p ON u.unit_name = p.sub_name
"""

DUPLICATE_UNIT_IDS_SQL = """
SELECT unit_id, count(*) AS n,
       coalesce(list_sort(list(DISTINCT access_typ) FILTER (WHERE access_typ IS NOT NULL)), []) AS access_values
FROM unit_attrs GROUP BY unit_id HAVING count(*) > 1
"""

PRODUCT_ROW_COUNTS_SQL = UNIT_ROWS_SQL + """
, su AS (
  SELECT DISTINCT r.suid_nma, u.unit_name, u.access_typ, u.mng_ag_id, m.agncy_name, m.agncy_lev,
         m.agncy_typ, m.layer, m.agncy_web, u.park_url, u.label_name
  FROM units u LEFT JOIN agencies m ON u.mng_ag_id = m.agncy_id
  LEFT JOIN su_registry r
    ON u.unit_name = r.park_name AND u.mng_ag_id = r.manager_id AND u.access_typ = r.access_typ
)
SELECT (SELECT count(*) FROM cur) AS holding_count,
       (SELECT count(*) FROM units) AS unit_count,
       (SELECT count(*) FROM su) AS su_nma_count
"""

# Release units: one row per unit_id of current holdings, attributes from its
# smallest unit row (NULLs first), placeholders when the unit is unknown.
RELEASE_UNITS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY holding_id ORDER BY edited_at DESC NULLS LAST) AS rn
    FROM holdings) WHERE rn = 1
), ids AS (
  SELECT DISTINCT unit_id FROM cur WHERE unit_id IS NOT NULL
), pick AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY sub_name NULLS FIRST,
           access_typ NULLS FIRST, mng_ag_id NULLS FIRST, park_url NULLS FIRST) AS rn
    FROM unit_attrs) WHERE rn = 1
), filled AS (
  SELECT i.unit_id,
         CASE WHEN p.unit_id IS NULL THEN '' ELSE p.sub_name END AS park_name,
         CASE WHEN p.unit_id IS NULL THEN '' ELSE p.access_typ END AS access_typ,
         CASE WHEN p.unit_id IS NULL THEN 0 ELSE p.mng_ag_id END AS manager_id,
         CASE WHEN p.unit_id IS NULL THEN '' ELSE p.park_url END AS park_url
  FROM ids i LEFT JOIN pick p ON i.unit_id = p.unit_id
)
"""

FILL_UNIT_ATTRIBUTES_SQL = RELEASE_UNITS_SQL + "SELECT * FROM filled"

RELEASE_DUPLICATE_KEYS_SQL = RELEASE_UNITS_SQL + """
, shapes AS (SELECT DISTINCT park_name, access_typ, manager_id, park_url FROM filled)
SELECT count(*) AS n, park_name, manager_id, access_typ
FROM shapes GROUP BY park_name, manager_id, access_typ HAVING count(*) > 1
"""
