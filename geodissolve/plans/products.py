"""The build products: holdings view, units, super-units and release super-units.

Each function takes DataFrames and returns a lazy DataFrame; nothing is
collected. The order of work follows the data's shape: per-row repair and
growing happen before any shuffle, each dissolve aggregates before it joins
attributes (so a park with many parcels collapses to one row before the
join), and small lookups are left for adaptive execution to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodissolve.functions import geometry as G
from geodissolve.operators import dissolve as D
from geodissolve.operators import relational as R
from geodissolve.operators.versions import current_holdings

FUZZ = D.DEFAULT_FUZZ

UNIT_COLUMNS = [
    "unit_id",
    "wkb_geometry",
    "unit_name",
    "access_typ",
    "mng_ag_id",
    "park_url",
    "cff",
    "county",
    "own_type",
    "p_des_tp",
    "agncy_id",
    "agncy_name",
    "agncy_lev",
    "agncy_typ",
    "layer",
    "agncy_web",
    "gap_ag_cod",
    "gap_ag_nam",
    "gap_ag_typ",
    "agncy_uid",
    "label_name",
    "acres",
]

SUPERUNIT_KEYS = [
    "suid_nma",
    "unit_name",
    "access_typ",
    "mng_ag_id",
    "agncy_name",
    "agncy_lev",
    "agncy_typ",
    "layer",
    "agncy_web",
    "park_url",
    "label_name",
]

SUPERUNIT_COLUMNS = [
    "suid_nma",
    "wkb_geometry",
    "park_name",
    "access_typ",
    "manager_id",
    "agncy_name",
    "agncy_lev",
    "agncy_typ",
    "layer",
    "agncy_web",
    "park_url",
    "label_name",
    "acres",
]

RELEASE_COLUMNS = [
    "wkb_geometry",
    "park_name",
    "access_typ",
    "manager_id",
    "park_url",
    "suid_nma",
    "su_status",
    "mng_agncy",
    "layer",
    "label_name",
    "gis_acres",
]

# Placeholder attributes of a freshly dissolved release unit, before the unit table fills them.
RELEASE_PLACEHOLDERS = {
    "park_name": ("string", ""),
    "access_typ": ("string", ""),
    "manager_id": ("int", 0),
    "park_url": ("string", ""),
}


def repair(current: DataFrame, zero_buffer: bool = True) -> DataFrame:
    """Holdings with invalid shapes repaired, as MultiPolygon."""
    return current.withColumn("wkb_geometry", G.repair_invalid("wkb_geometry", zero_buffer))


def repaired_holdings(holdings: DataFrame, zero_buffer: bool = True) -> DataFrame:
    """Current holdings with invalid shapes repaired (inputs untouched)."""
    return repair(current_holdings(holdings), zero_buffer)


def holdings_view(repaired: DataFrame, unit_attrs: DataFrame, agencies: DataFrame) -> DataFrame:
    """Each repaired holding with its acreage and managing agency.

    Left joins: a holding with no unit, or a unit whose manager is unknown,
    keeps its row with NULLs; a unit listed twice gives two rows.
    """
    u = unit_attrs.select("unit_id", F.col("mng_ag_id").alias("agncy_id"), "access_typ")
    a = agencies.select("agncy_id", "agncy_name")
    v = repaired.join(u, "unit_id", "left").join(a, "agncy_id", "left")
    return v.select(
        "holding_id",
        "unit_id",
        "cff",
        "wkb_geometry",
        G.acres("wkb_geometry").alias("gis_acres"),
        "agncy_id",
        "agncy_name",
        "access_typ",
    )


def dissolve_repaired(repaired: DataFrame, levels=D.DEFAULT_LEVELS) -> DataFrame:
    """Repaired holdings unioned by (unit_id, cff), zero-buffered and made valid."""
    h = repaired.filter(F.col("unit_id").isNotNull())
    return D.dissolve_clean(h, ["unit_id", "cff"], "wkb_geometry", levels=levels)


def dissolve_units(holdings: DataFrame, levels=D.DEFAULT_LEVELS) -> DataFrame:
    """Current holdings, repaired and unioned by (unit_id, cff)."""
    return dissolve_repaired(repaired_holdings(holdings), levels)


def units_of(repaired: DataFrame, unit_attrs: DataFrame, agencies: DataFrame, levels=D.DEFAULT_LEVELS) -> DataFrame:
    """Units: dissolved holdings joined to their unit and owning agency, with acreage."""
    ua = unit_attrs.withColumnRenamed("sub_name", "unit_name")
    joined = R.attach_owner(dissolve_repaired(repaired, levels), ua, agencies)
    return joined.withColumn("acres", G.acres("wkb_geometry")).select(*UNIT_COLUMNS)


def build_units(holdings: DataFrame, unit_attrs: DataFrame, agencies: DataFrame, levels=D.DEFAULT_LEVELS) -> DataFrame:
    """Units of the current holdings."""
    return units_of(repaired_holdings(holdings), unit_attrs, agencies, levels)


def unit_rows(holdings: DataFrame, unit_attrs: DataFrame, agencies: DataFrame) -> DataFrame:
    """The rows of the units without shape and acreage; reads no geometry."""
    current = current_holdings(holdings.select("holding_id", "unit_id", "cff", "edited_at"))
    groups = current.filter(F.col("unit_id").isNotNull()).select("unit_id", "cff").distinct()
    rows = R.attach_owner(groups, unit_attrs.withColumnRenamed("sub_name", "unit_name"), agencies)
    return rows.select(*[c for c in UNIT_COLUMNS if c not in ("wkb_geometry", "acres")])


def superunit_inputs(units: DataFrame, agencies: DataFrame, registry: DataFrame) -> DataFrame:
    """Units with the manager's agency and the registered super-unit id attached."""
    m = R.attach_manager(units, agencies, "mng_ag_id")
    return R.attach_stable_id(m, registry)


def build_superunits(
    units: DataFrame,
    agencies: DataFrame,
    registry: DataFrame,
    fuzz: float = FUZZ,
    shrink: bool = True,
    levels=D.DEFAULT_LEVELS,
) -> DataFrame:
    """Super-units: units merged by id, name, access, manager and URL.

    With ``shrink`` (the nightly recipe) units are grown by ``fuzz``,
    unioned, shrunk back and simplified, so slivers narrower than
    ``2 * fuzz`` close. Without it the result stays enlarged and carries no
    label.
    """
    su = superunit_inputs(units, agencies, registry)
    keys = list(SUPERUNIT_KEYS)
    cols = list(SUPERUNIT_COLUMNS)
    if shrink:
        d = D.dissolve_closing(su, keys, "wkb_geometry", fuzz, valid=True, levels=levels)
    else:
        keys.remove("label_name")
        cols.remove("label_name")
        d = D.dissolve_buffered(su, keys, "wkb_geometry", fuzz, valid=True, levels=levels)
    d = d.withColumnRenamed("unit_name", "park_name").withColumnRenamed("mng_ag_id", "manager_id")
    return d.withColumn("acres", G.acres("wkb_geometry")).select(*cols)


def superunit_key_shapes(units: DataFrame, closing: bool, fuzz: float = FUZZ, levels=D.DEFAULT_LEVELS) -> DataFrame:
    """Units unioned by (unit_name, access_typ, mng_ag_id, park_url), exactly or closing gaps."""
    keys = ["unit_name", "access_typ", "mng_ag_id", "park_url"]
    if closing:
        return D.dissolve_closing(units, keys, "wkb_geometry", fuzz, valid=True, levels=levels)
    return D.dissolve(units, keys, "wkb_geometry", levels=levels)


def release_units(holdings: DataFrame, unit_attrs: DataFrame, levels=D.DEFAULT_LEVELS) -> DataFrame:
    """Release steps 1-2: exact union of current holdings by unit, then unit attributes.

    Unmatched units keep the placeholders; a unit listed twice uses its
    smallest (sub_name, access_typ, mng_ag_id, park_url) row.
    """
    cur = current_holdings(holdings).filter(F.col("unit_id").isNotNull())
    return fill_attributes(D.dissolve(cur, ["unit_id"], "wkb_geometry", levels=levels), unit_attrs)


def release_unit_rows(holdings: DataFrame, unit_attrs: DataFrame) -> DataFrame:
    """The rows of the release units without shape; reads no geometry."""
    current = current_holdings(holdings.select("holding_id", "unit_id", "edited_at"))
    return fill_attributes(current.filter(F.col("unit_id").isNotNull()).select("unit_id").distinct(), unit_attrs)


def fill_attributes(d: DataFrame, unit_attrs: DataFrame) -> DataFrame:
    """Add placeholder attributes and overwrite them from the unit table."""
    d = R.add_columns(d, RELEASE_PLACEHOLDERS)
    return R.update_from(
        d,
        unit_attrs,
        on={"unit_id": "unit_id"},
        assignments={
            "park_name": "sub_name",
            "access_typ": "access_typ",
            "manager_id": "mng_ag_id",
            "park_url": "park_url",
        },
        order=["sub_name", "access_typ", "mng_ag_id", "park_url"],
    )


RELEASE_KEYS = ["park_name", "access_typ", "manager_id", "park_url"]
REGISTRY_KEY = {"park_name": "park_name", "manager_id": "manager_id", "access_typ": "access_typ"}


def release_shapes(holdings: DataFrame, unit_attrs: DataFrame, levels=D.DEFAULT_LEVELS) -> DataFrame:
    """Release step 3: units unioned by name, access, manager and URL (NULLs group)."""
    return D.dissolve(release_units(holdings, unit_attrs, levels), RELEASE_KEYS, "wkb_geometry", levels=levels)


def release_registry(shapes: DataFrame, registry: DataFrame) -> DataFrame:
    """The registry after registering every unseen key of the release shapes."""
    keys = shapes.select("park_name", "manager_id", "access_typ")
    return R.register_new_keys(keys, registry, REGISTRY_KEY)


def build_release(
    shapes: DataFrame, registry_after: DataFrame, agencies: DataFrame, park_names: DataFrame
) -> DataFrame:
    """Release super-units from the step-3 shapes and the updated registry.

    Fills id and status (smallest id when a key is registered twice), repairs
    invalid shapes keeping every piece, then fills the manager's agency
    name and layer, the label (smallest when a name has several) and acres.
    """
    reg = R.one_per_key(
        registry_after.filter(F.col("park_name").isNotNull()),
        ["park_name", "manager_id", "access_typ"],
        ["suid_nma"],
        ["suid_nma", "su_status"],
    )
    r = shapes.join(reg, ["park_name", "manager_id", "access_typ"], "left")
    r = r.withColumn("wkb_geometry", G.repair_invalid("wkb_geometry", zero_buffer=False))
    ag = agencies.select(F.col("agncy_id").alias("_mid"), F.col("agncy_name").alias("mng_agncy"), "layer")
    r = r.join(ag, r["manager_id"] == ag["_mid"], "left").drop("_mid")
    labels = park_names.groupBy("sub_name").agg(F.min("label_name").alias("label_name"))
    r = r.join(labels, r["park_name"] == labels["sub_name"], "left").drop("sub_name")
    return r.withColumn("gis_acres", G.acres("wkb_geometry")).select(*RELEASE_COLUMNS)
