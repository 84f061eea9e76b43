"""Attribute joins, lookups and key management.

All joins are equi-joins on attribute columns. Small lookup tables
(agencies) are not hinted: adaptive execution measures them at run time and
broadcasts them only when they are under the broadcast threshold, which is
the size check. Tables that grow with the data are joined by shuffle, and
adaptive skew handling splits a hot key's partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Owner/manager agency attributes carried by units and super-units.
AGENCY_COLUMNS = [
    "agncy_name",
    "agncy_lev",
    "agncy_typ",
    "layer",
    "agncy_web",
    "gap_ag_cod",
    "gap_ag_nam",
    "gap_ag_typ",
    "agncy_uid",
]


def add_columns(df: DataFrame, columns: Mapping[str, tuple[str, object]]) -> DataFrame:
    """Add typed columns holding a constant: ``{name: (type, value)}``."""
    return df.withColumns({k: F.lit(v).cast(t) for k, (t, v) in columns.items()})


def filter_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values`` (exact comparison)."""
    return df.filter(F.col(column).isin(list(values)))


def attach_owner(shapes: DataFrame, unit_attrs: DataFrame, agencies: DataFrame) -> DataFrame:
    """Inner join unit attributes on ``unit_id`` and the owning agency on ``agncy_id``.

    Shapes with no unit, or whose unit has a NULL or unknown owner, drop out;
    a unit listed twice gives two rows.
    """
    return shapes.join(unit_attrs, "unit_id", "inner").join(agencies, "agncy_id", "inner")


def attach_manager(units: DataFrame, agencies: DataFrame, key: str = "mng_ag_id") -> DataFrame:
    """Left join the managing agency on ``key = agncy_id``; unknown managers get NULLs.

    Any owner agency columns already on ``units`` are replaced by the manager's.
    """
    drop = [c for c in ["agncy_id", *AGENCY_COLUMNS] if c in units.columns]
    u = units.drop(*drop)
    a = agencies.withColumnRenamed("agncy_id", "_mgr_id")
    return u.join(a, u[key] == a["_mgr_id"], "left").drop("_mgr_id")


def attach_stable_id(
    df: DataFrame,
    registry: DataFrame,
    on: Mapping[str, str] | None = None,
    take: Sequence[str] = ("suid_nma", "su_status"),
) -> DataFrame:
    """Left join registry ids by name, manager and access; NULL never matches.

    ``on`` maps columns of ``df`` to registry columns. A key registered twice
    matches twice; an unregistered key gets NULL ids.
    """
    on = dict(on or {"unit_name": "park_name", "mng_ag_id": "manager_id", "access_typ": "access_typ"})
    r = registry.select(*[F.col(v).alias(f"_r_{k}") for k, v in on.items()], *take)
    cond = [df[k] == r[f"_r_{k}"] for k in on]
    return df.join(r, cond, "left").drop(*[f"_r_{k}" for k in on])


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], take: Sequence[str]) -> DataFrame:
    """One row per key: the ``take`` columns of the row with the smallest ``order``
    (NULLs first). An aggregate, so a hot key combines map-side."""
    rank = F.struct(*[F.struct(F.col(c).isNotNull(), F.col(c)) for c in order])
    row = F.struct(*[F.col(c) for c in take])
    return df.groupBy(*keys).agg(F.min_by(row, rank).alias("_row")).select(
        *keys, *[F.col("_row")[c].alias(c) for c in take]
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Mapping[str, str],
    assignments: Mapping[str, str],
    order: Sequence[str] | None = None,
) -> DataFrame:
    """``UPDATE target SET ... FROM source WHERE on``, as a DataFrame.

    ``on`` maps target key columns to source key columns; ``assignments``
    maps target columns to the source columns that overwrite them. The
    source is reduced to one row per key first (smallest ``order``, NULLs
    first), so the row count never changes. Matched rows take the source
    values, NULLs included; unmatched rows keep theirs.
    """
    src_keys = list(on.values())
    vals = list(dict.fromkeys(assignments.values()))
    order = list(order or vals)
    one = one_per_key(source, src_keys, order, list(dict.fromkeys(vals + order)))
    s = one.select(
        *[F.col(k).alias(f"_k_{i}") for i, k in enumerate(src_keys)],
        *[F.col(v).alias(f"_v_{v}") for v in vals],
        F.lit(True).alias("_matched"),
    )
    cond = [target[t] == s[f"_k_{i}"] for i, t in enumerate(on.keys())]
    j = target.join(s, cond, "left")
    upd = {t: F.when(F.col("_matched"), F.col(f"_v_{v}")).otherwise(F.col(t)) for t, v in assignments.items()}
    return j.withColumns(upd).select(*target.columns)


def unregistered_keys(keys: DataFrame, registry: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Keys the registry definitely lacks, with SQL ``NOT IN`` NULL logic.

    A key is kept only if every registry row differs from it in some column
    where both sides are non-NULL. Keys with a NULL component are never
    kept. Instead of comparing all pairs, each registry row is indexed by
    its pattern of NULL columns; each key is probed once per pattern with
    those columns masked, in one equi-join. A key matching any masked
    registry row is blocked.
    """
    kcols = list(on.keys())
    n = len(kcols)
    k = keys.select(*kcols).dropna().dropDuplicates()
    rcols = [on[c] for c in kcols]
    mask_r = sum((F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(rcols)), F.lit(0))
    r = registry.select(
        mask_r.alias("_mask"), *[F.col(rc).alias(f"_m{i}") for i, rc in enumerate(rcols)]
    ).dropDuplicates()
    masks = F.explode(F.sequence(F.lit(0), F.lit((1 << n) - 1))).alias("_mask")
    probes = k.select(*kcols, masks).select(
        *kcols,
        "_mask",
        *[
            F.when((F.col("_mask").bitwiseAND(1 << i)) == 0, F.col(c)).alias(f"_p{i}")
            for i, c in enumerate(kcols)
        ],
    )
    cond = [probes["_mask"] == r["_mask"]] + [probes[f"_p{i}"].eqNullSafe(r[f"_m{i}"]) for i in range(n)]
    blocked = probes.join(r, cond, "left_semi").select(*kcols).dropDuplicates()
    return k.join(blocked, [k[c].eqNullSafe(blocked[c]) for c in kcols], "left_anti")


def assign_new_ids(
    new_keys: DataFrame,
    registry: DataFrame,
    id_col: str = "suid_nma",
    buckets: int = 256,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Give each row of ``new_keys`` a fresh id above every id in ``registry``.

    Numbering is dense and deterministic without a global window: keys are
    hashed into ``buckets``, numbered within their bucket, and each bucket
    is offset by the running total of the bucket sizes before it (a table of
    at most ``buckets`` rows).
    """
    cols = new_keys.columns
    base = registry.select(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()
    order = [F.col(c).asc_nulls_first() for c in cols]
    from pyspark.sql import Window

    b = new_keys.withColumn("_b", F.pmod(F.xxhash64(*cols), F.lit(buckets)))
    b = b.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(*order)))
    sizes = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_b", (F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, ["_off"])
    out = b.join(F.broadcast(offsets), "_b").withColumn(id_col, base + F.col("_off") + F.col("_rn"))
    if extra:
        out = out.withColumns(dict(extra))
    return out.drop("_b", "_rn", "_off")


def register_new_keys(
    keys: DataFrame, registry: DataFrame, on: Mapping[str, str], id_col: str = "suid_nma", status_col: str = "su_status"
) -> DataFrame:
    """Registry after appending every unseen key with a fresh id and NULL status.

    Existing rows are unchanged; running again on the result adds nothing.
    """
    new = unregistered_keys(keys, registry, on).select(*[F.col(k).alias(v) for k, v in on.items()])
    added = assign_new_ids(new, registry, id_col)
    added = added.withColumn(status_col, F.lit(None).cast("string"))
    return registry.unionByName(added.select(*registry.columns))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Keys that occur more than once, with their counts (NULLs group together)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def distinct_keys(df: DataFrame, keys: Sequence[str], count_col: str | None = None) -> DataFrame:
    """Distinct key combinations, NULLs as values; optionally with row counts."""
    if count_col:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    return df.select(*keys).distinct()


def top_by(
    df: DataFrame, key: str, value: str, k: int = 10, total: str = "total", total_type: str = "decimal(25,3)"
) -> DataFrame:
    """The ``k`` keys with the largest summed ``value`` with a 1-based ``rank``.

    Largest first, NULL totals last, ties by key ascending with NULL last.
    Runs as a per-key aggregate followed by a top-k (no full sort).
    """
    from pyspark.sql import Window

    sums = df.groupBy(key).agg(F.sum(value).cast(total_type).alias(total))
    order = [F.col(total).desc_nulls_last(), F.col(key).asc_nulls_last()]
    top = sums.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, total)
