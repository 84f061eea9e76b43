"""Input tables and the output workspace.

Inputs are read with declared schemas, so a file with extra columns or a
JDBC source gives the same DataFrame. Outputs go to a workspace folder that
must be visible to every executor: by default a folder under the session's
``spark.checkpoint.dir``. Only when that is unset and Spark runs in local
mode does the workspace fall back to a fresh local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HOLDINGS = T.StructType(
    [
        T.StructField("holding_id", T.LongType()),
        T.StructField("unit_id", T.LongType()),
        T.StructField("cff", T.IntegerType()),
        T.StructField("wkb_geometry", T.BinaryType()),
        T.StructField("edited_at", T.TimestampNTZType()),
    ]
)

UNIT_ATTRS = T.StructType(
    [
        T.StructField("unit_id", T.LongType()),
        T.StructField("sub_name", T.StringType()),
        T.StructField("access_typ", T.StringType()),
        T.StructField("agncy_id", T.IntegerType()),
        T.StructField("mng_ag_id", T.IntegerType()),
        T.StructField("park_url", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("own_type", T.StringType()),
        T.StructField("p_des_tp", T.StringType()),
        T.StructField("label_name", T.StringType()),
    ]
)

AGENCIES = T.StructType(
    [
        T.StructField("agncy_id", T.IntegerType()),
        T.StructField("agncy_name", T.StringType()),
        T.StructField("agncy_lev", T.StringType()),
        T.StructField("agncy_typ", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("agncy_web", T.StringType()),
        T.StructField("gap_ag_cod", T.StringType()),
        T.StructField("gap_ag_nam", T.StringType()),
        T.StructField("gap_ag_typ", T.StringType()),
        T.StructField("agncy_uid", T.IntegerType()),
    ]
)

SU_REGISTRY = T.StructType(
    [
        T.StructField("suid_nma", T.LongType()),
        T.StructField("park_name", T.StringType()),
        T.StructField("manager_id", T.IntegerType()),
        T.StructField("access_typ", T.StringType()),
        T.StructField("su_status", T.StringType()),
    ]
)

PARK_NAMES = T.StructType(
    [T.StructField("sub_name", T.StringType()), T.StructField("label_name", T.StringType())]
)

# Summary statistics history: run time, then 26 nullable measures in table order.
HISTORY_MEASURES = [
    "total_acres",
    "agency_count",
    "holding_count",
    "unit_count",
    "su_nma_count",
    "holding_verts",
    "unit_verts",
    "su_nma_verts",
    "open_access",
    "restricted_access",
    "closed_access",
    "unknown_access",
    "federal_acres",
    "state_acres",
    "county_acres",
    "city_acres",
    "specialdistrict_acres",
    "nonprofit_acres",
    "private_acres",
    "usfs_acres",
    "blm_acres",
    "nps_acres",
    "cdpr_acres",
    "cdfw_acres",
    "slc_acres",
    "usfws_acres",
]
STATS_HISTORY = T.StructType(
    [T.StructField("stats_date", T.TimestampNTZType())] + [T.StructField(c, T.LongType()) for c in HISTORY_MEASURES]
)

PARCEL_UPLOADS = T.StructType(
    [
        T.StructField("upload_file", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("holding_id", T.LongType()),
        T.StructField("unit_id", T.LongType()),
        T.StructField("cff", T.IntegerType()),
        T.StructField("geometry", T.BinaryType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

UPLOAD_ARCHIVES = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("archive", T.BinaryType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "holdings": HOLDINGS,
    "unit_attrs": UNIT_ATTRS,
    "agencies": AGENCIES,
    "su_registry": SU_REGISTRY,
    "park_names": PARK_NAMES,
    "stats_history": STATS_HISTORY,
    "parcel_uploads": PARCEL_UPLOADS,
    "upload_archives": UPLOAD_ARCHIVES,
}


def read_table(spark: SparkSession, source: str, name: str | None = None, options: dict | None = None) -> DataFrame:
    """Scan a table.

    ``source`` is a Parquet path, or a ``jdbc:`` URL with ``options``
    carrying ``dbtable`` and, for a parallel scan, ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions``. With ``name`` the
    known schema is applied: columns are selected and cast to it.
    """
    if source.startswith("jdbc:"):
        df = spark.read.format("jdbc").option("url", source).options(**(options or {})).load()
    else:
        df = spark.read.options(**(options or {})).parquet(source)
    if name and name in SCHEMAS:
        schema = SCHEMAS[name]
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


# Tables whose rows carry heavy per-row geometry work, with the key to spread them by.
SPREAD_KEYS = {"holdings": "holding_id", "parcel_uploads": "record_no", "upload_archives": "upload_id"}


def spread(df: DataFrame, key: str) -> DataFrame:
    """Spread a scan over all cores when it has fewer splits than cores.

    A table stored as a few large row groups scans in a few tasks, and all
    per-row geometry work would run there. Hash-partitioning by ``key``
    costs one shuffle, which the latest-version aggregate on the same key
    then reuses. A scan that already has enough splits is left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores * 2, key)


class Tables:
    """The input tables of one build, read from a folder of ``<name>.parquet`` files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder"):
            raise AttributeError(name)
        if name not in self._cache:
            df = read_table(self.spark, f"{self.folder}/{name}.parquet", name)
            if name in SPREAD_KEYS:
                df = spread(df, SPREAD_KEYS[name])
            self._cache[name] = df
        return self._cache[name]


def work_root(spark: SparkSession) -> str:
    """The shared folder for products and lineage cuts.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir). If
    neither is set and Spark runs locally, a fresh local folder is created
    and set as the checkpoint dir; on a cluster an unset dir is an error.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        d = tempfile.mkdtemp(prefix="geodissolve-")
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def new_workspace(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder for one run's products, under the shared work root."""
    root = work_root(spark)
    path = f"{root}/geodissolve/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def versions(spark: SparkSession, path: str, prefix: str = "v") -> list[str]:
    """Folders of the complete versions of the table at ``path``, oldest first.

    Spark writes the marker file last, so a version that a stopped run left half written is not among them.
    """
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{prefix}*/_SUCCESS")
    files = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(f.getPath().getParent().toString() for f in files or [])


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table that ``replace_table`` keeps at ``path``."""
    found = versions(spark, path)
    if not found:
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(found[-1])


def next_version(spark: SparkSession, path: str, prefix: str = "v") -> str:
    """A folder for the next version of the table at ``path``."""
    found = versions(spark, path, prefix)
    number = int(found[-1].rsplit(f"/{prefix}", 1)[1].split("-")[0]) + 1 if found else 1
    return f"{path}/{prefix}{number:08d}-{uuid.uuid4().hex[:8]}"


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Add rows to the table kept at ``path`` in parts, and read the whole table back.

    Every call writes a part of its own, which counts once it is complete. A stopped run therefore adds
    nothing, and rows written earlier are never touched. One writer at a time.
    """
    df.write.parquet(next_version(df.sparkSession, path, "part="))
    return read_appended(df.sparkSession, path, df.schema)


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of the complete parts of the table that ``append_rows`` keeps at ``path``; none if there is no part."""
    found = versions(spark, path, "part=")
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` in full and read it back.

    The rows go to a new version folder, which readers see once it is complete; ``df`` may therefore
    read the version before, and nothing is deleted. Reading back cuts the lineage, so later steps
    reuse the written rows instead of recomputing the geometry work.
    """
    version = next_version(df.sparkSession, path)
    df.write.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)
