"""Make the geometry functions available on a Spark session.

The geometry work runs in the JVM on JTS, the geometry library that ships
with Spark. A small Java adapter (``jvm/Geo.java``) exposes it as SQL
functions. It is compiled once against Spark's own jars, cached by source
hash, and added to the running session with ``ADD JAR``, which also ships it
to every executor. Set ``GEODISSOLVE_JAR`` to use a jar built elsewhere. On a
cluster the package itself is shipped to the executors' Python workers too.
"""

from __future__ import annotations

import glob
import hashlib
import os
import subprocess
import tempfile
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_JAVA_SOURCE = Path(__file__).parent / "jvm" / "Geo.java"
_LOCK = threading.Lock()
_SHIPPED: set[str] = set()

# (SQL name, adapter class, return type) for every scalar geometry function.
SCALAR_FUNCTIONS = [
    ("geo_parseable", "Parseable", "boolean"),
    ("geo_is_valid", "IsValid", "boolean"),
    ("geo_type", "GeomType", "string"),
    ("geo_is_empty", "IsEmpty", "boolean"),
    ("geo_is_polygonal", "IsPolygonal", "boolean"),
    ("geo_to_multi", "ToMulti", "binary"),
    ("geo_make_valid", "MakeValid", "binary"),
    ("geo_repair_nightly", "RepairNightly", "binary"),
    ("geo_repair_release", "RepairRelease", "binary"),
    ("geo_buffer", "Buffer", "binary"),
    ("geo_buffer_valid", "BufferValid", "binary"),
    ("geo_simplify", "Simplify", "binary"),
    ("geo_close", "Close", "binary"),
    ("geo_npoints", "NumPoints", "bigint"),
    ("geo_nparts", "NumParts", "int"),
    ("geo_nholes", "NumHoles", "int"),
    ("geo_nrings", "NumRings", "int"),
    ("geo_area", "Area", "double"),
    ("geo_area_3310", "Area3310", "double"),
    ("geo_acres_raw", "Acres", "double"),
    ("geo_transform_3310", "Transform3310", "binary"),
    ("geo_from_mercator", "FromMercator", "binary"),
    ("geo_intersection", "Intersection", "binary"),
    ("geo_near", "Near", "boolean"),
    ("geo_alike", "Alike", "boolean"),
    ("geo_cells", "Cells", "array<struct<cell_x:bigint,cell_y:bigint,piece:binary>>"),
    ("geo_gaps", "Gaps", "array<binary>"),
    ("geo_envelope", "Envelope4", "array<double>"),
    ("geo_intersects", "Intersects", "boolean"),
    ("geo_write_file", "WriteFile", "bigint"),
    ("geo_shp_polygon", "ShpPolygon", "binary"),
    ("geo_from_shp_polygon", "FromShpPolygon", "binary"),
]

# SQL name and adapter class of each aggregate.
AGGREGATES = {"geo_union_agg": "UnionAgg", "geo_union_parts_agg": "UnionPartsAgg"}


def _spark_jars() -> list[str]:
    import pyspark

    home = os.environ.get("SPARK_HOME") or os.path.dirname(pyspark.__file__)
    return sorted(glob.glob(os.path.join(home, "jars", "*.jar")))


def _cache_dir() -> Path:
    base = os.environ.get("XDG_CACHE_HOME") or os.path.join(os.path.expanduser("~"), ".cache")
    d = Path(base) / "geodissolve"
    d.mkdir(parents=True, exist_ok=True)
    return d


def build_jar(source: Path = _JAVA_SOURCE) -> str:
    """Compile a Java source if needed and return the path of its jar.

    ``GEODISSOLVE_JAR``, if set, must hold the classes of every Java source of the package.
    """
    preset = os.environ.get("GEODISSOLVE_JAR")
    if preset:
        return preset
    digest = hashlib.sha256(source.read_bytes()).hexdigest()[:16]
    jar = _cache_dir() / f"geodissolve-{digest}.jar"
    if jar.exists():
        return str(jar)
    classes = Path(tempfile.mkdtemp(prefix="geodissolve-classes-", dir=_cache_dir()))
    cp = os.pathsep.join(_spark_jars())
    subprocess.run(
        ["javac", "-nowarn", "-source", "17", "-target", "17", "-cp", cp, "-d", str(classes), str(source)],
        check=True,
        capture_output=True,
    )
    partial = jar.with_suffix(f".{os.getpid()}.part")
    with zipfile.ZipFile(partial, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(classes.rglob("*.class")):
            zf.write(f, f.relative_to(classes).as_posix())
    os.replace(partial, jar)
    return str(jar)


def build_package_zip() -> str:
    """Zip this package for executors' Python workers, cached by content hash."""
    root = Path(__file__).parent
    files = sorted(p for p in root.rglob("*") if p.is_file() and "__pycache__" not in p.parts)
    h = hashlib.sha256()
    for f in files:
        h.update(f.relative_to(root).as_posix().encode())
        h.update(f.read_bytes())
    target = _cache_dir() / f"geodissolve-py-{h.hexdigest()[:16]}.zip"
    if not target.exists():
        partial = target.with_suffix(f".{os.getpid()}.part")
        with zipfile.ZipFile(partial, "w", zipfile.ZIP_DEFLATED) as zf:
            for f in files:
                zf.write(f, (Path("geodissolve") / f.relative_to(root)).as_posix())
        os.replace(partial, target)
    return str(target)


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, wherever the program was started: they get functions by reference."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    sc.addPyFile(build_package_zip())
    _SHIPPED.add(sc.applicationId)


def register_java_functions(spark: SparkSession, source: Path, functions: list[tuple[str, str, str]]) -> None:
    """Compile ``source``, ship it to the executors and register its (SQL name, class, return type)."""
    with _LOCK:
        if spark.catalog.functionExists(functions[-1][0]):
            return
        spark.sql(f"ADD JAR '{build_jar(source)}'")
        for name, cls, returned in functions:
            spark.udf.registerJavaFunction(name, cls, returned)


def _load_class(spark: SparkSession, name: str):
    jvm = spark.sparkContext._jvm
    loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
    return jvm.java.lang.Class.forName(name, True, loader)


def _register_aggregates(spark: SparkSession) -> None:
    jvm = spark.sparkContext._jvm
    gateway = spark.sparkContext._gateway
    for name, cls in AGGREGATES.items():
        ctor = _load_class(spark, f"geodissolve.jvm.Geo${cls}").getDeclaredConstructor(gateway.new_array(jvm.java.lang.Class, 0))
        agg = ctor.newInstance(gateway.new_array(jvm.java.lang.Object, 0))
        spark._jsparkSession.udf().register(name, jvm.org.apache.spark.sql.functions.udaf(agg, jvm.org.apache.spark.sql.Encoders.BINARY()))


def register_sql_functions(spark: SparkSession) -> SparkSession:
    """Register every ``geo_*`` function on ``spark`` (idempotent).

    After this, SQL text can call e.g. ``geo_is_valid(wkb_geometry)``,
    ``geo_npoints(...)``, ``geo_acres(...)`` and the aggregate
    ``geo_union_agg(...)``.
    """
    with _LOCK:
        if spark.catalog.functionExists("geo_acres"):  # the last one registered below
            return spark
        jar = build_jar()
        spark.sql(f"ADD JAR '{jar}'")
        ship_package(spark)
        for name, cls, rtype in SCALAR_FUNCTIONS:
            spark.udf.registerJavaFunction(name, f"geodissolve.jvm.Geo${cls}", rtype)
        _register_aggregates(spark)
        # Acreage as stored by the products: EPSG:3310 area over the US survey acre, decimal(15,3).
        spark.sql(
            "CREATE OR REPLACE TEMPORARY FUNCTION geo_acres(g BINARY) RETURNS DECIMAL(15,3) "
            "RETURN CAST(geo_acres_raw(g) AS DECIMAL(15,3))"
        )
    return spark
