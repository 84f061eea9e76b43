"""Read zipped shapefiles that other programs made.

Archives come as rows, one zip each, so Spark deals them to tasks; a task unpacks one archive at a time
and passes its records on in batches. Names of files, folders and fields may be in any case and order.
Layout follows the ESRI Shapefile Technical Description (1998) and dBASE III. An archive that can't be
read gives one row with the reason instead of its records, so nothing is lost without a trace.
"""

from __future__ import annotations

import codecs
import io
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from decimal import Decimal, InvalidOperation

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodissolve.functions import geometry as G
from geodissolve.session import ship_package

MERCATOR, NAD83 = 3857, 4269
# Records that a task passes on at once.
_BATCH = 2000


class Unreadable(Exception):
    """Why an archive can't be read."""


def _members(data: bytes) -> dict[str, bytes]:
    """The files of the archive's shapefile by extension, in lower case."""
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            names = [n for n in archive.namelist() if not n.rsplit("/", 1)[-1].startswith(".")]
            main = min((n for n in names if n.lower().endswith(".shp")), default=None)
            if main is None:
                raise Unreadable("no .shp file")
            stem = main[:-3].lower()
            return {n[len(stem) :].lower(): archive.read(n) for n in names if n.lower().startswith(stem)}
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, NotImplementedError) as broken:
        raise Unreadable(f"broken archive: {broken}") from broken


def _shapes(shp: bytes) -> list[bytes]:
    """The content of each record, in the order of the file."""
    if len(shp) < 100 or 2 * struct.unpack_from(">i", shp, 24)[0] > len(shp):
        raise Unreadable("the .shp file breaks off")
    end, at, found = 2 * struct.unpack_from(">i", shp, 24)[0], 100, []
    while at + 8 <= end:
        size = 2 * struct.unpack_from(">i", shp, at + 4)[0]
        if size < 4 or at + 8 + size > end:
            raise Unreadable("a record of the .shp file breaks off")
        found.append(shp[at + 8 : at + 8 + size])
        at += 8 + size
    return found


def _encoding(cpg: bytes | None) -> str:
    """The codec that a .cpg file names, also as a bare Windows code page; ISO-8859-1 without one."""
    name = (cpg or b"").decode("latin-1").strip().lower().removeprefix("ansi ").strip()
    for candidate in (name, f"cp{name}"):
        try:
            return codecs.lookup(candidate).name
        except LookupError:
            continue
    return "iso8859-1"


def _text(encoding: str) -> Callable[[bytes], str | None]:
    return lambda raw: raw.decode(encoding, "replace").rstrip(" \0") or None


def _whole(low: int, high: int) -> Callable[[bytes], int | None]:
    def parse(raw: bytes) -> int | None:
        try:
            number = Decimal(raw.strip(b" \0").decode("ascii"))
            whole = int(number) if number == number.to_integral_value() else None
        except (InvalidOperation, UnicodeDecodeError, ValueError, OverflowError):
            return None
        return whole if whole is not None and low <= whole <= high else None

    return parse


def _attributes(dbf: bytes, encoding: str, wanted: T.StructType) -> list[tuple | None]:
    """The wanted fields of each record; None for one that is marked deleted."""
    if len(dbf) < 33:
        raise Unreadable("the .dbf file breaks off")
    n, header, width = struct.unpack_from("<IHH", dbf, 4)
    if len(dbf) < header + n * width:
        raise Unreadable("the .dbf file breaks off")
    fields, start = {}, 1
    for at in range(32, header - 1, 32):
        if dbf[at] == 0x0D:
            break
        name, kind, low, high = struct.unpack_from("<11sc4xBB", dbf, at)
        size = low + 256 * high if kind == b"C" else low
        fields[name.split(b"\0")[0].decode("latin-1").strip().lower()] = (start, start + size)
        start += size
    readers = []
    for field in wanted.fields:
        bits = 31 if isinstance(field.dataType, T.IntegerType) else 63
        parse = _text(encoding) if isinstance(field.dataType, T.StringType) else _whole(-(2**bits), 2**bits - 1)
        readers.append((parse, *fields.get(field.name.lower()[:10], (0, 0))))
    rows: list[tuple | None] = []
    for at in range(header, header + n * width, width):
        record = dbf[at : at + width]
        rows.append(None if record[:1] == b"*" else tuple(parse(record[a:b]) for parse, a, b in readers))
    return rows


def _srid(prj: bytes | None) -> int:
    """NAD83 longitude/latitude if the .prj file says so, else spherical Mercator."""
    text = (prj or b"").decode("latin-1").strip().upper()
    return NAD83 if text.startswith("GEOGCS") and ("NAD83" in text or "NORTH_AMERICAN_1983" in text) else MERCATOR


def read_archives(archives: DataFrame, key: str, fields: T.StructType, archive: str = "archive") -> DataFrame:
    """Records of zipped shapefiles: (key, record_no, the ``fields``, srid, wkb_geometry, reason).

    ``fields`` are text, int or long; one that a file lacks is null, and so are blanks and numbers that
    don't fit. ``record_no`` is the place in the file, from 1; records marked deleted are left out. Shapes keep
    their coordinates, as 2-D MultiPolygon; a null shape is null. An archive that is null or can't be read gives
    one row with a ``reason`` and nothing else; all other rows have none.
    """
    ship_package(archives.sparkSession)
    own = archives.schema[key]
    number, srid = T.StructField("record_no", T.LongType()), T.StructField("srid", T.IntegerType())
    rest = [T.StructField("record", T.BinaryType()), T.StructField("reason", T.StringType())]
    schema = T.StructType([T.StructField(key, own.dataType), number, *fields.fields, srid, *rest])

    def records(data: bytes | None) -> Iterator[tuple]:
        try:
            files = _members(data or b"")
            if "dbf" not in files:
                raise Unreadable("no .dbf file")
            shapes, rows = _shapes(files["shp"]), _attributes(files["dbf"], _encoding(files.get("cpg")), fields)
            if len(shapes) != len(rows):
                raise Unreadable(f"{len(shapes)} shapes for {len(rows)} rows")
        except Unreadable as reason:
            yield (None, *[None] * len(fields), None, None, str(reason))
            return
        for i, (shape, row) in enumerate(zip(shapes, rows, strict=True), 1):
            if row is not None:
                yield (i, *row, _srid(files.get("prj")), shape, None)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, data in zip(batch[key], batch[archive], strict=True):
                rows = list(records(data.as_py()))
                for at in range(0, len(rows), _BATCH):
                    part = rows[at : at + _BATCH]
                    columns = [pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.repeat(owner, len(part)), *columns], names=schema.names)

    kinds = {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(), T.BinaryType: pa.binary()}
    types = [kinds[type(f.dataType)] for f in schema.fields[1:]]
    shape = F.call_function("geo_from_shp_polygon", "record").alias("wkb_geometry")
    return archives.select(key, archive).mapInArrow(parse, schema).select(key, "record_no", *fields.names, "srid", shape, "reason")


def read_zipped_shapefiles(spark: SparkSession, path: str, fields: T.StructType) -> DataFrame:
    """Records of every ``.zip`` at a path, as ``read_archives`` gives them, with the file's ``path`` as key."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.[zZ][iI][pP]").load(path)
    return read_archives(files, "path", fields, "content")


def placed(g: str = "wkb_geometry", srid: str = "srid"):
    """The shape in longitude/latitude, from the coordinates that its ``srid`` names."""
    return F.when(F.col(srid) == MERCATOR, G.from_mercator(g)).otherwise(F.col(g))
