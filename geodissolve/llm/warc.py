"""Write pages to WARC archives, normalise archives that are one gzip stream, and read them back.

A WARC file should hold every record as a gzip member of its own, so that one record can be read from
its offset. Archives compressed as a whole lack that. ``normalise`` inflates such a stream once, rewrites
each record as its own member, and writes a sidecar index of offsets next to the archive. Files are read
and written record by record, on any file system that pyarrow reaches. Tasks write under names of their
own and hand them on in a stored table, so what a lost task left behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodissolve.llm.common import read, ship_package, store
from geodissolve.sources.tables import new_workspace

# Uncompressed bytes after which a task starts another archive.
ROLL = 256 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "<urn:x-page:{}>"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _page(record_id: str | None) -> int | None:
    value = (record_id or "").removeprefix("<urn:x-page:").removesuffix(">")
    return int(value) if value.lstrip("-").isdigit() else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the page ``refers_to`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _ID.format(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:x-page:{page_id}", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _ID.format(refers_to), "WARC-Profile": PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Named fields up to the next empty line, names in lower case."""
    found = {}
    for line in iter(lines.readline, b""):
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The named fields and the block of each record in an inflated WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields = _fields(stream)
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("the archive ends within a record")
        yield fields, block


def write_archives(pages: DataFrame, folder: str, smallest: int = 0, roll: int = ROLL) -> DataFrame:
    """Write a record per row (page_id, url, html) into archives compressed as one stream each.

    Of rows with equal payloads of at least ``smallest`` bytes the largest page_id is written as a
    response and the others as revisits of it; repeated rows of that page are responses too. Null
    html is an empty payload. Returns the archives: (archive, n_records).
    """
    ship_package(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    last = rows.where(F.octet_length("payload") >= smallest).groupBy("digest").agg(F.max("page_id").alias("last"))
    refers_to = F.when(F.col("page_id") != F.col("last"), F.col("last"))
    dealt = rows.join(last, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        waiting = (tuple(c[i].as_py() for c in b.columns) for b in batches for i in range(b.num_rows))
        row = next(waiting, None)
        while row is not None:
            name, size, n = f"{uuid.uuid4().hex}.warc.gz", 0, 0
            with files.open_output_stream(f"{base}/{name}", compression=None) as raw, gzip.GzipFile("", "wb", 6, raw, 0) as out:
                while row is not None and size < roll:
                    size += out.write(record(*row, date))
                    n += 1
                    row = next(waiting, None)
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "n_records": pa.array([n], pa.int64())})

    return store(dealt.mapInArrow(run, "archive string, n_records long"), "archives")


def _one_task_each(archives: DataFrame) -> DataFrame:
    return archives.select("archive").repartition(max(1, archives.count()))


def normalise(archives: DataFrame) -> DataFrame:
    """Rewrite each archive with a gzip member per record, with an index beside it: (archive, n_records).

    The index is a file of JSON lines (offset, length, id, type), called like the archive with the
    ending ``.index``. Archives that have a member per record already are rewritten alike.
    """
    ship_package(archives.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b["archive"].to_pylist()):
            target = path.removesuffix(".warc.gz") + f"-{uuid.uuid4().hex[:8]}.warc.gz"
            files, source = FileSystem.from_uri(path)
            _, out = FileSystem.from_uri(target)
            offset = n = 0
            with (
                files.open_input_stream(source, compression=None) as raw,
                gzip.GzipFile("", "rb", fileobj=raw) as stream,
                files.open_output_stream(out, compression=None) as members,
                files.open_output_stream(f"{out}.index", compression=None) as index,
            ):
                for fields, block in records(stream):
                    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
                    member = gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)
                    members.write(member)
                    entry = {"offset": offset, "length": len(member), "id": fields.get("warc-record-id"), "type": fields.get("warc-type")}
                    index.write(json.dumps(entry).encode() + b"\n")
                    offset += len(member)
                    n += 1
            yield pa.RecordBatch.from_pydict({"archive": [target], "n_records": pa.array([n], pa.int64())})

    return store(_one_task_each(archives).mapInArrow(run, "archive string, n_records long"), "normalised")


def _read_record(member: bytes) -> tuple[int | None, int, str, str, int | None]:
    """What one gzip member says about its page. The digest of a payload that is there is worked out anew."""
    with gzip.GzipFile("", "rb", fileobj=io.BytesIO(member)) as stream:
        ((fields, block),) = records(stream)
    http = io.BytesIO(block)
    size = int(_fields(http).get("content-length", 0))
    payload = http.read()
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return _page(fields.get("warc-record-id")), size, digest, fields["warc-type"], _page(fields.get("warc-refers-to"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Read normalised archives through their indexes, each record from its own offset.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to), a row per record.
    """
    ship_package(archives.sparkSession)
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = [part.split()[0] for part in _RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b["archive"].to_pylist()):
            files, source = FileSystem.from_uri(path)
            rows = []
            with files.open_input_stream(f"{source}.index", compression=None) as index, files.open_input_file(source) as archive:
                for line in io.BufferedReader(index):
                    entry = json.loads(line)
                    rows.append(_read_record(archive.read_at(entry["length"], entry["offset"])))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return _one_task_each(archives).mapInArrow(run, _RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, normalise the archives, and report each page as read back from them."""
    pages = read(spark, folder, "pages")
    return read_archives(normalise(write_archives(pages, new_workspace(spark, "warc"))))
