"""Document fingerprints from closed syncmers.

A run of 20 bytes is an anchor if the smallest of its inner runs of 8 bytes lies at its start or its
end. That depends on the 20 bytes alone, not on what surrounds them, so a passage keeps its anchors
wherever it stands. A fingerprint holds every anchor whose hash is in the lowest sixteenth, about one for
each 100 bytes, so it grows with the text; shorter texts have their 64 smallest ones, or all. With each
goes the place in the document where it was first seen. Two fingerprints are as alike as the share of
anchors they have in common, at places that are shifted alike, of all anchors up to the hash below which
both hold every one.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodissolve.llm.common import add_columns, blocks, hash_grams, read, ship_package

ANCHOR, INNER = 20, 8
# Anchors that a text keeps at least, if it has them, and the hash below which it keeps every one.
KEPT, ALWAYS = 64, 1 << 28
_SHIFT = 16
_ROWS = 1000


def _smallest(hashes: np.ndarray) -> np.ndarray:
    """The smallest of the inner hashes of each anchor-sized run."""
    width, span = ANCHOR - INNER + 1, 1
    while 2 * span <= width:
        hashes = np.minimum(hashes[:-span], hashes[span:])
        span *= 2
    return np.minimum(hashes[: len(hashes) - (width - span)], hashes[width - span :]) if span < width else hashes


def sketches(texts: list[str]) -> list[np.ndarray]:
    """For each text its anchors as numbers: 32 bits of hash, then 8 bits of place, ascending.

    Texts shorter than an anchor have one, made of the whole text; empty ones have none.
    """
    data_of = [t.encode("utf-8", "replace") for t in texts]
    sizes = np.array([max(1, len(d)) for d in data_of])
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for data, starts, owners, places in blocks(data_of, ANCHOR):
        inner = hash_grams(data, INNER, 32)
        if len(inner) < ANCHOR - INNER + 1:
            continue
        least = _smallest(inner)
        last = ANCHOR - INNER
        piece = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(data))))[: len(least)]
        ends = np.append(starts[1:], len(data)) - ANCHOR  # the zero bytes after each piece
        inside = np.arange(len(least)) + ANCHOR <= ends[piece]
        at = np.flatnonzero(((inner[: len(least)] == least) | (inner[last : last + len(least)] == least)) & inside)
        mixed = inner[at] * np.uint32(0x85EBCA6B) + inner[at + last] * np.uint32(0xC2B2AE35) + inner[at + last // 2]
        mixed = (mixed ^ (mixed >> np.uint32(16))) * np.uint32(0x7FEB352D)
        owner = owners[piece[at]]
        place = (at - starts[piece[at]] + places[piece[at]]) * 256 // sizes[owner]
        found.append((owner, (mixed.astype(np.int64) << 8) | place))
    out = [np.array([zlib.crc32(d) << 8], np.int64) if d else np.empty(0, np.int64) for d in data_of]
    if any(len(owner) for owner, _ in found):
        owner, anchor = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
        order = np.argsort((owner << 40) | anchor)
        owner, anchor = owner[order], anchor[order]
        new = np.r_[True, (owner[1:] != owner[:-1]) | (anchor[1:] >> 8 != anchor[:-1] >> 8)][: len(owner)]
        owner, anchor = owner[new], anchor[new]
        which, first = np.unique(owner, return_index=True)
        for i, a, b in zip(which, first, np.append(first[1:], len(owner)), strict=True):
            out[i] = anchor[a : min(b, a + max(KEPT, int(np.searchsorted(anchor[a:b], ALWAYS << 8))))]
    return out


def _complete(hashes: np.ndarray) -> int:
    """The hash up to which a sketch holds every anchor of its text."""
    return max(ALWAYS - 1, int(hashes[-1])) if len(hashes) >= KEPT else 1 << 32


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How alike two sketches are, from 0 to 1; 1 for two empty ones."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    hashes_a, hashes_b = a >> 8, b >> 8
    bound = min(_complete(hashes_a), _complete(hashes_b))
    a, b = a[hashes_a <= bound], b[hashes_b <= bound]
    _, at_a, at_b = np.intersect1d(a >> 8, b >> 8, assume_unique=True, return_indices=True)
    if not len(at_a):
        return 0.0
    shift = (a[at_a] & 255) - (b[at_b] & 255)
    return float((np.abs(shift - np.median(shift)) <= _SHIFT).sum() / (len(a) + len(b) - len(at_a)))


def as_text(sketch: np.ndarray) -> str:
    """A sketch in hex, ten digits for each anchor."""
    return sketch.astype(">i8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add the column ``fingerprint`` to each row; null texts count as empty. A column of that name is replaced."""

    def column(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([as_text(s) for s in sketches([t or "" for t in batch["text"].to_pylist()])], pa.string())]

    return add_columns(docs, column, [T.StructField("fingerprint", T.StringType())])


def _with_next(docs: DataFrame) -> DataFrame:
    """Deal rows (doc_id, text) into ranges of ids, each followed by the first row of the next range.

    Ranges start at ids that exist, so that row is known by its id. It has ``ahead`` set. The range
    after the last is the first.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Percentiles are doubles, which skip large ids; the smallest id of each range is exact.
    steps = [i / ranges for i in range(ranges)]
    rough = docs.agg(F.percentile_approx("doc_id", steps, 10 * ranges)).first()[0]
    rough = np.unique(np.array(rough or [0], np.int64))

    def own_range(ids: pa.Array, starts: np.ndarray) -> np.ndarray:
        value = ids.fill_null(int(starts[0])).to_numpy(zero_copy_only=False)
        return np.maximum(np.searchsorted(starts, value, side="right") - 1, 0)

    @F.arrow_udf("long")
    def roughly(ids: pa.Array) -> pa.Array:
        return pa.array(own_range(ids, rough))

    smallest = docs.where("doc_id is not null").groupBy(roughly("doc_id").alias("part")).agg(F.min("doc_id").alias("start")).collect()
    cuts = np.unique(np.array([r.start for r in smallest] or [0], np.int64))

    @F.arrow_udf("array<long>")
    def places(ids: pa.Array) -> pa.Array:
        own = own_range(ids, cuts)
        leads = ids.is_valid().to_numpy(zero_copy_only=False) & (cuts[own] == ids.fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array([[o, (o - 1) % len(cuts)] if lead else [o] for o, lead in zip(own.tolist(), leads, strict=True)], pa.list_(pa.int64()))

    dealt = docs.select("doc_id", "text", F.posexplode(places("doc_id")).alias("ahead", "part"))
    return dealt.repartition("part").sortWithinPartitions("part", "ahead", "doc_id")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text, its edited text and the next text, from rows in the order of _with_next."""
    held: list[tuple] = []

    def flush(rows: list[tuple]) -> pa.RecordBatch:
        texts = [r[1] or "" for r in rows]
        cut = [len(t) // 4 for t in texts]
        edited = [t[: len(t) - n] + after[:n] for t, n, after in zip(texts, cut, texts[1:], strict=False)]
        own, changed = sketches(texts), sketches(edited)
        out = [
            (
                rows[i][0],
                len(texts[i]),
                hashlib.sha256(edited[i].encode("utf-8", "replace")).hexdigest(),
                as_text(own[i]),
                as_text(changed[i]),
                likeness(own[i], changed[i]),
                likeness(own[i], own[i + 1]),
            )
            for i in range(len(rows) - 1)
            if not rows[i][2]
        ]
        columns = list(zip(*out, strict=True)) or [()] * 7
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], names=_NAMES)

    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            held += zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), part["ahead"].to_pylist(), strict=True)
            yield flush(held)
            held = held[-1:]


_NAMES = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]


def compare_edited(docs: DataFrame) -> DataFrame:
    """Compare each text with an edited one and with the next document's.

    In the edited text the last quarter of the characters gives way to the first ones of the next
    document, in the order of doc_id; after the last comes the first. Null texts are empty. Rows with
    one id come in any order; rows without an id come before the first.
    """
    ship_package(docs.sparkSession)
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return _with_next(rows).mapInArrow(_edited, schema)


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and show that the fingerprint survives an edit of a quarter of its text."""
    return compare_edited(read(spark, folder, "documents").select("doc_id", "text"))
