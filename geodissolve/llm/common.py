"""Helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodissolve.session import ship_package
from geodissolve.sources.tables import new_workspace

# Bytes that end a word when text is reduced to lower-case words: everything in ASCII but letters.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def fold(column: str, modulus: int) -> Column:
    """The fold of a row: CRC-32 of the id written as text, modulo ``modulus``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def slices(batch: pa.RecordBatch, rows: int = 2000, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of at most so many rows and, but for single rows, bytes of text."""
    lengths = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            lengths += pc.binary_length(column).fill_null(0).to_numpy()
    ends, start = np.cumsum(lengths), 0
    while start < batch.num_rows:
        room = size + (ends[start - 1] if start else 0)
        end = min(start + rows, max(start + 1, int(np.searchsorted(ends, room, side="right"))))
        yield batch.slice(start, end - start)
        start = end


def add_columns(
    df: DataFrame, fn: Callable[[pa.RecordBatch], list[pa.Array]], added: Sequence[T.StructField]
) -> DataFrame:
    """Append the columns that ``fn`` computes from each Arrow batch; the rows pass through.

    Columns of ``df`` that have the name of an added one are replaced.
    """
    ship_package(df.sparkSession)
    names = {f.name.lower() for f in added}
    df = df.drop(*[c for c in df.columns if c.lower() in names])
    columns = [*df.columns, *[f.name for f in added]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, *fn(part)], names=columns)

    return df.mapInArrow(run, T.StructType([*df.schema.fields, *added]))


def word_bytes(text: str | None) -> bytes:
    """Lower-case words of a text in UTF-8, joined by single spaces, with a space at either end."""
    if not text:
        return b""
    words = text.lower().encode("utf-8", "replace").translate(_WORD_BYTES).split()
    return b" " + b" ".join(words) + b" " if words else b""


def blocks(texts: list[bytes], overlap: int, size: int = 1 << 20) -> Iterator[tuple[np.ndarray, ...]]:
    """Join texts into byte arrays of about ``size``, cutting longer ones into pieces that overlap.

    Yields the bytes and, for each piece, its start in them, the index of its text and its place in
    that text. Pieces end with ``overlap`` zero bytes, so windows of up to that many bytes more never mix two texts.
    """
    pad = bytes(overlap)
    parts: list[bytes] = []
    starts: list[int] = []
    owners: list[int] = []
    places: list[int] = []
    n = 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - overlap), size):
            piece = text[at : at + size + overlap]
            starts.append(n)
            owners.append(i)
            places.append(at)
            parts += (piece, pad)
            n += len(piece) + overlap
            if n >= size:
                yield np.frombuffer(b"".join(parts), np.uint8), np.array(starts), np.array(owners), np.array(places)
                parts, starts, owners, places, n = [], [], [], [], 0
    if starts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.array(starts), np.array(owners), np.array(places)


def hash_grams(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    """A bucket below ``2**bits`` for the n-gram that starts at each byte."""
    m = len(data) - n + 1
    if m <= 0:
        return np.empty(0, np.uint32)
    h = np.zeros(m, np.uint32)
    for k in range(n):
        h *= np.uint32(0x01000193)
        h += data[k : k + m]
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x9E3779B1)
    h >>= np.uint32(32 - bits)
    return h


def store(df: DataFrame, label: str) -> DataFrame:
    """Write rows to a new folder under the shared checkpoint folder and read them back.

    This cuts the lineage: a lost executor costs a reread, not the work before it.
    """
    path = f"{new_workspace(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
