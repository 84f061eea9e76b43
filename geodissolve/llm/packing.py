"""Pack tokenised documents into training sequences, best-two-fit.

A sequence is filled greedily: the longest piece left, then again and again the longest that fits.
Then its smallest piece gives way to two pieces that fit the wider gap more tightly, as long as such a
pair is left. Pieces of equal length are the same to this method, so it is worked out once on the
number of pieces of each length, a table that does not grow with the data, and each filled sequence
stands for as many alike as there are pieces for. Every piece then looks up its own place.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodissolve.llm.common import add_columns, read, ship_package, slices, store
from geodissolve.llm.tokens import WordEncoder, encoder, lists

CAPACITY = 4096
END = 1
# A column name that tables are not expected to have.
_BEFORE = "pieces of this length in earlier tasks"


def cut_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end: int = END, keep_ids: bool = True
) -> DataFrame:
    """Encode each text, add the id ``end``, and cut what is longer than ``capacity`` into pieces.

    The tokenizer is a lower-case one with word ends. Returns (doc_id, piece, start, length, ids_crc32) and,
    with ``keep_ids``, ids. Null and empty texts are the id ``end`` alone.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary of fixed size
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path, lambda: tokenizers.Tokenizer.from_str(shared.value), WordEncoder)
        for batch in batches:
            for part in slices(batch, rows=500):
                rows, parts = [], []
                for doc_id, found in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist()), strict=True):
                    ids = np.append(found, end).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        cut = ids[start : start + capacity]
                        rows.append((doc_id, piece, start, len(cut), zlib.crc32(cut.tobytes())))
                        if keep_ids:
                            parts.append(cut)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                if keep_ids:
                    columns.append(lists(parts, pa.int32()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def fill_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Sequences as (how many alike, {length: pieces of that length}), from the pieces left of each length."""
    left = np.array(counts, np.int64)
    filled = []
    while left.any():
        free = left.copy()
        inside: Counter[int] = Counter()
        gap = capacity

        def take(length: int, n: int, free: np.ndarray = free, inside: Counter[int] = inside) -> int:
            free[length] -= n
            inside[length] += n
            return length * n

        while len(fitting := np.flatnonzero(free[: gap + 1])):
            longest = int(fitting[-1])
            gap -= take(longest, min(int(free[longest]), gap // longest))
        while gap:
            smallest = min(length for length, n in inside.items() if n)
            room = gap + smallest
            lengths = np.flatnonzero(free[:room])
            if not len(lengths):
                break
            other = np.searchsorted(lengths, room - lengths, side="right") - 1
            other -= (other == np.arange(len(lengths))) & (free[lengths] < 2)
            sums = np.where(other >= 0, lengths + lengths[other], 0)
            best = int(sums.argmax())
            if sums[best] <= smallest:
                break
            gap += smallest - int(sums[best])
            take(smallest, -1)
            take(int(lengths[best]), 1)
            take(int(lengths[other[best]]), 1)
        inside = +inside
        alike = min(int(left[length]) // n for length, n in inside.items())
        for length, n in inside.items():
            left[length] -= alike * n
        filled.append((alike, dict(inside)))
    return filled


def _places(filled: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """For each length in each kind of sequence: length, first piece, pieces a sequence, first sequence, offset."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for alike, inside in filled:
        offset = 0
        for length, n in sorted(inside.items(), reverse=True):
            rows.append((length, used[length], n, sequence, offset))
            used[length] += alike * n
            offset += length * n
        sequence += alike
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pieces of each length within the task."""
    task, seen = TaskContext.get().partitionId(), Counter()
    for batch in batches:
        numbers = []
        for length in batch["length"].to_pylist():
            numbers.append(seen[length])
            seen[length] += 1
        yield batch.append_column("task", pa.array([task] * len(numbers), pa.int32())).append_column(
            "number", pa.array(numbers, pa.int64())
        )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    The rows of a sequence lie side by side from offset 0 on and never exceed ``capacity``. Other
    columns stay, except ones called sequence_id, offset, task or number, which are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "task", "number").withColumn("length", F.col("length").cast("long"))
    numbered = T.StructType([*pieces.schema.fields, T.StructField("task", T.IntegerType()), T.StructField("number", T.LongType())])
    ship_package(pieces.sparkSession)
    rows = store(pieces.mapInArrow(_number, numbered), "pieces")
    by_task = rows.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # at most one row for each length
        if length is None or not 0 < length <= capacity:
            raise ValueError(f"a piece has length {length}, not 1 to {capacity}")
        counts[length] = n
    shared = rows.sparkSession.sparkContext.broadcast(_places(fill_sequences(counts, capacity)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    firsts = by_task.select("length", "task", before.alias(_BEFORE))

    def look_up(batch: pa.RecordBatch) -> list[pa.Array]:
        place = shared.value
        length, number = batch["length"].to_numpy(), batch["number"].to_numpy() + batch[_BEFORE].to_numpy()
        at = np.searchsorted((place[:, 0] << 48) | place[:, 1], (length << 48) | number, side="right") - 1
        _, first, n, sequence, offset = place[at].T
        turn, slot = np.divmod(number - first, n)
        return [pa.array(sequence + turn), pa.array(offset + slot * length)]

    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    placed = add_columns(rows.join(firsts, ["length", "task"]), look_up, added)
    return placed.select(*pieces.columns, "sequence_id", "offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place every document in a training sequence of at most 4096 tokens."""
    docs = read(spark, folder, "documents")
    return pack(cut_into_pieces(docs, tokenizer_path or default_tokenizer(), keep_ids=False))
