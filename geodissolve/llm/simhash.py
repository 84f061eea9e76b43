"""Near-duplicate texts by SimHash, with pigeonring filtering of candidates.

A fingerprint is cut into four segments on a ring. If two fingerprints differ in at most three bits,
then from some segment on, the differences summed over one, two, three and four consecutive segments
stay within proportional budgets: 0, 1, 2 and 3 bits. So candidates must agree in one whole segment
and, but for one bit, in the next: that makes a join key of 32 bits, which stays selective where a
single segment would not. The longer chains are checked as the pairs are joined, before the full
Hamming distance. Only different fingerprints are compared; copies never meet.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodissolve.llm.common import add_columns, read, store
from geodissolve.operators.graph import connected_components

SEED = 42
_SEGMENTS, _WIDTH = 4, 16


def simhash(text: str | None, words_per_shingle: int = 3) -> int:
    """The fingerprint of a text: bit i is set if it is set in over half of its shingles' hashes.

    Words end at ASCII white space; A-Z count as a-z. A text of fewer words is one shingle; a null
    text or one without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(words_per_shingle)), strict=False)) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        rows = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """Add ``bits``, the 64-bit fingerprint as a signed long, to each row; a column of that name is replaced."""

    def column(batch: pa.RecordBatch) -> list[pa.Array]:
        prints = np.array([simhash(t, words_per_shingle) for t in batch["text"].to_pylist()], np.uint64)
        return [pa.array(prints.view(np.int64))]

    return add_columns(docs, column, [T.StructField("bits", T.LongType())])


def _turned(bits: Column, k: int) -> Column:
    """The fingerprint turned on its ring until segment k has the lowest bits."""
    if k == 0:
        return bits
    return F.shiftrightunsigned(bits, _WIDTH * k).bitwiseOR(F.shiftleft(bits, 64 - _WIDTH * k))


def similar_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of values in the column ``bits`` that differ in at most ``distance`` bits.

    ``bits`` must hold each value once. ``distance`` may be 0 to 3. A pair can appear up to four times.
    """
    if not 0 <= distance < _SEGMENTS:
        raise ValueError(f"distance must be 0 to {_SEGMENTS - 1}")
    turns = F.posexplode(F.array(*[_turned(F.col("bits"), k) for k in range(_SEGMENTS)]))
    turned = prints.select("bits", turns.alias("turn", "ring"))
    two_segments = F.col("ring").bitwiseAND(F.lit((1 << 2 * _WIDTH) - 1))
    index = turned.select("turn", two_segments.alias("key"), F.col("bits").alias("b"), F.col("ring").alias("ring_b"))
    # The second segment may differ in one bit: one side looks up the key itself and each of its neighbours.
    flips = F.explode(F.array(F.lit(0).cast("long"), *[F.lit(1 << (_WIDTH + i)).cast("long") for i in range(_WIDTH)]))
    probes = turned.withColumn("flip", flips).select(
        "turn", two_segments.bitwiseXOR(F.col("flip")).alias("key"), F.col("bits").alias("a"), F.col("ring").alias("ring_a")
    )
    differ = F.col("ring_a").bitwiseXOR(F.col("ring_b"))
    three_segments = differ.bitwiseAND(F.lit((1 << 3 * _WIDTH) - 1))
    same = (probes["turn"] == index["turn"]) & (probes["key"] == index["key"]) & (F.col("a") < F.col("b"))
    within = (F.bit_count(three_segments) <= 2) & (F.bit_count(differ) <= distance)
    # Spark takes both sides for as small as the stored fingerprints, so it must be told not to send one to every task.
    return probes.hint("merge").join(index, same & within).select("a", "b")


def groups(docs: DataFrame, distance: int = 3, words_per_shingle: int = 3) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id`` to (doc_id, other columns but text).

    Rows link when their fingerprints differ in at most ``distance`` bits; ``component_id`` is the
    smallest doc_id that links reach, null if none of them has an id. Rows with equal texts, empty
    or null ones too, always share a component. Columns with one of these names are replaced.
    """
    rows = add_fingerprints(docs, words_per_shingle)
    rows = store(rows.drop("text", "fingerprint", "component_id"), "fingerprints")
    first = store(rows.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct")
    pieces = connected_components(similar_pairs(first, distance))
    members = first.join(pieces, first["bits"] == pieces["node"], "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(smallest, "component").select("bits", "component_id")
    return rows.join(named, "bits").withColumn("fingerprint", F.lower(F.lpad(F.hex("bits"), 16, "0"))).drop("bits")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return groups(docs).select("doc_id", "fingerprint", "component_id")
