"""Exact search for the largest inner products, in buckets of vectors of about equal length.

Vectors are grouped by length, a few per cent apart, and large groups are dealt into parts, so that one
part fits a task. A small set of the longest vectors gives each query a first lower bound on its k-th
best product. A query needs the parts whose longest vector can still reach that bound, which are the
first ones when parts stand in order of length.

Within a part the bound becomes a local threshold: the cosine that a vector as long as the longest of the
part needs. Where it is low, directions tell little, and only vectors that are too short are left out. Where
it is high, a vector's share in the query's largest coordinate must lie in a narrow interval, which a sorted
index finds. Whatever is left is verified by its whole product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geodissolve.llm.common import read, ship_package, store

# Vectors in a part at most, on average; vectors that give the first bounds; queries compared at once.
PART, SEEDS, _BLOCK = 8192, 1024, 256
# Lengths in one group differ by less than this factor.
STEP = 1.05
# From this local threshold on, coordinates are looked up.
SHARP = 0.7
# Up to this bound, sums of whole numbers are exact in double precision.
_EXACT = 2.0**53
_SLACK = 1e-9
# The square of a longer vector leaves the range of doubles.
_LARGEST = 1e150


def _whole(values: np.ndarray) -> np.ndarray:
    """Whole numbers in double precision as Python integers, for products that doubles can't hold."""
    return np.vectorize(int, otypes=[object])(values) if values.size else values.astype(object)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact products of each query with each vector, all of whole numbers."""
    bound = np.linalg.norm(queries, axis=1).max(initial=0) * np.linalg.norm(vectors, axis=1).max(initial=0)
    return queries @ vectors.T if bound < _EXACT else _whole(queries) @ _whole(vectors).T


class Part:
    """Vectors of about equal length, longest first, with their coordinates in order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -lengths))
        again = (ids[order][1:] == ids[order][:-1]) & (vectors[order][1:] == vectors[order][:-1]).all(axis=1)
        order = order[np.r_[True, ~again][: len(order)]]  # repeated rows count once
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.units = self.vectors / np.where(self.lengths > 0, self.lengths, 1)[:, None]
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _near(self, coordinate: int, low: float, high: float) -> np.ndarray:
        """Places of the vectors whose share in a coordinate lies between two values."""
        if coordinate not in self.sorted:
            order = np.argsort(self.units[:, coordinate], kind="stable")
            self.sorted[coordinate] = order, self.units[order, coordinate]
        order, values = self.sorted[coordinate]
        return order[np.searchsorted(values, low - _SLACK) : np.searchsorted(values, high + _SLACK, side="right")]

    def search(self, ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """(query id, id, product) of the ``k`` best vectors of each query that reach its bound."""
        lengths = np.linalg.norm(queries, axis=1)
        needed = np.divide(bounds, lengths, out=np.where(bounds > 0, np.inf, -np.inf), where=lengths > 0)
        longest = self.lengths[0]
        cosine = needed / longest if longest else np.where(needed > 0, np.inf, -np.inf)
        for q in np.flatnonzero((cosine >= SHARP) & (cosine <= 1 + _SLACK)):
            unit = queries[q] / lengths[q]
            coordinate = int(np.abs(unit).argmax())
            # No vector within this angle of the query is nearer to the axis, or farther from it, by more than the angle.
            angle, axis = np.arccos(min(1.0, cosine[q])), np.arccos(np.clip(unit[coordinate], -1, 1))
            near = self._near(coordinate, np.cos(min(np.pi, axis + angle)), np.cos(max(0.0, axis - angle)))
            yield from self._best(ids[q], bounds[q], near, inner_products(queries[q : q + 1], self.vectors[near])[0], k)
        broad = np.flatnonzero(cosine < SHARP)
        for at in range(0, len(broad), _BLOCK):
            rows = broad[at : at + _BLOCK]
            shortest = needed[rows].min()
            long = np.arange(np.searchsorted(-self.lengths, -shortest * (1 - _SLACK), side="right") if shortest > 0 else len(self.ids))
            for q, found in zip(rows, inner_products(queries[rows], self.vectors[: len(long)]), strict=True):
                yield from self._best(ids[q], bounds[q], long, found, k)

    def _best(self, query: int, bound: float, places: np.ndarray, found: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        kept = np.flatnonzero((found >= bound) & (self.ids[places] != query))
        if len(kept) > k:  # all that reach the k-th best product, ties included
            kept = kept[found[kept] >= np.partition(found[kept], len(kept) - k)[len(kept) - k]]
        best = sorted(zip((-found[kept]).tolist(), self.ids[places[kept]].tolist(), strict=True))[:k]
        for product, vec_id in best:
            yield int(query), vec_id, max(-(2**63), min(2**63 - 1, -int(product)))


def _scaled(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; doubles from 2^53 on are whole already."""
    product = F.transform(vector.cast("array<double>"), lambda x: x * scale)
    return F.transform(product, lambda x: F.when(F.abs(x) < _EXACT, F.floor(x).cast("double")).otherwise(x))


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows with the largest product for each query: (query_id, rank, vec_id, score), from (vec_id, embedding).

    Components count as whole numbers, ``floor(scale * x)``, so products are exact. Ties go to the smaller
    vec_id, and a query never finds itself. Fewer than ``k`` other rows: all of them. Vectors that are null or
    hold a null or a number that is not finite or beyond 1e150, and rows without an id, take no part; zero vectors do.
    Shorter lists count as filled up with zeros, repeated rows count once, and products beyond 64 bits
    are cut to that range.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < _LARGEST))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = usable.select(F.col("vec_id").cast("long"), is_query.alias("is_query"), _scaled(F.col("embedding"), scale).alias("vector"))
    rows = rows.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
    rows = store(rows.withColumn("group", F.when(F.col("length") > 0, F.floor(F.log("length") / float(np.log(STEP))))), "vectors")
    # One row for each step between the shortest and the longest vector that doubles can hold: 30,000 at most.
    groups = rows.groupBy("group").agg(F.count("*").alias("n"), F.max("length").alias("top"), F.max(F.size("vector")).alias("width"))
    groups = sorted(groups.collect(), key=lambda g: -g.top)
    if not groups:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(g.width for g in groups)
    parts = [-(-g.n // PART) for g in groups]
    tops = np.repeat([g.top for g in groups], parts)
    firsts = [(g.group, int(first), n) for g, first, n in zip(groups, np.cumsum([0, *parts]), parts, strict=False)]
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), width - F.size("vector"))))
    seeds = rows.orderBy(F.desc("length"), "vec_id").limit(SEEDS).select("vec_id", "vector").collect()
    seeds = Part(np.array([s.vec_id for s in seeds]), np.array([s.vector for s in seeds], float).reshape(len(seeds), width))

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, width)

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with its k-th best product among the seeds and the number of parts that can reach it."""
        for batch in batches:
            queries, ids = matrix(batch), batch["vec_id"].to_numpy()
            found = np.where(seeds.ids == ids[:, None], -np.inf, inner_products(queries, seeds.vectors).astype(float))
            least = np.partition(found, -k, axis=1)[:, -k] if found.shape[1] >= k else np.full(len(ids), -np.inf)
            least -= np.abs(np.where(np.isfinite(least), least, 0)) * _SLACK
            reach = np.linalg.norm(queries, axis=1)[:, None] * tops
            yield batch.append_column("bound", pa.array(least)).append_column("parts", pa.array((reach >= least[:, None]).sum(axis=1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come part by part, its vectors before its queries."""
        now, part, held = None, None, []
        for batch in batches:
            numbers, asks = batch["part"].to_numpy(), batch["bound"].is_valid().to_numpy(zero_copy_only=False)
            ids, values, bounds = batch["vec_id"].to_numpy(), matrix(batch), batch["bound"].to_numpy(zero_copy_only=False)
            for number in np.unique(numbers):
                if number != now:
                    now, part, held = number, None, []
                given, asked = (numbers == number) & ~asks, (numbers == number) & asks
                if given.any():
                    held.append((ids[given], values[given]))
                if asked.any():
                    part = part or Part(*map(np.concatenate, zip(*held, strict=True)))
                    found = list(zip(*part.search(ids[asked], values[asked], bounds[asked], k), strict=True))
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["query_id", "vec_id", "score"])

    first = F.broadcast(spark.createDataFrame(firsts, "group long, first int, parts int"))
    own = F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts").cast("int")
    dealt = rows.join(first, rows["group"].eqNullSafe(first["group"]))
    index = dealt.select(own.alias("part"), "vec_id", "vector", F.lit(None).cast("double").alias("bound"))
    asked = rows.where("is_query").select("vec_id", "vector").distinct()
    asked = asked.mapInArrow(bound, "vec_id long, vector array<double>, bound double, parts long").where("parts > 0")
    queries = asked.select(F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)).alias("part"), "vec_id", "vector", "bound")
    together = index.union(queries).repartition(len(tops), "part").sortWithinPartitions("part", F.col("bound").isNotNull())
    found = together.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def top_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rows with the largest whole-number product for every hundredth embedding, searched among all rows."""
    return top_products(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
