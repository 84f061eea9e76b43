"""Nearest neighbours by largest inner product, with a vantage-point tree per shard.

Vectors are lengthened by one number so that all have equal norm; then the largest inner product is the
smallest distance, and the triangle inequality holds. Every shard of vectors is cut in halves again and
again by the distance to a vantage point. A query searches the leaf it falls into first, and enters
another part only if its distance to the cut, times ``factor``, is below the distance of its k-th best so
far. Factor one is exact; larger factors skip more. Queries meet every shard, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geodissolve.llm.common import read, ship_package, store

SHARD = 8192
LEAF = 512
_BLOCK = 1000


class VantageTree:
    """A tree over the different vectors of a shard, each with its smallest ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, kept: int, norm: float):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order], np.float64)
        _, first, group = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
        by_group = np.argsort(group, kind="stable")
        starts = np.searchsorted(group[by_group], np.arange(len(first) + 1))
        # Of equal vectors only the smallest ids can be among the nearest.
        self.ids = [ids[by_group[a : min(b, a + kept)]] for a, b in zip(starts, starts[1:], strict=False)]
        self.smallest = ids[first]
        self.vectors = vectors[first]
        extra = np.sqrt(np.maximum(norm**2 - (self.vectors**2).sum(axis=1), 0))
        self.points = np.column_stack([self.vectors, extra])
        self.root = self._build(np.arange(len(first)))

    def _build(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF:
            return (rows,)
        middle = self.points[rows].mean(axis=0)
        vantage = self.points[rows[((self.points[rows] - middle) ** 2).sum(axis=1).argmax()]]
        distance = np.sqrt(((self.points[rows] - vantage) ** 2).sum(axis=1))
        order = np.argsort(distance, kind="stable")
        half = len(rows) // 2
        cut = distance[order[half]]
        return vantage, cut, self._build(rows[order[:half]]), self._build(rows[order[half:]])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> Iterator[tuple[int, int, float]]:
        """For each query (query id, id, inner product) of the nearest vectors, the query's own id left out."""
        points = np.column_stack([queries, np.zeros(len(queries))])
        norms = (points**2).sum(axis=1)
        wanted = k + 1  # one may be the query itself
        best = np.full((len(queries), wanted), -np.inf)
        rows = np.full((len(queries), wanted), -1)

        smallest = self.smallest

        def visit(node: tuple, who: np.ndarray) -> None:
            if not len(who):
                return
            if len(node) == 1:
                found = node[0]
                products = np.concatenate([best[who], queries[who] @ self.vectors[found].T], axis=1)
                places = np.concatenate([rows[who], np.broadcast_to(found, (len(who), len(found)))], axis=1)
                top = np.argpartition(-products, wanted - 1, axis=1)[:, :wanted]
                # Of more vectors than are wanted with the product at the bound, those with the smallest ids stay.
                bound = np.take_along_axis(products, top, axis=1).min(axis=1, keepdims=True)
                tied = np.flatnonzero(((products >= bound).sum(axis=1) > wanted) & np.isfinite(bound[:, 0]))
                if len(tied):
                    top[tied] = np.lexsort((smallest[places[tied]], -products[tied]), axis=1)[:, :wanted]
                best[who] = np.take_along_axis(products, top, axis=1)
                rows[who] = np.take_along_axis(places, top, axis=1)
                return
            vantage, cut, near, far = node
            distance = np.sqrt(np.maximum(((points[who] - vantage) ** 2).sum(axis=1), 0))
            inner = distance < cut
            visit(near, who[inner])
            visit(far, who[~inner])
            # All points have the squared norm ``norm2``, so the k-th product gives the k-th distance.
            worst = np.sqrt(np.maximum(norms[who] + self.norm2 - 2 * best[who].min(axis=1), 0))
            open_ = np.abs(distance - cut) * factor <= worst + 1e-9
            visit(far, who[inner & open_])
            visit(near, who[~inner & open_])

        self.norm2 = float((self.points**2).sum(axis=1).max(initial=0))
        visit(self.root, np.arange(len(queries)))
        for q, (query, places) in enumerate(zip(ids.tolist(), rows, strict=True)):
            places = places[places >= 0]
            scores = (self.vectors[places] * queries[q]).sum(axis=1)
            hits = [(-s, i) for s, p in zip(scores.tolist(), places, strict=True) for i in self.ids[p].tolist() if i != query]
            for score, i in sorted(hits)[:k]:
                yield query, i, -score


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, factor: float = 1.0, shard: int = SHARD) -> DataFrame:
    """The ``k`` nearest rows of each query: (query_id, rank, vec_id, score), from (vec_id, embedding).

    Nearness is the inner product in double precision; ties go to the smaller vec_id, and a query
    never finds itself. Fewer than ``k`` other rows: all of them. Vectors that are null, zero or
    not finite, and rows without an id, take no part. Shorter lists count as filled up with zeros;
    exactly repeated rows count once.
    """
    ship_package(vectors.sparkSession)
    cast = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("is_query"))
    rows = store(cast.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).distinct(), "vectors")
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    size, norm, width = rows.agg(F.count("*"), F.max(squares), F.max(F.size("embedding"))).first()
    rows = rows.withColumn("embedding", F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width or 0) - F.size("embedding"))))
    shards = max(1, -(-size // shard))
    norm = float(np.sqrt(norm or 0.0)) * (1 + 1e-12)
    own = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    index = rows.select(own.alias("shard"), F.lit(False).alias("is_query"), "vec_id", "embedding")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    queries = rows.where("is_query").select(every.alias("shard"), "is_query", "vec_id", "embedding")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, tree = None, None
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            kinds = batch["shard"].to_numpy() * 2 + batch["is_query"].to_numpy(zero_copy_only=False)
            ids = batch["vec_id"].to_numpy()
            values = batch["embedding"].flatten().to_numpy().reshape(len(ids), -1)
            for kind in np.unique(kinds):
                these = kinds == kind
                if kind // 2 != now:
                    now, tree, held = kind // 2, None, []
                if kind % 2 == 0:
                    held.append((ids[these], values[these]))
                    continue
                if tree is None:
                    if not held:
                        continue
                    tree = VantageTree(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]), k + 1, norm)
                    held = []
                for at in range(0, int(these.sum()), _BLOCK):
                    part = slice(at, at + _BLOCK)
                    found = list(zip(*tree.search(ids[these][part], values[these][part], k, factor), strict=True))
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["query_id", "vec_id", "score"])

    dealt = index.union(queries).repartition(shards, "shard").sortWithinPartitions("shard", "is_query")
    found = dealt.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest rows of every twentieth embedding, searched among all rows."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
