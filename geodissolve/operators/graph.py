"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodissolve.sources.tables import new_workspace


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Map each node that has a link to the smallest node it can reach: (node, component).

    Alternates two steps. First every node hands its larger neighbours to its smallest one, then
    every node hands its smaller neighbours to the smallest. Components shrink to stars around
    their smallest node in a number of rounds that grows with the logarithm of their size. Only
    links are joined and grouped; no component is gathered in one place. Each round is written to
    the shared checkpoint folder, so a lost executor costs a reread of the last round. Links with
    a null end and links of a node to itself are ignored.
    """
    spark = links.sparkSession
    folder = new_workspace(spark, "components")

    def stored(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    u, v = F.col("u"), F.col("v")
    pairs = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where(u != v)
    edges = stored(pairs.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct())
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select(v.alias("u"), u.alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where(v > u).join(least, "u").select(v.alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        handed = large.join(least, "u").where(v != F.col("m")).select(v.alias("u"), F.col("m").alias("v"))
        edges = stored(handed.union(least.select("u", F.col("m").alias("v"))).distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(u.alias("node"), v.alias("component")).union(
        edges.select(v.alias("node"), v.alias("component")).distinct()
    )
