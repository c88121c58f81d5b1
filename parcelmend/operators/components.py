"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmend.sources.storage import written


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    # Written out first: the join below can then split a node with very many neighbours.
    return written(edges.groupBy("a").agg(F.min("b").alias("low")))


def _print(edges: DataFrame) -> tuple[int, int]:
    r = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return r.n, r.x


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of the pairs; the component is its smallest node.

    Two steps take turns until nothing changes. The first ties every node's larger neighbours to
    its smallest one, the second its smaller neighbours and itself. Each pair of steps shortens
    long chains by a factor, so the rounds grow with the logarithm of the longest chain. Pairs
    with a null are ignored. Each step's pairs are written, so plans stay short.
    """
    a, b = F.col(left), F.col(right)
    edges = written(edges.where(a.isNotNull() & b.isNotNull()).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = edges.where("a > b")
    before = _print(edges)
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        low = _lowest_neighbour(both)
        edges = written(both.where("b > a").join(low, "a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = _lowest_neighbour(edges)
        edges = written(edges.join(low, "a").where("b > low").select(
            F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low")).distinct())
        after = _print(edges)
        if after == before:
            break
        before = after
    return nodes.join(edges.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component"))
