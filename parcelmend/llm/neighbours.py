"""Nearest neighbours through binary codes.

Vectors become 64-bit codes: a learned rotation spreads their variance evenly over 64 directions,
and each bit says on which side a vector lies. The code's eight bytes are indexed one by one. If
two codes differ in at most r bits, some byte differs in at most r / 8, so looking up the bytes
near the query's finds every code within r. Those candidates are ranked by their real distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmend.sources.storage import written

BITS = 64
# The rotation is learned on this many vectors at most, drawn by a hash of their ids.
SAMPLE = 10_000
# Vectors and queries that one task compares.
BLOCK, CHUNK = 1 << 15, 1 << 12
_DIFFER = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def learned_rotation(sample: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection to 64 directions) by iterative quantisation: principal directions are
    turned until the vectors lie close to the corners of a cube."""
    mean = sample.mean(0)
    _, _, directions = np.linalg.svd(sample - mean, full_matrices=False)
    directions = directions[:BITS].T
    reduced = np.zeros((len(sample), BITS))
    reduced[:, : directions.shape[1]] = (sample - mean) @ directions
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(BITS, BITS)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(reduced @ turn > 0, 1.0, -1.0).T @ reduced)
        turn = (u @ v).T
    return mean, directions @ turn[: directions.shape[1]]


class CodeIndex:
    """Vectors under their codes, found by any byte of the code."""

    def __init__(self, vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray):
        self.vectors, self.mean, self.projection = vectors, mean, projection
        self.codes = self.encode(vectors)
        self.found: dict[tuple[int, int, int], np.ndarray] = {}

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.projection > 0, axis=1)

    def _near_byte(self, place: int, value: int, most: int) -> np.ndarray:
        key = place, value, most
        if key not in self.found:
            self.found[key] = (_DIFFER[value] <= most)[self.codes[:, place]]
        return self.found[key]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all vectors whose code differs from `code` in at most `radius` bits."""
        hit = np.zeros(len(self.codes), bool)
        for place, value in enumerate(code.tolist()):
            hit |= self._near_byte(place, value, radius // 8)
        rows = np.flatnonzero(hit)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1) <= radius]

    def nearest(self, query: np.ndarray, code: np.ndarray, k: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the k nearest within `radius`, or a wider one if that has fewer."""
        rows = self.within(code, radius)
        while len(rows) < min(k, len(self.codes)):
            radius += 8
            rows = self.within(code, radius)
        distance = np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))
        best = np.lexsort((rows, distance))[:k]
        return rows[best], distance[best]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, radius: int = 30,
                       id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the k nearest other rows of each row that `queries` selects.

    Score is the Euclidean distance; ties go to the smaller id. Vectors that are null, zero, or
    hold a null or non-finite number take no part, nor do those of another length than most of
    the sample. Equal vectors are searched once, whatever their number.

    All rows are indexed, in blocks, and every block is searched for every query. With a larger
    radius more of the true neighbours are found, and more candidates are ranked.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          queries.alias("asks")).where(F.col("id").isNotNull() & _usable(F.col("vector")))
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().column(0)
    lengths = np.array([len(v) for v in drawn], int)
    width = int(np.bincount(lengths).argmax()) if len(lengths) else 0
    mean, projection = learned_rotation(np.array([v.as_py() for v in drawn if len(v) == width])) if width else (None, None)
    rows = rows.where(F.size("vector") == width)

    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    classes = written(rows.select("id", "vector", place.alias("place")).where(F.col("place") <= k + 1).groupBy("vector").agg(
        F.min("id").alias("class"), F.collect_list("id").alias("ids")))
    asked = written(rows.where("asks").select("id", "vector").join(classes, "vector").select(
        F.col("id").alias("query_id"), "class"))
    wanted = asked.select("class").distinct()
    blocks, chunks = (max(1, -(-df.count() // size)) for df, size in ((classes, BLOCK), (wanted, CHUNK)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("class"), F.lit(n)).cast("int")
    indexed = classes.select("class", "vector", dealt(blocks).alias("block"), every(chunks).alias("chunk"))
    asking = classes.join(wanted, "class").select(
        F.col("class").alias("asks"), F.col("vector").alias("point"), dealt(chunks).alias("chunk"), every(blocks).alias("block"))

    def search(index: pa.Table, questions: pa.Table) -> pa.Table:
        found = []
        if len(index) and len(questions):
            index = index.sort_by("class")  # so that ties go to the smaller id
            tree, ids = CodeIndex(_matrix(index["vector"]), mean, projection), index["class"].to_numpy()
            points = _matrix(questions["point"])
            for asks, point, code in zip(questions["asks"].to_pylist(), points, tree.encode(points)):
                at, distance = tree.nearest(point, code, k + 1, radius)
                found.append((np.full(len(at), asks), ids[at], distance))
        asks, ids, distance = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
        return pa.table({"asks": pa.array(asks, pa.int64()), "class": pa.array(ids, pa.int64()),
                         "score": pa.array(distance, pa.float64())})

    near = indexed.groupBy("block", "chunk").cogroup(asking.groupBy("block", "chunk")).applyInArrow(
        search, "asks long, class long, score double")
    best = lambda c: F.row_number().over(Window.partitionBy("asks").orderBy("score", c))
    closest = near.withColumn("place", best("class")).where(F.col("place") <= k + 1).join(classes, "class").select(
        "asks", "score", F.explode("ids").alias("id")).withColumn("place", best("id")).where(F.col("place") <= k + 1)
    lists = written(closest.groupBy("asks").agg(F.sort_array(F.collect_list(F.struct("score", "id"))).alias("near")))
    others = F.filter("near", lambda n: n["id"] != F.col("query_id"))
    return asked.join(lists, F.col("class") == F.col("asks")).select(
        "query_id", F.posexplode(F.slice(others, 1, k)).alias("rank", "n")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "n.id", "n.score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all of them."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
