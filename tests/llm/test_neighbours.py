import math

import numpy as np
from pyspark.sql import functions as F

from parcelmend.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>"


def exact(rows, k, every):
    usable = {i: np.array(v, float) for i, v in rows
              if v and None not in v and all(map(math.isfinite, v)) and any(v)}
    ids = np.array(sorted(usable))
    points = np.array([usable[i] for i in ids])
    out = {}
    for i in ids[ids % every == 0]:
        d = np.sqrt(((points - usable[i]) ** 2).sum(1))
        out[int(i)] = [(int(ids[j]), d[j]) for j in np.lexsort((ids, d)) if ids[j] != i][:k]
    return out


def found(spark, rows, every=5, **kw):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("id", F.lit("x")).withColumn("class", F.lit(0))
    out = {}
    for r in sorted(neighbours.nearest_neighbours(df, F.col("vec_id") % every == 0, **kw).collect()):
        out.setdefault(r.query_id, []).append((r.id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_small_tables_are_exact(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 60)
    monkeypatch.setattr(neighbours, "CHUNK", 20)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(150, 12)).astype(np.float32).tolist()
    points += [points[3]] * 60 + [[0.0] * 12, None, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11, [float("inf")] * 12]
    rows = list(enumerate(points))
    got, want = found(spark, rows, radius=64), exact(rows, 10, 5)
    assert got.keys() == want.keys()
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
        assert np.allclose([d for _, d in got[q]], [d for _, d in want[q]], rtol=0, atol=1e-12)
    few = rows[:4]
    assert {q: len(n) for q, n in found(spark, few, 1).items()} == {0: 3, 1: 3, 2: 3, 3: 3}
    assert found(spark, rows[:1], 1) == {} == found(spark, [(1, None)], 1)


def test_every_code_within_the_radius_is_found():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 64))
    index = neighbours.CodeIndex(points, *neighbours.learned_rotation(points))
    for code in index.codes[:20]:
        apart = np.bitwise_count(index.codes ^ code).sum(1)
        for radius in (0, 7, 8, 20, 31):
            assert index.within(code, radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_recall(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", "embedding").collect()]
    got, want = found(spark, rows, 50), exact(rows, 10, 50)
    hits = np.mean([len({i for i, _ in got[q]} & {i for i, _ in n}) / len(n) for q, n in want.items()])
    assert hits >= 0.95
