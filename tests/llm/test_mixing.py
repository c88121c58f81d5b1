import random

from pyspark.sql import functions as F

from parcelmend.llm import mixing
from tests.llm.corpora import documents, odd_texts, prose


def plain_targets(sizes, weights, total):
    """Share out by weight, stop the full ones, share the excess again."""
    target, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    left = total
    while open_ and left > 1e-9:
        unit = left / sum(weights[s] for s in open_)
        for s in list(open_):
            target[s] += unit * weights[s]
        left = 0.0
        for s in list(open_):
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                open_.remove(s)
    return target


def plain_quotients(shares, seats):
    quota = [0] * len(shares)
    for _ in range(seats):
        best = max(range(len(shares)), key=lambda i: (shares[i] / (2 * quota[i] + 1), -i))
        quota[best] += 1
    return quota


def test_apportionment_equals_highest_quotients(spark):
    rng = random.Random(2)
    cases = [([0.9, 0.05, 0.05], 7), ([1] * 9, 4), ([1] * 9, 5), ([5000] + [1.4] * 300, 3000),
             ([5000] + [1.6] * 300, 3000), ([rng.random() ** 3 for _ in range(200)], 977), ([0, 0], 3)]
    for shares, seats in cases:
        df = spark.createDataFrame([(i, float(x)) for i, x in enumerate(shares)], "k long, share double")
        got = {r.k: r.quota for r in mixing.apportion(df, ["k"], "share", seats).collect()}
        assert [got[i] for i in range(len(shares))] == (plain_quotients(shares, seats) if any(shares) else [0, 0])


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 3000)
    rng = random.Random(4)
    texts = odd_texts() + [prose(rng, rng.randrange(1, 300)) for _ in range(400)]
    names = [None, "a", "b", "é", "z", "Z"]
    sources = [rng.choice(names[:2] * 4 + names) for _ in texts]
    sizes = mixing.document_sizes(documents(spark, texts, sources))
    first, again = (
        {r.id: r for r in mixing.mix(sizes.repartition(n), mixing.cycled_weights(sizes)).collect()}
        for n in (3, 8))
    assert first == again and len(first) == len(texts)
    total = {s: sum(r.size for r in first.values() if r.source == s) for s in names}
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(["Z", "a", "b", "z", "é", None])}
    for s, target in plain_targets(total, weights, 1.5 * sum(total.values())).items():
        rows = [r for r in first.values() if r.source == s]
        assert {r.source_size for r in rows} == {total[s]}
        assert all(abs(r.target - target) < 1e-6 * target for r in rows)
        assert abs(sum(r.taken for r in rows) - target) <= 0.02 * target
    assert all(0 <= r.taken <= 2 * r.size for r in first.values())


def test_sources_of_many_shards_meet_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 10_000)
    sizes = spark.range(150_000).select("id", F.when(F.col("id") % 5 < 3, "hot").otherwise(
        F.concat(F.lit("s"), F.col("id") % 5)).alias("source"), (F.col("id") % 199 + 1).alias("size"))
    weights = {"hot": 5.0, "s3": 2.0, "s4": 0.1}
    rows = mixing.mix(sizes, spark.createDataFrame(list(weights.items()), "source string, weight double"))
    got = {r.source: r for r in rows.groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("source_size").alias("size")).collect()}
    total = {s: r["size"] for s, r in got.items()}
    assert min(total.values()) > 250 * mixing.SHARD_WORDS
    for s, target in plain_targets(total, weights, 1.5 * sum(total.values())).items():
        assert abs(got[s].taken - target) <= 0.01 * target


def test_mixed_documents_hold_the_words_taken(spark):
    docs = documents(spark, [None, "a  b\nc", "d e", "", "f"]).withColumn("words", F.lit(7))
    taken = spark.createDataFrame([(0, 0, 0), (1, 3, 5), (2, 2, 0), (3, 0, 0), (4, 1, 2)],
                                  "id long, size long, taken long")
    out = mixing.mixed_documents(docs, taken)
    assert out.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.n_chars, r.words) for r in out.collect()) == [
        (1, "a  b\n", 5, 7), (1, "a  b\nc", 6, 7), (4, "f", 1, 7), (4, "f", 1, 7)]


def test_empty_table(spark):
    sizes = mixing.document_sizes(documents(spark, ["a"]).limit(0))
    assert mixing.mix(sizes, mixing.cycled_weights(sizes)).collect() == []
