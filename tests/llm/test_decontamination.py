import random
import re

import numpy as np
from pyspark.sql import functions as F

from parcelmend.llm import decontamination
from parcelmend.llm.decontamination import benchmark_passages, without_spans
from parcelmend.llm.fm_index import FmIndex
from tests.llm.corpora import documents, odd_texts, prose


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items, window):
    words, hit, names = plain_words(text), set(), set()
    for name, item in items:
        own = plain_words(item)
        size = min(window, len(own))
        for k in range(len(own) - size + 1) if own else ():
            for i in range(len(words) - size + 1):
                if words[i:i + size] == own[k:k + size]:
                    hit |= set(range(i, i + size))
                    names |= {name} - {None}
    return len(words), hit, sorted(map(str, names))


def tables(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, n, 60)) for i, n in enumerate((40, 25, 12, 10, 9, 2, 1, 40))]
    items += [(7, "Another passage of item seven."), (None, prose(rng, 15, 60)), (8, None), (9, " ... "),
              (10, "É́tude für Elise"), (11, items[0][1])]
    texts = odd_texts() + [prose(rng, 300, 60) for _ in range(10)] + ["É́TUDE  FÜR elise", "É́tude für elise, eh"]
    for _, item in items[:10]:
        cut = (item or "").split(" ")
        texts += [f"{prose(rng, 20)} {' '.join(cut[3:16])}, {prose(rng, 5)}", (item or "").upper().replace(" ", "-\n")]
    return texts, items


def test_passages_equal_a_plain_search(spark, monkeypatch):
    texts, items = tables(spark)
    item_rows = spark.createDataFrame(items, "item_id int, text string")
    docs = documents(spark, texts).withColumn("items", F.lit("x")).repartition(3)
    for shard, block in ((10 ** 6, 10 ** 6), (3000, 300)):
        monkeypatch.setattr(decontamination, "SHARD_BYTES", shard)
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        got = benchmark_passages(docs, item_rows).select(
            "*", without_spans(F.col("text"), F.col("spans")).alias("clean")).collect()
        assert len(got) == len(texts)
        for r in got:
            words, hit, names = expected(texts[r.id], items, 10)
            assert (r.n_words, r["items"]) == (words, names)
            assert {w for s in r.spans for w in range(s.first, s.end)} == hit
            assert all(a.end < b.first for a, b in zip(r.spans, r.spans[1:]))
            left = [w for i, w in enumerate(plain_words(r.text)) if i not in hit]
            assert plain_words(r.clean) == left and (hit or r.clean == r.text)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id int, text string")
    docs = documents(spark, ["one two", None])
    assert [(r.n_words, r.spans, r["items"]) for r in benchmark_passages(docs, nothing).collect()] == [(2, [], []), (0, [], [])]
    assert benchmark_passages(docs.limit(0), nothing).collect() == []


def test_index_equals_a_plain_search():
    rng = np.random.default_rng(1)
    for turn in range(200):
        row = rng.integers(0, rng.integers(2, 7), rng.integers(1, 80))
        if turn % 3 == 0:
            row[: len(row) // 2] = row[len(row) // 2:][: len(row) // 2]
        row[-1] = 0
        index = FmIndex(row)
        for size in (1, 2, 5) if row.max() else ():
            phrases = rng.integers(1, row.max() + 1, (20, size))
            for phrase, low, high in zip(phrases, *index.find(phrases)):
                places = [i for i in range(len(row) - size + 1) if (row[i:i + size] == phrase).all()]
                assert sorted(index.locate(np.arange(low, high)).tolist()) == places
