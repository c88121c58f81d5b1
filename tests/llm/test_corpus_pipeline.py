import random
import time
from collections import Counter

import corpus_pipeline
from tests.llm.corpora import documents, odd_texts, prose


def stages(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, "").cache()
        yield name, before, docs


def test_each_stage_does_its_part(spark):
    rng = random.Random(21)
    body = lambda n=4: "\n".join(prose(rng, 30, 5000) for _ in range(n))
    notice = "this notice stands on very many pages of the site and says nothing new at all."
    copied, many = body(), body()
    texts = odd_texts() + [body() for _ in range(60)] + [f"{body()}\n{notice}" for _ in range(12)]
    texts += [copied] * 3 + [copied + " more"] + [many] * 15 + ["BUY!! NOW!! " * 50]
    docs = documents(spark, texts)
    seen = {}
    for name, before, after in stages(spark, docs):
        if name != "packing":
            assert after.columns == docs.columns
            assert after.where("n_chars != length(text)").isEmpty()
        seen[name] = after.collect()
    clean = {r.doc_id for r in seen["quality rules"]}
    assert set(range(17, len(texts) - 1)) <= clean and len(texts) - 1 not in clean
    lines = Counter(x for r in seen["line dedup"] for x in r.text.split("\n"))
    assert lines[notice] == 1 and all(lines[x] == 1 for x in many.split("\n"))
    kept = Counter(r.text.removesuffix(" more") for r in seen["near-duplicates"])
    assert kept[copied] == 1 and kept[many] == 1
    words = lambda rows: sum(len(r.text.split()) for r in rows)
    assert abs(words(seen["source mixing"]) - 1.5 * words(seen["near-duplicates"])) < 0.05 * words(seen["source mixing"])
    assert sum(r.piece == 0 for r in seen["packing"]) == len(seen["source mixing"])


def test_long_documents_take_linear_time(spark):
    docs = documents(spark, [prose(random.Random(i), 30_000, 10 ** 6) for i in range(16)])
    began = time.monotonic()
    assert corpus_pipeline.clean(spark, docs, "").agg({"n_chars": "sum"}).first()[0] > 10 ** 6
    assert time.monotonic() - began < 60


def test_a_long_passage_stays_once(spark):
    rng = random.Random(22)
    passage, short = prose(rng, 60, 5000), prose(rng, 40, 5000)
    docs = documents(spark, [f"{prose(rng, 90, 5000)}\n{passage}\n{short}" for _ in range(3)])
    got = sorted((r.doc_id, passage in r.text, short in r.text)
                 for r in corpus_pipeline.drop_common_lines(spark, docs, "").collect())
    assert got == [(0, True, True), (1, False, True), (2, False, True)]


def test_empty_table(spark):
    for _, _, after in stages(spark, documents(spark, ["a"]).limit(0)):
        assert after.collect() == []
