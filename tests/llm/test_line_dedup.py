import random
from collections import defaultdict

from parcelmend.llm.line_dedup import drop_shared_lines, keep_bitmaps
from tests.llm.corpora import documents, odd_texts, prose

TO_LOWER = {i: i + 32 for i in range(65, 91)}


def key(line):
    return line.strip(" \t\n\x0b\f\r").translate(TO_LOWER)


def expected(texts, min_docs, keep_first):
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for x in (t or "").split("\n"):
            holders[key(x)].add(i)
    out, seen = {}, set()
    for i, t in enumerate(texts):
        kept, lines = [], (t or "").split("\n")
        for x in lines:
            k = key(x)
            drop = k and len(holders[k]) >= min_docs and not (keep_first and k not in seen)
            seen.add(k)
            if not drop:
                kept.append(x)
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def corpus():
    rng = random.Random(3)
    common = [prose(rng, 6) for _ in range(6)]
    texts = odd_texts()
    for i in range(60):
        part = [prose(rng, 5, 30) for _ in range(rng.randrange(1, 150))]
        for c in common[: 1 + i % 6]:
            part.insert(rng.randrange(len(part) + 1), rng.choice([c, c.upper(), f" {c}\t"]))
        texts.append("\n".join(part))
    return texts


def test_equals_a_plain_pass(spark):
    texts = corpus()
    docs = documents(spark, texts).repartition(7)
    for min_docs, first in ((10, False), (10, True), (2, True)):
        got = {r.doc_id: (r.text, r.n_lines, r.n_dropped)
               for r in drop_shared_lines(docs, min_docs=min_docs, keep_first=first).collect()}
        assert got == expected(texts, min_docs, first)


def test_repeated_rows_count_once_and_clashes_are_kept(spark):
    docs = documents(spark, ["shared\nown"]).selectExpr("*", "'k' AS keep", "1 AS pos")
    same = docs.union(docs).union(docs)
    out = drop_shared_lines(same, min_docs=2)
    assert [(r.text, r.keep, r.pos) for r in out.collect()] == [("shared\nown", "k", 1)] * 3
    nulls = same.selectExpr("CAST(null AS BIGINT) AS doc_id", "text").union(
        spark.sql("SELECT 5L, 'SHARED'"))
    assert sorted(r.text for r in drop_shared_lines(nulls, min_docs=2).collect()) == ["", "own", "own", "own"]
    assert drop_shared_lines(docs.limit(0)).collect() == []


def test_bitmaps_hold_only_touched_blocks(spark):
    texts = ["\n".join([f"{d} {i}" for i in range(200)] + ["common"]) for d in range(3)]
    got = keep_bitmaps(documents(spark, texts), min_docs=3).collect()
    assert [(r.n_dropped, [(b.block, b.bits) for b in r.keep]) for r in got] == [
        (1, [(3, ~(1 << 8))])] * 3
