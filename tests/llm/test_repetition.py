import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from parcelmend.llm import repetition
from parcelmend.llm.ntt import PRIME, convolved
from parcelmend.llm.repetition import collapse_runs, run_digest
from tests.llm.corpora import WORD, documents, odd_texts


def plain_runs(words):
    """Every maximal stretch of three periods and 24 words, by comparing all distances."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(24, 3 * period):
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(rng, n):
    words = [f"w{rng.randrange(rng.choice((1, 2, 3, 50, 1000)))}" for _ in range(n)]
    for _ in range(rng.randrange(4) if n else 0):
        start = rng.randrange(n)
        period, end = rng.randint(1, (n - start) // 3 + 1), start + rng.randrange(n - start + 1)
        for i in range(start + period, end):
            words[i] = words[i - period]
    return "\t".join(words)


@pytest.mark.parametrize("last_block", [16, 1 << 15])
def test_runs_equal_a_plain_search(spark, monkeypatch, last_block):
    monkeypatch.setattr(repetition, "LAST_BLOCK", last_block)
    rng = random.Random(4)
    texts = [t for t in odd_texts() if len(t or "") < 20_000]
    texts += [repetitive(rng, rng.choice((0, 1, 23, 24, 25, 60, 200, 500, 2000))) for _ in range(120)]
    # In this process, so that the changed setting holds.
    batch = documents(spark, texts).select("doc_id", "text").toArrow().combine_chunks().to_batches()
    rows = [r for b in repetition._collapsed(iter(batch)) for r in b.to_pylist()]
    assert len(rows) == len(texts)
    for r in rows:
        words = WORD.findall(texts[r["id"]] or "")
        runs = plain_runs(words)
        assert [(x["start"], x["length"], x["period"]) for x in r["runs"]] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_digest(spark):
    rng = random.Random(9)
    texts = [None, "", *[repetitive(rng, 300) for _ in range(40)]]
    for r in run_digest(documents(spark, texts * 2)).collect():
        runs = plain_runs(WORD.findall((texts * 2)[r.doc_id] or ""))
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert r.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_a_very_long_text(spark):
    words = [f"w{i}" for i in range(70_000)] * 4
    row = collapse_runs(documents(spark, [" ".join(words)])).first()
    assert [tuple(r) for r in row.runs] == [(0, 280_000, 70_000)]
    assert row.collapsed == " ".join(words[:70_000])


def test_empty_table(spark):
    assert collapse_runs(documents(spark, ["a"]).limit(0)).collect() == []


def test_convolution_is_exact():
    rng = np.random.default_rng(2)
    for n in (16, 64, 128, 512):
        a, b = rng.integers(0, PRIME, (3, n)), rng.integers(0, PRIME, (3, n))
        got = convolved(a.astype(float), b.astype(float))
        for row in range(3):
            for i in range(0, n, 37):
                assert got[row, i] == sum(int(a[row, j]) * int(b[row, (i - j) % n]) for j in range(n)) % PRIME
