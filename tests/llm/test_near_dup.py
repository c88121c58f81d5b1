import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from parcelmend.llm import near_dup
from parcelmend.llm.near_dup import near_duplicates
from tests.llm.corpora import WORD, documents, odd_texts, prose
from tests.test_components import union_find


def plain_sets(texts, size):
    lowered = [re.sub("[A-Z]+", lambda m: m[0].lower(), t or "") for t in texts]
    words = [WORD.findall(t) for t in lowered]
    return [{tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set() for w in words]


def expected(texts, size):
    sets = plain_sets(texts, size)
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = union_find(links)
    return {i: (len(s), root.get(i, i)) for i, s in enumerate(sets)}


def edited(rng, text, share):
    return " ".join(f"new{rng.randrange(9999)}" if rng.random() < share else w for w in text.split(" "))


def corpus():
    """Odd texts, exact copies, light edits, and families that are only linked through one text."""
    rng = random.Random(11)
    texts = odd_texts() + odd_texts()
    texts += ["a b c d e f", "a b c d e", "A b C d e f g"]
    for n, copies, share in ((200, 30, 0.01), (60, 20, 0.03), (300, 40, 0.05), (12, 10, 0.05), (400, 1, 0)):
        base = prose(rng, n, 5000)
        family = [edited(rng, base, share) for _ in range(copies)] + [base] * 3
        rng.shuffle(family)
        texts += family
    return texts


def test_groups_equal_all_pairs(spark):
    texts = corpus()
    docs = documents(spark, texts).repartition(5).withColumn("id", F.lit("x")).withColumn("component", F.lit(1))
    for size in (2, 5):
        got = {r.id: (r.n_shingles, r.component) for r in near_duplicates(docs, shingle_words=size).collect()}
        assert got == expected(texts, size)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "one two three"), (None, "one two three"), (4, "one two three"), (4, "other words here"),
            (9, "other words here"), (7, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.component) for r in got if r.id) == [(4, 4), (4, 4), (7, 7), (9, 4)]
    assert [r.component for r in got if r.id is None] == [None, None]
    assert near_duplicates(documents(spark, ["a"]).limit(0)).collect() == []


def test_links_between_outliers_of_a_large_group(spark):
    """Texts too far from the centre of their group are linked only by edits they share."""
    rng = random.Random(5)
    base = prose(rng, 250, 5000)
    texts = [base] + [edited(rng, base, 0.02) for _ in range(60)]
    far = [edited(rng, base, 0.09) for _ in range(12)]
    texts += far + [edited(rng, text, 0.01) for text in far]
    rng.shuffle(texts)
    wanted = expected(texts, 2)
    assert len({component for _, component in wanted.values()}) > 5
    got = near_duplicates(documents(spark, texts), shingle_words=2).collect()
    assert {r.id: (r.n_shingles, r.component) for r in got} == wanted


def test_outliers_of_a_large_group_are_not_all_compared(spark, monkeypatch):
    """Shortened texts differ from their group's centre alike, and yet each in its own way."""
    rng = random.Random(8)
    base = prose(rng, 150, 5000)
    texts = [edited(rng, base, 0.01) for _ in range(300)]
    texts += [edited(rng, base.rsplit(" ", 35)[0], 0.025) for _ in range(500)]
    compared, confirmed = [], near_dup._confirmed

    def counted(all_texts, pairs, *args):
        compared.append(pairs.count())
        return confirmed(all_texts, pairs, *args)

    monkeypatch.setattr(near_dup, "_confirmed", counted)
    got = {r.id: (r.n_shingles, r.component) for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == expected(texts, 5)
    assert len({component for _, component in got.values()}) > 100
    assert compared[-1] < len(texts) / 4


def test_search_around_a_centre_keeps_every_link(spark):
    """Whatever the centre, similar sets are joined by the pairs found or by their components."""
    rng = random.Random(3)
    for _ in range(3):
        centre = set(range(60))
        sets = [centre ^ set(rng.sample(range(90), rng.randrange(25))) for _ in range(60)]
        sets += [rng.choice(sets) ^ set(rng.sample(range(90), rng.randrange(12))) for _ in range(60)]
        component = {i: 0 if i % 3 == 0 else i for i in range(len(sets))}
        rows = [(0, i, i, False, len(s), sorted(s ^ centre)) for i, s in enumerate(sets)]
        differences = spark.createDataFrame(
            rows, "hub long, member long, whole long, near boolean, n long, differing array<long>")
        components = spark.createDataFrame(list(component.items()), "node long, component long")
        similar = {(a, b) for a, b in combinations(range(len(sets)), 2)
                   if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
        pairs = {(min(r), max(r)) for r in near_dup._left_apart(differences, components, 80).collect()}
        known = list(component.items())
        assert union_find(known + list(similar & pairs)) == union_find(known + list(similar))
        assert len(pairs) < len(list(combinations(sets, 2))) / 2
