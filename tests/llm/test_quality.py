import random

from parcelmend.llm.quality import SYMBOLS, clean_lines
from tests.llm.corpora import WORD, documents, odd_texts, prose
import re


def expected(text):
    words = WORD.findall(text or "")
    runs = {}
    for i in range(len(words) - 7):
        runs.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {p for at in runs.values() if len(at) > 1 for i in at for p in range(i, i + 8)}
    filled = [x for x in (text or "").split("\n") if WORD.search(x)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(SYMBOLS, text or "")),
            len(filled) - len(set(filled)), len(covered), n < 20 or 100 * len(covered) > 30 * n)


def test_figures_equal_a_plain_count(spark):
    texts = odd_texts()
    got = {r.doc_id: r for r in clean_lines(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.base_failed) == expected(text), i


def test_furniture_goes_and_prose_stays(spark):
    rng = random.Random(1)
    body = "\n".join(prose(rng, 40) for _ in range(5))
    menu = "Home | News | Sport | Weather | Contact"
    texts = [body, f"{menu}\n{body}\nAll rights reserved.", "\n".join([menu] * 9 + [prose(rng, 20)]),
             " ".join(f"w{rng.randrange(999)}!!" for _ in range(100))]
    got = {r.doc_id: r for r in clean_lines(documents(spark, texts)).collect()}
    assert [got[i].kept for i in range(4)] == [True, True, False, False]
    assert got[0].text == got[1].text == body
    assert got[1].lost_words == 12


def test_quotations_and_long_items_are_no_menu(spark):
    rng = random.Random(6)
    quoted = " ".join(f"{prose(rng, 3)} « {prose(rng, 2)} »" for _ in range(4))
    listed = " • ".join(prose(rng, 60) for _ in range(4))
    crumbs = "Home » News » Sport » Football"
    got = {r.doc_id: r for r in clean_lines(documents(spark, [quoted + " " + prose(rng, 20), listed, f"{listed}\n{crumbs}"])).collect()}
    assert [(got[i].kept, got[i].lost_words) for i in range(3)] == [(True, 0), (True, 0), (True, 7)]
    assert got[2].text == listed


def test_menus_down_the_page_go_and_lists_of_sentences_stay(spark):
    rng = random.Random(7)
    body = "\n".join(prose(rng, 40) + "." for _ in range(5))
    menu = "\n".join(["Home", "News", "Sport ", "Weather today", "Local 24", "Contact"])
    policy = "The company changed its privacy policy after the ruling."
    short = "Yes.\nNo.\nWhy?\nBecause.\nI see.\nGood."
    four = "One\nTwo\nThree\nFour"
    texts = [f"{menu}\n{body}", f"{body}\n{menu}", f"{body}\n{policy}", f"{body}\n{short}\n{four}",
             f"{body}\nSee our privacy policy\nWe changed our terms of use\n{menu}\n\n{four}"]
    got = {r.doc_id: r for r in clean_lines(documents(spark, texts)).collect()}
    assert [got[i].text for i in range(5)] == [body, body, texts[2], texts[3], f"{body}\n\n{four}"]
    assert all(r.kept for r in got.values())


def test_empty_table_and_clashing_columns(spark):
    assert clean_lines(documents(spark, ["a"]).limit(0)).collect() == []
    docs = documents(spark, [None, "a b"]).selectExpr("*", "'x' AS kept", "'y' AS words", "'z' AS `row`")
    out = clean_lines(docs)
    assert out.columns[:8] == docs.columns
    assert {(r.text, r.words, r.row, r.kept) for r in out.collect()} == {
        (None, "y", "z", False), ("a b", "y", "z", False)}
