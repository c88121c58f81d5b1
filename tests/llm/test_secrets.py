import random
import re

from parcelmend.llm.secrets import ACCESS, ASSIGN, HEX, KINDS, secret_spans
from tests.llm.corpora import documents, odd_texts, prose


def base_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer(ACCESS, text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer(HEX, text) if len(m[0]) >= 16])


def made_up_secrets():
    """Credentials of many forms, all invented for this test."""
    rng = random.Random(8)
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    return ([f'password = "{draw(base64, 14)}"', "token: password: abcdefghijkl12", "secret=short",
             'API_KEY": "abc.def-ghi=jkl', "apikey:aaaaaaaaaaaa token=bbbbbbbbbbbb", "AKIA" + draw("ABCD12", 14),
             "XAKIAAKIA" + draw("AB12", 12), draw("0123456789abcdef", 40), "\U0001f600é " + draw("0123456789abcdef", 16)],
            [draw(base64, n) for n in (24, 32, 40, 64) for _ in range(10)])


def test_spans(spark):
    known, unknown = made_up_secrets()
    rng = random.Random(9)
    plain = ["src/main/java/com/example/project2/application/service", "Release-notes-for-version-2-of-the-library",
             "thisIsAVeryLongVariableNameInside1Program", "https://example.org/some/long/path/to/page1/index"] * 10
    texts = odd_texts() + known + [f"{prose(rng, 20)} {x} end" for x in unknown + plain]
    got = {r.doc_id: r for r in secret_spans(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert [tuple(s) for s in got[i].base] == base_spans(t or ""), t
    added = {i: {texts[i][s.start:s.end] for s in r.added} for i, r in got.items()}
    assert all(s.kind == KINDS.index("random") for r in got.values() for s in r.added)
    first = len(odd_texts()) + len(known)
    hits = sum(x in added[first + i] for i, x in enumerate(unknown))
    false = sum(bool(added[first + len(unknown) + i]) for i in range(len(plain)))
    assert hits >= 0.9 * len(unknown) and false == 0


def test_keys_in_one_case(spark):
    # All keys are made up for this test.
    rng = random.Random(10)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(n - 2)) + "9z"
    keys = [draw(lower + digits, 32).upper() for _ in range(20)]
    keys += [f"xk-live-{draw(lower + digits, 30)}" for _ in range(20)]
    keys += [f"XK_{draw(lower + digits, 30)}".upper() for _ in range(20)]
    plain = ["the-10-best-places-to-see-in-the-north", "docs/version2/getting_started/index", "MAX_RETRIES_FOR_STAGE_2_OF_THE_JOB"] * 10
    got = {r.doc_id: r for r in secret_spans(documents(spark, [f"see {x} end" for x in keys + plain])).collect()}
    found = [[(s.start, s.end) for s in got[i].added] == [(4, 4 + len(x))] for i, x in enumerate(keys)]
    assert all(sum(found[i:i + 20]) >= 18 for i in (0, 20, 40))
    assert not any(got[len(keys) + i].added for i in range(len(plain)))


def test_names_are_seldom_reported(spark):
    """Names in mixed case with numbers, among made-up keys."""
    rng = random.Random(11)
    parts = ("user account string length encoded file path book pro generation server request handler utf code list "
             "item event stream buffer index page view model test data base key map set input output").split()
    names = ["MacBookPro16GenerationB", "utf8EncodedStringLength"]
    while len(names) < 400:
        words = [rng.choice(parts).capitalize() for _ in range(rng.randrange(4, 7))]
        words.insert(rng.randrange(1, len(words)), str(rng.randrange(1, 300)))
        names.append("".join(words))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(100)]
    got = {r.doc_id: r for r in secret_spans(documents(spark, [f"see {x} end" for x in names + keys])).collect()}
    assert sum(bool(got[i].added) for i in range(len(names))) <= 0.05 * len(names)
    assert sum(bool(got[len(names) + i].added) for i in range(len(keys))) >= 0.9 * len(keys)


def test_a_text_with_very_many_keys(spark):
    # Made-up keys. Time must grow little faster than their number.
    key = "0123456789abcdef" * 2
    text = f"é {key} " * 32_000
    row = secret_spans(documents(spark, [text])).first()
    assert len(row.base) == 32_000 and not row.added
    assert [tuple(row.base[i]) for i in (0, 31_999)] == [(2, 2, 34), (31_999 * 35 + 2, 2, 31_999 * 35 + 34)]


def test_empty_table(spark):
    assert secret_spans(documents(spark, ["a"]).limit(0)).collect() == []
