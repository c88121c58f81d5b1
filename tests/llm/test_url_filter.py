import re

from parcelmend.llm.url_filter import RULES, judged_urls


def plain(url):
    rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(r), r, v) for r, v in RULES for d, _, p in [r.partition("/")]
            if (host == d or host.endswith("." + d)) and path.startswith("/" + p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_parts_and_rules(spark):
    urls = [None, "", "no scheme/x", "http://", "http://ORG", "http://org/", "http://A.Example.org/es/1?x=/en/1",
            "https://example.org/en/123#a", "http://notexample.org/es/", "http://É.COM/de/x\ny", "x://y://com/fr/",
            "http://b.com/fr", "http://b.com?q/fr/", "http://b.net//a//b/", "http://c.net" + "/s" * 500]
    pages = spark.createDataFrame(list(enumerate(urls * 2)), "page_id long, url string").selectExpr(
        "*", "'x' AS segment", "'y' AS verdict")
    rows = judged_urls(pages).collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        host, path, rule, verdict = plain(r.url)
        assert (r.host, r.path, r.rule, r.segment) == (host, path, rule, "x"), r.url
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
    assert judged_urls(pages.limit(0)).collect() == []


def test_templates_learn_from_labels(spark):
    rules = (("shop.net/", "allow"), ("shop.net/ads/a", "block"), ("shop.net/ads/b", "block"), ("shop.net/ads/c", None))
    urls = [f"http://shop.net/ads/{x}{i}" for x in "ab" for i in range(100)]
    urls += [f"http://shop.net/{s}/{i}" for s in ("en", "fr") for i in range(100)]
    hidden = [f"http://shop.net/ads/c{i}" for i in range(20)] + ["http://new.net/ads/1"]
    pages = spark.createDataFrame(list(enumerate(urls + hidden)), "page_id long, url string")
    got = {r.url: r for r in judged_urls(pages, rules=rules).collect()}
    assert {(got[u].template, got[u].verdict) for u in hidden[:-1]} == {("/ads/*", "block")}
    assert got["http://shop.net/en/1"].template == "/*/*" or got["http://shop.net/en/1"].template == "/en/*"
    assert got[hidden[-1]].verdict == "allow"
