import hashlib
import os
import struct

import zstandard
from pyspark.sql import functions as F

from parcelmend.llm import warc


def page_rows():
    long = "<p>" + "é" * 600 + "</p>"
    texts = [None, "", "short", "short", long, long, long, "x" * 1000, "x" * 1000, "x" * 999, "x" * 999,
             "line\r\n\r\nline\0 P*M\x18\0\0\0\0 end", "big " * 50000]
    texts += [f"<html><body>{i} common text of all pages {i * i}</body></html>" * 5 for i in range(60)]
    urls = [None, "http://a b/\r\nX: y", "http://é/"]
    return [(i, urls[i % 3], t) for i, t in enumerate(texts)]


def test_pages_come_back(spark, scratch):
    rows = page_rows()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    warc.write_archives(pages.repartition(3), f"{scratch}/a")
    got = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    assert len(got) == len(rows) and not any(r.error for r in got.values())
    for i, url, text in rows:
        data = (text or "").encode()
        last = max(j for j, _, t in rows if (t or "").encode() == data)
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        if len(data) >= 1000 and last != i:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"urn:page:{last}", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)
    assert got[2].target_uri == "http://é/" and got[1].target_uri == "http://a%20b/%0D%0AX:%20y"


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/a")
    assert warc.read_archives(spark, f"{scratch}/a").collect() == []


def test_archives_of_others_and_damage(spark, scratch):
    """Archives put together by hand: an uncompressed dictionary, none at all, and bad records."""
    good = warc.record("urn:x:1", "http://x/", b"payload", 7, hashlib.sha1(b"payload").hexdigest(), None, "2020-01-01T00:00:00Z")
    words = zstandard.ZstdCompressionDict(b"WARC/1.1\r\nWARC-Type: response" * 3)
    packer = zstandard.ZstdCompressor(dict_data=words)
    dictionary = struct.pack("<II", warc.DICTIONARY_MAGIC, len(words.as_bytes())) + words.as_bytes()
    bad = [good.replace(b"payload\r\n", b"payloaX\r\n"), good[:-6] + b"\r\n\r\n", good.replace(b"WARC-Date", b"Date"), b"none"]
    files = {"a": dictionary + b"".join(map(packer.compress, [good, *bad, good])),
             "b": zstandard.compress(good) + zstandard.compress(good)[:-9], "c": zstandard.compress(good) + b"garbage bytes"}
    for name, data in files.items():
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(data)
    rows = sorted(warc.read_archives(spark, scratch).collect(), key=lambda r: (r.archive, r.position))
    errors = [r.error and r.error.split()[0] for r in rows]
    assert errors == [None, "payload", "length", "missing", "no", None, None, "truncated", None, "unreadable"]
