"""Write web pages to Zstandard-compressed WARC archives, and read such archives.

An archive starts with a skippable frame that holds its dictionary. Every record is a frame of
its own, so a reader can start at any record and a damaged one costs no other.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmend.sources.storage import fresh_folder, written

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = 0xFD2FB528
# An empty skippable frame. Spark's text writer puts it after each record as its line end, and
# readers skip it. So Spark itself writes and commits the archives, to any file system.
RECORD_END = "P*M\x18\0\0\0\0"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
RECORD_SCHEMA = ("archive string, position long, record_id string, record_type string, target_uri string, "
                 "refers_to string, payload_bytes long, payload_digest string, payload binary, error string")

# Bytes of the first records that an archive's dictionary is made from.
SAMPLE_BYTES = 2 << 20
DICTIONARY_BYTES = 32 << 10
READ_STEP = 1 << 15
BATCH_BYTES = 8 << 20


def record(record_id: str, url: str | None, payload: bytes | None, size: int, digest: str,
           refers_to: str | None, date: str) -> bytes:
    """A response, or a revisit if it refers to another record. A revisit has the response's
    HTTP header without its payload. Characters that would break a header are escaped in URLs."""
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or record_id)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (b"" if refers_to else payload or b"")
    headers = [
        ("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", date), ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        *([("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)] if refers_to else []),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few or too small samples to train on
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\n"))


def _compressed(date: str):
    """Page rows to an archive's pieces: the dictionary's frame, then a frame per record."""
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            records = [record(*row, date) for row in zip(*columns)]
            frames, held = [], 0
            if records and packer is None:
                samples = []
                for r in records:
                    held += len(r)
                    samples.append(r)
                    if held > SAMPLE_BYTES:
                        break
                words, held = _dictionary(samples), 0
                packed = zstandard.compress(words.as_bytes(), 19)
                frames.append(struct.pack("<II", DICTIONARY_MAGIC, len(packed)) + packed)
                packer = zstandard.ZstdCompressor(level=3, dict_data=words, write_checksum=True)
            for r in records:
                frames.append(packer.compress(r))
                held += len(frames[-1])
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
                    frames, held = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
    return compress


def write_archives(pages: DataFrame, location: str, id_col: str = "page_id", url: str = "url",
                   html: str = "html", min_revisit_bytes: int = 1000,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per row to new archives in `location`, one archive per task.

    Of the pages with equal payloads of at least `min_revisit_bytes`, the one with the largest id
    is stored and the others revisit it. A null html is an empty payload; a page without a URL
    gets its record id as target. Records are named urn:page:<id>; ids must not be null.
    `date` is the fetch time, which all records share.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url).alias("url"), payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("size"), F.sha1(payload).alias("digest"))
    repeated = written(rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("digest", "kept"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    revisits = F.col("kept") != F.col("id")
    frames = rows.join(repeated, "digest", "left").select(
        name("id").alias("record_id"), "url", F.when(~F.coalesce(revisits, F.lit(False)), F.col("payload")).alias("payload"),
        "size", "digest", F.when(revisits, name("kept")).alias("refers_to")).mapInArrow(
        _compressed(date), "frame binary")
    frames.select(F.col("frame").cast("string")).write.options(
        lineSep=RECORD_END, compression="none", maxRecordsPerFile=0).mode("append").text(location)


def _frames(data: memoryview) -> Iterator[tuple[int, bytes | None, str | None]]:
    """(position, content, error) of each record's frame; reading ends at an unreadable one."""
    reader, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        begin = at
        magic, size = struct.unpack_from("<II", data, at) if at + 8 <= len(data) else (None, 0)
        if magic in SKIPPABLE:
            content = data[at + 8: at + 8 + size]
            at += 8 + size
            if at > len(data):
                yield begin, None, "truncated frame"
            elif magic == DICTIONARY_MAGIC and begin == 0:
                words = bytes(content)
                if words[:4] == struct.pack("<I", FRAME_MAGIC):
                    words = zstandard.decompress(words)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
            continue
        parts, frame = [], reader.decompressobj()
        try:
            while not frame.eof and at < len(data):
                parts.append(frame.decompress(data[at: at + READ_STEP]))
                at = min(at + READ_STEP, len(data))
        except zstandard.ZstdError as error:
            yield begin, None, f"unreadable frame: {error}"
            return
        if not frame.eof:
            yield begin, None, "truncated frame"
            return
        at -= len(frame.unused_data)
        yield begin, b"".join(parts), None


def parse_record(data: bytes) -> dict:
    """Fields of a WARC record; `error` says what is wrong with it, if anything."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *pairs = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in pairs)}
    out = dict(record_id=headers.get("warc-record-id", "").strip("<>") or None,
               record_type=headers.get("warc-type"), target_uri=headers.get("warc-target-uri"),
               refers_to=headers.get("warc-refers-to", "").strip("<>") or None)
    missing = [k for k in REQUIRED if not headers.get(k.lower())]
    if not found or not re.fullmatch(r"WARC/1\.[01]", version):
        return out | {"error": "no WARC header"}
    if missing:
        return out | {"error": f"missing {', '.join(missing)}"}
    length = headers["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"error": f"length {len(rest) - 4}, not {length}"}
    payload, size = rest[:-4], None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", http)
        size = int(stated[1]) if stated else None
    _, _, digest = headers.get("warc-payload-digest", "").partition(":")
    try:
        digest = (digest if len(digest) == 40 else base64.b32decode(digest).hex()).lower()
    except ValueError:
        return out | {"error": "unreadable digest"}
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": size, "payload_digest": digest or None}
    real = hashlib.sha1(payload).hexdigest()
    out |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": real}
    if digest and digest != real:
        out["error"] = "payload doesn't match its digest"
    elif size is not None and size != len(payload):
        out["error"] = f"payload of {len(payload)} bytes, not {size}"
    return out


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                        for n, t in (x.split() for x in RECORD_SCHEMA.split(", "))])
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows, held = [], 0
            for position, data, error in _frames(memoryview(content.as_buffer())):
                fields = {"error": error} if error else parse_record(data)
                rows.append({"archive": path, "position": position} | fields)
                held += len(data or b"")
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """The records of all archives in `location`, one row each.

    A record with a bad header, length or digest has `error` set; a frame that can't be read
    gives one row with an error and ends its archive. Revisits have no payload, but the size and
    digest of the payload they stand for.
    """
    return spark.read.format("binaryFile").load(location).select("path", "content").mapInArrow(
        _records, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    location = f"{fresh_folder(spark, 'archives')}/warc"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), location)
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).cast("long")
    return read_archives(spark, location).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "error")
