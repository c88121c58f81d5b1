"""Find passages of benchmark items in training documents.

Every task cuts its documents into shards and builds an FM-index of each. All phrases of the
benchmark are searched for at once, last word first; what occurs is located and merged into
spans to remove. Only the benchmark travels to the tasks, in blocks of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmend.llm.common import let
from parcelmend.llm.fm_index import FmIndex
from parcelmend.sources.storage import written

# Words are runs of letters a-z (A-Z count as these), digits and everything beyond ASCII.
WORD_RUN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
# Bytes of text in a shard's index, about; a longer document is a shard of its own.
SHARD_BYTES = 2_000_000
# Characters of benchmark text that tasks hold at a time.
BLOCK_CHARS = 4_000_000
SPANS = "array<struct<first:long,end:long>>"


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_PLAIN).split()


class Phrases:
    """The distinct windows of some items' words. An item with fewer words is one window."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        found: dict[int, list] = defaultdict(list)
        for item, text in items:
            own = [numbers[w] for w in _words((text or "").encode())]
            if own:
                size = min(window, len(own))
                windows = np.lib.stride_tricks.sliding_window_view(np.array(own), size)
                found[size].append((item, windows))
        self.words = list(numbers)
        # Per length: the windows, and the items of each from `starts` on.
        self.groups = []
        for parts in found.values():
            windows, which = np.unique(np.concatenate([w for _, w in parts]), axis=0, return_inverse=True)
            owners = np.repeat(np.arange(len(parts)), [len(w) for _, w in parts])
            by_window = np.argsort(which, kind="stable")
            starts = np.searchsorted(which[by_window], np.arange(len(windows) + 1))
            names = np.array([item for item, _ in parts] + [None], object)[:-1]
            self.groups.append((windows, starts, names[owners[by_window]]))


def _search(texts: list[bytes | None], phrases: Phrases, spans: list, items: list) -> tuple[list, list, list]:
    """Each text's number of words, spans and items; those found before are merged in."""
    numbers: dict[bytes, int] = defaultdict(count(1).__next__)
    number = numbers.__getitem__
    row, starts = [], [0]
    for text in texts:
        row += map(number, _words(text))
        row.append(0)
        starts.append(len(row))
    starts = np.array(starts)
    index = FmIndex(np.array(row, np.int64))
    known = np.array([numbers.get(w, 0) for w in phrases.words] or [0])
    edges = np.zeros(len(row) + 1, np.int64)
    names = [set(own or ()) for own in items]
    for windows, item_starts, item_names in phrases.groups:
        here = known[windows]
        some = np.flatnonzero((here > 0).all(axis=1))
        low, high = index.find(here[some])
        times = high - low
        which = np.repeat(some, times)
        place = index.locate(np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times))
        np.add.at(edges, place, 1)
        np.add.at(edges, place + windows.shape[1], -1)
        text = np.searchsorted(starts, place, "right") - 1
        for t, w in np.unique(np.stack([text, which]), axis=1).T.tolist():
            names[t].update(item_names[item_starts[w]: item_starts[w + 1]])
    for t, own in enumerate(spans):
        for span in own or ():
            edges[starts[t] + span["first"]] += 1
            edges[starts[t] + span["end"]] -= 1
    hit = np.cumsum(edges) > 0  # never at a separator, so spans end with their text
    turns = np.flatnonzero(np.diff(hit, prepend=False))
    merged: list[list] = [[] for _ in texts]
    owner = np.searchsorted(starts, turns[::2], "right") - 1
    for t, first, end in zip(owner.tolist(), (turns[::2] - starts[owner]).tolist(), (turns[1::2] - starts[owner]).tolist()):
        merged[t].append({"first": first, "end": end})
    return (np.diff(starts) - 1).tolist(), merged, [sorted(own - {None}) for own in names]


def _marked(phrases):
    """Batches of (id, text, n_words, spans, items) with the spans and items of `phrases` added."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            spans, items = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            at = 0
            while at < len(texts):
                upto, held = at, 0
                while upto < len(texts) and (upto == at or held + len(texts[upto] or b"") <= SHARD_BYTES):
                    held += len(texts[upto] or b"")
                    upto += 1
                found = _search(texts[at:upto], phrases.value, spans[at:upto], items[at:upto])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).slice(at, upto - at) for k in (0, 1)]
                    + [pa.array(f, batch.schema.field(k + 2).type) for k, f in enumerate(found)],
                    names=batch.schema.names)
                at = upto
    return mark


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id",
                       text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(id, text, n_words, spans, items) per row of `docs`.

    `spans` are the stretches of words (first, end) that occurrences of any `window` consecutive
    words of an item cover, merged; an item with fewer words counts as a whole. `items` are the ids
    of the items found, as sorted strings. Null, empty and wordless texts have no words and match
    nothing. Rows with equal item ids are one item; the passages of an item without an id are found,
    but not named. Every row of `docs` gives one row; repeated rows are judged alike.
    """
    spark = docs.sparkSession
    wanted = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    size = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_CHARS))
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.lit(None).cast(SPANS).alias("spans"), F.lit(None).cast("array<string>").alias("items"))
    for k in range(blocks):
        phrases = Phrases([(r.item, r.text) for r in wanted.where(block == k).collect()], window)
        found = found.mapInArrow(_marked(spark.sparkContext.broadcast(phrases)),
                                 f"id {id_type}, text string, n_words long, spans {SPANS}, items array<string>")
        if k < blocks - 1:
            found = written(found)
    return found


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words in `spans` and what stands between each of them and the next word."""
    def rest(pieces: Column) -> Column:
        ends = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
        firsts = F.concat(F.transform(spans, lambda s: s["first"]), F.array(F.size(pieces).cast("long")))
        kept = F.zip_with(ends, firsts, lambda a, b: F.slice(pieces, (a + 1).cast("int"), (b - a).cast("int")))
        return F.array_join(F.flatten(kept), "")

    words = F.regexp_extract_all(text, F.lit(WORD_RUN + GAP), F.lit(0))
    return F.concat(F.regexp_extract(text, "^" + GAP, 0), let(words, rest))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return benchmark_passages(docs, items).select(
        F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
