"""Find stretches of a text that repeat with a fixed period, and keep one period of each.

Texts are cut into blocks at dyadic scales. For every block, a convolution gives the sum of
squared differences to each place in the window that follows; where it is zero, the block occurs
again. The distance between both seeds an extension, word by word, to the whole run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmend.llm.ntt import PRIME, convolved

MIN_LENGTH = 24
MIN_PERIODS = 3
# Blocks at the first and last scale, in words. Longer periods are looked for with blocks of the
# last scale, in windows further on.
FIRST_BLOCK, LAST_BLOCK = 8, 1 << 15
# Bytes of text searched at once, about, and words convolved at once.
PIECE_BYTES, CHUNK_WORDS = 2_000_000, 1 << 16
RUNS = "array<struct<start:long,length:long,period:long>>"


def _occurrences(words: np.ndarray, size: int, block: int, ahead: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, distance) of the blocks before `size` that seem to occur again, from `ahead` to
    less than `ahead + 1` blocks on."""
    # Values so small that no sum of squared differences reaches the prime.
    values = isqrt((PRIME - 1) // block) + 1
    n_blocks = -(-size // block)
    row = np.zeros((n_blocks + ahead + 2) * block)
    used = min(len(words), len(row))
    row[:used] = (words[:used].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(values)
    squares = np.concatenate([[0], np.cumsum(row * row)])
    blocks = row.reshape(-1, block)
    found = []
    step = max(1, CHUNK_WORDS // block)
    for at in range(0, n_blocks, step):
        upto = min(at + step, n_blocks)
        backwards = np.zeros((upto - at, 2 * block))
        backwards[:, :block] = blocks[at:upto, ::-1]
        window = np.concatenate([blocks[at + ahead: upto + ahead], blocks[at + ahead + 1: upto + ahead + 1]], axis=1)
        product = convolved(backwards, window)[:, block - 1: 2 * block - 1]
        own = np.arange(at, upto)[:, None] * block
        other = own + ahead * block + np.arange(block)
        difference = squares[own + block] - squares[own] + squares[other + block] - squares[other] - 2 * product
        # 2 * product is known up to multiples of the prime; the difference itself is smaller.
        zero = np.flatnonzero((difference == 0) | (np.mod(difference, PRIME) == 0))
        found.append((at * block + zero // block * block, ahead * block + zero % block))
    position, distance = (np.concatenate(x) for x in zip(*found))
    inside = (distance > 0) & (position + distance + block <= len(words))
    return position[inside], distance[inside]


def _equal_until(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """The first place from `at` on, in steps of 1 or -1, that differs from the word `distance` on."""
    size = 32
    while True:
        if step > 0:
            a, b = words[at: at + size], words[at + distance: at + distance + size]
            a = a[: len(b)]
        else:
            low = max(0, at + 1 - size)
            a, b = words[low: at + 1][::-1], words[low + distance: at + 1 + distance][::-1]
        different = np.flatnonzero(a != b)
        if len(different):
            return at + step * int(different[0])
        at += step * len(a)
        if len(a) < size:
            return at
        size *= 4


def periodic_runs(words: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a row of texts, by start and period.

    `lengths` are the texts' lengths, longest first. The texts stand one after the other, each
    followed by a word that occurs nowhere else. A run has at least MIN_LENGTH words and
    MIN_PERIODS periods, and can't be extended. Such a run holds a whole block that occurs again a
    period on, at the scale of its period.
    """
    ends = np.cumsum(lengths + 1)
    runs: dict[tuple[int, int], int] = {}
    # Of the runs over each word, the end and period of the one that reaches furthest.
    reach, period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    block, ahead = FIRST_BLOCK, 0
    while True:
        longest = np.searchsorted(-lengths, -max(MIN_LENGTH, MIN_PERIODS * block * ahead), "right")
        if not longest:
            break
        at, distance = _occurrences(words, int(ends[longest - 1]), block, ahead)
        open_ = (reach[at] < at + block + distance) | (distance % period[at] != 0)
        at, distance = at[open_], distance[open_]
        order = np.lexsort((at, distance))
        at, distance = at[order], distance[order]
        # Neighbouring blocks with one distance belong to one stretch.
        head = np.ones(len(at), bool)
        head[1:] = (distance[1:] != distance[:-1]) | (at[1:] != at[:-1] + block)
        for i, d in zip(at[head].tolist(), distance[head].tolist()):
            if reach[i] >= i + block + d and d % period[i] == 0:
                continue
            start, end = _equal_until(words, i, d, -1) + 1, _equal_until(words, i, d, 1) + d
            if end - start >= max(MIN_LENGTH, MIN_PERIODS * d) and (start, end) not in runs:
                runs[start, end] = d
                further = np.flatnonzero(reach[start:end] < end) + start
                reach[further], period[further] = end, d
        if ahead == 0:
            ahead = 1
        elif block < LAST_BLOCK:
            block *= 2
        else:
            ahead += 1
    return sorted((start, end - start, d) for (start, end), d in runs.items())


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        at = 0
        while at < len(texts):
            upto, held = at, 0
            while upto < len(texts) and (upto == at or held + len(texts[upto] or b"") <= PIECE_BYTES):
                held += len(texts[upto] or b"")
                upto += 1
            split = [(t or b"").split() for t in texts[at:upto]]
            order = sorted(range(len(split)), key=lambda i: -len(split[i]))
            numbers: dict[bytes, int] = defaultdict(count(len(split)).__next__)
            row: list[int] = []
            for k, i in enumerate(order):
                row += map(numbers.__getitem__, split[i])
                row.append(k)
            lengths = np.array([len(split[i]) for i in order])
            starts = np.concatenate([[0], np.cumsum(lengths + 1)])
            runs: list[list] = [[] for _ in split]
            found = periodic_runs(np.array(row), lengths)
            owners = np.searchsorted(starts, [r[0] for r in found], "right") - 1
            for (start, length, period), k in zip(found, owners.tolist()):
                runs[order[k]].append({"start": start - int(starts[k]), "length": length, "period": period})
            kept = []
            for words, own in zip(split, runs):
                if own:
                    stays = np.ones(len(words), bool)
                    for r in own:
                        stays[r["start"] + r["period"]: r["start"] + r["length"]] = False
                    words = [words[i] for i in np.flatnonzero(stays)]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, upto - at), pa.array([len(w) for w in split], pa.int64()),
                 pa.array(runs, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["id", "n_words", "runs", "collapsed"])
            at = upto


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_words, runs, collapsed) per row of `docs`.

    Words stand between ASCII white space and are numbered from 0. `runs` lists the stretches
    (start, length, period) in which every word equals the one a period later, by start and period:
    at least 24 words and three periods long, with the smallest period they have, and as long as
    they can be. `collapsed` has the words that no run holds beyond its first period, joined by
    single spaces. A null, empty or blank text has no words. Every row gives one row.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(
        _collapsed, f"id {id_type}, n_words long, runs {RUNS}, collapsed string")


def run_digest(docs: DataFrame) -> DataFrame:
    """Per document of (doc_id, text): its number of runs, the one with the most periods, and
    checksums of all runs and of the collapsed text."""
    def better(best, run):
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    best = F.col("best")
    return collapse_runs(docs).withColumn("best", F.aggregate("runs", none, better)).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
