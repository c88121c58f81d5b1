"""Pack tokenised documents into training sequences of fixed length.

Best fit, hierarchically: every task packs its own pieces and closes the sequences that are
nearly full. The others come back as items, merged from fewer tasks, until merging no longer
helps or one task could pack what was left. Only lengths travel.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmend.llm.tokens import byte_tokenizer
from parcelmend.sources.storage import written

# Underfull sequences that one task repacks.
OPEN_PER_TASK = 100_000


def _cut(path: str, length: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(path)
        end = np.array([end_id], "<u4").tobytes()
        key = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = []
                for i, text in enumerate(part.column(1).to_pylist()):
                    ids = tokenizer.encode(text or "").astype("<u4").tobytes() + end
                    n = len(ids) // 4
                    cuts = [0, *range(n % length or length, n + 1, length)]
                    rows += [(i, k, a, b - a, ids[4 * a: 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                owner, piece, start, size, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(key, key + len(rows)), pa.int64()),
                    part.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(ids, pa.binary())],
                    names=["key", "id", "piece", "start", "length", "ids"])
                key += len(rows)
    return cut


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2,
                 id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, id, piece, start, length, ids) of each document's tokens and an end mark.

    Documents longer than `length` are cut into pieces of that length, the first being what is
    left over. `ids` holds little-endian unsigned 32-bit numbers. A null text is empty and has
    the end mark alone; repeated rows each have pieces of their own. Keys are unique, but new
    each time the rows are computed.
    """
    return docs.select(F.col(id_col).alias("id"), text).mapInArrow(
        _cut(tokenizer, length, end_id),
        f"key long, id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Each item's bin and offset, and every bin's fill: longest items first, each into the
    fullest bin that has room for it."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    fill: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room for exactly r
    for item, n in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(fill)
            fill.append(0)
        bins[item], offsets[item] = b, fill[b]
        fill[b] += n
        by_room[room - n].append(b)
        rooms |= 1 << (room - n)
    return bins, offsets, fill


def _packed(level: int, capacity: int, nearly: float):
    """(key, length) of a whole partition to (key, bin, offset, fill, open)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not got:
            return
        keys, lengths = (np.concatenate(x) for x in zip(*got))
        bins, offsets, fill = best_fit(lengths, capacity)
        filled = np.array(fill, np.int64)[bins]
        first = (level << 58) + (TaskContext.get().partitionId() << 34)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (keys, bins + first, offsets, filled, filled < nearly * capacity)],
            names=["key", "bin", "offset", "fill", "open"])
    return pack


def pack(items: DataFrame, capacity: int = 1024, nearly: float = 0.995) -> DataFrame:
    """(key, sequence_id, offset) for items (key, length) with lengths from 1 to `capacity`.

    Sequences filled to `nearly` are closed where they arise; the rest are packed again, at most
    OPEN_PER_TASK in a task, for as long as a round lowers their number by a hundredth.
    """
    schema = "key long, bin long, offset long, fill long, open boolean"
    level, tasks, still_open, levels = 0, None, None, []
    while True:
        placed = written(items.select("key", "length").mapInArrow(_packed(level, capacity, nearly), schema))
        levels.append(placed)
        items = placed.where("open AND offset = 0").select(F.col("bin").alias("key"), F.col("fill").alias("length"))
        before, still_open = still_open, items.count()
        if tasks == 1 or not still_open or (before and still_open > 0.99 * before):
            break
        tasks = -(-still_open // OPEN_PER_TASK)
        items = items.repartition(tasks)
        level += 1
    result = levels[0].select("key", "bin", "offset")
    for merged in levels[1:]:
        later = merged.select(F.col("key").alias("bin"), F.col("bin").alias("into"), F.col("offset").alias("shift"))
        result = result.join(later, "bin", "left").select(
            "key", F.coalesce("into", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
    return result.select("key", F.col("bin").alias("sequence_id"), "offset")


def packed_documents(docs: DataFrame, tokenizer: str, length: int = 1024, id_col: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Pieces of all documents with their place: id, piece, start, length, ids, sequence_id, offset."""
    pieces = written(token_pieces(docs, tokenizer, length, id_col=id_col, text=text), "zstd")
    return pieces.join(pack(pieces, length), "key").drop("key")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in sequences of 1024 tokens, with a checksum of ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = written(token_pieces(docs, tokenizer).select(
        "key", F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pieces.join(pack(pieces), "key").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
