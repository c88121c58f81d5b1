"""Align the tokens that two tokenizers make of the same texts, and count the pairs that meet.

A first pass aligns all documents and gathers the distinct pairs of overlapping tokens. A minimal
perfect hash function numbers them, so that every task can count into a plain vector; the vectors
are summed in a tree. A second pass aligns the documents again and looks the counts up.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmend.llm.perfect_hash import PerfectHash
from parcelmend.llm.tokens import byte_tokenizer
from parcelmend.sources.storage import written

# Pairs that one function numbers, and that tasks hold with their counts at a time.
PART_PAIRS = 1 << 21
# Counts in a row of a vector, and vectors that are summed at a time.
CHUNK, FAN_IN = 1 << 16, 16
# Documents and bytes of tokens aligned at once, about.
PIECE_DOCS, PIECE_BYTES = 250, 500_000


class PieceTokenizer:
    """A sentencepiece tokenizer with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.token_bytes = {
            i: bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))}


@cache
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer at `path`, loaded once per process."""
    return PieceTokenizer(path)


def _lengths(token_bytes: dict[int, bytes]) -> np.ndarray:
    lengths = np.zeros(max(token_bytes) + 1, np.int64)
    lengths[list(token_bytes)] = [len(b) for b in token_bytes.values()]
    return lengths


def _encoded(a_path: str, b_path: str, lengths: tuple):
    """Batches of (id, text) to (id, a, b, pairs, times), the token ids as numbers of as few bytes as
    they need. The first document of a piece also carries the distinct pairs of the whole piece."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_tokenizer(a_path), piece_tokenizer(b_path)
        kinds = [np.min_scalar_type(len(x)) for x in lengths]
        for batch in batches:
            for at in range(0, len(batch), PIECE_DOCS):
                part = batch.slice(at, PIECE_DOCS)
                texts = [t or "" for t in part.column(1).to_pylist()]
                tokens = []
                for text, b in zip(texts, second.model.encode(texts, num_threads=1)):
                    whole = f" {text}"
                    a, raw = first.encode(whole, special=False), whole.encode()
                    # A byte-level tokenizer changes no byte, so the length tells enough.
                    same = text and lengths[0][a].sum() == len(raw) and b"".join(map(second.token_bytes.__getitem__, b)) == raw
                    tokens.append((a.astype(kinds[0]).tobytes(), np.array(b, kinds[1]).tobytes()) if same else (b"", b""))
                columns = [part.column(0)] + [pa.array(x, pa.binary()) for x in zip(*tokens)]
                aligned = Aligned(pa.RecordBatch.from_arrays(columns, names=["id", "a", "b"]), *lengths)
                found = np.unique(aligned.pairs(len(lengths[1])), return_counts=True)
                columns += [pa.array([x.astype(np.int64).tobytes()] + [None] * (len(part) - 1), pa.binary()) for x in found]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "a", "b", "pairs", "times"])
    return encode


@cache
def _digits(bits: int) -> np.ndarray:
    """The digits of all numbers with so many bits, after zero bytes and before one more."""
    width = len(str(1 << bits))
    return np.array([str(i).encode().rjust(width, b"\0") + b"\0" for i in range(1 << bits)], f"S{width + 1}").view(
        np.uint8).reshape(-1, width + 1)


def _joined_ids(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of packed ids, and where each row's begin and end, without copying rows."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset: column.offset + len(column) + 1]
    ids = np.frombuffer(data, np.uint8)[ends[0]: ends[-1]].view(kind) if data and len(ends) else np.zeros(0, kind)
    return ids.astype(np.int64), (ends - ends[0]).astype(np.int64) // kind.itemsize


class Aligned:
    """The tokens of some documents side by side. Every stretch of text between two token ends is a
    link: the one token of each tokenizer that holds it overlap there, and nowhere else."""

    def __init__(self, batch: pa.RecordBatch, a_lengths: np.ndarray, b_lengths: np.ndarray):
        (self.a, self.docs_a), (self.b, self.docs_b) = (
            _joined_ids(batch.column(k), np.min_scalar_type(len(x))) for k, x in ((1, a_lengths), (2, b_lengths)))
        # Both tokenizers cover each document with the same bytes, so documents stay in step.
        a_ends, b_ends = np.cumsum(a_lengths[self.a]), np.cumsum(b_lengths[self.b])
        size = int(a_ends[-1]) + 1 if len(a_ends) else 1
        in_a, in_b = np.zeros(size, bool), np.zeros(size, bool)
        in_a[a_ends], in_b[b_ends] = True, True
        cuts = np.flatnonzero(in_a | in_b)
        self.ends_a, self.ends_b = in_a[cuts], in_b[cuts]
        self.link_a = np.cumsum(self.ends_a) - self.ends_a
        self.link_b = np.cumsum(self.ends_b) - self.ends_b
        # How many tokens and links there are up to each document.
        closing = np.concatenate([[0], a_ends])[self.docs_a]
        self.docs = np.searchsorted(cuts, closing, "right")
        self.docs[closing == 0] = 0

    def pairs(self, b_size: int) -> np.ndarray:
        """The pair of token ids of every link, as one number."""
        return self.a[self.link_a] * b_size + self.b[self.link_b]

    def per_doc(self, values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.docs])

    def groups(self) -> pa.Array:
        """Each document's groups as text: ids of both tokenizers between two common ends."""
        both = self.ends_a & self.ends_b
        group = np.cumsum(both) - both
        through_a, through_b = self.link_a[both] + 1, self.link_b[both] + 1
        n_a, n = len(self.a), len(self.a) + len(self.b)
        # A group's tokens of the first tokenizer stand before those of the second.
        place_a = np.arange(n_a) + np.concatenate([[0], through_b])[group[self.ends_a]]
        place_b = np.arange(n - n_a) + np.concatenate([through_a, [0]])[group[self.ends_b]]
        ids = np.zeros(n, np.int64)
        ids[place_a], ids[place_b] = self.a, self.b
        mark = np.full(n, ord(","), np.uint8)
        mark[place_a[through_a - 1]], mark[place_b[through_b - 1]] = ord("|"), ord(";")
        ends = self.docs_a + self.docs_b
        mark[ends[1:][np.diff(ends) > 0] - 1] = 0
        digits = _digits(int(ids.max(initial=0)).bit_length())
        text = digits[ids]
        text[:, -1] = mark
        used = np.concatenate([[0], np.cumsum(np.count_nonzero(digits, axis=1)[ids] + (mark > 0))])[ends]
        flat = text.ravel()
        return pa.Array.from_buffers(pa.string(), len(ends) - 1, [
            None, pa.py_buffer(used.astype(np.int32).tobytes()), pa.py_buffer(flat[flat > 0].tobytes())])


def _aligned(batches: Iterator[pa.RecordBatch], lengths: tuple) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    for batch in batches:
        sizes = np.cumsum(np.concatenate([[0], pc.binary_length(batch.column(1)).to_numpy()]))
        at = 0
        while at < len(batch):
            upto = int(np.searchsorted(sizes, sizes[at] + PIECE_BYTES, "right"))
            part = batch.slice(at, max(1, min(upto - 1 - at, PIECE_DOCS)))
            yield part, Aligned(part, *lengths)
            at += len(part)


def _distinct_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(0, np.int64)
    for batch in batches:
        for pairs in batch.column(0).to_pylist():
            seen = np.union1d(seen, np.frombuffer(pairs, np.int64))
            if len(seen) > PART_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(seen)], names=["pair"])
                seen = seen[:0]
    yield pa.RecordBatch.from_arrays([pa.array(seen)], names=["pair"])


def _numbered(table: pa.Table) -> pa.Table:
    """One part's pairs to its hash function, and the pairs in the order of their numbers."""
    pairs = table.column("pair").to_numpy()
    function = PerfectHash(pairs)
    ordered = np.zeros(len(pairs), np.int64)
    ordered[function.index(pairs)] = pairs
    return pa.table({"part": table.column("part").slice(0, 1), "function": [pickle.dumps(function)],
                     "pairs": [ordered.tobytes()]})


def _places(function: PerfectHash, known: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of those pairs that belong to this part, and which these are."""
    place = function.index(pairs)
    own = np.flatnonzero((place >= 0) & (known[place] == pairs))
    return place[own], own


def _counted(part):
    """The pairs of pieces to this task's vector of counts, in rows of CHUNK."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function, known = part.value
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in (0, 1))):
                pairs, times = (np.frombuffer(x, np.int64) for x in row)
                place, own = _places(function, known, pairs)
                total[place] += times[own]
        starts = [at for at in range(0, len(total), CHUNK) if total[at: at + CHUNK].any()]
        yield pa.RecordBatch.from_arrays([
            pa.array([TaskContext.get().partitionId()] * len(starts), pa.int64()), pa.array(starts, pa.int64()),
            pa.array([total[at: at + CHUNK].tobytes() for at in starts], pa.binary())], names=["task", "at", "counts"])
    return counted


def _summed(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c, np.int64) for c in table.column("counts").to_pylist())
    return pa.table({"task": table.column("task").slice(0, 1), "at": table.column("at").slice(0, 1), "counts": [total.tobytes()]})


def _looked_up(part, best, lengths: tuple, last: bool):
    """Adds this part's pairs to n_best and count_sum; the last part also describes the alignment."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function, known, counts = part.value
        for batch, aligned in _aligned(batches, lengths):
            place, own = _places(function, known, aligned.pairs(len(lengths[1])))
            count = np.zeros(len(aligned.link_a), np.int64)
            count[own] = counts[place]
            is_best = (count > 0) & (count == best.value[aligned.b[aligned.link_b]])
            sums = [pa.array(batch.column(k).to_numpy() + aligned.per_doc(v)) for k, v in ((3, is_best), (4, count))]
            if last:
                links = np.ones(len(count), np.int64)
                shape = [np.diff(aligned.docs_a), np.diff(aligned.docs_b),
                         aligned.per_doc(aligned.ends_a & aligned.ends_b), aligned.per_doc(links)]
                columns = [batch.column(0), *map(pa.array, shape), *sums, aligned.groups()]
                names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
            else:
                columns, names = [batch.column(k) for k in range(3)] + sums, batch.schema.names
            yield pa.RecordBatch.from_arrays(columns, names=names)
    return look_up


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers lie over each text; a row per row of `docs`.

    `byte_level` is the file of a byte-level tokenizer, which reads a space and the text, `pieces`
    that of a sentencepiece model, which adds the space itself. Returns id, n_a and n_b (tokens of
    each), n_groups (stretches between ends that both share), n_links (overlapping pairs), n_best
    (links whose pair is linked most often for its piece, in all documents), count_sum (how often
    the pairs of the links are linked in all documents) and `groups`, such as "5,6|7;8|9,10".

    Null and empty texts, and those that a tokenizer changes, have no tokens. Repeated rows count
    each time.
    """
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    id_type = docs.schema[id_col].dataType.simpleString()
    lengths = _lengths(byte_tokenizer(byte_level).token_bytes), _lengths(piece_tokenizer(pieces).token_bytes)
    encoded = written(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(
        _encoded(byte_level, pieces, lengths), f"id {id_type}, a binary, b binary, pairs binary, times binary"))
    of_pieces = encoded.where("pairs IS NOT NULL").select("pairs", "times")

    pairs = written(of_pieces.select("pairs").mapInArrow(_distinct_pairs, "pair long").distinct())
    n_parts = max(1, -(-pairs.count() // PART_PAIRS))
    functions = written(pairs.withColumn("part", F.pmod(F.xxhash64("pair"), F.lit(n_parts))).groupBy("part").applyInArrow(
        _numbered, "part long, function binary, pairs binary"))

    def numbered(part: int) -> tuple[PerfectHash, np.ndarray]:
        row = functions.where(F.col("part") == part).first()
        return (pickle.loads(row.function), np.frombuffer(row.pairs, np.int64)) if row else (PerfectHash(np.zeros(0)), np.zeros(1, np.int64))

    best, totals = np.zeros(len(lengths[1]), np.int64), []
    for part in range(n_parts):
        function, known = numbered(part)
        vectors = written(of_pieces.mapInArrow(_counted(share((function, known))), "task long, at long, counts binary"))
        tasks = vectors.agg(F.max("task")).first()[0] or 0
        while tasks:
            vectors = vectors.withColumn("task", F.expr(f"task div {FAN_IN}")).groupBy("task", "at").applyInArrow(
                _summed, "task long, at long, counts binary")
            tasks //= FAN_IN
        totals.append(written(vectors))
        count = _joined(totals[-1], len(known))
        np.maximum.at(best, known % len(best), count)

    best = share(best)
    out = encoded.select("id", "a", "b", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for part in range(n_parts):
        function, known = numbered(part)
        last = part == n_parts - 1
        out = out.mapInArrow(
            _looked_up(share((function, known, _joined(totals[part], len(known)))), best, lengths, last),
            f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
            if last else f"id {id_type}, a binary, b binary, n_best long, count_sum long")
        if not last:
            out = written(out)
    return out


def _joined(vectors: DataFrame, size: int) -> np.ndarray:
    """One part's counts, at most PART_PAIRS or so."""
    total = np.zeros(size, np.int64)
    for row in vectors.select("at", "counts").collect():
        chunk = np.frombuffer(row.counts, np.int64)
        total[row["at"]: row["at"] + len(chunk)] = chunk
    return total


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """The alignment of a byte-level and a piece tokenizer over every document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    aligned = aligned_tokens(docs, f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    return aligned.select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
