"""Remove lines that many documents share.

Lines travel as 128-bit hashes with their document and position. They are range-partitioned by
hash, sorted by document and position, and read as a stream: a line's first row in each
document counts that document, and its very first row is the first occurrence. What comes back
per document is a compressed bitmap of the lines to keep, never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmend.llm.common import SPACE, ascii_lower, lines, packed, unpacked, words
from parcelmend.sources.storage import written

# Each line's occurrences are dealt over this many slices by document, so that a line held by a
# large share of all documents is counted in as many places.
SLICES = 64


def line_key(line: Column) -> Column:
    """What makes two lines equal: white space at the ends and the case of A-Z don't count."""
    return ascii_lower(F.btrim(line, F.lit(SPACE)))


def _identity(row: Column, id_col: str, text: str) -> tuple[Column, Column]:
    return row[id_col].alias("doc"), F.xxhash64(row[text]).alias("version")


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                 min_docs: int = 10, min_chars: int = 1, keep_first: bool = False,
                 long_words: int | None = None) -> DataFrame:
    """(doc, version, n_dropped, keep) of each document that loses lines.

    `keep` lists (block, bits) for the blocks of 64 lines in which a line goes; a set bit keeps
    its line, and blocks not listed keep all. `version` is the text's hash: rows equal in id and
    text count as one document. Lines of `long_words` words or more go from two documents on.
    """
    row = F.col("row")
    keys = packed(docs).select(
        *_identity(row, id_col, text),
        F.posexplode(F.transform(lines(row[text]), line_key)).alias("pos", "key"))
    line, needed = ["h1", "h2"], F.lit(min_docs)
    length = []
    if long_words is not None:
        line, needed = [*line, "long"], F.when(F.col("long"), min(2, min_docs)).otherwise(min_docs)
        length = [(F.size(words(F.col("key"))) >= long_words).alias("long")]
    occurrences = written(keys.where(F.length("key") >= min_chars).select(
        "doc", "version", "pos", F.xxhash64("key").alias("h1"),
        F.xxhash64(F.lit(1), "key").alias("h2"), *length))

    sliced = occurrences.withColumn("slice", F.pmod(F.xxhash64("doc", "version"), F.lit(SLICES)))
    ordered = Window.partitionBy("h1", "h2", "slice").orderBy("doc", "version", "pos")
    here = F.struct("doc", "version")
    stream = sliced.repartitionByRange("h1", "slice").select(
        *line, F.struct("doc", "version", "pos").alias("at"),
        (~F.lag(here).over(ordered).eqNullSafe(here)).cast("long").alias("new_doc"))
    shared = written(
        stream.groupBy(*line).agg(F.sum("new_doc").alias("n_docs"), F.min("at").alias("first"))
        .where(F.col("n_docs") >= needed).select("h1", "h2", "first"))

    dropped = occurrences.join(shared, ["h1", "h2"])
    if keep_first:
        dropped = dropped.where(~F.struct("doc", "version", "pos").eqNullSafe(F.col("first")))
    blocks = dropped.distinct().groupBy("doc", "version", F.expr("pos div 64").cast("int").alias("block")).agg(
        F.expr("bit_or(shiftleft(1L, pos % 64))").alias("gone"))
    return blocks.groupBy("doc", "version").agg(
        F.sum(F.bit_count("gone")).alias("n_dropped"),
        F.collect_list(F.struct("block", F.bitwise_not("gone").alias("bits"))).alias("keep"))


def _dropped_positions(keep: Column) -> Column:
    """Line positions whose bit is clear."""
    return F.flatten(F.transform(keep, lambda b: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(63)),
                 lambda i: F.getbit(b["bits"], i) == 0),
        lambda i: b["block"] * 64 + i)))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                      min_docs: int = 10, min_chars: int = 1, keep_first: bool = False,
                      long_words: int | None = None) -> DataFrame:
    """The documents without lines found in `min_docs` documents or more, or in two or more if
    they have `long_words` words.

    With keep_first, a shared line stays at its first occurrence (smallest id, then position).
    Adds n_lines (before) and n_dropped. A null or empty text is one empty line, which is never
    shared, and comes back as an empty text. Every input row gives one row; columns named like
    an added one are replaced.
    """
    bitmaps = keep_bitmaps(docs, id_col, text, min_docs, min_chars, keep_first, long_words)
    row = F.col("row")
    rows = packed(docs).select("row", *_identity(row, id_col, text)).alias("d")
    joined = rows.join(
        bitmaps.alias("b"),
        F.col("d.doc").eqNullSafe(F.col("b.doc")) & (F.col("d.version") == F.col("b.version")),
        "left").select("row", "keep", "n_dropped", lines(row[text]).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), _dropped_positions(F.col("keep")))
    return unpacked(joined, {
        text: F.when(F.col("keep").isNull(), F.coalesce(row[text], F.lit(""))).otherwise(
            F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n")),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.col("n_dropped"), F.lit(0)).cast("long"),
    }, docs.columns)


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before, lines dropped and the SHA-256 of the text that stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
