"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before kept and returns documents with the same
columns; the last returns tokens with their place in sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmend.llm import line_dedup, mixing, near_dup, packing, quality
from parcelmend.llm.common import where_true
from parcelmend.sources.storage import written


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns, with n_chars as long as the text now is."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that are short, repetitive or mostly failing lines."""
    return _with_length(where_true(quality.clean_lines(docs), "kept"), docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line that ten or more documents share only where it comes first, and so a passage of
    50 words or more that two share. Documents left without a word go; a text with other lines stays,
    so nothing is lost but repeats."""
    kept = line_dedup.drop_shared_lines(docs, keep_first=True, long_words=50)
    return _with_length(kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates."""
    others = near_dup.near_duplicates(docs).where("id != component").select(F.col("id").alias("doc_id"))
    return docs.join(written(others), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every source's share of words: documents are left out, cut or repeated for it."""
    sizes = written(mixing.document_sizes(docs))
    return mixing.mixed_documents(docs, mixing.mix(sizes, mixing.cycled_weights(sizes)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.packed_documents(docs, tokenizer).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", clean),
    ("line dedup", drop_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` in `sf_dir`; each result is written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
