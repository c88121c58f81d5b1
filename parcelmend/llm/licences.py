"""Find licence texts and notices in documents.

A text is read as its sequence of letter-and-digit words, whatever its line breaks. Every stretch
that may hold a licence template is compared with it by the Dice coefficient of their word pairs.
Only pairs that some template has are looked at, so a text without such pairs costs one pass.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmend.llm.common import let
from parcelmend.llm.licence_texts import TEXTS

# Usual notices of common licences.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    *TEXTS,
)

STRETCH = "struct<start:int,end:int,score:double,name:string>"


def _pairs_of(template: str) -> list[str]:
    words = re.findall(r"[a-z0-9]+", template.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _hits(text: Column, pairs: set[str]) -> Column:
    """(at, pair) of the neighbouring words that are one of `pairs`, in order."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def placed(ws: Column) -> Column:
        pair = lambda w, i: F.concat(w, F.lit(" "), F.get(ws, i + 1))
        return F.transform(ws, lambda w, i: F.when(
            pair(w, i).isin(sorted(pairs)), F.struct(i.alias("at"), pair(w, i).alias("pair"))))

    return F.filter(let(words, placed), lambda h: h.isNotNull())


def _stretches(hits: Column, name: str, template: list[str], least: float) -> Column:
    """(start, end, score, name) of the stretches like the template, the best where they overlap.

    A stretch starts and ends with a pair of the template. For templates of over 200 pairs, starts
    are up to a hundredth of it apart, and for those of about 50 or more, lengths a twentieth or less.
    """
    size, distinct = len(template), len(set(template))
    share = least / (2 - least)  # of the template's pairs, at least
    needed = math.ceil(distinct * share - 1e-9)
    counts = F.array(*map(F.lit, range(size, needed - 1, -max(1, (size - needed) // 8))))

    def found(own: Column) -> Column:
        at = lambda i: F.get(own, i)["at"]

        def stretch(i: Column, n: Column) -> Column:
            others = at(i + n - 1) - at(i) + 1 - n
            score = lambda same: 2 * same / (others + same + distinct)
            most = F.least(n, F.lit(distinct))
            return F.when(score(most) >= least, F.struct(
                at(i).alias("start"), at(i + n - 1).alias("end"),
                score(F.size(F.array_distinct(F.slice(own["pair"], i + 1, n)))).alias("score"),
                F.lit(name).alias("name")))

        starts = F.filter(
            F.sequence(F.lit(0), F.size(own) - needed, F.lit(max(1, size // 100))),
            lambda i: at(i + needed - 1) - at(i) < size / share)
        best = F.transform(starts, lambda i: F.reduce(
            F.transform(counts, lambda n: stretch(i, n)), F.lit(None).cast(STRETCH),
            lambda a, x: F.when(a.isNull() | (x["score"] > a["score"]), x).otherwise(a)))
        return F.reduce(
            F.filter(best, lambda x: x["score"] >= least),
            F.struct(F.array().cast(f"array<{STRETCH}>").alias("done"), F.lit(None).cast(STRETCH).alias("last")),
            lambda a, x: F.when(a["last"].isNull() | (x["start"] > a["last"]["end"]), F.struct(
                F.when(a["last"].isNull(), a["done"]).otherwise(F.concat(a["done"], F.array(a["last"]))).alias("done"),
                x.alias("last"))).when(x["score"] > a["last"]["score"], F.struct(
                    a["done"].alias("done"), x.alias("last"))).otherwise(a),
            lambda a: F.when(a["last"].isNull(), a["done"]).otherwise(F.concat(a["done"], F.array(a["last"]))))

    own = F.filter(hits, lambda h: h["pair"].isin(sorted(set(template))))
    return let(own, lambda o: F.when(F.size(o) >= needed, found(o)).otherwise(
        F.array().cast(f"array<{STRETCH}>")))


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    templates=TEMPLATES, least: float = 0.8) -> DataFrame:
    """(id, licences) per row: the sorted names of all licences whose text or notice the text holds.

    Where stretches like several templates overlap, the most alike count; ties are all named. A
    null or empty text has none.
    """
    sequences = [(name, _pairs_of(t)) for name, t in templates]
    fewest = min(math.ceil(len(set(s)) * least / (2 - least) - 1e-9) for _, s in sequences)

    def names(hits: Column) -> Column:
        found = F.concat(*[_stretches(hits, name, s, least) for name, s in sequences])
        return let(found, lambda all_: F.transform(F.filter(all_, lambda x: ~F.exists(
            all_, lambda y: (y["score"] > x["score"]) & (y["start"] <= x["end"]) & (x["start"] <= y["end"]))),
            lambda x: x["name"]))

    hits = _hits(F.coalesce(F.col(text), F.lit("")), {p for _, s in sequences for p in s})
    found = let(hits, lambda h: F.when(F.size(h) >= fewest, names(h)).otherwise(F.array().cast("array<string>")))
    return docs.select(F.col(id_col), F.array_sort(F.array_distinct(found)).alias("licences"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named in every document."""
    return licence_notices(spark.read.parquet(f"{folder}/documents.parquet"))
