"""Mix text sources to target weights.

Sources get their share of the words in blocks of equal size by Sainte-Laguë apportionment:
each block goes to the shard with the highest quotient of its target over 1, 3, 5, ... A shard
is a seeded random part of one source, small enough for one task. Its documents stand in seeded
order, and the shard gives its first blocks, going round again if it owes more than it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmend.llm.common import packed, unpacked, words
from parcelmend.sources.storage import written

# Words in a shard, about; a source of any size is split into shards like this.
SHARD_WORDS = 1 << 20
# The smallest positive target per shard is worth this many blocks. All shards of a source may round
# the same way, so this keeps a source of any number of shards within a percent of its target.
BLOCKS_IN_SMALLEST = 100


def capped_targets(sources: DataFrame, total: float, max_repeat: float = 2.0) -> DataFrame:
    """Adds `target` to (source, weight, source_size): `total` shared by weight, none above
    max_repeat times its source's size; what a full source can't take goes to the others.

    The share per weight rises until no further source fills up. Each round is one sum over
    the sources, of which only two numbers reach the driver.
    """
    cap = F.col("source_size") * max_repeat
    level, full = 0.0, -1
    while True:
        r = sources.select((cap <= F.col("weight") * level).alias("full"), cap.alias("cap"),
                           "weight").agg(
            F.count_if("full").alias("n"), F.sum(F.when(F.col("full"), F.col("cap"))).alias("caps"),
            F.sum(F.when(~F.col("full"), F.col("weight"))).alias("weights")).first()
        if r.n == full or not r.weights:
            break
        full, level = r.n, max(level, (total - (r.caps or 0.0)) / r.weights)
    if not r.weights:  # every source is full
        return sources.withColumn("target", cap.cast("double"))
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)).cast("double"))


def apportion(parties: DataFrame, keys: list[str], share: str, seats: int) -> DataFrame:
    """Adds `quota`, whole numbers that add up to `seats`, by Sainte-Laguë's highest quotients.

    Rounding seats * share / total gives each party its seats for one common divisor, some too
    many or too few in all. The highest quotients still open, or the lowest already used, settle
    the difference; only those near the border are listed and sorted. Ties go by key.
    """
    total = parties.agg(F.sum(share)).first()[0] or 0
    if not total or not seats:
        return parties.withColumn("quota", F.lit(0).cast("long"))
    exact = F.col(share) * F.lit(seats / total)
    rounded = written(parties.withColumn("quota", F.floor(exact + 0.5).cast("long")))
    over = (rounded.agg(F.sum("quota")).first()[0] or 0) - seats
    if over == 0:
        return rounded
    # A shift of the divisor that moves `over` seats moves a party's seats by its share of them.
    near = F.ceil(F.lit(2 * abs(over) / total) * F.col(share)).cast("long") + 1
    quota = F.col("quota")
    nth = F.sequence(quota, quota + near) if over < 0 else F.sequence(
        F.greatest(quota - near, F.lit(0)), quota - 1)
    listed = rounded.where((F.col(share) > 0) if over < 0 else (quota > 0)).select(
        *keys, F.col(share).alias("share"), F.explode(nth).alias("nth")).select(
        *keys, (F.col("share") / (2 * F.col("nth") + 1)).alias("quotient"))
    order = [F.desc("quotient"), *map(F.asc, keys)] if over < 0 else [
        F.asc("quotient"), *map(F.desc, keys)]
    moved = listed.orderBy(*order).limit(abs(over)).groupBy(*keys).agg(
        F.count("*").alias("moved"))
    same = [F.col(f"p.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys]
    sign = 1 if over < 0 else -1
    return rounded.alias("p").join(moved.alias("m"), same, "left").select(
        *[F.col(f"p.{c}") for c in parties.columns],
        (F.col("quota") + sign * F.coalesce(F.col("moved"), F.lit(0))).alias("quota"))


def mix(sizes: DataFrame, weights: DataFrame, share_of_total: float = 1.5,
        max_repeat: float = 2.0, seed: int = 0) -> DataFrame:
    """How much of each document the mix takes.

    `sizes` has (id, source, size), `weights` a row (source, weight) per source; a null source is
    a source of its own, one without a weight gives nothing. Adds source_size, target and taken:
    whole documents, repeated where a source must give more than it has, and at most two cut
    documents per shard. No document is taken more than max_repeat times. Rows equal in id and
    size are interchangeable. The same rows, weights and seed give the same mix.
    """
    sizes = sizes.select("id", "source", "size")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s")
    sources = written(totals.join(
        weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left").select(
        "s.source", "source_size", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share_of_total
    targets = written(capped_targets(sources, total, max_repeat))
    shards = F.ceil(F.col("source_size") / SHARD_WORDS)
    summary = targets.agg(F.min(F.when(F.col("target") > 0, F.col("target") / shards)), F.sum("target")).first()
    block = max(1, int((summary[0] or 0) // BLOCKS_IN_SMALLEST))

    rows = sizes.alias("d").join(
        targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "id", "d.source", "size", "source_size", "target",
        F.xxhash64(F.lit(seed), "id").alias("draw"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "id"), F.greatest(shards, F.lit(1))).alias("shard"))
    shard_rows = rows.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"),
        (F.first("target") * F.sum("size") / F.greatest(F.first("source_size"), F.lit(1))).alias("share"))
    quotas = apportion(written(shard_rows), ["source", "shard"], "share", round((summary[1] or 0) / block))

    seeded = Window.partitionBy("d.source", "d.shard").orderBy("draw", "id", "size")
    before = F.sum("size").over(seeded.rowsBetween(Window.unboundedPreceding, -1))
    owed = F.least(F.col("quota") * block, F.floor(F.col("shard_size") * max_repeat))
    laid = rows.alias("d").join(
        quotas.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source"))
        & (F.col("d.shard") == F.col("q.shard"))).select(
        "id", "d.source", "size", "source_size", "target", "shard_size", owed.alias("owed"),
        F.coalesce(before, F.lit(0)).alias("before"))
    full_rounds = F.when(F.col("shard_size") > 0, F.expr("owed div shard_size")).otherwise(0)
    rest = F.col("owed") - full_rounds * F.col("shard_size")
    return laid.select(
        "id", "source", "size", "source_size", "target",
        (full_rounds * F.col("size")
         + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))).cast("long").alias("taken"))


def cycled_weights(sizes: DataFrame, cycle: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Weights for the sources in code-point order, null last, going round the cycle.

    Numbering needs the sources in one place; there is one row for each.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sizes.groupBy("source").agg(F.lit(1).alias("one")).select(
        "source", F.get(F.array(*[F.lit(float(w)) for w in cycle]), place % len(cycle)).alias("weight"))


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                   source: str = "source") -> DataFrame:
    """(id, source, size in words) of each document; a null text has no words."""
    return docs.select(F.col(id_col).alias("id"), F.col(source).alias("source"),
                       F.size(words(F.col(text))).cast("long").alias("size"))


def mixed_documents(docs: DataFrame, taken: DataFrame, id_col: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """The documents of a mix: a row for every whole use, and one with the first words of a
    document that is used in part. Documents that the mix leaves out, or that hold no word, go.
    `taken` has (id, size, taken); rows with equal ids are used alike. `n_chars`, if there is one,
    follows the text.
    """
    uses = taken.where("taken > 0").dropDuplicates(["id"]).select(
        "id", F.explode(F.expr(
            "concat(array_repeat(size, int(taken div size)),"
            " if(taken % size > 0, array(taken % size), array()))")).alias("words"), "size")
    row = F.col("row")
    spaced = F.regexp_extract_all(row[text], F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), 0)
    first_words = F.array_join(F.slice(spaced, F.lit(1), F.col("words").cast("int")), "")
    cut = packed(docs).withColumn("key", row[id_col]).join(
        uses, F.col("key").eqNullSafe(F.col("id"))).select(
        "row", F.when(F.col("words") == F.col("size"), row[text]).otherwise(first_words).alias("used"))
    replaced = {text: F.col("used")}
    if "n_chars" in docs.columns:
        replaced["n_chars"] = F.length("used").cast(docs.schema["n_chars"].dataType)
    return unpacked(cut, replaced, docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: 150% of their words, weights 5, 2 and 1 in turn."""
    sizes = written(document_sizes(spark.read.parquet(f"{folder}/documents.parquet")))
    return mix(sizes, cycled_weights(sizes)).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")
