"""Groups of near-duplicate texts by MinHash.

Each text's set of word shingles is hashed once and dealt into bins; the lowest hash of each
bin is the signature (one-permutation hashing). An empty bin borrows from a bin drawn at random
for it, the same in every text (optimal densification). Texts that agree on a whole band of
bins meet in a bucket. In a bucket only stars are drawn, from a hub to the others, and every
candidate is confirmed on the full sets. What stars leave apart in large buckets can only be
linked by differing from the group's centre in the same shingles; such pairs are found by joining
on the rarest of these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmend.llm.shingles import mixed, shingle_sets
from parcelmend.operators.components import connected_components
from parcelmend.sources.storage import written

BINS = 256
# 42 bands of 6 bins: two sets with a similarity of 0.8 share no bucket three times in a million.
BANDS, ROWS = 42, 6
# Members compared with one copy of their hub's text.
STAR_SLICE = 256
# A bucket with at most one member more than this compares all that are still apart. What is apart
# in a larger one is joined through the shingles in which its members differ from the group's centre.
HUBS = 9
# Texts that stand for the centre of a group. Each lacks some shingles that most of the group has.
CENTRAL_TEXTS = 5


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BINS hashes per set; sets must not be empty."""
    edges = (np.arange(BINS, dtype=np.uint64) << np.uint64(56))
    sig = np.zeros((len(sets), BINS), np.uint64)
    full = np.zeros((len(sets), BINS), bool)
    for i, s in enumerate(sets):  # sorted, so that a bin's lowest hash is its first
        at = np.minimum(np.searchsorted(s, edges), len(s) - 1)
        sig[i] = s[at]
        full[i] = (s[at] >> np.uint64(56)) == np.arange(BINS, dtype=np.uint64)
    row, column = np.nonzero(~full)
    turn = 0
    while len(row):
        drawn = (mixed((column.astype(np.uint64) << np.uint64(32)) + np.uint64(turn)) >> np.uint64(56)).astype(int)
        found = full[row, drawn]
        sig[row[found], column[found]] = sig[row[found], drawn[found]]
        row, column = row[~found], column[~found]
        turn += 1
    return sig


def _band_keys(sig: np.ndarray) -> np.ndarray:
    bands = sig[:, : BANDS * ROWS].reshape(len(sig), BANDS, ROWS)
    keys = mixed(np.arange(BANDS, dtype=np.uint64) + np.uint64(1)) + bands[:, :, 0]
    for k in range(1, ROWS):
        keys = mixed(keys) + bands[:, :, k]
    return mixed(keys).view(np.int64)


def _sketch(size: int):
    """Batches of (id, text) to (id, n_shingles, set1, set2, bands)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for at in range(0, len(texts), 1000):
                sets = list(shingle_sets(texts[at: at + 1000], size))
                some = [s for s in sets if len(s)]
                bands = np.zeros((len(sets), BANDS), np.int64)
                if some:
                    bands[[len(s) > 0 for s in sets]] = _band_keys(signatures(some))
                whole = np.array([[mixed(s).sum(), mixed(s ^ np.uint64(77)).sum()] for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(whole[:, 0]), pa.array(whole[:, 1]),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS),
                                             pa.array(bands.ravel()))],
                    names=["id", "n_shingles", "set1", "set2", "bands"])
    return sketch


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _confirm(size: int, percent: int):
    """Rows sorted by hub, slice and role to the confirmed pairs; a hub's text comes first."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        star, hubs = None, []
        for batch in batches:
            hub, part, member, text = (batch.column(i) for i in range(4))
            hub, part, member = hub.to_pylist(), part.to_pylist(), member.to_pylist()
            linked = []
            for i, own in enumerate(shingle_sets(text.cast(pa.binary()).to_pylist(), size)):
                if star != (hub[i], part[i]):
                    star, hubs = (hub[i], part[i]), []
                if member[i] is None:
                    hubs.append(own)
                    continue
                if any(_similar(own, other, percent) for other in hubs):
                    linked.append((hub[i], member[i]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in linked], pa.int64()) for k in (0, 1)], names=["hub", "member"])
    return confirm


def _differences(size: int, percent: int):
    """Rows as for `_confirm` to (hub, member, whole, near, n, differing), with a hub's central texts first.

    `whole` tells a member's texts apart, `near` says whether the text is similar to a central one,
    n is the size of its set. The centre is what most central texts have; `differing` are the
    shingles that only one of the set and the centre has.
    """
    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        star, central, centre = None, [], None
        for batch in batches:
            hub, part, member, text = (batch.column(i) for i in range(4))
            hub, part, member = hub.to_pylist(), part.to_pylist(), member.to_pylist()
            rows, differing = [], [np.zeros(0, np.uint64)]
            for i, own in enumerate(shingle_sets(text.cast(pa.binary()).to_pylist(), size)):
                if star != (hub[i], part[i]):
                    star, central, centre = (hub[i], part[i]), [], None
                if not len(own):
                    continue
                if member[i] is None:
                    central.append(own)
                    continue
                if centre is None:
                    shingles, having = np.unique(np.concatenate(central), return_counts=True)
                    centre = shingles[2 * having > len(central)]
                near = any(_similar(own, other, percent) for other in central)
                rows.append((hub[i], member[i], mixed(own).sum().view(np.int64), near, len(own)))
                differing.append(np.setxor1d(own, centre, assume_unique=True))
            ends = np.cumsum([len(d) for d in differing]).astype(np.int32)
            types = pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([r[k] for r in rows], t) for k, t in enumerate(types)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(differing).view(np.int64)))],
                names=["hub", "member", "whole", "near", "n", "differing"])
    return differences


def _beside_hubs(texts: DataFrame, stars: DataFrame, central: DataFrame | None = None) -> DataFrame:
    """The texts of `stars` (hub, member), each hub's before its members'. `texts` has (id, text).
    A hub is a text's id, or a name for the texts that `central` (hub, id) lists.

    Only members travel with their texts. A hub's text goes along once per slice of its star,
    so a hub with very many members is spread over tasks.
    """
    sizes = stars.groupBy("hub").agg(F.ceil(F.count("*") / STAR_SLICE).alias("slices"))
    dealt = stars.join(written(sizes), "hub").select(
        "hub", F.pmod(F.xxhash64("member"), F.col("slices")).alias("slice"), "member")
    first = dealt.select("hub", "slice").distinct()
    first = first.withColumn("id", F.col("hub")) if central is None else first.join(central, "hub")
    needed = dealt.select("hub", "slice", "member", F.col("member").alias("id")).union(
        first.select("hub", "slice", F.lit(None).cast("long"), "id"))
    rows = needed.join(texts, "id").select("hub", "slice", "member", "text")
    return rows.repartition("hub", "slice").sortWithinPartitions("hub", "slice", F.asc_nulls_first("member"))


def _confirmed(texts: DataFrame, stars: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of `stars` (hub, member) that are similar enough."""
    return _beside_hubs(texts, stars).mapInArrow(_confirm(size, percent), "hub long, member long")


def _around_centres(ranked: DataFrame, components: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(hub, member, component) of large buckets whose members aren't all connected, and (hub, id).

    A bucket's hub is its main component, the one with most of its members, so all buckets of a
    large group have the same one. `id` are its central texts: a few members that meet most others.
    """
    placed = ranked.where(F.col("met") > HUBS + 1).join(components.withColumnRenamed("node", "id"), "id")
    central = placed.groupBy(F.col("component").alias("hub"), F.pmod(F.xxhash64("id"), F.lit(CENTRAL_TEXTS))).agg(
        F.max_by("id", F.struct("weight", "id")).alias("id")).select("hub", "id")
    mixed_buckets = placed.groupBy("bucket", "component").count().groupBy("bucket").agg(
        F.max_by("component", F.struct("count", "component")).alias("hub"), F.count("*").alias("parts")
    ).where("parts > 1")
    stars = written(placed.join(written(mixed_buckets.select("bucket", "hub")), "bucket").select(
        "hub", F.col("id").alias("member")).distinct())
    return stars, written(central)


def _left_apart(differences: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs (hub, member) that may be similar, among the unconnected members of large buckets.

    Two sets differ in as many shingles as both differ from the centre in, less twice those in
    which they do so alike. So they are similar if the sum of their `excess`, which grows with the
    distance from the centre, is at most `worth` times the number of differences they share.
    """
    worth = 2 * (100 + percent)
    main = components.select(F.col("node").alias("hub"), F.col("component").alias("main"))
    placed = differences.join(components.withColumnRenamed("node", "member"), "member").join(main, "hub").select(
        "hub", "member", "whole", "component", (F.col("component") != F.col("main")).alias("apart"),
        ((100 + percent) * F.size("differing") - (100 - percent) * F.col("n")).alias("excess"), "differing")
    placed = written(placed.join(written(placed.where("apart").select("hub").distinct()), "hub", "left_semi"))

    # Sets so close to the centre that they needn't share differences are all similar to the closest.
    closest = written(placed.groupBy("hub").agg(
        F.min_by(F.struct("member", "component", "excess"), F.struct("excess", "member")).alias("closest")))
    close = placed.join(closest, "hub").where(
        "component != closest.component AND excess + closest.excess <= 0").select(F.col("closest.member").alias("hub"), "member")

    # The others must share some of their differences, which come with the rarest first.
    text = ["hub", "member", "whole", "component", "apart", "excess"]
    each = placed.select(*text, F.explode("differing").alias("shingle"))
    shared = written(each.groupBy("hub", "shingle").agg(
        F.count("*").alias("having"), F.bool_or("apart").alias("sought")).where("having > 1 AND sought"))
    sharing = written(each.join(shared, ["hub", "shingle"]).groupBy(text).agg(
        F.sort_array(F.collect_list(F.struct("having", "shingle"))).alias("rarest")).select(
        *text, F.size("rarest").alias("n"), F.col("rarest.shingle").alias("rarest")))

    # The least excess of the sets that share enough if they share all they can: it says how many
    # differences a set must share with any, and so how many of its rarest have one of them.
    level = F.floor(F.col("excess") / worth).alias("level")
    levels = sharing.select("hub", F.floor(F.col("n") - F.col("excess") / worth).alias("level"), "excess", "apart").union(
        sharing.select("hub", level, F.lit(None), F.lit(None))).groupBy("hub", "level").agg(
        F.min("excess").alias("any"), F.min(F.when(F.col("apart"), F.col("excess"))).alias("of_apart"))
    upwards = Window.partitionBy("hub").orderBy(F.desc("level"))
    least = written(levels.select("hub", "level", F.min("any").over(upwards).alias("any"),
                                  F.min("of_apart").over(upwards).alias("of_apart")))
    needed = F.ceil((F.col("excess") + F.when(F.col("apart"), F.col("any")).otherwise(F.col("of_apart"))) / worth)
    needed = F.when(needed < 1, 1).otherwise(needed).cast("int")  # null if none share enough
    first = written(sharing.withColumn("level", level).join(least, ["hub", "level"]).withColumn("needed", needed)
                    .where("n >= needed").select(
        "hub", "member", "component", "apart", "excess", "n",
        F.posexplode(F.slice("rarest", F.lit(1), F.col("n") - F.col("needed") + 1)).alias("before", "shingle")))
    other = first.where("apart").select(
        "hub", "shingle", *[F.col(c).alias(f"other_{c}") for c in ("member", "component", "excess", "n", "before")])
    both = F.col("excess") + F.col("other_excess")
    enough = worth * F.least(F.col("n") - F.col("before"), F.col("other_n") - F.col("other_before")) >= both
    return other.join(first, ["hub", "shingle"]).where(
        (F.col("component") != F.col("other_component")) & (both > 0) & enough
        & (~F.col("apart") | (F.col("other_member") < F.col("member")))
    ).select(F.col("other_member").alias("hub"), "member").union(close).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component) per row of `docs`, ids being long.

    Two texts are linked if they share at least `percent` of their distinct shingles; the
    component is the smallest id that links lead to. Texts without words are linked with
    nothing, nor are rows without an id. Rows with equal ids are one document, linked if any of
    its texts is.

    Texts with equal sets are first reduced to the one with the smallest id. Each text is compared
    with the hub that meets most others. In small buckets, two rounds of stars follow between texts
    still unconnected. In larger buckets these are compared with their group's central texts, then
    with those that differ from the centre alike. So every similar pair that shares a bucket ends up
    in one component.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = written(source.mapInArrow(
        _sketch(shingle_words), "id long, n_shingles long, set1 long, set2 long, bands array<long>"))
    sets = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    classes = written(sets.groupBy("set1", "set2").agg(F.min("id").alias("first")))

    met = F.count("*").over(Window.partitionBy("bucket"))
    buckets = written(
        sets.join(classes.select("set1", "set2", F.col("first").alias("id")), ["set1", "set2", "id"], "left_semi")
        .select("id", F.explode("bands").alias("bucket")).distinct()
        .withColumn("met", met).where("met > 1"))
    weight = buckets.groupBy("id").agg(F.sum("met").alias("weight"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("weight"), "id"))
    ranked = written(buckets.join(weight, "id").select("bucket", "id", "met", "weight", place.alias("place")))

    # Only texts that meet others are compared; the rest needn't travel again.
    texts = written(source.join(written(ranked.select("id").distinct()), "id", "left_semi"))
    components = written(ranked.select(F.col("id").alias("node"), F.col("id").alias("component")).distinct())
    tested = None

    def joined(found: DataFrame) -> None:
        """Join the components of similar texts."""
        nonlocal components
        of = components.alias("h"), components.alias("m")
        bridges = written(found.join(of[0], F.col("hub") == F.col("h.node")).join(
            of[1], F.col("member") == F.col("m.node")).where("h.component != m.component").select(
            F.col("h.component").alias("a"), F.col("m.component").alias("b")).distinct())
        if bridges.isEmpty():
            return
        moved = written(connected_components(bridges, "a", "b").select(
            F.col("node").alias("component"), F.col("component").alias("into")))
        components = written(components.join(moved, "component", "left").select(
            "node", F.coalesce("into", "component").alias("component")))

    def linked(pairs: DataFrame) -> None:
        """Test the pairs that weren't tested before, and join the components of similar ones."""
        nonlocal tested
        if tested is not None:
            pairs = pairs.join(tested, ["hub", "member"], "left_anti")
        pairs = written(pairs)
        if pairs.isEmpty():
            return
        tested = pairs if tested is None else tested.union(pairs)
        joined(written(_confirmed(texts, pairs, shingle_words, percent)))

    # Of all hubs that a text meets, the one that meets most others is likely the group's centre.
    first = ranked.where("place = 1").select("bucket", F.col("id").alias("hub"), F.col("weight").alias("hub_weight"))
    linked(ranked.where("place > 1").join(first, "bucket").groupBy(F.col("id").alias("member")).agg(
        F.max_by("hub", F.struct("hub_weight", "hub")).alias("hub")).select("hub", "member"))
    # Small buckets: three hubs, then the others, meet all members that are still apart.
    small = ranked.where(F.col("met") <= HUBS + 1)
    for done, upto in ((0, HUBS // 3), (HUBS // 3, HUBS)):
        placed = small.where(F.col("met") > done + 1).join(components.withColumnRenamed("node", "id"), "id")
        hubs = placed.where(F.col("place").between(done + 1, upto)).select(
            "bucket", F.col("id").alias("hub"), F.col("place").alias("hub_place"),
            F.col("component").alias("hub_component"))
        linked(placed.join(hubs, "bucket").where("place > hub_place AND component != hub_component").select(
            "hub", F.col("id").alias("member")).distinct())
    if not ranked.where(F.col("met") > HUBS + 1).isEmpty():
        differences = written(_beside_hubs(texts, *_around_centres(ranked, components)).mapInArrow(
            _differences(shingle_words, percent),
            "hub long, member long, whole long, near boolean, n long, differing array<long>"))
        joined(differences.where("near").select("hub", "member"))
        linked(_left_apart(differences, components, percent))

    of_class = written(classes.join(components, F.col("first") == F.col("node"), "left").select(
        "set1", "set2", F.coalesce("component", "first").alias("component")))
    ids = sketches.select("id", "n_shingles", *[
        F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col(c)).alias(c) for c in ("set1", "set2")])
    return ids.join(of_class, ["set1", "set2"], "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near-duplicates, on pairs of words; one of each is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs, shingle_words=2).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"))
