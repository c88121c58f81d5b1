"""Suggest register suburbs for names of the address source that no suburb has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmend.operators.validation import with_suburb
from parcelmend.sources.storage import written


def _pieces(name: str, radius: int) -> Column:
    """The name cut into radius + 1 even pieces, distinct."""
    parts = radius + 1
    return F.expr(f"""array_distinct(transform(sequence(0, {radius}), i -> substring({name},
        int(i * length({name}) div {parts}) + 1,
        int((i + 1) * length({name}) div {parts} - i * length({name}) div {parts}))))""")


def _substrings(name: str, radius: int) -> Column:
    """All stretches of the name as long as a piece of a name at most `radius` shorter or longer."""
    parts = radius + 1
    return F.expr(f"""array_distinct(flatten(transform(
        sequence(int(greatest(length({name}) - {radius}, 0) div {parts}),
                 int(least(length({name}), (length({name}) + {radius}) div {parts} + 1))),
        size -> transform(sequence(1, length({name}) - size + 1), at -> substring({name}, at, size)))))""")


def nearest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """(name, known, distance): for each `name`, every `known` one at the smallest edit distance.

    Two names at most r edits apart share one of r + 1 pieces of the known name, wherever it now
    stands. So names are joined on pieces, first for equal names, then for a radius that grows
    until each has a neighbour within it; only names without a close one meet more of the others.
    """
    left, known = written(names.select("name").distinct()), written(known.select("known").distinct())
    longest = max(df.agg(F.max(F.length(df.columns[0]))).first()[0] or 0 for df in (left, known))
    found, radius = None, 0
    while True:
        pairs = left.withColumn("piece", F.explode(_substrings("name", radius))).join(
            known.withColumn("piece", F.explode(_pieces("known", radius))), "piece").where(
            F.abs(F.length("name") - F.length("known")) <= radius).select("name", "known").distinct()
        near = written(pairs.withColumn("distance", F.levenshtein("name", "known")).where(F.col("distance") <= radius))
        best = near.groupBy("name").agg(F.min("distance").alias("distance"))
        hits = near.join(best, ["name", "distance"]).select("name", "known", "distance")
        found = hits if found is None else found.unionByName(hits)
        left = written(left.join(best, "name", "left_anti"))
        if radius >= longest or left.isEmpty():
            return found
        radius = 2 * radius + 1


def suggest_suburb_aliases(source_address: DataFrame, suburb: DataFrame) -> DataFrame:
    """The closest register suburbs of every record suburb and postcode that resolves to none.

    Names are compared in upper case without outer spaces. All suburbs at the smallest distance are
    listed, with whether the postcode agrees and how many records have the pair.
    """
    def bare(column: str) -> Column:
        return F.upper(F.trim(column))

    pairs = source_address.where(F.trim("suburbname") != "").groupBy("suburbname", "postcode").agg(
        F.count_distinct("objectid").alias("n_records"))
    unresolved = written(with_suburb(pairs, suburb).where("suburb_id = 0").select(
        "suburbname", "postcode", "n_records", bare("suburbname").alias("name")))
    suburbs = suburb.where((F.trim("name") != "") & (bare("name") != "UNKNOWN")).select(
        "suburb_id", F.col("postcode").alias("suburb_postcode"), bare("name").alias("known"))
    same = F.coalesce(F.col("postcode") == F.col("suburb_postcode"), F.lit(False))
    return unresolved.join(nearest_names(unresolved, suburbs), "name").join(suburbs, "known").select(
        "suburbname", "postcode", "suburb_id", F.col("distance").cast("int"), same.alias("same_postcode"), "n_records")
