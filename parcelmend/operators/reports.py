"""Run outputs for people: the exception report, the no-match report and the run summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmend import schemas
from parcelmend.operators.validation import NOT_ONE_TO_ONE


def exception_report(counted: DataFrame, assessed: DataFrame) -> DataFrame:
    """Ambiguous matches and rejected single matches, reason first, source values as read."""
    ambiguous = (counted.filter(F.col("property_id_count") != 1)
                 .select(F.lit(NOT_ONE_TO_ONE).alias("exception_reason"),
                         *schemas.COUNTED_MATCH_COLUMNS))
    rejected = (assessed.filter(~F.col("valid"))
                .select("exception_reason", *schemas.COUNTED_MATCH_COLUMNS))
    return ambiguous.unionByName(rejected)


def run_summary(candidates: DataFrame, assessed: DataFrame, exceptions: DataFrame) -> DataFrame:
    """One row: distinct candidate addresses, valid rows, distinct exception addresses and the
    remainder total - updated - exceptions (negative when properties share an address).

    The three measures are one aggregation over a tagged union, so the summary is one job.
    """
    tagged = (candidates.select(F.lit(0).alias("tag"), "address_id")
              .unionByName(assessed.filter(F.col("valid")).select(F.lit(1).alias("tag"), "address_id"))
              .unionByName(exceptions.select(F.lit(2).alias("tag"), "address_id")))
    tag, aid = F.col("tag"), F.col("address_id")
    counts = tagged.agg(
        F.count_distinct(F.when(tag == 0, aid)).alias("total"),
        F.count(F.when(tag == 1, F.lit(1))).alias("updated"),
        F.count_distinct(F.when(tag == 2, aid)).alias("exceptions"),
    )
    return counts.select(
        F.col("total").cast("long"), F.col("updated").cast("long"),
        F.col("exceptions").cast("long"),
        (F.col("total") - F.col("updated") - F.col("exceptions")).cast("long").alias("no_match"))


def exception_reason_counts(exceptions: DataFrame) -> DataFrame:
    """Rows, distinct addresses and distinct properties per exception reason."""
    return exceptions.groupBy("exception_reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("address_id").alias("addresses"),
        F.count_distinct("property_id").alias("properties"))


def shared_source_matches(counted: DataFrame) -> DataFrame:
    """Single matches whose record is also matched by other properties (still updated)."""
    return (counted.filter((F.col("property_id_count") == 1) & (F.col("source_key_count") > 1))
            .select("property_id", "address_id", "unique_id", "objectid", "source_key_count"))


def unmatched_source_suburbs(assessed: DataFrame) -> DataFrame:
    """Record suburb names and postcodes, as read, that resolved to no register suburb."""
    return (assessed.filter(F.col("suburb_id") == 0)
            .groupBy("suburbname", "postcode").agg(F.count(F.lit(1)).alias("match_rows")))


def unknown_type_values(assessed: DataFrame) -> DataFrame:
    """(field, raw value, rows) for every type value that failed validation."""
    fields = [("road_1_type", "roadtype", "road_1_type_valid"),
              ("road_2_type", "secondroadtype", "road_2_type_valid"),
              ("unit_type", "unittype", "unit_type_valid"),
              ("level_type", "leveltype", "level_type_valid")]
    entries = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(raw).alias("value"), (~F.col(ok)).alias("bad"))
        for name, raw, ok in fields])
    return (assessed.select(F.explode(entries).alias("e"))
            .filter(F.col("e.bad") & F.col("e.value").isNotNull())
            .groupBy("e.field", "e.value").agg(F.count(F.lit(1)).alias("rows")))


MERGED_COLUMNS = schemas.ADDRESS_COMPONENTS + ("suburbname", "postcode")
HOUSE_NUMBERS = ("house_no_1", "house_no_2")
HOUSE_AFFIXES = tuple(f"{number}_{affix}" for number in HOUSE_NUMBERS for affix in ("prefix", "suffix"))
MULTIPLE_ADDRESSES = "(Multiple Addresses)"


def _merged_matches(components: DataFrame) -> DataFrame:
    """One row per property with several matches: n_rows, and of every component and of suburb name
    and postcode the lowest and highest value.

    Grouping pre-aggregates map-side, so a property with very many matches costs no more than a
    normal aggregation.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.max("address_id").alias("address_id")]
    for c in MERGED_COLUMNS:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    for c in HOUSE_NUMBERS:
        aggs += [F.min(F.col(c).cast("long")).alias(f"_low_{c}"), F.max(F.col(c).cast("long")).alias(f"_high_{c}")]
    return components.filter(F.col("property_id_count") > 1).groupBy("property_id").agg(*aggs)


def _agree(columns):
    """Whether the non-null values of each column are all equal."""
    same = F.lit(True)
    for c in columns:
        same = same & F.coalesce(F.col(f"_min_{c}") == F.col(f"_max_{c}"), F.lit(True))
    return same


def merge_consistent_matches(components: DataFrame) -> DataFrame:
    """Ambiguous properties whose matches never conflict, merged into one address.

    components: counted match rows with normalised components (types raw). A property is
    kept only if, for each component and for suburb name and postcode, its non-null values are
    all equal; the merged row takes that value.
    """
    return (_merged_matches(components).filter(_agree(MERGED_COLUMNS))
            .select("property_id", "address_id", F.col("n_rows").cast("long"),
                    *[F.col(f"_max_{c}").alias(c) for c in MERGED_COLUMNS]))


def propose_multi_match_addresses(components: DataFrame) -> DataFrame:
    """One address for every property with several matches, and how it was found.

    'merged': the matches never conflict. 'range': they conflict in house numbers only, and no
    number has a prefix or suffix; the address runs from the lowest number to the highest.
    'multiple': anything else gets a note in place of an address. Suburb name and postcode are
    given where all matches that have one agree.
    """
    others = [c for c in MERGED_COLUMNS if c not in HOUSE_NUMBERS]
    plain = F.lit(True)
    for c in HOUSE_AFFIXES:
        plain = plain & F.col(f"_max_{c}").isNull()
    proposal = (F.when(_agree(MERGED_COLUMNS), "merged").when(_agree(others) & plain, "range").otherwise("multiple"))

    def value(c: str):
        merged = F.col(f"_max_{c}")
        if c not in schemas.ADDRESS_COMPONENTS:
            return F.when(_agree([c]), merged)
        lone = F.lit(MULTIPLE_ADDRESSES if c == "location_descriptor" else None).cast("string")
        chosen = F.when(F.col("proposal") == "multiple", lone)
        if c in HOUSE_NUMBERS:
            end, pick = ("low", F.least) if c == HOUSE_NUMBERS[0] else ("high", F.greatest)
            number = pick(*[F.col(f"_{end}_{n}") for n in HOUSE_NUMBERS]).cast("string")
            chosen = chosen.when(F.col("proposal") == "range", number)
        return chosen.otherwise(merged)

    return _merged_matches(components).withColumn("proposal", proposal).select(
        "property_id", "address_id", F.col("n_rows").cast("long"), "proposal",
        *[value(c).alias(c) for c in MERGED_COLUMNS])
