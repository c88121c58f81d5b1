"""Normalisation and validation of single matches against the register's vocabularies.

A single match is turned into register address components (title-cased names, integer
numbers as text, '' as null). Road, unit and level types must be spelled as the register's
vocabularies spell them, ignoring case; the unit type has one alias and both unit and level
types have a default when only the number is given. The record's suburb name and postcode
must name a register suburb.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmend.functions import address_type, integer_text, not_blank, title_case
from parcelmend.functions.text import blank, null_if_blank
from parcelmend.settings import RunSettings

VOCABULARY_SETS = ("road_type", "unit_type", "level_type")

SUBURB_NOT_MATCHED = "Source suburb not matched to register suburb"
INVALID_TYPE = "Invalid Unit type, Level type or Road type"
NOT_ONE_TO_ONE = "Not a 1-to-1 match"

# Register component <- (source field, transform). 'copy' keeps the value, 'integer' renders
# the integer as text, 'title' title-cases names; types are validated separately.
COMPONENT_SOURCES = (
    ("house_no_1_prefix", "housenumberfirstprefix", "copy"),
    ("house_no_1", "housenumberfirst", "integer"),
    ("house_no_1_suffix", "housenumberfirstsuffix", "copy"),
    ("house_no_2_prefix", "housenumbersecondprefix", "copy"),
    ("house_no_2", "housenumbersecond", "integer"),
    ("house_no_2_suffix", "housenumbersecondsuffix", "copy"),
    ("road_1_name", "roadname", "title"),
    ("road_1_suffix", "roadsuffix", "title"),
    ("road_1_type", "roadtype", "copy"),
    ("unit_type", "unittype", "copy"),
    ("unit_no_prefix", "unitnumberprefix", "copy"),
    ("unit_no", "unitnumber", "integer"),
    ("unit_no_suffix", "unitnumbersuffix", "copy"),
    ("level_type", "leveltype", "copy"),
    ("level_no_prefix", "levelnumberprefix", "copy"),
    ("level_no", "levelnumber", "copy"),
    ("level_no_suffix", "levelnumbersuffix", "copy"),
    ("building_name", "buildingname", "title"),
    ("location_descriptor", "locationdescription", "title"),
    ("road_2_name", "secondroadname", "title"),
    ("road_2_type", "secondroadtype", "copy"),
    ("road_2_suffix", "secondroadsuffix", "title"),
)


def _component(source: str, how: str) -> Column:
    c = F.col(source)
    if how == "integer":
        return integer_text(c)
    if how == "title":
        return null_if_blank(title_case(c))
    return null_if_blank(c)


def with_components(matches: DataFrame) -> DataFrame:
    """Add the 22 register components (types still raw) and address_type_id."""
    out = matches.withColumns({reg: _component(src, how) for reg, src, how in COMPONENT_SOURCES})
    return out.withColumn("address_type_id", address_type("road_1_name"))


def vocabulary_canonical(reference_code: DataFrame) -> DataFrame:
    """(code_set, lookup_key, canonical): one canonical spelling per upper-cased name.

    Several spellings of one name resolve to the greatest in binary order ('Street' over
    'STREET'), so a lookup never multiplies rows.
    """
    return (reference_code.filter(F.col("code_set").isin(*VOCABULARY_SETS))
            .groupBy("code_set", F.upper("name").alias("lookup_key"))
            .agg(F.max("name").alias("canonical")))


def _vocabulary(vocab: DataFrame, code_set: str, tag: str) -> DataFrame:
    return vocab.filter(F.col("code_set") == code_set).select(
        F.col("lookup_key").alias(f"{tag}_key"), F.col("canonical").alias(f"{tag}_canonical"))


def _lookup(df: DataFrame, vocab: DataFrame, code_set: str, raw: str, tag: str) -> DataFrame:
    """Left-join the canonical spelling of upper(raw) as column <tag>_canonical."""
    v = _vocabulary(vocab, code_set, tag)
    return df.join(v, F.upper(F.col(raw)) == F.col(f"{tag}_key"), "left").drop(f"{tag}_key")


def with_road_types(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Validate roadtype and secondroadtype; a blank type is valid and null."""
    for target, raw, tag in (("road_1_type", "roadtype", "_r1"), ("road_2_type", "secondroadtype", "_r2")):
        df = _lookup(df, vocab, "road_type", raw, tag)
        found = F.col(f"{tag}_canonical")
        df = df.withColumns({
            target: F.when(blank(raw), F.lit(None).cast("string"))
                     .otherwise(F.coalesce(found, F.col(raw))),
            f"{target}_valid": blank(raw) | found.isNotNull(),
        }).drop(f"{tag}_canonical")
    return df.withColumn("road_types_valid", F.col("road_1_type_valid") & F.col("road_2_type_valid"))


def with_unit_type(df: DataFrame, vocab: DataFrame, settings: RunSettings) -> DataFrame:
    """Validate the unit type: vocabulary, then the alias, then the default for a bare number."""
    df = _lookup(df, vocab, "unit_type", "unittype", "_u")
    raw, found = F.col("unittype"), F.col("_u_canonical")
    number, kind = F.col("unitnumber").isNotNull(), not_blank("unittype")
    alias = F.lit(None).cast("string")
    for spelling, canonical in reversed(settings.unit_aliases):
        alias = F.when(raw == F.lit(spelling), F.lit(canonical)).otherwise(alias)
    both = F.coalesce(found, alias)
    unit_type = (F.when(number & kind, F.coalesce(both, raw))
                 .when(number, F.lit(settings.unit_default))
                 .when(kind, raw))
    valid = (F.when(number & kind, both.isNotNull())
             .when(number, F.lit(True))
             .when(kind, F.lit(False))
             .otherwise(F.lit(True)))
    return df.withColumns({"unit_type": unit_type, "unit_type_valid": valid}).drop("_u_canonical")


def with_level_type(df: DataFrame, vocab: DataFrame, settings: RunSettings) -> DataFrame:
    """Validate the level type: vocabulary, or the default for a bare level number."""
    df = _lookup(df, vocab, "level_type", "leveltype", "_l")
    raw, found = F.col("leveltype"), F.col("_l_canonical")
    number, kind = not_blank("levelnumber"), not_blank("leveltype")
    level_type = (F.when(number & kind, F.coalesce(found, raw))
                  .when(number, F.lit(settings.level_default))
                  .when(kind, raw))
    valid = (F.when(number & kind, found.isNotNull())
             .when(number, F.lit(True))
             .when(kind, F.lit(False))
             .otherwise(F.lit(True)))
    return df.withColumns({"level_type": level_type, "level_type_valid": valid}).drop("_l_canonical")


def suburb_lookup(suburb: DataFrame) -> DataFrame:
    """(upper-cased name, postcode) -> lowest suburb_id, so repeated suburb rows resolve one way."""
    return (suburb.filter(F.col("name").isNotNull() & F.col("postcode").isNotNull())
            .groupBy(F.upper("name").alias("_s_name"), F.col("postcode").alias("_s_postcode"))
            .agg(F.min("suburb_id").alias("_s_id")))


def with_suburb(df: DataFrame, suburb: DataFrame) -> DataFrame:
    """suburb_id of the record's suburb name and postcode; 0 when no register suburb matches or the
    name is missing. Case doesn't matter, but spaces and accents do. A missing postcode counts as 0."""
    lookup = suburb_lookup(suburb)
    cond = ((F.upper(F.col("suburbname")) == F.col("_s_name"))
            & (F.coalesce("postcode", F.lit(0)) == F.col("_s_postcode")))
    return (df.join(lookup, cond, "left")
            .withColumn("suburb_id", F.coalesce(F.col("_s_id"), F.lit(0).cast("long")))
            .drop("_s_name", "_s_postcode", "_s_id"))


def check(df: DataFrame, suburb: DataFrame, reference_code: DataFrame, settings: RunSettings) -> DataFrame:
    """Canonical types and the suburb of addresses that have components, with validity flags and the
    reason why an address can't be used."""
    vocab = vocabulary_canonical(reference_code)
    df = with_road_types(df, vocab)
    df = with_unit_type(df, vocab, settings)
    df = with_level_type(df, vocab, settings)
    df = with_suburb(df, suburb)
    types_valid = F.col("road_types_valid") & F.col("unit_type_valid") & F.col("level_type_valid")
    suburb_valid = F.col("suburb_id") > 0
    return df.withColumns({
        "valid": types_valid & suburb_valid,
        "exception_reason": F.when(~suburb_valid, F.lit(SUBURB_NOT_MATCHED))
                             .when(~types_valid, F.lit(INVALID_TYPE)),
    })


def assess(single: DataFrame, suburb: DataFrame, reference_code: DataFrame,
           settings: RunSettings) -> DataFrame:
    """Single matches with their normalised components, validity flags and exception reason.

    The raw record columns stay alongside, so rejected rows can be reported as read.
    """
    return check(with_components(single), suburb, reference_code, settings)
