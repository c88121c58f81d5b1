"""Matching: candidate lots -> service links -> principal address records -> matches.

Links are fetched by lot key and carry a service property id (propid) and, for strata units, a
child id (sppropid). Records are fetched by the link's propid but paired with links on the
match key (sppropid, else propid), so a unit never falls back to its parent's record.

A match row is one (candidate property, record) pair; several lots of a property reaching the
same record count once. The number of match rows per property decides ambiguity; the number
per match key is reported.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmend import schemas
from parcelmend.functions import match_key
from parcelmend.sources.storage import written


def usable_links(lot_link: DataFrame) -> DataFrame:
    """Links that carry a service property id (not null, not 0), with their match key."""
    return (lot_link.filter(F.col("propid").isNotNull() & (F.col("propid") != 0))
            .select("ptlotsecpn", "propid", "sppropid", match_key().alias("unique_id")))


def principal_addresses(source_address: DataFrame) -> DataFrame:
    """Principal records (principaladdresstype 1) with their match key."""
    return (source_address.filter(F.col("principaladdresstype") == 1)
            .select(*schemas.SOURCE_ADDRESS_COLUMNS, match_key().alias("unique_id")))


def candidate_lot_links(lots: DataFrame, lot_link: DataFrame) -> DataFrame:
    """Usable links of the given lot keys (exact comparison), repeats kept."""
    usable = usable_links(lot_link)
    return usable.join(lots.select("ptlotsecpn"), "ptlotsecpn", "left_semi").select(*usable.columns)


def candidate_source_addresses(links: DataFrame, source_address: DataFrame) -> DataFrame:
    """Principal records whose propid is the propid of some link (not its sppropid).

    The links stay as they are: removing repeats first would keep the join from splitting a
    property id that has very many records.
    """
    propids = links.select("propid")
    principal = principal_addresses(source_address)
    return principal.join(propids, "propid", "left_semi").select(*principal.columns)


def linked_source_addresses(links: DataFrame, records: DataFrame) -> DataFrame:
    """Links paired with records on the match key; many to many."""
    l = links.select("ptlotsecpn", F.col("propid").alias("link_propid"),
                     F.col("sppropid").alias("link_sppropid"), "unique_id")
    return (l.join(records, "unique_id")
            .select("ptlotsecpn", "link_propid", "link_sppropid", "unique_id",
                    *schemas.SOURCE_ADDRESS_COLUMNS))


def candidate_matches(candidates: DataFrame, linked: DataFrame) -> DataFrame:
    """Distinct (candidate, link, record) rows without the lot key.

    Candidates are de-duplicated on all columns first; dropping the lot key afterwards makes
    several lots reaching the same record count as one match.
    """
    return (candidates.distinct().join(linked, "ptlotsecpn")
            .select(*schemas.MATCH_COLUMNS).distinct())


def counted_matches(candidates: DataFrame, links: DataFrame, records: DataFrame) -> DataFrame:
    """The rows of `candidate_matches` with property_id_count (match rows of the property) and
    source_key_count (match rows of the match key).

    Matches are found and counted without the records' many columns: two hashes of its values stand
    for a record until the end, when these are joined once. Matches and counts are written first:
    a join of tables can split a hot key, one of grouped rows can't.
    """
    values = schemas.SOURCE_ADDRESS_COLUMNS
    # Hashes pass over nulls, so where these stand is hashed too.
    nulls = reduce(operator.add, [F.col(c).isNull().cast("long") * F.lit(1 << i) for i, c in enumerate(values)])
    known = records.withColumns({"_h1": F.xxhash64(nulls, *values), "_h2": F.hash(nulls, *values)})
    linked = links.select("ptlotsecpn", F.col("propid").alias("link_propid"), F.col("sppropid").alias("link_sppropid"),
                          "unique_id").join(known.select("unique_id", "_h1", "_h2"), "unique_id")
    of_candidate = [c for c in schemas.CANDIDATE_COLUMNS if c != "ptlotsecpn"]
    matches = written(candidates.distinct().join(linked, "ptlotsecpn").select(
        *of_candidate, "link_propid", "link_sppropid", "unique_id", "_h1", "_h2").distinct())
    keys = F.array(*[F.struct(F.lit(c).alias("of"), F.col(c).alias("key")) for c in ("property_id", "unique_id")])
    counts = written(matches.select(F.inline(keys)).groupBy("of", "key").agg(F.count(F.lit(1)).alias("n")))

    def counted(column: str, name: str) -> DataFrame:
        return counts.where(F.col("of") == column).select(F.col("key").alias(column), F.col("n").alias(name))

    return (matches.join(counted("property_id", "property_id_count"), "property_id")
            .join(counted("unique_id", "source_key_count"), "unique_id")
            .join(known.dropDuplicates(["unique_id", "_h1", "_h2"]), ["unique_id", "_h1", "_h2"])
            .select(*schemas.COUNTED_MATCH_COLUMNS))


def single_matches(counted: DataFrame) -> DataFrame:
    """Match rows of properties with exactly one match."""
    return counted.filter(F.col("property_id_count") == 1)


def ambiguous_matches(counted: DataFrame) -> DataFrame:
    """Match rows of properties with several matches."""
    return counted.filter(F.col("property_id_count") != 1)


def unmatched_candidates(candidates: DataFrame, matches: DataFrame) -> DataFrame:
    """Candidate rows (repeats kept) whose address has no match through any lot."""
    return candidates.join(matches.select("address_id").distinct(), "address_id", "left_anti") \
        .select(*schemas.CANDIDATE_COLUMNS)


def quarantine_lot_links(lot_link: DataFrame) -> DataFrame:
    """Links that can never match, with the first reason that applies.

    'propid missing', 'propid zero', or 'malformed key' (the key does not split on '/' into
    exactly four slots with plan type, lot and plan number present).
    """
    key = F.col("ptlotsecpn")
    slots = F.split(key, "/", -1)
    well_formed = ((F.size(slots) == 4) & (F.element_at(slots, 1) != "")
                   & (F.element_at(slots, 2) != "") & (F.element_at(slots, 4) != ""))
    reason = (F.when(F.col("propid").isNull(), F.lit("propid missing"))
              .when(F.col("propid") == 0, F.lit("propid zero"))
              .when(key.isNull() | ~well_formed, F.lit("malformed key")))
    return (lot_link.select("ptlotsecpn", "propid", "sppropid", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def no_match_diagnosis(unmatched: DataFrame, lot_link: DataFrame, links: DataFrame,
                       records: DataFrame) -> DataFrame:
    """Per distinct (property, address, lot) of unmatched candidates, why the lot found nothing.

    `links` and `records` are what the run looked up. 'no link', 'unusable link', 'no principal
    record' (no principal record carries the propid of a usable link) or 'no record for match key'
    (records exist, none with a link's key).
    """
    keys = written(unmatched.select("property_id", "address_id", "ptlotsecpn").distinct())
    linked = lot_link.join(keys, "ptlotsecpn", "left_semi").groupBy("ptlotsecpn").agg(
        F.max(F.col("propid").isNotNull() & (F.col("propid") != 0)).alias("has_usable"))
    with_record = (links.join(keys, "ptlotsecpn", "left_semi").join(records.select("propid"), "propid", "left_semi")
                   .select("ptlotsecpn").distinct().withColumn("has_record", F.lit(True)))
    reason = (F.when(F.col("has_usable").isNull(), F.lit("no link"))
              .when(~F.col("has_usable"), F.lit("unusable link"))
              .when(F.col("has_record").isNull(), F.lit("no principal record"))
              .otherwise(F.lit("no record for match key")))
    return (keys.join(linked, "ptlotsecpn", "left")
            .join(with_record, "ptlotsecpn", "left")
            .select("property_id", "address_id", "ptlotsecpn", reason.alias("reason")))
