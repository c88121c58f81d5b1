"""Upkeep of the register against the address service: audits of what is stored, and repairs.

An owner (a property or an address) has the records that its lots' usable links lead to, where both
the property id and the match key agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmend import schemas
from parcelmend.functions import lot_key
from parcelmend.operators import validation
from parcelmend.operators.candidates import current_property_lots, is_incomplete, lot_keys
from parcelmend.operators.common import instant
from parcelmend.operators.matching import principal_addresses, usable_links
from parcelmend.settings import RunSettings
from parcelmend.sources.storage import written

LOT_SLOTS = ("plan_type", "lot_no", "section_no", "plan_no")


def _owned_records(owner: str, keys: DataFrame, tables, columns: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (owner, objectid, columns) of the principal records of each owner's lot keys.

    The pairs to look up are written first, so that the join can split a property id with very many
    records.
    """
    links = usable_links(tables["lot_link"]).select("ptlotsecpn", "propid", "unique_id")
    reached = written(keys.join(links, "ptlotsecpn").select(owner, "propid", "unique_id").distinct())
    records = principal_addresses(tables["source_address"]).select("propid", "unique_id", "objectid", *columns)
    return reached.join(records, ["propid", "unique_id"]).select(owner, "objectid", *columns).distinct()


def _plain(column: Column | str) -> Column:
    """Text as it is compared: upper case, no spaces around it, '' for null."""
    return F.upper(F.trim(F.coalesce(column, F.lit(""))))


def audit_complete_addresses(tables, settings: RunSettings = RunSettings()) -> DataFrame:
    """Complete addresses of current properties held against their one authoritative record.

    status is 'no record', 'ambiguous' (several), 'agrees' or 'differs'; differing_fields names the
    unequal components in the address table's order, then 'suburb' if its name or postcode is unequal.
    Case and spaces around a value don't matter. Records are normalised as for an update.
    """
    current = tables["property"].where(F.col("end_date").isNull()).select("property_id", "address_id")
    suburbs = tables["suburb"].select("suburb_id", F.col("name").alias("suburb"), F.col("postcode").alias("suburb_postcode"))
    stored = tables["address"].where(~is_incomplete()).join(suburbs, "suburb_id", "left").select(
        "address_id", F.struct(*schemas.ADDRESS_COMPONENTS, "suburb", "suburb_postcode").alias("stored"))
    audited = written(current.join(stored, "address_id"))

    lots = current_property_lots(tables["property_lot"], tables["lot"]).join(audited, "property_id", "left_semi")
    counts = _owned_records("property_id", lots, tables).groupBy("property_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("objectid").alias("objectid"))
    one = F.col("n_records") == 1
    found = written(audited.join(counts, "property_id", "left").select(
        "property_id", "address_id", "stored", F.coalesce("n_records", F.lit(0)).alias("n_records"),
        F.when(one, F.col("objectid")).alias("objectid")))

    needed = principal_addresses(tables["source_address"]).join(
        found.where("objectid IS NOT NULL"), "objectid", "left_semi").dropDuplicates(["objectid"])
    derived = validation.assess(needed, tables["suburb"], tables["reference_code"], settings).select(
        "objectid", F.struct(*schemas.ADDRESS_COMPONENTS, "suburbname", "postcode").alias("record"))
    differs = [F.when(_plain(f"stored.{c}") != _plain(f"record.{c}"), F.lit(c)) for c in schemas.ADDRESS_COMPONENTS]
    same_suburb = (_plain("stored.suburb") == _plain("record.suburbname")) & F.col(
        "stored.suburb_postcode").eqNullSafe(F.col("record.postcode"))
    fields = F.concat_ws(",", *differs, F.when(~same_suburb, F.lit("suburb")))
    status = (F.when(F.col("n_records") == 0, "no record").when(~one, "ambiguous")
              .when(fields == "", "agrees").otherwise("differs"))
    return found.join(derived, "objectid", "left").select(
        "property_id", "address_id", "n_records", "objectid", status.alias("status"),
        F.when(status == "differs", fields).alias("differing_fields"))


def known_suburbs(suburb: DataFrame) -> DataFrame:
    """Suburbs with a name other than 'UNKNOWN', whatever its case and the spaces after it."""
    return suburb.where(~F.upper(F.rtrim(F.coalesce("name", F.lit("")))).isin("", "UNKNOWN"))


def repair_unknown_suburbs(tables) -> DataFrame:
    """For each address without a known suburb, the suburb on which its properties' records agree.

    outcome is 'no record', 'unresolved' (no record names a known suburb), 'conflict' (they name
    several) or 'repaired'.
    """
    known = known_suburbs(tables["suburb"])
    unknown = written(tables["address"].join(known, "suburb_id", "left_anti").select(
        "address_id", F.col("suburb_id").alias("old_suburb_id")))
    holders = tables["property"].join(unknown, "address_id", "left_semi").select("property_id", "address_id")
    keys = holders.join(current_property_lots(tables["property_lot"], tables["lot"]), "property_id")
    records = _owned_records("address_id", keys, tables, ("suburbname", "postcode"))
    found = F.when(F.col("suburb_id") > 0, F.col("suburb_id"))
    agreed = validation.with_suburb(records, known).groupBy("address_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.min(found).alias("lowest"), F.max(found).alias("highest"))
    outcome = (F.when(F.col("n_records").isNull(), "no record").when(F.col("lowest").isNull(), "unresolved")
               .when(F.col("lowest") != F.col("highest"), "conflict").otherwise("repaired"))
    return unknown.join(agreed, "address_id", "left").select(
        "address_id", "old_suburb_id", F.when(outcome == "repaired", F.col("lowest")).alias("new_suburb_id"),
        F.coalesce("n_records", F.lit(0)).alias("n_records"), outcome.alias("outcome"))


def with_repaired_suburbs(address: DataFrame, repairs: DataFrame, settings: RunSettings) -> DataFrame:
    """The address table with the new suburbs, each such address in its next version."""
    new = repairs.where("outcome = 'repaired'").select("address_id", "new_suburb_id")
    hit = F.col("new_suburb_id").isNotNull()
    return address.join(new, "address_id", "left").withColumns({
        "suburb_id": F.coalesce("new_suburb_id", "suburb_id"),
        "version_no": F.col("version_no") + hit.cast("int"),
        "update_user": F.when(hit, settings.update_user).otherwise(F.col("update_user")),
        "update_date": F.when(hit, instant(settings.as_of)).otherwise(F.col("update_date")),
    }).select(address.columns)


def missing_property_lots(tables) -> DataFrame:
    """Lots that the service counts to a current property and the register doesn't.

    These share a match key with a lot that the property has. place says where the register has the
    lot: 'former lot' of the same property, lot of an 'other property', 'no property', or 'not in
    register'.
    """
    current = tables["property"].where(F.col("end_date").isNull()).select("property_id")
    own = written(current_property_lots(tables["property_lot"], tables["lot"]).join(
        current, "property_id", "left_semi").select("property_id", "ptlotsecpn").distinct())
    links = written(usable_links(tables["lot_link"]).where("unique_id != 0").select("ptlotsecpn", "unique_id").distinct())
    match_keys = written(own.join(links, "ptlotsecpn").select("property_id", "unique_id").distinct())
    missing = written(match_keys.join(links, "unique_id").select("property_id", "ptlotsecpn").distinct().join(
        own, ["property_id", "ptlotsecpn"], "left_anti"))

    keys = lot_keys(tables["lot"])
    former = tables["property_lot"].select("property_id", "lot_id").join(keys, "lot_id").select(
        "property_id", "ptlotsecpn").distinct().withColumn("former", F.lit(True))
    holders = own.groupBy("ptlotsecpn").agg(F.min("property_id").alias("other_property_id"))
    registered = keys.select("ptlotsecpn").distinct().withColumn("registered", F.lit(True))
    place = (F.when(F.col("former"), "former lot").when(F.col("other_property_id").isNotNull(), "other property")
             .when(F.col("registered"), "no property").otherwise("not in register"))
    return (missing.join(former, ["property_id", "ptlotsecpn"], "left")
            .join(holders, "ptlotsecpn", "left").join(registered, "ptlotsecpn", "left")
            .select("property_id", "ptlotsecpn", place.alias("place"), "other_property_id"))


def repair_lot_keys(lot: DataFrame, lot_link: DataFrame) -> DataFrame:
    """The service key that a current lot without a link probably means.

    Keys that no lot has are free. One fits a lot if it has its plan number, and its other slots where
    the lot has any; case and spaces around a slot don't matter. Keys equal in all four slots go first.
    Every free key is listed under each choice of slots to compare, and counted there, so that a plan
    with very many lots and keys costs one lookup per lot and no pairs.
    """
    keys = lot_keys(lot)
    current = lot.where(F.col("end_date").isNull()).withColumn("old_ptlotsecpn", lot_key())
    unlinked = written(current.join(
        lot_link.select(F.col("ptlotsecpn").alias("old_ptlotsecpn")), "old_ptlotsecpn", "left_anti").select(
        "lot_id", "old_ptlotsecpn", *[_plain(c).alias(c) for c in LOT_SLOTS]))
    slots = F.split("ptlotsecpn", "/", -1)
    free = lot_link.select("ptlotsecpn").distinct().where(F.size(slots) == 4).join(keys, "ptlotsecpn", "left_anti").select(
        "ptlotsecpn", *[_plain(slots[i]).alias(c) for i, c in enumerate(LOT_SLOTS)]).where("plan_no != ''")

    optional, everything = LOT_SLOTS[:3], 7
    choices = F.array(*[F.struct(F.lit(choice).alias("compared"), *[
        F.col(c) if choice >> i & 1 else F.lit("").alias(c) for i, c in enumerate(optional)])
        for choice in range(everything + 1)])
    fitting = written(free.select("ptlotsecpn", "plan_no", F.inline(choices)).groupBy(
        "plan_no", "compared", *optional).agg(F.count(F.lit(1)).alias("n"), F.min("ptlotsecpn").alias("key")))
    equal = fitting.where(F.col("compared") == everything).select(
        *LOT_SLOTS, F.col("n").alias("n_equal"), F.col("key").alias("equal_key"))
    given = sum((F.when(F.col(c) != "", 1 << i).otherwise(0) for i, c in enumerate(optional)), F.lit(0))
    found = written(unlinked.withColumn("compared", given).join(equal, [*LOT_SLOTS], "left")
                    .join(fitting, ["compared", *LOT_SLOTS], "left").select(
        "lot_id", "old_ptlotsecpn", F.coalesce("n_equal", "n", F.lit(0)).alias("n_keys"),
        F.coalesce("equal_key", "key").alias("key")))

    claims = found.where("n_keys = 1").groupBy("key").agg(F.count(F.lit(1)).alias("claims"))
    outcome = (F.when(F.col("n_keys") == 0, "no key").when((F.col("n_keys") > 1) | (F.col("claims") > 1), "ambiguous")
               .otherwise("repaired"))
    return found.join(claims, "key", "left").select(
        "lot_id", "old_ptlotsecpn", F.when(outcome == "repaired", F.col("key")).alias("new_ptlotsecpn"),
        "n_keys", outcome.alias("outcome"))


def with_repaired_keys(lot: DataFrame, repairs: DataFrame) -> DataFrame:
    """The lot table in which repaired lots have their new key's slots, empty ones as null."""
    new = repairs.where("outcome = 'repaired'").select("lot_id", F.split("new_ptlotsecpn", "/", -1).alias("new"))
    return lot.join(new, "lot_id", "left").withColumns({
        c: F.when(F.col("new").isNull(), F.col(c)).otherwise(F.nullif(F.col("new")[i], F.lit("")))
        for i, c in enumerate(LOT_SLOTS)}).select(lot.columns)


def assess_proposals(proposals: DataFrame, tables, settings: RunSettings) -> DataFrame:
    """Proposed addresses of properties with several matches, checked like single matches.

    A merged address or a range of house numbers must have known types and a known suburb. A note that
    there are several addresses is always valid and leaves all else as the address table has it.
    """
    read = {"roadtype": "road_1_type", "secondroadtype": "road_2_type", "unittype": "unit_type",
            "unitnumber": "unit_no", "leveltype": "level_type", "levelnumber": "level_no"}
    df = proposals.withColumns({source: F.col(c) for source, c in read.items()})
    checked = validation.check(df, tables["suburb"], tables["reference_code"], settings).withColumn(
        "address_type_id", F.when(F.col("road_1_name").isNotNull(), 3).otherwise(6)).drop(*read)
    note = F.col("proposal") == "multiple"
    kept = [c for c in (*schemas.ADDRESS_COMPONENTS, "suburb_id", "address_type_id") if c != "location_descriptor"]
    stored = tables["address"].select("address_id", F.struct(*kept).alias("stored"))
    return checked.join(stored, "address_id").withColumns({
        **{c: F.when(note, F.col(f"stored.{c}")).otherwise(F.col(c)) for c in kept},
        "valid": note | F.col("valid"),
        "exception_reason": F.when(~note, F.col("exception_reason"))}).drop("stored")
