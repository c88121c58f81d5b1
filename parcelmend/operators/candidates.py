"""Candidate selection: which register properties have incomplete addresses worth looking up.

Two rules select candidates. A property that recently received a recorded dealing (an
acquisition or disposal) qualifies whatever its state; a property the adapter created
automatically qualifies while it is current. Each candidate row carries one current lot of the
property, keyed the way the address service keys lots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmend.functions import format_address, lot_key, not_blank, property_status, suburb_label
from parcelmend.functions.text import blank
from parcelmend.operators.common import code_ids, instant, lookback_cutoff
from parcelmend.settings import RunSettings


def is_incomplete():
    """True for an address with no house number, lot number, road name or location descriptor.

    Other components (building, unit, level) may be set. '' counts as missing; spaces do not.
    """
    return blank("house_no_1") & blank("lot_no") & blank("road_1_name") & blank("location_descriptor")


def incomplete_addresses(address: DataFrame) -> DataFrame:
    """Addresses that `is_incomplete`; all columns unchanged."""
    return address.filter(is_incomplete())


def recent_dealings(event: DataFrame, settings: RunSettings) -> DataFrame:
    """Numbered dealings recorded recently and settled in the past (or not yet settled).

    Bounds are strict. The look-back has no upper bound, so late-recorded events pass.
    """
    floor = instant(settings.dealing_floor)
    as_of = instant(settings.as_of)
    cond = not_blank("dealing_no") & (F.col("create_date") > floor)
    cutoff = lookback_cutoff(settings)
    if cutoff is not None:
        cond = cond & (F.col("create_date") > cutoff)
    settled = F.col("settlement_date")
    cond = cond & (settled.isNull() | ((settled > floor) & (settled < as_of)))
    return event.filter(cond)


def recent_auto_properties(prop: DataFrame, settings: RunSettings) -> DataFrame:
    """Current properties created by the adapter user within the look-back window.

    The user name must match exactly ('adapter' and 'ADAPTER ' do not).
    """
    cutoff = lookback_cutoff(settings)
    created = F.col("create_date")
    cond = created.isNotNull() if cutoff is None else (created > cutoff)
    cond = cond & F.col("create_user").isin(*settings.auto_users) & F.col("end_date").isNull()
    return prop.filter(cond)


def lot_keys(lot: DataFrame) -> DataFrame:
    """Every register lot with its address-service key."""
    return lot.select("lot_id", lot_key().alias("ptlotsecpn"))


def current_property_lots(property_lot: DataFrame, lot: DataFrame) -> DataFrame:
    """Current property-lot links to current lots, with the lots' service keys. Repeats kept."""
    lots = lot.filter(F.col("end_date").isNull()).select("lot_id", lot_key().alias("ptlotsecpn"))
    return (property_lot.filter(F.col("end_date").isNull())
            .select("property_id", "lot_id")
            .join(lots, "lot_id")
            .select("property_id", "lot_id", "ptlotsecpn"))


def responsible_party(responsibility: DataFrame, agency: DataFrame,
                      settings: RunSettings = RunSettings()) -> DataFrame:
    """Current responsibilities with the responsible agency's name, or the private-party label."""
    agencies = agency.select("agency_id", F.col("name").alias("agency_name"))
    return (responsibility.filter(F.col("end_date").isNull())
            .join(agencies, "agency_id", "left")
            .select("responsibility_id", "property_id", "agency_id", "agency_name",
                    F.coalesce("agency_name", F.lit(settings.private_party)).alias("party")))


def formatted_addresses(address: DataFrame, suburb: DataFrame) -> DataFrame:
    """Every address as a display line plus a suburb-and-postcode label."""
    sub = suburb.select(F.col("suburb_id").alias("s_id"), F.col("name").alias("s_name"),
                        F.col("postcode").alias("s_postcode"))
    return (address.join(sub, address["suburb_id"] == sub["s_id"], "left")
            .select("address_id", format_address().alias("address"),
                    suburb_label("s_name", "s_postcode").alias("suburb_and_postcode")))


def _address_rows(address: DataFrame, suburb: DataFrame) -> DataFrame:
    """Incomplete addresses whose suburb row exists, rendered for the candidate report."""
    sub = suburb.select(F.col("suburb_id").alias("s_id"), F.col("name").alias("s_name"),
                        F.col("postcode").alias("s_postcode"))
    return (incomplete_addresses(address)
            .join(sub, F.col("suburb_id") == F.col("s_id"))
            .select("address_id", format_address().alias("address"),
                    suburb_label("s_name", "s_postcode").alias("suburb_and_postcode")))


def _candidate_rows(responsible: DataFrame, prop: DataFrame, tables) -> DataFrame:
    """responsible: (property_id, party). Joins property, address, suburb and current lots.

    Lots come last, so that only those of candidates are joined.
    """
    props = prop.select("property_id", "property_no", "address_id",
                        property_status("end_date").alias("property_status"))
    held = tables["property_lot"].filter(F.col("end_date").isNull()).select("property_id", "lot_id")
    lots = tables["lot"].filter(F.col("end_date").isNull()).select("lot_id", lot_key().alias("ptlotsecpn"))
    return (responsible
            .join(props, "property_id")
            .join(_address_rows(tables["address"], tables["suburb"]), "address_id")
            .join(held, "property_id")
            .join(lots, "lot_id")
            .select("property_id", "property_no",
                    F.col("party").alias("current_responsible_party"), "property_status",
                    "address_id", "address", "suburb_and_postcode", "ptlotsecpn"))


def dealing_candidates(tables, settings: RunSettings) -> DataFrame:
    """Distinct candidate rows of properties that recently received a recorded dealing.

    The chain is event -> change -> the responsibility it moved to -> property. The event's
    change type must be a known type and the change must come from an existing responsibility.
    Ended responsibilities and properties are kept (status EXPIRED); a missing agency name
    reads as the private-party label.
    """
    types = code_ids(tables["reference_code"], "responsibility_change_type",
                     "responsibility_change_type_id")
    events = (recent_dealings(tables["responsibility_change_event"], settings)
              .join(types, "responsibility_change_type_id", "left_semi")
              .select("responsibility_change_event_id"))
    resp = tables["responsibility"]
    existing_from = resp.select(F.col("responsibility_id").alias("from_responsibility_id"))
    # Events lead every join, so the same plan also runs with the events as a stream.
    changes = (events.join(tables["responsibility_change"], "responsibility_change_event_id")
               .join(existing_from, "from_responsibility_id", "left_semi")
               .select(F.col("to_responsibility_id").alias("responsibility_id")))
    agencies = tables["agency"].select("agency_id", F.col("name").alias("agency_name"))
    responsible = (changes.join(resp, "responsibility_id")
                   .join(agencies, "agency_id", "left")
                   .select("property_id",
                           F.coalesce("agency_name", F.lit(settings.private_party)).alias("party")))
    return _candidate_rows(responsible, tables["property"], tables).distinct()


def auto_candidates(tables, settings: RunSettings) -> DataFrame:
    """Candidate rows of current properties the adapter created recently. Repeats are kept.

    The agency name is reported as stored (null without an agency). Repeated property-lot rows
    or two current responsibilities repeat rows.
    """
    agencies = tables["agency"].select("agency_id", F.col("name").alias("party"))
    props = recent_auto_properties(tables["property"], settings)
    responsible = (tables["responsibility"].filter(F.col("end_date").isNull())
                   .join(props.select("property_id"), "property_id", "left_semi")
                   .join(agencies, "agency_id", "left")
                   .select("property_id", "party"))
    return _candidate_rows(responsible, props, tables)


def all_candidates(tables, settings: RunSettings) -> DataFrame:
    """Both rules' rows, kept as they are (UNION ALL): a property may appear in both."""
    return dealing_candidates(tables, settings).unionByName(auto_candidates(tables, settings))


def distinct_lots(candidates: DataFrame) -> DataFrame:
    """Lot keys to look up, compared exactly."""
    return candidates.select("ptlotsecpn").distinct()


def candidate_branch_overlap(tables, settings: RunSettings) -> DataFrame:
    """Properties selected by both rules, with their row counts per rule and whether the
    party names of the two rules disagree (null against a name counts as a disagreement)."""
    d = dealing_candidates(tables, settings).select(
        "property_id", "current_responsible_party", F.lit(1).alias("d"), F.lit(0).alias("a"))
    a = auto_candidates(tables, settings).select(
        "property_id", "current_responsible_party", F.lit(0).alias("d"), F.lit(1).alias("a"))
    party = F.col("current_responsible_party")
    return (d.unionByName(a).groupBy("property_id")
            .agg(F.sum("d").cast("long").alias("dealing_rows"),
                 F.sum("a").cast("long").alias("auto_rows"),
                 (F.count_distinct(party) + F.max(party.isNull().cast("int"))).alias("n_parties"))
            .filter((F.col("dealing_rows") > 0) & (F.col("auto_rows") > 0))
            .select("property_id", "dealing_rows", "auto_rows",
                    (F.col("n_parties") > 1).alias("party_differs")))


