"""Address expressions: display line, suburb label, service lot key and match key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelmend.functions.text import null_if_blank


def _join(*parts: Column) -> Column:
    """Concatenate, skipping nulls (the register's `||` semantics)."""
    return F.concat_ws("", *parts)


def format_address(prefix: str = "") -> Column:
    """One display line of a register address, or null when every piece is empty.

    Pieces in order; a piece is printed only when its leading field is set, other missing
    fields print as nothing, and '' counts as missing. The stray spaces are intentional: they
    are how the register renders addresses.
    """

    def f(name: str) -> Column:
        return null_if_blank(F.col(prefix + name))

    def when_set(name: str, *parts) -> Column:
        return F.when(f(name).isNotNull(), _join(*parts))

    sp, lit = F.lit(" "), F.lit
    pieces = [
        when_set("building_name", f("building_name"), lit(",")),
        when_set("level_type", f("level_type"), f("level_no_prefix"), sp, f("level_no"), sp,
                 f("level_no_suffix"), lit(",")),
        when_set("unit_type", f("unit_type"), f("unit_no_prefix"), sp, f("unit_no"),
                 when_set("unit_no_suffix", sp, f("unit_no_suffix")), lit("/")),
        when_set("lot_no", lit("Lot "), f("lot_no"), lit(", ")),
        when_set("house_no_1_prefix", f("house_no_1_prefix"), sp),
        f("house_no_1"),
        f("house_no_1_suffix"),
        when_set("house_no_2", lit("-")),
        when_set("house_no_2_prefix", f("house_no_2_prefix"), sp),
        f("house_no_2"),
        when_set("house_no_2_suffix", f("house_no_2_suffix"), sp),
        when_set("house_no_1", sp),
        when_set("road_1_name", f("road_1_name"), sp),
        when_set("road_1_type", f("road_1_type"),
                 when_set("road_1_suffix", sp, f("road_1_suffix"))),
        when_set("road_2_name", lit(" / "), f("road_2_name"), sp, f("road_2_type"),
                 when_set("road_2_suffix", sp, f("road_2_suffix"))),
        F.when(f("road_1_name").isNotNull() & f("location_descriptor").isNotNull(), lit(", ")),
        f("location_descriptor"),
    ]
    return null_if_blank(_join(*pieces))


def suburb_label(name: Column | str, postcode: Column | str) -> Column:
    """Suburb name without trailing spaces, a space, then the postcode; null without a name."""
    name = F.col(name) if isinstance(name, str) else name
    postcode = F.col(postcode) if isinstance(postcode, str) else postcode
    name = null_if_blank(name)
    label = _join(F.rtrim(name), F.lit(" "), postcode.cast("string"))
    return F.when(name.isNotNull(), null_if_blank(label))


def lot_key(prefix: str = "") -> Column:
    """The address service's lot key: plan_type/lot_no/section_no/plan_no.

    A null or '' slot is left empty (DP/3//1234567); values are neither trimmed nor re-cased.
    """
    slots = ["plan_type", "lot_no", "section_no", "plan_no"]
    return F.concat_ws("/", *[F.coalesce(F.col(prefix + s), F.lit("")) for s in slots])


def match_key(propid: Column | str = "propid", sppropid: Column | str = "sppropid") -> Column:
    """The key a link and a record are paired on: sppropid, else propid, else 0."""
    propid = F.col(propid) if isinstance(propid, str) else propid
    sppropid = F.col(sppropid) if isinstance(sppropid, str) else sppropid
    return F.coalesce(sppropid, propid, F.lit(0).cast("long"))


def property_status(end_date: Column | str = "end_date") -> Column:
    """'EXPIRED' when an end date is set, even a future one; else 'CURRENT'."""
    end_date = F.col(end_date) if isinstance(end_date, str) else end_date
    return F.when(end_date.isNotNull(), F.lit("EXPIRED")).otherwise(F.lit("CURRENT"))


def address_type(road_1_name: Column | str = "road_1_name") -> Column:
    """3 (street address) when there is a road name, else 6."""
    road = F.col(road_1_name) if isinstance(road_1_name, str) else road_1_name
    return F.when(null_if_blank(road).isNotNull(), F.lit(3)).otherwise(F.lit(6)).cast("int")
