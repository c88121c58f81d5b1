"""Audits and repairs of the register. Their findings are also held against reference SQL."""

from pyspark.sql import functions as F

from parcelmend import jobs, schemas
from parcelmend.operators import repairs
from parcelmend.settings import RunSettings
from parcelmend.sources.tables import Tables
from tests.builders import AS_OF, World

SETTINGS = RunSettings(as_of=AS_OF)


def audited(spark, **address):
    w = World()
    w.rows["address"][0].update(address)
    return [tuple(r)[2:] for r in repairs.audit_complete_addresses(w.tables(spark), SETTINGS).collect()]


def test_audit_names_the_fields_that_disagree(spark):
    right = dict(house_no_1="12", road_1_name="high ", road_1_type="STREET", unit_type="")
    assert audited(spark, **right) == [(1, 1, "agrees", None)]
    assert audited(spark, **right | dict(house_no_1="14", building_name="Depot", suburb_id=2)) == [
        (1, 1, "differs", "house_no_1,building_name,suburb")]
    assert audited(spark) == []


def lot_repairs(spark, lots, keys):
    rows = [(i, *slots, None) for i, slots in enumerate(lots)]
    lot = spark.createDataFrame(rows, schemas.LOT)
    link = spark.createDataFrame([(k, 1, None) for k in keys], schemas.LOT_LINK)
    found = repairs.repair_lot_keys(lot, link)
    fixed = {r.lot_id: tuple(r)[1:5] for r in repairs.with_repaired_keys(lot, found).collect()}
    return {r.lot_id: (r.outcome, r.new_ptlotsecpn, r.n_keys) for r in found.collect()}, fixed


def test_lot_keys_are_repaired_where_one_key_fits_one_lot(spark):
    lots = [("dp", "1", None, "7 "), ("DP", None, None, "8"), ("SP", None, None, "9"), ("SP", "", None, "9"),
            ("DP", "5", None, "10"), ("DP", "6", None, None), ("DP", "1", None, "11")]
    keys = ["DP/1//7", "DP/1/A/7", "DP/1//8", "DP/2//8", "SP/3//9", "DP/5/B/10", "DP/1//11", "dp/6//", "x/y"]
    found, fixed = lot_repairs(spark, lots, keys)
    assert found == {
        0: ("repaired", "DP/1//7", 1),  # equal in all slots, so the key with a section doesn't count
        1: ("ambiguous", None, 2),
        2: ("ambiguous", None, 1), 3: ("ambiguous", None, 1),  # two lots mean the same key
        4: ("repaired", "DP/5/B/10", 1), 5: ("no key", None, 0)}
    assert fixed[0] == ("DP", "1", None, "7") and fixed[4] == ("DP", "5", "B", "10") and fixed[3] == lots[3]


def test_repaired_suburbs_are_published(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    new = {r.address_id: r.new_suburb_id for r in jobs.repair_unknown_suburbs(spark, folder, work_dir=scratch).collect()
           if r.outcome == "repaired"}
    before = Tables(spark, folder)["address"]
    after = spark.read.parquet(f"{scratch}/suburb-repairs-*/address")
    assert after.columns == before.columns and after.count() == before.count()
    changed = {r.address_id: r for r in after.exceptAll(before).collect()}
    assert new and {k: r.suburb_id for k, r in changed.items()} == new
    assert {r.update_user for r in changed.values()} == {"PYTHON"}


def test_proposals_are_checked_and_notes_keep_the_rest(spark):
    w = World()
    w.rows["address"] = [dict(w.rows["address"][0], address_id=i, building_name="Depot", version_no=4) for i in (11, 12, 13)]
    tables = w.tables(spark)
    shared = {c: None for c in schemas.ADDRESS_COMPONENTS} | dict(n_rows=2, suburbname="Northvale", postcode=2001)
    street = shared | dict(house_no_1="1", house_no_2="3", road_1_name="High", road_1_type="STREET")
    proposals = spark.createDataFrame([
        street | dict(property_id=1, address_id=11, proposal="range"),
        street | dict(property_id=2, address_id=12, proposal="merged", road_1_type="STRT"),
        shared | dict(property_id=3, address_id=13, proposal="multiple", location_descriptor="(Multiple Addresses)"),
        street | dict(property_id=4, address_id=13, proposal="merged", suburbname=None),
    ], "property_id long, address_id long, n_rows long, proposal string, suburbname string, postcode int, "
       + ", ".join(f"{c} string" for c in schemas.ADDRESS_COMPONENTS))
    got = {r.property_id: r for r in repairs.assess_proposals(proposals, tables, SETTINGS).collect()}
    assert {k: r.valid for k, r in got.items()} == {1: True, 2: False, 3: True, 4: False}
    assert (got[1].road_1_type, got[1].suburb_id, got[1].address_type_id, got[1].building_name) == ("Street", 1, 3, None)
    assert (got[3].building_name, got[3].suburb_id, got[3].address_type_id) == ("Depot", 1, 6)
    assert got[3].exception_reason is None and got[4].exception_reason


def test_accepted_proposals_leave_single_matches_alone(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    changes = jobs.update_multi_match_addresses(spark, folder, work_dir=scratch)
    single = jobs.reconcile_addresses(spark, folder)
    assert changes.columns == single.columns and changes.count() > 0
    assert changes.join(single, "address_id").isEmpty()
    after = spark.read.parquet(f"{scratch}/*/multi_match_address_snapshot")
    assert after.join(changes.select("address_id"), "address_id").where(F.col("update_user") != "PYTHON").isEmpty()
    assert after.count() == Tables(spark, folder)["address"].count()
