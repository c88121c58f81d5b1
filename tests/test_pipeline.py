"""The reconciliation on hand-built scenarios: one change at a time from a base case."""

from datetime import timedelta

from pyspark.sql import functions as F

from parcelmend.plans.reconcile import Reconciliation
from parcelmend.settings import RunSettings
from parcelmend.sources.storage import Workspace
from tests.builders import AS_OF, World

SETTINGS = RunSettings(as_of=AS_OF)


def run(spark, world):
    """A run that materialises its shared steps in a fresh location, as the jobs do."""
    ws = Workspace.fresh(spark, "test")
    return Reconciliation(spark, world.tables(spark), SETTINGS, ws, publish=False)


def summary(r):
    return r.summary().first().asDict()


def test_base_case_updates_the_address(spark):
    r = run(spark, World())
    u = r.updates().collect()
    assert len(u) == 1
    row = u[0]
    assert (row.house_no_1, row.road_1_name, row.road_1_type, row.suburb_id,
            row.address_type_id, row.version_no, row.update_user) == (
        "12", "High", "Street", 1, 3, 2, "PYTHON")
    assert row.update_date.replace(tzinfo=None) == AS_OF.replace(tzinfo=None)
    assert summary(r) == {"total": 1, "updated": 1, "exceptions": 0, "no_match": 0}


def test_cutoff_is_strict_and_keeps_the_time_of_day(spark):
    w = World()
    w.rows["property"][0]["create_date"] = AS_OF - timedelta(days=90)
    assert run(spark, w).candidates().count() == 0
    w.rows["property"][0]["create_date"] = AS_OF - timedelta(days=90) + timedelta(seconds=1)
    assert run(spark, w).candidates().count() == 1


def test_any_main_component_makes_the_address_complete(spark):
    for column in ("house_no_1", "lot_no", "road_1_name", "location_descriptor"):
        w = World()
        w.rows["address"][0][column] = "X"
        assert run(spark, w).candidates().count() == 0, column


def test_building_only_address_is_a_candidate_and_the_update_erases_it(spark):
    w = World()
    w.rows["address"][0]["building_name"] = "Depot"
    r = run(spark, w)
    assert r.candidates().first().address == "Depot,"
    snap = r.address_snapshot().collect()
    assert snap[0].building_name is None and snap[0].house_no_1 == "12"


def test_dealing_branch_adds_a_second_row_and_private_party_makes_it_ambiguous(spark):
    w = World()
    # The dealing moved the property from an earlier, now ended, responsibility.
    w.rows["responsibility"].append(dict(responsibility_id=30, property_id=1, agency_id=None,
                                         end_date=AS_OF - timedelta(days=6)))
    w.rows["responsibility_change"].append(dict(responsibility_change_event_id=41,
                                                from_responsibility_id=30,
                                                to_responsibility_id=31))
    w.rows["responsibility_change_event"].append(dict(
        responsibility_change_event_id=41, responsibility_change_type_id=6,
        create_date=AS_OF - timedelta(days=5), settlement_date=AS_OF - timedelta(days=6),
        dealing_no="D41"))
    r = run(spark, w)
    assert r.candidates().count() == 2
    assert r.updates().count() == 1
    # Without an agency the two branches name the party differently: two matches.
    w.rows["responsibility"][0]["agency_id"] = None
    r = run(spark, w)
    parties = sorted(str(x.current_responsible_party) for x in r.candidates().collect())
    assert parties == ["None", "Private Party"]
    assert r.updates().count() == 0
    assert {x.exception_reason for x in r.exceptions().collect()} == {"Not a 1-to-1 match"}


def test_two_lots_reaching_one_record_update_once(spark):
    w = World()
    w.rows["lot"].append(dict(lot_id=22, plan_type="DP", lot_no="2", section_no=None,
                              plan_no="100", end_date=None))
    w.rows["property_lot"].append(dict(property_id=1, lot_id=22, end_date=None))
    w.rows["lot_link"].append(dict(ptlotsecpn="DP/2//100", propid=500, sppropid=None))
    assert run(spark, w).updates().count() == 1


def test_equal_text_records_are_still_ambiguous(spark):
    w = World()
    w.rows["source_address"].append(World.record(objectid=2, propid=500))
    r = run(spark, w)
    assert r.exceptions().count() == 2
    assert summary(r)["exceptions"] == 1


def test_unit_link_never_falls_back_to_the_parent_record(spark):
    w = World()
    w.rows["lot_link"][0]["sppropid"] = 9
    r = run(spark, w)
    assert r.updates().count() == 0 and r.no_match().count() == 1
    w.rows["source_address"].append(World.record(objectid=3, propid=500, sppropid=9,
                                                 housenumberfirst=14))
    r = run(spark, w)
    assert [x.house_no_1 for x in r.updates().collect()] == ["14"]


def test_unusable_links_leave_the_candidate_unmatched(spark):
    for propid in (None, 0):
        w = World()
        w.rows["lot_link"][0]["propid"] = propid
        r = run(spark, w)
        assert r.no_match().count() == 1 and r.updates().count() == 0


def test_type_rules(spark):
    cases = [
        (dict(unitnumber=3, unittype="SHOP"), "unit_type", "Shop", True),
        (dict(unitnumber=3, unittype="U"), "unit_type", "Unit", True),
        (dict(unitnumber=3, unittype=None), "unit_type", "Unit", True),
        (dict(unitnumber=0, unittype=None), "unit_type", "Unit", True),
        (dict(unitnumber=3, unittype="u"), "unit_type", "u", False),
        (dict(unitnumber=None, unittype="SHOP"), "unit_type", "SHOP", False),
        (dict(levelnumber="2", leveltype="FLOOR"), "level_type", "Floor", True),
        (dict(levelnumber="2", leveltype=None), "level_type", "Level", True),
        (dict(levelnumber="2", leveltype="L"), "level_type", "L", False),
        (dict(levelnumber=None, leveltype="FLOOR"), "level_type", "FLOOR", False),
        (dict(roadtype="STRT"), "road_1_type", "STRT", False),
        (dict(roadtype="street"), "road_1_type", "Street", True),
        (dict(roadtype=""), "road_1_type", None, True),
    ]
    for change, column, value, valid in cases:
        w = World()
        w.rows["source_address"][0].update(change)
        row = run(spark, w).assessed().first()
        assert (row[column], row.valid) == (value, valid), change
        if not valid:
            assert row.exception_reason == "Invalid Unit type, Level type or Road type"


def test_suburb_failure_takes_priority(spark):
    w = World()
    w.rows["source_address"][0].update(postcode=9999, roadtype="STRT")
    row = run(spark, w).assessed().first()
    assert row.exception_reason == "Source suburb not matched to register suburb"
    w = World()
    w.rows["source_address"][0].update(suburbname="O'Hara", postcode=2002)
    assert run(spark, w).updates().first().suburb_id == 2
    w.rows["source_address"][0].update(suburbname=None)
    assert run(spark, w).assessed().first().suburb_id == 0


def test_shared_address_updates_once_with_both_versions(spark):
    w = World()
    w.rows["property"].append(dict(property_id=2, property_no=102, address_id=11,
                                   create_date=AS_OF - timedelta(days=3), create_user="ADAPTER",
                                   end_date=None))
    w.rows["responsibility"].append(dict(responsibility_id=32, property_id=2, agency_id=7,
                                         end_date=None))
    w.rows["lot"].append(dict(lot_id=23, plan_type="DP", lot_no="3", section_no=None,
                              plan_no="100", end_date=None))
    w.rows["property_lot"].append(dict(property_id=2, lot_id=23, end_date=None))
    w.rows["lot_link"].append(dict(ptlotsecpn="DP/3//100", propid=600, sppropid=None))
    w.rows["source_address"].append(World.record(objectid=5, propid=600, housenumberfirst=99))
    r = run(spark, w)
    u = r.updates().collect()
    assert len(u) == 1 and u[0].version_no == 3 and u[0].house_no_1 == "99"
    assert summary(r) == {"total": 1, "updated": 2, "exceptions": 0, "no_match": -1}


def test_no_candidates_give_empty_outputs_with_schemas(spark):
    w = World()
    w.rows["property"][0]["create_user"] = "CLERK"
    r = run(spark, w)
    assert r.updates().count() == 0 and r.exceptions().count() == 0
    assert len(r.exceptions().columns) == 64
    assert summary(r) == {"total": 0, "updated": 0, "exceptions": 0, "no_match": 0}
    assert r.address_snapshot().count() == 1


def test_every_single_match_is_valid_or_an_exception(spark):
    w = World()
    w.rows["source_address"][0].update(roadtype="STRT")
    r = run(spark, w)
    single = r.single().count()
    valid = r.assessed().filter(F.col("valid")).count()
    rejected = r.exceptions().filter(F.col("property_id_count") == 1).count()
    assert single == valid + rejected
