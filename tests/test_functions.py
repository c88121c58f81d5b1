"""Scalar expressions on hand-made rows, including odd ones."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelmend.functions import (
    format_address, lot_key, match_key, property_status, suburb_label, title_case)
from parcelmend.schemas import ADDRESS, LOT


def _address(spark, **fields):
    row = {f.name: None for f in ADDRESS.fields}
    row.update(address_id=1, version_no=1, **fields)
    return spark.createDataFrame([row], ADDRESS)


def test_lot_key_keeps_empty_slots(spark):
    rows = [(1, "DP", "1", None, "100", None), (2, "dp", "4", "2", "77 ", None),
            (3, None, None, None, None, None), (4, "SP", "", "", "9", None)]
    df = spark.createDataFrame(rows, LOT).select("lot_id", lot_key().alias("k"))
    assert dict(df.collect()) == {1: "DP/1//100", 2: "dp/4/2/77 ", 3: "///", 4: "SP///9"}


def test_title_case_cases(spark):
    rows = [("O'BRIEN",), ("ST JOHN'S",), ("SMITH-JONES",), ("3RD AVENUE",), ("",), (None,),
            ("mcDONALD's  way",)]
    df = spark.createDataFrame(rows, "s string").select("s", title_case("s").alias("t"))
    got = {r.s: r.t for r in df.collect()}
    assert got == {"O'BRIEN": "O'Brien", "ST JOHN'S": "St John'S", "SMITH-JONES": "Smith-Jones",
                   "3RD AVENUE": "3Rd Avenue", "": "", None: None,
                   "mcDONALD's  way": "Mcdonald'S  Way"}


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=string.ascii_letters + string.digits + " '-/.", max_size=20),
                min_size=1, max_size=20))
def test_title_case_equals_python_title_on_ascii(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.t for r in df.select(title_case("s").alias("t")).collect()]
    assert got == [v.title() for v in values]


def test_title_case_is_idempotent_and_case_blind(spark):
    df = spark.createDataFrame([("KING's CROSS",), ("king's cross",)], "s string")
    once = df.select(title_case("s").alias("t"))
    twice = once.select(title_case("t").alias("t"))
    assert [r.t for r in once.collect()] == [r.t for r in twice.collect()] == ["King'S Cross"] * 2


def test_match_key(spark):
    df = spark.createDataFrame([(5, 9), (5, None), (5, 0), (None, None)], "propid long, sppropid long")
    assert [r.k for r in df.select(match_key().alias("k")).collect()] == [9, 5, 0, 0]


def test_display_address_cases(spark):
    cases = [
        ({}, None),
        ({"unit_type": "Unit", "unit_no": "3", "house_no_1": "12", "house_no_1_suffix": "A",
          "house_no_2": "14", "road_1_name": "High", "road_1_type": "Street"},
         "Unit 3/12A-14 High Street"),
        ({"level_type": "Level", "level_no": "2", "house_no_1": "5", "road_1_name": "High",
          "road_1_type": "Street"}, "Level 2 ,5 High Street"),
        ({"lot_no": "7", "road_1_name": "High", "location_descriptor": "Rear"}, "Lot 7, High , Rear"),
        ({"building_name": "Depot"}, "Depot,"),
        ({"building_name": "", "house_no_1_prefix": ""}, None),
        ({"road_1_name": "Mill", "road_1_type": "Road", "road_1_suffix": "North",
          "road_2_name": "Weir", "road_2_type": "Lane"}, "Mill Road North / Weir Lane"),
    ]
    for fields, expected in cases:
        got = _address(spark, **fields).select(format_address().alias("a")).first().a
        assert got == expected, fields


def test_suburb_label_and_status(spark):
    df = spark.createDataFrame([("Northvale  ", 2001, None), (None, 2001, "2030-01-01"),
                                ("Vale", None, "2020-01-01")],
                               "name string, postcode int, end_date string")
    out = df.select(suburb_label("name", "postcode").alias("l"),
                    property_status(F.col("end_date").cast("timestamp")).alias("s")).collect()
    assert [(r.l, r.s) for r in out] == [("Northvale 2001", "CURRENT"), (None, "EXPIRED"),
                                         ("Vale ", "EXPIRED")]
