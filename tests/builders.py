"""Tiny register and snapshot tables built in the tests. All rows are made up for the tests."""

from __future__ import annotations

import copy
from datetime import datetime, timedelta, timezone

from parcelmend import schemas

AS_OF = datetime(2024, 6, 30, 12, 0, 0, tzinfo=timezone.utc)


def _row(schema, **values):
    row = {f.name: None for f in schema.fields}
    row.update(values)
    return row


class World:
    """The base case: one adapter-created property, ten days old, with a blank address at
    version 1 and one current lot, linked by propid 500 to one principal record
    '12 HIGH STREET, NORTHVALE 2001'. Tests change what they name and build DataFrames."""

    def __init__(self):
        t = AS_OF - timedelta(days=10)
        self.rows = {
            "property": [_row(schemas.PROPERTY, property_id=1, property_no=101, address_id=11,
                              create_date=t, create_user="ADAPTER")],
            "address": [_row(schemas.ADDRESS, address_id=11, suburb_id=1, version_no=1,
                             address_type_id=6)],
            "suburb": [_row(schemas.SUBURB, suburb_id=1, name="NORTHVALE", postcode=2001),
                       _row(schemas.SUBURB, suburb_id=2, name="O'HARA", postcode=2002)],
            "lot": [_row(schemas.LOT, lot_id=21, plan_type="DP", lot_no="1", plan_no="100")],
            "property_lot": [_row(schemas.PROPERTY_LOT, property_id=1, lot_id=21)],
            "agency": [_row(schemas.AGENCY, agency_id=7, name="Roads Office")],
            "responsibility": [_row(schemas.RESPONSIBILITY, responsibility_id=31, property_id=1,
                                    agency_id=7)],
            "responsibility_change": [],
            "responsibility_change_event": [],
            "reference_code": [
                _row(schemas.REFERENCE_CODE, code_set=s, code_id=i, name=n)
                for i, (s, n) in enumerate([
                    ("road_type", "Street"), ("road_type", "Road"), ("unit_type", "Unit"),
                    ("unit_type", "Shop"), ("level_type", "Level"), ("level_type", "Floor"),
                    ("responsibility_change_type", "Acquisition"),
                    ("responsibility_change_type", "Disposal")])],
            "lot_link": [_row(schemas.LOT_LINK, ptlotsecpn="DP/1//100", propid=500)],
            "source_address": [self.record(objectid=1, propid=500)],
        }

    @staticmethod
    def record(**values):
        base = dict(principaladdresstype=1, housenumberfirst=12, roadname="HIGH", roadtype="STREET",
                    suburbname="NORTHVALE", postcode=2001)
        base.update(values)
        return _row(schemas.SOURCE_ADDRESS, **base)

    def copy(self) -> "World":
        w = World.__new__(World)
        w.rows = copy.deepcopy(self.rows)
        return w

    def tables(self, spark) -> dict:
        return {name: spark.createDataFrame(rows, schemas.TABLES[name])
                for name, rows in self.rows.items()}
