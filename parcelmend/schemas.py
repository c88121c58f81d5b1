"""Declared schemas of the register, the address-service snapshot and the job's outputs.

Every input is read against these schemas; a file whose column names or types differ is an
error rather than a silent cast.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(spec: str) -> StructType:
    """Build a StructType from 'name type, name type, ...' (types: bigint, int, string, ...)."""
    kinds = {
        "bigint": LongType(),
        "int": IntegerType(),
        "string": StringType(),
        "timestamp": TimestampType(),
        "boolean": BooleanType(),
        "double": DoubleType(),
        "date": DateType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


# The 22 address components, in register order. Each is text.
ADDRESS_COMPONENTS = (
    "house_no_1_prefix", "house_no_1", "house_no_1_suffix",
    "house_no_2_prefix", "house_no_2", "house_no_2_suffix",
    "road_1_name", "road_1_suffix", "road_1_type",
    "unit_type", "unit_no_prefix", "unit_no", "unit_no_suffix",
    "level_type", "level_no_prefix", "level_no", "level_no_suffix",
    "building_name", "location_descriptor",
    "road_2_name", "road_2_type", "road_2_suffix",
)

# Columns an update assigns: the components plus suburb, type and the version/audit stamp.
UPDATE_COLUMNS = ADDRESS_COMPONENTS + (
    "suburb_id", "address_type_id", "version_no", "update_user", "update_date",
)

_COMPONENT_SPEC = ", ".join(f"{c} string" for c in ADDRESS_COMPONENTS)

PROPERTY = _schema(
    "property_id bigint, property_no bigint, address_id bigint, create_date timestamp, "
    "create_user string, end_date timestamp"
)
ADDRESS = _schema(
    f"address_id bigint, {_COMPONENT_SPEC}, lot_no string, suburb_id bigint, "
    "address_type_id int, version_no int, update_user string, update_date timestamp"
)
SUBURB = _schema("suburb_id bigint, name string, postcode int")
LOT = _schema(
    "lot_id bigint, plan_type string, lot_no string, section_no string, plan_no string, "
    "end_date timestamp"
)
PROPERTY_LOT = _schema("property_id bigint, lot_id bigint, end_date timestamp")
AGENCY = _schema("agency_id bigint, name string")
RESPONSIBILITY = _schema(
    "responsibility_id bigint, property_id bigint, agency_id bigint, end_date timestamp"
)
RESPONSIBILITY_CHANGE = _schema(
    "responsibility_change_event_id bigint, from_responsibility_id bigint, "
    "to_responsibility_id bigint"
)
RESPONSIBILITY_CHANGE_EVENT = _schema(
    "responsibility_change_event_id bigint, responsibility_change_type_id bigint, "
    "create_date timestamp, settlement_date timestamp, dealing_no string"
)
REFERENCE_CODE = _schema("code_set string, code_id bigint, name string")
LOT_LINK = _schema("ptlotsecpn string, propid bigint, sppropid bigint")

# The address service's address layer, in the order the service reports it.
SOURCE_ADDRESS_COLUMNS = (
    "objectid", "createdate", "addressrecordid", "addresstype", "ruraladdress",
    "principaladdresstype", "addressstringtype", "principaladdresssiteoid",
    "officialaddressstringoid", "roadside", "housenumberfirstprefix", "housenumberfirst",
    "housenumberfirstsuffix", "housenumbersecondprefix", "housenumbersecond",
    "housenumbersecondsuffix", "roadname", "roadtype", "roadsuffix", "unittype",
    "unitnumberprefix", "unitnumber", "unitnumbersuffix", "leveltype", "levelnumberprefix",
    "levelnumber", "levelnumbersuffix", "addresssitename", "buildingname",
    "locationdescription", "privatestreetname", "privatestreettype", "privatestreetsuffix",
    "secondroadname", "secondroadtype", "secondroadsuffix", "suburbname", "state", "postcode",
    "council", "deliverypointid", "deliverypointbarcode", "addressconfidence",
    "contributororigin", "contributorid", "contributoralignment", "routeoid",
    "gnafprimarysiteid", "containment", "propid", "sppropid",
)
_SOURCE_TYPES = {
    "objectid": "bigint", "principaladdresstype": "int", "housenumberfirst": "int",
    "housenumbersecond": "int", "unitnumber": "int", "postcode": "int",
    "propid": "bigint", "sppropid": "bigint",
}
SOURCE_ADDRESS = _schema(
    ", ".join(f"{c} {_SOURCE_TYPES.get(c, 'string')}" for c in SOURCE_ADDRESS_COLUMNS)
)

TABLES: dict[str, StructType] = {
    "property": PROPERTY,
    "address": ADDRESS,
    "suburb": SUBURB,
    "lot": LOT,
    "property_lot": PROPERTY_LOT,
    "agency": AGENCY,
    "responsibility": RESPONSIBILITY,
    "responsibility_change": RESPONSIBILITY_CHANGE,
    "responsibility_change_event": RESPONSIBILITY_CHANGE_EVENT,
    "reference_code": REFERENCE_CODE,
    "lot_link": LOT_LINK,
    "source_address": SOURCE_ADDRESS,
}

REGISTER_TABLES = tuple(t for t in TABLES if t not in ("lot_link", "source_address"))

# Outputs.
CANDIDATE_COLUMNS = (
    "property_id", "property_no", "current_responsible_party", "property_status",
    "address_id", "address", "suburb_and_postcode", "ptlotsecpn",
)
CANDIDATES = _schema(
    "property_id bigint, property_no bigint, current_responsible_party string, "
    "property_status string, address_id bigint, address string, suburb_and_postcode string, "
    "ptlotsecpn string"
)
UPDATES = _schema(
    f"address_id bigint, {_COMPONENT_SPEC}, suburb_id bigint, address_type_id int, "
    "version_no int, update_user string, update_date timestamp"
)
SUMMARY = _schema("total bigint, updated bigint, exceptions bigint, no_match bigint")

# A match row: the candidate (without its lot key), the link that reached the record, the
# record's match key and the record itself.
MATCH_COLUMNS = CANDIDATE_COLUMNS[:-1] + ("link_propid", "link_sppropid", "unique_id") + (
    SOURCE_ADDRESS_COLUMNS
)
COUNTED_MATCH_COLUMNS = MATCH_COLUMNS + ("property_id_count", "source_key_count")
EXCEPTION_COLUMNS = ("exception_reason",) + COUNTED_MATCH_COLUMNS
