"""Reference SQL for DuckDB: what each query returns, stated over the tables registered as
views under their names, for the default run date 2026-06-30 12:00:00 UTC (look-back cutoff
2026-04-01 12:00:00 UTC). The tests compare the Spark jobs with these statements.

Text helpers mirror the register's rules: '' is missing (`nullif(x, '')`), title case
capitalises each run of letters, and concat skips nulls.
"""

from __future__ import annotations

from parcelmend.schemas import ADDRESS_COMPONENTS, SOURCE_ADDRESS_COLUMNS

AS_OF = "TIMESTAMPTZ '2026-06-30 12:00:00+00'"
CUTOFF = "TIMESTAMPTZ '2026-04-01 12:00:00+00'"
DEALING_FLOOR = "TIMESTAMPTZ '2011-06-01 00:00:00+00'"


def _b(c: str) -> str:
    return f"nullif({c}, '')"


def _blank(c: str) -> str:
    return f"coalesce({c}, '') = ''"


def _title(c: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({c}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda r: upper(r[1]) || lower(r[2:])), '')")


def _when(c: str, body: str) -> str:
    return f"CASE WHEN {_b(c)} IS NOT NULL THEN {body} END"


def _display(p: str) -> str:
    f = {c: _b(p + c) for c in ADDRESS_COMPONENTS + ("lot_no",)}

    def w(c: str, body: str) -> str:
        return _when(p + c, body)
    pieces = [
        w("building_name", f"concat({f['building_name']}, ',')"),
        w("level_type", f"concat({f['level_type']}, {f['level_no_prefix']}, ' ', {f['level_no']}, ' ', "
                        f"{f['level_no_suffix']}, ',')"),
        w("unit_type", f"concat({f['unit_type']}, {f['unit_no_prefix']}, ' ', {f['unit_no']}, "
                       f"{w('unit_no_suffix', 'concat(' + repr(' ') + ', ' + f['unit_no_suffix'] + ')')}, '/')"),
        w("lot_no", f"concat('Lot ', {f['lot_no']}, ', ')"),
        w("house_no_1_prefix", f"concat({f['house_no_1_prefix']}, ' ')"),
        f["house_no_1"],
        f["house_no_1_suffix"],
        w("house_no_2", "'-'"),
        w("house_no_2_prefix", f"concat({f['house_no_2_prefix']}, ' ')"),
        f["house_no_2"],
        w("house_no_2_suffix", f"concat({f['house_no_2_suffix']}, ' ')"),
        w("house_no_1", "' '"),
        w("road_1_name", f"concat({f['road_1_name']}, ' ')"),
        w("road_1_type", f"concat({f['road_1_type']}, "
                         f"{w('road_1_suffix', 'concat(' + repr(' ') + ', ' + f['road_1_suffix'] + ')')})"),
        w("road_2_name", f"concat(' / ', {f['road_2_name']}, ' ', {f['road_2_type']}, "
                         f"{w('road_2_suffix', 'concat(' + repr(' ') + ', ' + f['road_2_suffix'] + ')')})"),
        f"CASE WHEN {f['road_1_name']} IS NOT NULL AND {f['location_descriptor']} IS NOT NULL THEN ', ' END",
        f["location_descriptor"],
    ]
    return f"nullif(concat({', '.join(pieces)}), '')"


def _label(name: str, postcode: str) -> str:
    return (f"CASE WHEN {_b(name)} IS NOT NULL THEN "
            f"concat(rtrim({name}, ' '), ' ', CAST({postcode} AS VARCHAR)) END")


def _lot_key(p: str) -> str:
    return (f"concat(coalesce({p}plan_type, ''), '/', coalesce({p}lot_no, ''), '/', "
            f"coalesce({p}section_no, ''), '/', coalesce({p}plan_no, ''))")


_INCOMPLETE = " AND ".join(_blank(f"ad.{c}") for c in
                           ("house_no_1", "lot_no", "road_1_name", "location_descriptor"))
_CANDIDATE_COLS = ("property_id, property_no, current_responsible_party, property_status, "
                   "address_id, address, suburb_and_postcode, ptlotsecpn")
_SRC = ", ".join(f"s.{c}" for c in SOURCE_ADDRESS_COLUMNS)
_SRC_PLAIN = ", ".join(SOURCE_ADDRESS_COLUMNS)
_MATCH_COLS = ("property_id, property_no, current_responsible_party, property_status, "
               "address_id, address, suburb_and_postcode, link_propid, link_sppropid, unique_id, "
               + _SRC_PLAIN)

# The normalised, checked and classified form of the matches in `counted`.
_RULES = f"""vocab AS (
  SELECT code_set, upper(name) AS lookup_key, max(name) AS canonical FROM reference_code
  WHERE code_set IN ('road_type', 'unit_type', 'level_type') GROUP BY 1, 2),
sub AS (
  SELECT upper(name) AS name, postcode, min(suburb_id) AS suburb_id FROM suburb
  WHERE name IS NOT NULL AND postcode IS NOT NULL GROUP BY 1, 2),
normalised AS (
  SELECT m.*,
    {_b('m.housenumberfirstprefix')} AS house_no_1_prefix,
    CAST(CAST(m.housenumberfirst AS BIGINT) AS VARCHAR) AS house_no_1,
    {_b('m.housenumberfirstsuffix')} AS house_no_1_suffix,
    {_b('m.housenumbersecondprefix')} AS house_no_2_prefix,
    CAST(CAST(m.housenumbersecond AS BIGINT) AS VARCHAR) AS house_no_2,
    {_b('m.housenumbersecondsuffix')} AS house_no_2_suffix,
    nullif({_title('m.roadname')}, '') AS road_1_name,
    nullif({_title('m.roadsuffix')}, '') AS road_1_suffix,
    {_b('m.roadtype')} AS raw_road_1_type,
    {_b('m.unittype')} AS raw_unit_type,
    {_b('m.unitnumberprefix')} AS unit_no_prefix,
    CAST(CAST(m.unitnumber AS BIGINT) AS VARCHAR) AS unit_no,
    {_b('m.unitnumbersuffix')} AS unit_no_suffix,
    {_b('m.leveltype')} AS raw_level_type,
    {_b('m.levelnumberprefix')} AS level_no_prefix,
    {_b('m.levelnumber')} AS level_no,
    {_b('m.levelnumbersuffix')} AS level_no_suffix,
    nullif({_title('m.buildingname')}, '') AS building_name,
    nullif({_title('m.locationdescription')}, '') AS location_descriptor,
    nullif({_title('m.secondroadname')}, '') AS road_2_name,
    {_b('m.secondroadtype')} AS raw_road_2_type,
    nullif({_title('m.secondroadsuffix')}, '') AS road_2_suffix,
    CASE WHEN nullif({_title('m.roadname')}, '') IS NOT NULL THEN 3 ELSE 6 END AS address_type_id
  FROM counted m),
assessed AS (
  SELECT n.*,
    CASE WHEN {_blank('n.roadtype')} THEN NULL ELSE coalesce(r1.canonical, n.roadtype) END AS road_1_type,
    ({_blank('n.roadtype')} OR r1.canonical IS NOT NULL) AS road_1_ok,
    CASE WHEN {_blank('n.secondroadtype')} THEN NULL ELSE coalesce(r2.canonical, n.secondroadtype) END AS road_2_type,
    ({_blank('n.secondroadtype')} OR r2.canonical IS NOT NULL) AS road_2_ok,
    CASE WHEN n.unitnumber IS NOT NULL AND NOT {_blank('n.unittype')}
           THEN coalesce(u.canonical, CASE WHEN n.unittype = 'U' THEN 'Unit' END, n.unittype)
         WHEN n.unitnumber IS NOT NULL THEN 'Unit'
         WHEN NOT {_blank('n.unittype')} THEN n.unittype END AS unit_type,
    CASE WHEN n.unitnumber IS NOT NULL AND NOT {_blank('n.unittype')}
           THEN (u.canonical IS NOT NULL OR n.unittype = 'U')
         WHEN n.unitnumber IS NOT NULL THEN true
         WHEN NOT {_blank('n.unittype')} THEN false ELSE true END AS unit_ok,
    CASE WHEN NOT {_blank('n.levelnumber')} AND NOT {_blank('n.leveltype')}
           THEN coalesce(lv.canonical, n.leveltype)
         WHEN NOT {_blank('n.levelnumber')} THEN 'Level'
         WHEN NOT {_blank('n.leveltype')} THEN n.leveltype END AS level_type,
    CASE WHEN NOT {_blank('n.levelnumber')} AND NOT {_blank('n.leveltype')} THEN lv.canonical IS NOT NULL
         WHEN NOT {_blank('n.levelnumber')} THEN true
         WHEN NOT {_blank('n.leveltype')} THEN false ELSE true END AS level_ok,
    coalesce(sb.suburb_id, 0) AS suburb_id
  FROM normalised n
  LEFT JOIN (SELECT * FROM vocab WHERE code_set = 'road_type') r1 ON upper(n.roadtype) = r1.lookup_key
  LEFT JOIN (SELECT * FROM vocab WHERE code_set = 'road_type') r2 ON upper(n.secondroadtype) = r2.lookup_key
  LEFT JOIN (SELECT * FROM vocab WHERE code_set = 'unit_type') u ON upper(n.unittype) = u.lookup_key
  LEFT JOIN (SELECT * FROM vocab WHERE code_set = 'level_type') lv ON upper(n.leveltype) = lv.lookup_key
  LEFT JOIN sub sb ON sb.name = upper(n.suburbname) AND sb.postcode = coalesce(n.postcode, 0)
  WHERE n.property_id_count = 1),
classified AS (
  SELECT *, (road_1_ok AND road_2_ok AND unit_ok AND level_ok AND suburb_id > 0) AS valid,
    CASE WHEN suburb_id = 0 THEN 'Source suburb not matched to register suburb'
         WHEN NOT (road_1_ok AND road_2_ok AND unit_ok AND level_ok)
           THEN 'Invalid Unit type, Level type or Road type' END AS exception_reason
  FROM assessed),
"""

# Register and snapshot views shared by the pipeline statements.
_BASE = f"""
cur_lots AS (
  SELECT pl.property_id, pl.lot_id, {_lot_key('l.')} AS ptlotsecpn
  FROM property_lot pl JOIN lot l ON pl.lot_id = l.lot_id
  WHERE pl.end_date IS NULL AND l.end_date IS NULL),
addr_rows AS (
  SELECT ad.address_id, {_display('ad.')} AS address, {_label('s.name', 's.postcode')} AS suburb_and_postcode
  FROM address ad JOIN suburb s ON ad.suburb_id = s.suburb_id
  WHERE {_INCOMPLETE}),
rd AS (
  SELECT * FROM responsibility_change_event
  WHERE coalesce(dealing_no, '') <> '' AND create_date > {DEALING_FLOOR} AND create_date > {CUTOFF}
    AND (settlement_date IS NULL OR (settlement_date > {DEALING_FLOOR} AND settlement_date < {AS_OF}))),
dealing AS (
  SELECT DISTINCT p.property_id, p.property_no, coalesce(a.name, 'Private Party') AS current_responsible_party,
    CASE WHEN p.end_date IS NOT NULL THEN 'EXPIRED' ELSE 'CURRENT' END AS property_status,
    ar.address_id, ar.address, ar.suburb_and_postcode, cl.ptlotsecpn
  FROM rd
  JOIN responsibility_change rc ON rc.responsibility_change_event_id = rd.responsibility_change_event_id
  JOIN responsibility r ON rc.to_responsibility_id = r.responsibility_id
  LEFT JOIN agency a ON r.agency_id = a.agency_id
  JOIN property p ON r.property_id = p.property_id
  JOIN addr_rows ar ON p.address_id = ar.address_id
  JOIN cur_lots cl ON cl.property_id = p.property_id
  WHERE rd.responsibility_change_type_id IN
      (SELECT code_id FROM reference_code WHERE code_set = 'responsibility_change_type')
    AND rc.from_responsibility_id IN (SELECT responsibility_id FROM responsibility)),
auto AS (
  SELECT p.property_id, p.property_no, a.name AS current_responsible_party,
    CASE WHEN p.end_date IS NOT NULL THEN 'EXPIRED' ELSE 'CURRENT' END AS property_status,
    ar.address_id, ar.address, ar.suburb_and_postcode, cl.ptlotsecpn
  FROM responsibility r
  JOIN property p ON r.property_id = p.property_id
  LEFT JOIN agency a ON r.agency_id = a.agency_id
  JOIN addr_rows ar ON p.address_id = ar.address_id
  JOIN cur_lots cl ON cl.property_id = p.property_id
  WHERE r.end_date IS NULL AND p.end_date IS NULL AND p.create_user = 'ADAPTER'
    AND p.create_date > {CUTOFF}),
staged AS (SELECT * FROM dealing UNION ALL SELECT * FROM auto),
links AS (
  SELECT ptlotsecpn, propid, sppropid, coalesce(sppropid, propid) AS unique_id
  FROM lot_link WHERE propid IS NOT NULL AND propid <> 0),
principal AS (
  SELECT {_SRC_PLAIN}, coalesce(sppropid, propid, 0) AS unique_id
  FROM source_address WHERE principaladdresstype = 1),
cand_links AS (SELECT * FROM links WHERE ptlotsecpn IN (SELECT ptlotsecpn FROM staged)),
cand_src AS (SELECT * FROM principal WHERE propid IN (SELECT propid FROM cand_links)),
linked AS (
  SELECT l.ptlotsecpn, l.propid AS link_propid, l.sppropid AS link_sppropid, l.unique_id, {_SRC}
  FROM cand_links l JOIN cand_src s ON l.unique_id = s.unique_id),
matches AS (
  SELECT DISTINCT c.property_id, c.property_no, c.current_responsible_party, c.property_status,
    c.address_id, c.address, c.suburb_and_postcode, k.link_propid, k.link_sppropid, k.unique_id,
    {", ".join("k." + c for c in SOURCE_ADDRESS_COLUMNS)}
  FROM (SELECT DISTINCT * FROM staged) c JOIN linked k ON c.ptlotsecpn = k.ptlotsecpn),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY property_id) AS property_id_count,
    count(*) OVER (PARTITION BY unique_id) AS source_key_count
  FROM matches),
single AS (SELECT * FROM counted WHERE property_id_count = 1),
""" + _RULES + f"""exceptions AS (
  SELECT 'Not a 1-to-1 match' AS exception_reason, {_MATCH_COLS}, property_id_count, source_key_count
  FROM counted WHERE property_id_count <> 1
  UNION ALL
  SELECT exception_reason, {_MATCH_COLS}, property_id_count, source_key_count
  FROM classified WHERE NOT valid),
winners AS (
  SELECT address_id, count(*) AS valid_rows, max(property_id) AS winner_property_id
  FROM classified WHERE valid GROUP BY address_id),
updates AS (
  SELECT c.address_id, {", ".join("c." + x for x in ADDRESS_COMPONENTS)},
    CAST(c.suburb_id AS BIGINT) AS suburb_id, CAST(c.address_type_id AS INTEGER) AS address_type_id,
    CAST(ad.version_no + w.valid_rows AS INTEGER) AS version_no, 'PYTHON' AS update_user,
    {AS_OF} AS update_date
  FROM winners w JOIN classified c ON c.address_id = w.address_id AND c.property_id = w.winner_property_id
  JOIN address ad ON ad.address_id = w.address_id)
"""


def _with(body: str) -> str:
    return f"WITH {_BASE.strip()}\n{body.strip()}\n"


STAGE_CANDIDATES = _with("SELECT * FROM staged")
DEALING_CANDIDATES = _with("SELECT * FROM dealing")
AUTO_CANDIDATES = _with("SELECT * FROM auto")
DISTINCT_CANDIDATE_LOTS = _with("SELECT DISTINCT ptlotsecpn FROM staged")
CANDIDATE_LOT_LINKS = _with("SELECT ptlotsecpn, propid, sppropid, unique_id FROM cand_links")
CANDIDATE_SOURCE_ADDRESSES = _with("SELECT * FROM cand_src")
LINKED_SOURCE_ADDRESSES = _with("SELECT * FROM linked")
CANDIDATE_MATCHES = _with("SELECT * FROM matches")
COUNTED_MATCHES = _with("SELECT * FROM counted")
EXCEPTION_REPORT = _with("SELECT * FROM exceptions")
NO_MATCH_REPORT = _with(
    "SELECT * FROM staged WHERE address_id NOT IN (SELECT address_id FROM matches)")
RECONCILE_ADDRESSES = _with("SELECT * FROM updates")
RECONCILE_SUMMARY = _with("""
SELECT (SELECT count(DISTINCT address_id) FROM staged) AS total,
  (SELECT count(*) FROM classified WHERE valid) AS updated,
  (SELECT count(DISTINCT address_id) FROM exceptions) AS exceptions,
  (SELECT count(DISTINCT address_id) FROM staged) - (SELECT count(*) FROM classified WHERE valid)
    - (SELECT count(DISTINCT address_id) FROM exceptions) AS no_match""")
PUBLISH_ADDRESS_SNAPSHOT = _with(f"""
SELECT ad.address_id,
  {", ".join(f"CASE WHEN u.address_id IS NOT NULL THEN u.{c} ELSE ad.{c} END AS {c}" for c in ADDRESS_COMPONENTS)},
  ad.lot_no,
  CASE WHEN u.address_id IS NOT NULL THEN u.suburb_id ELSE ad.suburb_id END AS suburb_id,
  CASE WHEN u.address_id IS NOT NULL THEN u.address_type_id ELSE ad.address_type_id END AS address_type_id,
  CASE WHEN u.address_id IS NOT NULL THEN u.version_no ELSE ad.version_no END AS version_no,
  CASE WHEN u.address_id IS NOT NULL THEN u.update_user ELSE ad.update_user END AS update_user,
  CASE WHEN u.address_id IS NOT NULL THEN u.update_date ELSE ad.update_date END AS update_date
FROM address ad LEFT JOIN updates u ON u.address_id = ad.address_id""")
NORMALISE_COMPONENTS = _with(f"""
SELECT property_id, address_id, unique_id, objectid,
  {", ".join(("raw_" + c + " AS " + c) if c in ("road_1_type", "unit_type", "level_type", "road_2_type") else c
             for c in ADDRESS_COMPONENTS)},
  address_type_id
FROM normalised WHERE property_id_count = 1""")
RESOLVE_SUBURBS = _with("SELECT property_id, objectid, suburb_id FROM assessed")
VALIDATE_ROAD_TYPES = _with(
    "SELECT property_id, road_1_type, road_2_type, road_1_ok AND road_2_ok AS road_types_valid FROM assessed")
VALIDATE_UNIT_TYPES = _with("SELECT property_id, unit_type, unit_ok AS unit_type_valid FROM assessed")
VALIDATE_LEVEL_TYPES = _with("SELECT property_id, level_type, level_ok AS level_type_valid FROM assessed")
CLASSIFY_UPDATES = _with(f"""
SELECT property_id, address_id, unique_id, objectid, {", ".join(ADDRESS_COMPONENTS)},
  suburb_id, address_type_id, valid, exception_reason
FROM classified""")
VERSION_UPDATES = _with(f"""
SELECT w.address_id, w.valid_rows, CAST(ad.version_no + w.valid_rows AS INTEGER) AS version_no,
  w.winner_property_id, 'PYTHON' AS update_user, {AS_OF} AS update_date
FROM winners w JOIN address ad ON ad.address_id = w.address_id""")
SHARED_SOURCE_MATCHES = _with("""
SELECT property_id, address_id, unique_id, objectid, source_key_count FROM counted
WHERE property_id_count = 1 AND source_key_count > 1""")
EXCEPTION_REASON_COUNTS = _with("""
SELECT exception_reason, count(*) AS rows, count(DISTINCT address_id) AS addresses,
  count(DISTINCT property_id) AS properties
FROM exceptions GROUP BY exception_reason""")
UNMATCHED_SOURCE_SUBURBS = _with("""
SELECT suburbname, postcode, count(*) AS match_rows FROM assessed WHERE suburb_id = 0
GROUP BY suburbname, postcode""")
UNKNOWN_TYPE_VALUES = _with("""
SELECT field, value, count(*) AS rows FROM (
  SELECT 'road_1_type' AS field, roadtype AS value FROM assessed WHERE NOT road_1_ok
  UNION ALL SELECT 'road_2_type', secondroadtype FROM assessed WHERE NOT road_2_ok
  UNION ALL SELECT 'unit_type', unittype FROM assessed WHERE NOT unit_ok
  UNION ALL SELECT 'level_type', leveltype FROM assessed WHERE NOT level_ok) t
GROUP BY field, value""")
CANDIDATE_BRANCH_OVERLAP = _with("""
SELECT d.property_id, d.n AS dealing_rows, a.n AS auto_rows,
  EXISTS (SELECT 1 FROM dealing x JOIN auto y ON x.property_id = y.property_id
          WHERE x.property_id = d.property_id
            AND x.current_responsible_party IS DISTINCT FROM y.current_responsible_party) AS party_differs
FROM (SELECT property_id, count(*) AS n FROM dealing GROUP BY 1) d
JOIN (SELECT property_id, count(*) AS n FROM auto GROUP BY 1) a ON a.property_id = d.property_id""")
AUTO_SINGLE_MATCHES = _with("""
SELECT property_id, address_id, unique_id, objectid, roadname, roadtype, housenumberfirst,
  suburbname, postcode FROM (
  SELECT m.*, count(*) OVER (PARTITION BY property_id) AS n FROM (
    SELECT DISTINCT c.property_id, c.property_no, c.current_responsible_party, c.property_status,
      c.address_id, c.address, c.suburb_and_postcode, k.* EXCLUDE (ptlotsecpn)
    FROM (SELECT DISTINCT * FROM auto) c JOIN linked k ON c.ptlotsecpn = k.ptlotsecpn
    WHERE k.propid IN (SELECT l.propid FROM links l JOIN auto a ON a.ptlotsecpn = l.ptlotsecpn)) m) t
WHERE n = 1""")
NO_MATCH_DIAGNOSIS = _with("""
SELECT k.property_id, k.address_id, k.ptlotsecpn,
  CASE WHEN NOT EXISTS (SELECT 1 FROM lot_link l WHERE l.ptlotsecpn = k.ptlotsecpn) THEN 'no link'
       WHEN NOT EXISTS (SELECT 1 FROM links l WHERE l.ptlotsecpn = k.ptlotsecpn) THEN 'unusable link'
       WHEN NOT EXISTS (SELECT 1 FROM links l JOIN principal p ON p.propid = l.propid
                        WHERE l.ptlotsecpn = k.ptlotsecpn) THEN 'no principal record'
       ELSE 'no record for match key' END AS reason
FROM (SELECT DISTINCT property_id, address_id, ptlotsecpn FROM staged
      WHERE address_id NOT IN (SELECT address_id FROM matches)) k""")
MERGE_CONSISTENT_MATCHES = _with(f"""
SELECT property_id, max(address_id) AS address_id, count(*) AS n_rows,
  {", ".join(f"max({('raw_' + c) if c in ('road_1_type', 'unit_type', 'level_type', 'road_2_type') else c}) AS {c}" for c in ADDRESS_COMPONENTS)},
  max(suburbname) AS suburbname, max(postcode) AS postcode
FROM normalised WHERE property_id_count > 1
GROUP BY property_id
HAVING {" AND ".join(f"count(DISTINCT {('raw_' + c) if c in ('road_1_type', 'unit_type', 'level_type', 'road_2_type') else c}) <= 1" for c in ADDRESS_COMPONENTS)}
  AND count(DISTINCT suburbname) <= 1 AND count(DISTINCT postcode) <= 1""")
ADDRESS_CHANGE_SET = _with(f"""
SELECT * FROM (
  {" UNION ALL ".join(
      f"SELECT u.address_id, '{c}' AS column_name, "
      + (f"strftime(ad.{c}, '%Y-%m-%d %H:%M:%S')" if c == "update_date" else f"CAST(ad.{c} AS VARCHAR)")
      + " AS old_value, "
      + (f"strftime(u.{c}, '%Y-%m-%d %H:%M:%S')" if c == "update_date" else f"CAST(u.{c} AS VARCHAR)")
      + f" AS new_value FROM updates u JOIN address ad ON ad.address_id = u.address_id "
      f"WHERE ad.{c} IS DISTINCT FROM u.{c}"
      for c in ADDRESS_COMPONENTS + ("suburb_id", "address_type_id", "version_no", "update_user", "update_date"))}
) t""")

# Single-table statements.
INCOMPLETE_ADDRESSES = f"SELECT * FROM address ad WHERE {_INCOMPLETE}"
RECENT_DEALINGS = f"""
SELECT * FROM responsibility_change_event
WHERE coalesce(dealing_no, '') <> '' AND create_date > {DEALING_FLOOR} AND create_date > {CUTOFF}
  AND (settlement_date IS NULL OR (settlement_date > {DEALING_FLOOR} AND settlement_date < {AS_OF}))"""
RECENT_AUTO_PROPERTIES = f"""
SELECT * FROM property
WHERE create_date > {CUTOFF} AND create_user = 'ADAPTER' AND end_date IS NULL"""
LOT_KEYS = f"SELECT lot_id, {_lot_key('')} AS ptlotsecpn FROM lot"
CURRENT_PROPERTY_LOTS = f"""
SELECT pl.property_id, pl.lot_id, {_lot_key('l.')} AS ptlotsecpn
FROM property_lot pl JOIN lot l ON pl.lot_id = l.lot_id
WHERE pl.end_date IS NULL AND l.end_date IS NULL"""
RESPONSIBLE_PARTY = """
SELECT r.responsibility_id, r.property_id, r.agency_id, a.name AS agency_name,
  coalesce(a.name, 'Private Party') AS party
FROM responsibility r LEFT JOIN agency a ON a.agency_id = r.agency_id
WHERE r.end_date IS NULL"""
FORMAT_REGISTER_ADDRESSES = f"""
SELECT ad.address_id, {_display('ad.')} AS address, {_label('s.name', 's.postcode')} AS suburb_and_postcode
FROM address ad LEFT JOIN suburb s ON s.suburb_id = ad.suburb_id"""
USABLE_LINKS = """
SELECT ptlotsecpn, propid, sppropid, coalesce(sppropid, propid) AS unique_id
FROM lot_link WHERE propid IS NOT NULL AND propid <> 0"""
PRINCIPAL_ADDRESSES = f"""
SELECT {_SRC_PLAIN}, coalesce(sppropid, propid, 0) AS unique_id
FROM source_address WHERE principaladdresstype = 1"""
QUARANTINE_LOT_LINKS = """
SELECT ptlotsecpn, propid, sppropid, reason FROM (
  SELECT *, CASE WHEN propid IS NULL THEN 'propid missing'
                 WHEN propid = 0 THEN 'propid zero'
                 WHEN len(string_split(ptlotsecpn, '/')) <> 4
                   OR string_split(ptlotsecpn, '/')[1] = '' OR string_split(ptlotsecpn, '/')[2] = ''
                   OR string_split(ptlotsecpn, '/')[4] = '' THEN 'malformed key' END AS reason
  FROM lot_link) t
WHERE reason IS NOT NULL"""
DEDUPE_SOURCE_SNAPSHOT = "SELECT DISTINCT * FROM source_address"
TITLE_CASE_NAMES = f"""
SELECT roadname, {_title('roadname')} AS title
FROM (SELECT DISTINCT roadname FROM source_address WHERE roadname IS NOT NULL) t"""
VOCABULARY_CANONICAL = """
SELECT code_set, upper(name) AS lookup_key, max(name) AS canonical FROM reference_code
WHERE code_set IN ('road_type', 'unit_type', 'level_type') GROUP BY 1, 2"""
REFERENCE_DATA_CONFLICTS = """
SELECT 'suburb' AS code_set, name || '|' || CAST(postcode AS VARCHAR) AS lookup_key,
  count(*) AS n_rows, CAST(min(suburb_id) AS VARCHAR) AS resolved
FROM suburb WHERE name IS NOT NULL AND postcode IS NOT NULL
GROUP BY name, postcode HAVING count(*) > 1
UNION ALL
SELECT code_set, upper(name), count(*), max(name) FROM reference_code
WHERE code_set IN ('road_type', 'unit_type', 'level_type')
GROUP BY code_set, upper(name) HAVING count(*) > 1"""
ADDRESS_COMPLETENESS_BY_SUBURB = f"""
SELECT ad.suburb_id, any_value(s.name) AS suburb_name, count(*) AS addresses,
  count(*) FILTER (WHERE {_INCOMPLETE}) AS incomplete,
  CAST(count(*) FILTER (WHERE {_INCOMPLETE}) AS DOUBLE) / count(*) AS share
FROM address ad LEFT JOIN suburb s ON s.suburb_id = ad.suburb_id
GROUP BY ad.suburb_id"""
INCOMPLETE_BACKLOG_BY_MONTH = f"""
SELECT CAST(date_trunc('month', p.create_date) AS DATE) AS month, count(*) AS properties,
  count(*) FILTER (WHERE p.address_id IN (SELECT address_id FROM address ad WHERE {_INCOMPLETE})) AS incomplete,
  count(*) FILTER (WHERE p.create_user = 'ADAPTER') AS auto
FROM property p WHERE p.end_date IS NULL AND p.create_date IS NOT NULL
GROUP BY 1"""
LOT_LINK_COVERAGE = f"""
SELECT plan_type, count(*) AS lots,
  count(*) FILTER (WHERE k IN (SELECT ptlotsecpn FROM lot_link WHERE propid IS NOT NULL AND propid <> 0)) AS linked,
  count(*) - count(*) FILTER (WHERE k IN (SELECT ptlotsecpn FROM lot_link WHERE propid IS NOT NULL AND propid <> 0)) AS unlinked
FROM (SELECT plan_type, {_lot_key('')} AS k FROM lot WHERE end_date IS NULL) t
GROUP BY plan_type"""
MATCH_KEY_SKEW = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, unique_id) AS INTEGER) AS rank, unique_id, rows
FROM (SELECT coalesce(sppropid, propid, 0) AS unique_id, count(*) AS rows FROM source_address GROUP BY 1) t
ORDER BY rows DESC, unique_id LIMIT 20"""
SHARED_REGISTER_ADDRESSES = """
SELECT address_id, count(DISTINCT property_id) AS properties, min(property_id) AS min_property_id,
  max(property_id) AS max_property_id
FROM property WHERE address_id IS NOT NULL GROUP BY address_id HAVING count(DISTINCT property_id) >= 2"""

# Audits and repairs. The records of a property are those its lots' usable links lead to.
_OWNED = f"""
cur_lots AS ({CURRENT_PROPERTY_LOTS}),
links AS ({USABLE_LINKS}),
principal AS (SELECT DISTINCT * FROM ({PRINCIPAL_ADDRESSES}) t),
owned AS (
  SELECT DISTINCT c.property_id, r.objectid, r.suburbname, r.postcode
  FROM cur_lots c JOIN links l ON l.ptlotsecpn = c.ptlotsecpn
  JOIN principal r ON r.propid = l.propid AND r.unique_id = l.unique_id)"""


def _plain(c: str) -> str:
    return f"upper(trim(coalesce({c}, ''), ' '))"


AUDIT_COMPLETE_ADDRESSES = f"""
WITH {_OWNED},
counted AS (SELECT *, 1 AS property_id_count FROM principal),
{_RULES}
per_property AS (SELECT property_id, count(*) AS n, min(objectid) AS objectid FROM owned GROUP BY property_id),
compared AS (
  SELECT p.property_id, p.address_id, coalesce(n.n, 0) AS n_records, c.objectid,
    concat_ws(',', {", ".join(f"CASE WHEN {_plain('ad.' + c)} <> {_plain('c.' + c)} THEN '{c}' END" for c in ADDRESS_COMPONENTS)},
      CASE WHEN {_plain('s.name')} <> {_plain('c.suburbname')} OR s.postcode IS DISTINCT FROM c.postcode
        THEN 'suburb' END) AS fields
  FROM property p JOIN address ad ON ad.address_id = p.address_id
  LEFT JOIN suburb s ON s.suburb_id = ad.suburb_id
  LEFT JOIN per_property n ON n.property_id = p.property_id
  LEFT JOIN classified c ON n.n = 1 AND c.objectid = n.objectid
  WHERE p.end_date IS NULL AND NOT ({_INCOMPLETE}))
SELECT property_id, address_id, n_records, objectid,
  CASE WHEN n_records = 0 THEN 'no record' WHEN n_records > 1 THEN 'ambiguous'
       WHEN fields = '' THEN 'agrees' ELSE 'differs' END AS status,
  CASE WHEN n_records = 1 THEN nullif(fields, '') END AS differing_fields
FROM compared"""
REPAIR_UNKNOWN_SUBURBS = f"""
WITH {_OWNED},
known AS (SELECT * FROM suburb WHERE upper(rtrim(coalesce(name, ''), ' ')) NOT IN ('', 'UNKNOWN')),
found AS (
  SELECT p.address_id, o.objectid,
    (SELECT min(k.suburb_id) FROM known k WHERE upper(k.name) = upper(o.suburbname)
       AND k.postcode = coalesce(o.postcode, 0)) AS suburb_id
  FROM owned o JOIN property p ON p.property_id = o.property_id),
agreed AS (
  SELECT address_id, count(DISTINCT objectid) AS n, count(DISTINCT suburb_id) AS suburbs, min(suburb_id) AS suburb_id
  FROM found GROUP BY address_id)
SELECT ad.address_id, ad.suburb_id AS old_suburb_id, CASE WHEN g.suburbs = 1 THEN g.suburb_id END AS new_suburb_id,
  coalesce(g.n, 0) AS n_records,
  CASE WHEN g.n IS NULL THEN 'no record' WHEN g.suburbs = 0 THEN 'unresolved' WHEN g.suburbs > 1 THEN 'conflict'
       ELSE 'repaired' END AS outcome
FROM address ad LEFT JOIN agreed g ON g.address_id = ad.address_id
WHERE ad.suburb_id IS NULL OR ad.suburb_id NOT IN (SELECT suburb_id FROM known)"""
MISSING_PROPERTY_LOTS = f"""
WITH links AS ({USABLE_LINKS}),
own AS (
  SELECT DISTINCT property_id, ptlotsecpn FROM ({CURRENT_PROPERTY_LOTS}) t
  WHERE property_id IN (SELECT property_id FROM property WHERE end_date IS NULL)),
keys AS (
  SELECT DISTINCT o.property_id, l.unique_id FROM own o JOIN links l ON l.ptlotsecpn = o.ptlotsecpn
  WHERE l.unique_id <> 0),
missing AS (
  SELECT k.property_id, l.ptlotsecpn FROM keys k JOIN links l ON l.unique_id = k.unique_id
  EXCEPT SELECT property_id, ptlotsecpn FROM own),
registered AS ({LOT_KEYS}),
former AS (
  SELECT DISTINCT pl.property_id, r.ptlotsecpn FROM property_lot pl JOIN registered r ON r.lot_id = pl.lot_id),
placed AS (
  SELECT m.*, (SELECT min(o.property_id) FROM own o WHERE o.ptlotsecpn = m.ptlotsecpn) AS other_property_id,
    EXISTS (SELECT 1 FROM former f WHERE f.property_id = m.property_id AND f.ptlotsecpn = m.ptlotsecpn) AS former
  FROM missing m)
SELECT property_id, ptlotsecpn,
  CASE WHEN former THEN 'former lot' WHEN other_property_id IS NOT NULL THEN 'other property'
       WHEN ptlotsecpn IN (SELECT ptlotsecpn FROM registered) THEN 'no property' ELSE 'not in register' END AS place,
  other_property_id
FROM placed"""
REPAIR_LOT_KEYS = f"""
WITH unlinked AS (
  SELECT *, {_lot_key('')} AS k FROM lot
  WHERE end_date IS NULL AND {_lot_key('')} NOT IN (SELECT ptlotsecpn FROM lot_link)),
free AS (
  SELECT DISTINCT ptlotsecpn, string_split(ptlotsecpn, '/') AS s FROM lot_link
  WHERE len(string_split(ptlotsecpn, '/')) = 4 AND ptlotsecpn NOT IN (SELECT {_lot_key('')} FROM lot)),
fits AS (
  SELECT u.lot_id, f.ptlotsecpn,
    {" AND ".join(f"{_plain(f's[{i}]')} = {_plain(c)}" for i, c in enumerate(("plan_type", "lot_no", "section_no"), 1))} AS same
  FROM unlinked u JOIN free f ON {_plain('s[4]')} = {_plain('u.plan_no')} AND {_plain('u.plan_no')} <> ''
  WHERE {" AND ".join(f"({_plain(c)} = '' OR {_plain(f's[{i}]')} = {_plain(c)})" for i, c in enumerate(("plan_type", "lot_no", "section_no"), 1))}),
chosen AS (SELECT *, bool_or(same) OVER (PARTITION BY lot_id) AS any_same FROM fits),
counts AS (
  SELECT lot_id, count(*) AS n, min(ptlotsecpn) AS k FROM chosen WHERE same OR NOT any_same GROUP BY lot_id),
judged AS (SELECT *, count(*) FILTER (WHERE n = 1) OVER (PARTITION BY k) AS claims FROM counts)
SELECT u.lot_id, u.k AS old_ptlotsecpn, CASE WHEN j.n = 1 AND j.claims = 1 THEN j.k END AS new_ptlotsecpn,
  coalesce(j.n, 0) AS n_keys,
  CASE WHEN j.n IS NULL THEN 'no key' WHEN j.n = 1 AND j.claims = 1 THEN 'repaired' ELSE 'ambiguous' END AS outcome
FROM unlinked u LEFT JOIN judged j ON j.lot_id = u.lot_id"""

QUERIES: dict[str, str] = {
    "audit_complete_addresses": AUDIT_COMPLETE_ADDRESSES,
    "repair_unknown_suburbs": REPAIR_UNKNOWN_SUBURBS,
    "missing_property_lots": MISSING_PROPERTY_LOTS,
    "repair_lot_keys": REPAIR_LOT_KEYS,
    "stage_candidates": STAGE_CANDIDATES,
    "dealing_candidates": DEALING_CANDIDATES,
    "auto_candidates": AUTO_CANDIDATES,
    "distinct_candidate_lots": DISTINCT_CANDIDATE_LOTS,
    "candidate_lot_links": CANDIDATE_LOT_LINKS,
    "candidate_source_addresses": CANDIDATE_SOURCE_ADDRESSES,
    "linked_source_addresses": LINKED_SOURCE_ADDRESSES,
    "candidate_matches": CANDIDATE_MATCHES,
    "counted_matches": COUNTED_MATCHES,
    "exception_report": EXCEPTION_REPORT,
    "no_match_report": NO_MATCH_REPORT,
    "reconcile_addresses": RECONCILE_ADDRESSES,
    "resume_reconcile_run": RECONCILE_ADDRESSES,
    "incremental_reconcile": RECONCILE_ADDRESSES,
    "reconcile_summary": RECONCILE_SUMMARY,
    "publish_address_snapshot": PUBLISH_ADDRESS_SNAPSHOT,
    "normalise_components": NORMALISE_COMPONENTS,
    "resolve_suburbs": RESOLVE_SUBURBS,
    "validate_road_types": VALIDATE_ROAD_TYPES,
    "validate_unit_types": VALIDATE_UNIT_TYPES,
    "validate_level_types": VALIDATE_LEVEL_TYPES,
    "classify_updates": CLASSIFY_UPDATES,
    "version_updates": VERSION_UPDATES,
    "shared_source_matches": SHARED_SOURCE_MATCHES,
    "exception_reason_counts": EXCEPTION_REASON_COUNTS,
    "unmatched_source_suburbs": UNMATCHED_SOURCE_SUBURBS,
    "unknown_type_values": UNKNOWN_TYPE_VALUES,
    "candidate_branch_overlap": CANDIDATE_BRANCH_OVERLAP,
    "auto_single_matches": AUTO_SINGLE_MATCHES,
    "no_match_diagnosis": NO_MATCH_DIAGNOSIS,
    "merge_consistent_matches": MERGE_CONSISTENT_MATCHES,
    "address_change_set": ADDRESS_CHANGE_SET,
    "stream_dealing_candidates": DEALING_CANDIDATES,
    "incomplete_addresses": INCOMPLETE_ADDRESSES,
    "recent_dealings": RECENT_DEALINGS,
    "recent_auto_properties": RECENT_AUTO_PROPERTIES,
    "lot_keys": LOT_KEYS,
    "current_property_lots": CURRENT_PROPERTY_LOTS,
    "responsible_party": RESPONSIBLE_PARTY,
    "format_register_addresses": FORMAT_REGISTER_ADDRESSES,
    "usable_links": USABLE_LINKS,
    "principal_addresses": PRINCIPAL_ADDRESSES,
    "quarantine_lot_links": QUARANTINE_LOT_LINKS,
    "stream_lot_link_quarantine": QUARANTINE_LOT_LINKS,
    "dedupe_source_snapshot": DEDUPE_SOURCE_SNAPSHOT,
    "stream_source_snapshot_upsert": DEDUPE_SOURCE_SNAPSHOT,
    "title_case_names": TITLE_CASE_NAMES,
    "vocabulary_canonical": VOCABULARY_CANONICAL,
    "reference_data_conflicts": REFERENCE_DATA_CONFLICTS,
    "address_completeness_by_suburb": ADDRESS_COMPLETENESS_BY_SUBURB,
    "incomplete_backlog_by_month": INCOMPLETE_BACKLOG_BY_MONTH,
    "lot_link_coverage": LOT_LINK_COVERAGE,
    "match_key_skew": MATCH_KEY_SKEW,
    "shared_register_addresses": SHARED_REGISTER_ADDRESSES,
}
