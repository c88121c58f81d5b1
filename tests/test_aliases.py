"""Suburb names: resolving them exactly, and suggesting the nearest ones. All rows are made up."""

import random

from parcelmend import schemas
from parcelmend.operators.aliases import nearest_names, suggest_suburb_aliases
from parcelmend.operators.validation import with_suburb


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suburbs_resolve_by_upper_case_and_postcode(spark):
    suburbs = spark.createDataFrame(
        [(5, "St Ives", 2075), (4, "ST IVES", 2075), (6, "Élan", 0), (7, "GLEBE ", 2037), (8, None, 2000), (9, "LOST", None)],
        schemas.SUBURB)
    asked = [("st ives", 2075, 4), ("St Ives", 2076, 0), ("ÉLAN", None, 6), ("élan", 0, 6), ("ELAN", 0, 0),
             ("Glebe", 2037, 0), ("glebe ", 2037, 7), (None, 2000, 0), ("Lost", None, 0)]
    got = with_suburb(spark.createDataFrame(asked, "suburbname string, postcode int, expected long"), suburbs).collect()
    assert len(got) == len(asked) and all(r.suburb_id == r.expected for r in got)


def test_nearest_names_equal_all_pairs(spark):
    rng = random.Random(3)
    known = ["".join(rng.choices("ABCD É", k=rng.randrange(1, 14))) for _ in range(120)]
    names = ["".join(rng.choices("ABCDX É", k=rng.randrange(1, 16))) for _ in range(60)] + known[:5] + ["Z" * 30, "Z"]
    names += [k[:3] + "X" + k[4:] for k in known[5:40]]
    got = nearest_names(spark.createDataFrame([(n,) for n in names], "name string"),
                        spark.createDataFrame([(k,) for k in known], "known string")).collect()
    expected = set()
    for name in names:
        distances = {k: edits(name, k) for k in known}
        expected |= {(name, k, d) for k, d in distances.items() if d == min(distances.values())}
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_suggestions(spark):
    suburbs = spark.createDataFrame(
        [(1, "NORTHVALE", 2001), (2, "Northvale ", 2002), (3, "UNKNOWN", None), (4, " ", 1), (5, "SOUTHVALE", None)], schemas.SUBURB)
    source = spark.createDataFrame(
        [(1, "NORTHVALE", 2001), (2, " NORTHVALE", 2001), (2, " NORTHVALE", 2001), (3, "NORTHVAL", None), (4, " ", 2001),
         (5, None, 2001), (6, "SOUTHVALE", 2005), (7, "UNKNOWM", 1)], "objectid long, suburbname string, postcode int")
    got = {tuple(r) for r in suggest_suburb_aliases(source, suburbs).collect()}
    assert {r for r in got if r[0] != "UNKNOWM"} == {
        (" NORTHVALE", 2001, 1, 0, True, 1), (" NORTHVALE", 2001, 2, 0, False, 1),
        ("NORTHVAL", None, 1, 1, False, 1), ("NORTHVAL", None, 2, 1, False, 1), ("SOUTHVALE", 2005, 5, 0, False, 1)}
    assert {r[2] for r in got if r[0] == "UNKNOWM"} <= {1, 2, 5}
    assert suggest_suburb_aliases(source, suburbs.limit(0)).collect() == []
    assert suggest_suburb_aliases(source.limit(0), suburbs).collect() == []
