"""The paged client against made-up services: functions that answer from fixed rows."""

import json
import re

import pytest

from parcelmend import jobs
from parcelmend.operators.matching import candidate_lot_links
from parcelmend.schemas import LOT_LINK
from parcelmend.sources.service import FeatureClient, RemoteLookup
from tests.builders import AS_OF, World

LINKS = [("DP/1//100", 500, None), ("DP/2//100", 0, None), ("DP/3//100", 600, 9), ("DP/3//100", 600, 9),
         ("SP/4//9", None, None), *[("SP/5//9", 700, unit) for unit in range(1, 24)]]


def made_up_service(layers, fail_until=1, drop=0):
    """Answers a filter on one column from rows by layer. Every request fails until its attempt
    `fail_until`; pages lack their last `drop` features."""
    def transport(request):
        if request["attempt"] < fail_until:
            raise OSError("made-up outage")
        column, listed = re.match(r"(\w+) in \((.*?)\)", request["where"]).groups()
        keys = {k.strip("'") for k in listed.split(",")}
        rows = [r for r in layers[request["layer"]] if str(r[column]) in keys]
        if request["offset"] is None:
            return json.dumps({"count": len(rows)})
        page = rows[request["offset"]: request["offset"] + request["limit"]]
        more = request["offset"] + len(page) < len(rows)
        return json.dumps({"features": [{"attributes": r} for r in page[: len(page) - drop]], "exceededTransferLimit": more})
    return transport


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def link_lookup(**changes):
    named = [dict(zip(("ptlotsecpn", "propid", "sppropid"), link)) for link in LINKS]
    service = {k: changes.pop(k) for k in ("fail_until", "drop") if k in changes}
    client = FeatureClient(made_up_service({"10": named}, **service), backoff=0.01, **changes)
    return RemoteLookup(client, batch_size=2, lot_pause=0)


@pytest.fixture()
def lots(spark):
    return spark.createDataFrame([(k,) for k in ("DP/1//100", "DP/2//100", "DP/3//100", "SP/5//9", "X/1//1")], "ptlotsecpn string")


@pytest.mark.parametrize("page_size,fail_until", [(1000, 1), (5, 1), (1, 3)])
def test_pages_and_failures_change_nothing(spark, lots, page_size, fail_until):
    found = link_lookup(page_size=page_size, fail_until=fail_until).links(lots)
    assert rows(found) == rows(candidate_lot_links(lots, spark.createDataFrame(LINKS, LOT_LINK)))


def test_lasting_failures_and_missing_features_fail_the_job(lots):
    with pytest.raises(Exception, match="made-up outage"):
        link_lookup(fail_until=9, attempts=2).links(lots)
    with pytest.raises(Exception, match="features from"):
        link_lookup(page_size=5, drop=1).links(lots)


def test_a_run_on_given_tables_and_a_service(spark):
    """The register comes as DataFrames, links and records from a service alone."""
    world = World()
    tables = world.tables(spark)
    expected = rows(jobs.reconcile_addresses(spark, tables, AS_OF))
    assert len(expected) == 1
    register = {name: t for name, t in tables.items() if name not in ("lot_link", "source_address")}
    client = FeatureClient(made_up_service({"10": world.rows["lot_link"], "9": world.rows["source_address"]}))
    lookup = RemoteLookup(client, lot_pause=0)
    assert rows(jobs.reconcile_addresses(spark, register, AS_OF, lookup=lookup)) == expected


def test_without_candidates_nothing_is_asked(spark):
    def transport(request):
        raise AssertionError("no request was due")

    world = World()
    world.rows["property"][0]["create_user"] = "CLERK"
    lookup = RemoteLookup(FeatureClient(transport, attempts=1))
    assert rows(jobs.reconcile_addresses(spark, world.tables(spark), AS_OF, lookup=lookup)) == []
