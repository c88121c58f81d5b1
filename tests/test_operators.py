"""Operators without reference SQL, checked against brute force, exact round trips or laws."""

import json
from collections import Counter, defaultdict

import pytest

from pyspark.sql import functions as F

from parcelmend import jobs, schemas
from parcelmend.operators.analysis import approx_heavy_hitters, batch_keys, connected_clusters
from parcelmend.operators.reports import propose_multi_match_addresses
from parcelmend.plans.reconcile import Reconciliation
from parcelmend.schemas import LOT_LINK
from parcelmend.settings import RunSettings
from parcelmend.sources.service import parse_feature_bodies
from parcelmend.sources.storage import VersionedTable, Workspace
from parcelmend.sources.tables import Tables


@pytest.mark.parametrize("n,batches", [(199, 1), (200, 1), (201, 2), (400, 2), (0, 0)])
def test_batch_keys_counts(spark, n, batches):
    keys = spark.createDataFrame([(f"DP/{i}//1",) for i in range(n)], "ptlotsecpn string").repartition(3)
    rows = batch_keys(keys, "ptlotsecpn", 200).collect()
    assert len(rows) == n and len({r.ptlotsecpn for r in rows}) == n
    sizes = Counter(r.batch_id for r in rows)
    assert len(sizes) == batches and all(s <= 200 for s in sizes.values())


def test_heavy_hitters_against_exact_counts(spark):
    # Made-up keys: one hot key with 30% of rows, a few at 1-2%, a long tail of singletons.
    values = [7] * 3000 + [8] * 200 + [9] * 120 + [10] * 40 + list(range(100, 6740))
    df = spark.createDataFrame([(v,) for v in values], "unique_id long").repartition(4)
    got = {r.unique_id: r.rows_approx for r in approx_heavy_hitters(df, "unique_id").collect()}
    exact, n = Counter(values), len(values)
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.005 * n:
            assert key not in got
    for key, approx in got.items():
        assert abs(approx - exact[key]) <= 0.001 * n


def test_stored_sketches_read_only_new_files(spark, data_root, scratch):
    source = Tables(spark, f"{data_root}/sf0.001")["source_address"]
    path = f"{scratch}/source_address.parquet"
    source.repartition(3).write.parquet(path)
    ask = lambda: {tuple(r) for r in jobs.approx_match_key_heavy_hitters(spark, scratch, f"{scratch}/sketches").collect()}
    assert ask() == {tuple(r) for r in jobs.approx_match_key_heavy_hitters(spark, scratch).collect()}
    source.limit(400).withColumns({"propid": F.lit(77).cast("long"), "sppropid": F.lit(None).cast("long")}).write.mode("append").parquet(path)
    assert 77 in {key for key, _ in ask()}
    sketches = VersionedTable(spark, f"{scratch}/sketches")
    assert sketches.version().number == 2
    parts = sketches.read().groupBy("part").count().collect()
    assert len(parts) == len(Tables(spark, scratch)["source_address"].inputFiles()) and {r["count"] for r in parts} == {1}


def test_proposed_addresses_of_several_matches(spark):
    """A merge, a range and a note; the rows are made up."""
    def match(property_id, **values):
        row = dict.fromkeys([*schemas.ADDRESS_COMPONENTS, "suburbname", "postcode"])
        return row | {"road_1_name": "George", "suburbname": "NORTHVALE", "postcode": 2001} | values | {
            "property_id": property_id, "address_id": property_id + 100, "property_id_count": 2}

    rows = [match(1, house_no_1="5"), match(1, unit_no="2"),
            match(2, house_no_1="9"), match(2, house_no_1="11"),
            match(3, house_no_1="100", house_no_2="104"), match(3, house_no_1="98"),
            match(4, house_no_1="1"), match(4, house_no_1="3", house_no_1_suffix="A"),
            match(5, house_no_1="1"), match(5, house_no_1="1", road_1_name="Pitt", postcode=None, suburbname="O'HARA"),
            match(6) | {"property_id_count": 1}]
    schema = ", ".join(f"{c} {'int' if c == 'postcode' else 'string'}" for c in rows[0] if c not in (
        "property_id", "address_id", "property_id_count")) + ", property_id long, address_id long, property_id_count long"
    got = {r.property_id: r for r in propose_multi_match_addresses(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r.proposal, r.house_no_1, r.house_no_2, r.unit_no, r.road_1_name, r.location_descriptor, r.suburbname, r.postcode)
            for k, r in got.items()} == {
        1: ("merged", "5", None, "2", "George", None, "NORTHVALE", 2001),
        2: ("range", "9", "11", None, "George", None, "NORTHVALE", 2001),
        3: ("range", "98", "104", None, "George", None, "NORTHVALE", 2001),
        4: ("multiple", None, None, None, None, "(Multiple Addresses)", "NORTHVALE", 2001),
        5: ("multiple", None, None, None, None, "(Multiple Addresses)", None, 2001)}
    assert got[3].address_id == 103 and got[3].n_rows == 2


def test_clusters_against_union_find(spark):
    # Made-up edges: a chain, a star on one key, and isolated pairs.
    edges = [(1, 100), (2, 100), (2, 101), (3, 101), (3, 102), (4, 102), (10, 200), (11, 200),
             (12, 200), (13, 200), (20, 300), (21, 301)]
    df = spark.createDataFrame(edges, "property_id long, unique_id long")
    got = {r.property_id: (r.cluster_id, r.cluster_properties, r.cluster_keys)
           for r in connected_clusters(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for p, k in edges:
        parent[find(("p", p))] = find(("k", k))
    members = defaultdict(set)
    for p, k in edges:
        members[find(("p", p))].update({("p", p), ("k", k)})
    for p, _ in edges:
        group = members[find(("p", p))]
        props = [x[1] for x in group if x[0] == "p"]
        assert got[p] == (min(props), len(props), len(group) - len(props))


def test_parse_rejects_error_and_truncated_bodies(spark):
    ok = [(1, json.dumps({"features": [{"attributes": {"ptlotsecpn": "A", "propid": 1}}]})),
          (2, json.dumps({"features": []})), (3, "{}")]
    rows = parse_feature_bodies(spark.createDataFrame(ok, "batch_id long, body string"), LOT_LINK)
    assert [tuple(r) for r in rows.collect()] == [("A", 1, None)]
    for body in (json.dumps({"error": {"code": 400, "message": "bad"}}),
                 json.dumps({"features": [], "exceededTransferLimit": True}), "{not json"):
        bad = spark.createDataFrame([(1, body)], "batch_id long, body string")
        with pytest.raises(Exception):
            parse_feature_bodies(bad, LOT_LINK).collect()


def test_resumed_run_equals_uninterrupted_run(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    settings = RunSettings()
    whole = Reconciliation(spark, Tables(spark, folder), settings,
                           Workspace(spark, f"{scratch}/whole")).run()
    # A run stopped after matching, with files of a half-written step left behind.
    ws = Workspace(spark, f"{scratch}/stopped")
    first = Reconciliation(spark, Tables(spark, folder), settings, ws)
    first.counted()
    spark.range(3).write.parquet(ws.path("updates"))
    resumed = Reconciliation(spark, Tables(spark, folder), settings,
                             Workspace(spark, f"{scratch}/stopped")).run()
    again = Reconciliation(spark, Tables(spark, folder), settings,
                           Workspace(spark, f"{scratch}/stopped")).run()
    for name in ("updates", "address_snapshot", "exceptions", "no_match", "summary"):
        a = sorted(map(tuple, getattr(whole, name).collect()), key=str)
        b = sorted(map(tuple, getattr(resumed, name).collect()), key=str)
        c = sorted(map(tuple, getattr(again, name).collect()), key=str)
        assert a == b == c, name


def test_write_run_reports_counts_what_it_wrote(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    out = {r.report: r for r in jobs.write_run_reports(spark, folder, work_dir=scratch).collect()}
    assert set(out) == {"exceptions", "no_match"}
    for name, r in out.items():
        assert r.run_stamp == "20260630_120000"
        written = spark.read.parquet(f"{scratch}/20260630_120000-*/reports/{name}_20260630_120000")
        assert written.count() == r.row_count
        assert "exception_reason" in written.columns or name == "no_match"


def test_backfill_candidates_include_the_recent_ones(spark, data_root):
    folder = f"{data_root}/odd"
    recent = Reconciliation(spark, Tables(spark, folder), RunSettings()).candidates()
    full = Reconciliation(spark, Tables(spark, folder),
                          RunSettings(lookback_days=None)).candidates()
    assert recent.distinct().subtract(full.distinct()).count() == 0


def test_streaming_restart_neither_loses_nor_repeats(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    first = jobs.stream_lot_link_quarantine(spark, folder, work_dir=scratch).count()
    again = jobs.stream_lot_link_quarantine(spark, folder, work_dir=scratch).count()
    batch = jobs.quarantine_lot_links(spark, folder).count()
    assert first == again == batch


def test_approx_summary_is_close(spark, data_root):
    folder = f"{data_root}/odd"
    approx = jobs.approx_summary_counts(spark, folder).first()
    exact = jobs.reconcile_summary(spark, folder).first()
    assert approx.updated == exact.updated
    assert abs(approx.total_approx - exact.total) <= 0.02 * exact.total
    assert abs(approx.exceptions_approx - exact.exceptions) <= 0.02 * max(exact.exceptions, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_dealing_stream_restart_equals_batch(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    first = _rows(jobs.stream_dealing_candidates(spark, folder, work_dir=scratch))
    again = _rows(jobs.stream_dealing_candidates(spark, folder, work_dir=scratch))
    batch = _rows(jobs.dealing_candidates(spark, folder))
    assert first == again == batch
    assert len(batch) == len(set(batch))


def test_snapshot_upsert_restart_equals_dedupe(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    first = _rows(jobs.stream_source_snapshot_upsert(spark, folder, work_dir=scratch))
    again = _rows(jobs.stream_source_snapshot_upsert(spark, folder, work_dir=scratch))
    assert first == again == _rows(jobs.dedupe_source_snapshot(spark, folder))
