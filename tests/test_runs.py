"""Runs that share a working folder, and tables whose files changed."""

import pytest
from pyspark.sql import functions as F

from parcelmend import jobs, schemas
from parcelmend.sources.storage import VersionedTable, Workspace
from parcelmend.sources.tables import SchemaMismatch, Tables
from parcelmend.streaming.jobs import read_stream, stream_source_snapshot_upsert


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_runs_of_other_dates_in_one_folder_equal_fresh_ones(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    for as_of in ("2026-06-30T12:00:00Z", "2024-06-30T12:00:00Z", "2026-06-30T12:00:00Z"):
        shared = jobs.stage_candidates(spark, folder, as_of, work_dir=scratch)
        assert rows(shared) == rows(jobs.stage_candidates(spark, folder, as_of))


def test_changed_columns_fail_at_a_path_read_before(spark, data_root, scratch):
    suburbs = Tables(spark, f"{data_root}/odd")["suburb"]
    suburbs.write.parquet(f"{scratch}/suburb.parquet")
    assert Tables(spark, scratch)["suburb"].count() == suburbs.count()
    suburbs.withColumnRenamed("name", "title").write.mode("append").parquet(f"{scratch}/suburb.parquet")
    with pytest.raises(SchemaMismatch):
        Tables(spark, scratch)["suburb"]


def test_a_file_that_lacks_a_column_fails_the_checks(spark, data_root, scratch):
    tables = Tables(spark, f"{data_root}/odd")
    for name in schemas.TABLES:
        tables[name].write.parquet(f"{scratch}/{name}.parquet")
    tables["suburb"].drop("postcode").write.mode("append").parquet(f"{scratch}/suburb.parquet")
    with pytest.raises(SchemaMismatch):
        jobs.register_quality_checks(spark, scratch)


def test_quarantine_and_snapshot_are_written(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    out = rows(jobs.quarantine_lot_links(spark, folder, work_dir=f"{scratch}/links"))
    assert out == rows(spark.read.parquet(f"{scratch}/links/lot-links-*/quarantine"))
    usable = spark.read.parquet(f"{scratch}/links/lot-links-*/usable_links")
    assert rows(usable) == rows(jobs.usable_links(spark, folder))
    jobs.dedupe_source_snapshot(spark, folder, work_dir=f"{scratch}/source")
    snapshot = spark.read.parquet(f"{scratch}/source/source-snapshot-*/source_address")
    assert snapshot.groupBy("objectid").count().where(F.col("count") > 1).isEmpty()


def test_changed_links_are_quarantined_anew(spark, data_root, scratch):
    links = Tables(spark, f"{data_root}/odd")["lot_link"]
    path = f"{scratch}/in/lot_link.parquet"
    links.write.parquet(path)
    first = rows(jobs.quarantine_lot_links(spark, f"{scratch}/in", work_dir=f"{scratch}/out"))
    links.where("propid IS NULL").write.mode("append").parquet(path)
    again = rows(jobs.quarantine_lot_links(spark, f"{scratch}/in", work_dir=f"{scratch}/out"))
    assert again == rows(jobs.quarantine_lot_links(spark, f"{scratch}/in")) and len(again) > len(first)


def test_a_write_that_stops_leaves_the_version_before_it(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/numbers")
    table.publish(spark.range(5))
    spark.range(100).write.mode("append").parquet(table.location)  # stopped before its manifest
    assert table.read().count() == 5
    with open(f"{table.location}/_versions/000000000002-x.json", "w") as cut_short:
        cut_short.write('{"version": 2, "fi')
    assert table.version().number == 1 and table.read().count() == 5
    old = table.version()
    table.publish(spark.range(5, 7), 2, kept=old.files)
    assert table.read().count() == 7 and table.read(old).count() == 5


def test_upserts_rewrite_only_the_buckets_they_touch(spark, data_root, scratch):
    """Three batches, one file each, in which later rows replace earlier ones."""
    source = Tables(spark, f"{data_root}/odd")["source_address"].dropDuplicates(["objectid"]).cache()
    ids = sorted(r.objectid for r in source.select("objectid").collect())
    parts = [source.where(F.col("objectid") < ids[len(ids) // 2]),
             source.where(F.col("objectid") >= ids[len(ids) // 2]).union(source.where(F.col("objectid") == ids[0])),
             source.where(F.col("objectid").isin(ids[3], ids[-1])).withColumn("roadname", F.lit("RENAMED"))]
    ws, versions = Workspace(spark, f"{scratch}/out"), []
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in/source_address.parquet")
        stream = read_stream(spark, f"{scratch}/in", "source_address", files_per_batch=1)
        snapshot = stream_source_snapshot_upsert(spark, stream, ws, buckets=16)
        versions.append(ws.table("snapshot").version())
    expected = source.withColumn("roadname", F.when(
        F.col("objectid").isin(ids[3], ids[-1]), "RENAMED").otherwise(F.col("roadname")))
    assert rows(snapshot) == rows(expected)
    assert [v.number for v in versions] == [0, 1, 2]
    assert len({f.split("/")[0] for f in set(versions[2].files) - set(versions[1].files)}) <= 2
    assert len(set(versions[2].files) & set(versions[1].files)) >= 14


def test_auto_matches_use_only_their_own_records(spark, data_root):
    from parcelmend.reference_sql import AUTO_SINGLE_MATCHES
    from parcelmend.testing import differences, duckdb_connection
    folder = f"{data_root}/sf0.001"
    assert differences(jobs.auto_single_matches(spark, folder), duckdb_connection(folder), AUTO_SINGLE_MATCHES) is None


def test_reconciling_in_batches_ends_with_the_updates_of_one_run(spark, data_root, scratch):
    """Properties and events come in several files, the last ones after a restart."""
    tables = Tables(spark, f"{data_root}/odd")
    arriving = ("property", "responsibility_change_event")
    for name in schemas.TABLES:
        if name not in arriving:
            tables[name].write.parquet(f"{scratch}/in/{name}.parquet")
    for later in (False, True):
        for name in arriving:
            rows_now = tables[name].where((F.abs(F.hash(schemas.TABLES[name].names[0])) % 3 == 0) == F.lit(later))
            rows_now.repartition(1 if later else 2).write.mode("append").parquet(f"{scratch}/in/{name}.parquet")
        got = jobs.incremental_reconcile(spark, f"{scratch}/in", work_dir=f"{scratch}/out", files_per_batch=1)
    expected = rows(jobs.reconcile_addresses(spark, f"{data_root}/odd"))
    assert expected and rows(got) == expected
