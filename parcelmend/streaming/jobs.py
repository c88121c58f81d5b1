"""Streaming jobs. Each reads one table as a stream of files, keeps its progress in a checkpoint
under its working location, and publishes exactly once per micro-batch, so a stopped job
restarted on the same location neither loses nor repeats rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmend import schemas
from parcelmend.operators import candidates as cand
from parcelmend.operators import matching
from parcelmend.plans.reconcile import Reconciliation
from parcelmend.settings import RunSettings
from parcelmend.sources.storage import VersionedTable, Workspace, written
from parcelmend.sources.tables import table_path


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A table's files as a stream, read with the table's declared schema.

    A table stored as a folder of files is streamed file by file; a table stored as a single
    file is picked out of its parent folder by name. A micro-batch takes all files there are,
    or `files_per_batch` at most.
    """
    path = table_path(folder, table)
    reader = spark.readStream.schema(schemas.TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", jpath.getName()).parquet(str(jpath.getParent()))


class _StreamTables(Mapping):
    """Static tables, except one table that is a stream."""

    def __init__(self, static, name: str, stream: DataFrame):
        self.static, self.name, self.stream = static, name, stream

    def __getitem__(self, table):
        return self.stream if table == self.name else self.static[table]

    def __iter__(self):
        return iter(schemas.TABLES)

    def __len__(self):
        return len(schemas.TABLES)


def _run_available(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_dealing_candidates(spark: SparkSession, tables, events: DataFrame, ws: Workspace,
                              settings: RunSettings = RunSettings()) -> DataFrame:
    """Dealing candidates of a stream of change events, joined to the static register.

    Distinct rows are kept by streaming de-duplication (its state lives in the checkpoint), and
    the file sink commits each micro-batch once, so the output equals the batch query over all
    events whatever the batch boundaries.
    """
    rows = cand.dealing_candidates(_StreamTables(tables, "responsibility_change_event", events),
                                   settings)
    out = ws.path("dealing_candidates")
    _run_available(rows.writeStream.format("parquet").option("path", out),
                   ws.path("_checkpoints/dealing_candidates"))
    return spark.read.schema(schemas.CANDIDATES).parquet(out)


def stream_lot_link_quarantine(spark: SparkSession, links: DataFrame, ws: Workspace) -> DataFrame:
    """Split a stream of lot links into usable links and quarantined rows.

    Each micro-batch publishes both sides under its batch id; a replayed batch finds them
    published and writes nothing again.
    """
    def split(batch: DataFrame, batch_id: int) -> None:
        ws.materialise(f"quarantine/batch_id={batch_id}",
                       lambda: matching.quarantine_lot_links(batch))
        ws.materialise(f"usable_links/batch_id={batch_id}", lambda: matching.usable_links(batch))

    _run_available(links.writeStream.foreachBatch(split), ws.path("_checkpoints/lot_links"))
    return _read_batches(spark, ws, "quarantine",
                         "ptlotsecpn string, propid bigint, sppropid bigint, reason string")


def usable_side_output(spark: SparkSession, ws: Workspace) -> DataFrame:
    return _read_batches(spark, ws, "usable_links",
                         "ptlotsecpn string, propid bigint, sppropid bigint, unique_id bigint")


def _read_batches(spark: SparkSession, ws: Workspace, name: str, ddl: str) -> DataFrame:
    files = []
    for part in ws.parts(name):
        version = ws.table(f"{name}/{part}").version()
        files += [ws.path(f"{name}/{part}/{f}") for f in version.files] if version else []
    return spark.read.schema(ddl).parquet(*files) if files else spark.createDataFrame([], ddl)


def _merge(table: VersionedTable, number: int, key: str, replaced: DataFrame, rows: DataFrame, buckets: int) -> None:
    """Version `number` of a table in buckets by `key`: `rows` stand in place of all rows whose key is in
    `replaced`.

    Only buckets of these keys are rewritten; the new version lists their files beside those of the
    others. A version that exists stays as it is, so that a replayed batch changes nothing.
    """
    newest = table.version()
    if newest is not None and newest.number >= number:
        return
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    incoming = rows.withColumn("bucket", bucket)
    old = []
    if newest is not None:
        touched = {f"bucket={r.bucket}" for r in replaced.select(bucket.alias("bucket")).distinct().collect()}
        old = [f for f in newest.files if f.split("/")[0] in touched]
    if old:
        incoming = table.read(newest, old).select(*incoming.columns).join(
            replaced.select(key), key, "left_anti").select(*incoming.columns).unionByName(incoming)
    table.publish(incoming, number, set(newest.files) - set(old) if newest else (), ["bucket"])


def stream_source_snapshot_upsert(spark: SparkSession, features: DataFrame, ws: Workspace,
                                  buckets: int = 64) -> DataFrame:
    """Upsert a stream of feature rows into a snapshot keyed by objectid.

    A version of the snapshot is visible once it is complete, and bears its batch's number.
    """
    table = ws.table("snapshot")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        incoming = written(batch.dropDuplicates(["objectid"]))
        _merge(table, batch_id, "objectid", incoming, incoming, buckets)

    _run_available(features.writeStream.foreachBatch(upsert), ws.path("_checkpoints/snapshot"))
    if table.version() is None:
        return spark.createDataFrame([], schemas.SOURCE_ADDRESS)
    return table.read().select(*schemas.SOURCE_ADDRESS_COLUMNS)


def incremental_reconcile(spark: SparkSession, tables, properties: DataFrame, events: DataFrame, ws: Workspace,
                          settings: RunSettings = RunSettings(), buckets: int = 64) -> DataFrame:
    """Reconcile as properties and responsibility change events arrive; returns the updates so far.

    A batch settles the addresses of its properties and of those that its events concern: all that has
    arrived about them is reconciled anew, and the result replaces their earlier updates. An update can
    so change, or go, once another property shares the address or a dealing makes it ambiguous. In the
    end the updates are those of one run over everything, however it was split into batches. The other
    tables are read as they stand; a property arrives once, and repeated rows change nothing.
    """
    streams = {"property": properties, "responsibility_change_event": events}
    arrived = {name: ws.table(f"arrived/{name}") for name in streams}
    updates = ws.table("updates")

    def settle(batch: DataFrame, batch_id: int) -> None:
        new = {}
        rows = written(batch)
        for name, table in arrived.items():
            new[name] = rows.where(F.col(name).isNotNull()).select(f"{name}.*")
            newest = table.version()
            if newest is None or newest.number < batch_id:
                table.publish(new[name], batch_id, newest.files if newest else ())
        known = {name: table.read() for name, table in arrived.items()}
        concerned = (tables["responsibility_change"]
                     .join(new["responsibility_change_event"], "responsibility_change_event_id", "left_semi")
                     .select(F.col("to_responsibility_id").alias("responsibility_id"))
                     .join(tables["responsibility"], "responsibility_id").select("property_id"))
        touched = written(known["property"].join(
            new["property"].select("property_id").unionByName(concerned), "property_id", "left_semi")
            .where("address_id IS NOT NULL").select("address_id").distinct())
        known["property"] = written(known["property"].join(touched, "address_id", "left_semi")
                                    .select(*schemas.PROPERTY.names))
        run = Reconciliation(spark, {**{name: tables[name] for name in schemas.TABLES}, **known}, settings,
                             Workspace.fresh(spark, "batch"), publish=False)
        _merge(updates, batch_id, "address_id", touched, run.updates(), buckets)

    both = None
    for name, stream in streams.items():
        part = stream.select(*[F.struct(*schemas.TABLES[n].names).alias(n) if n == name
                               else F.lit(None).cast(schemas.TABLES[n]).alias(n) for n in streams])
        both = part if both is None else both.unionByName(part)
    _run_available(both.writeStream.foreachBatch(settle), ws.path("_checkpoints/updates"))
    columns = ["address_id", *schemas.UPDATE_COLUMNS]
    if updates.version() is None:
        return tables["address"].select(*columns).limit(0)
    return updates.read().select(*columns)


__all__ = ["incremental_reconcile", "read_stream", "stream_dealing_candidates", "stream_lot_link_quarantine",
           "stream_source_snapshot_upsert", "usable_side_output"]
