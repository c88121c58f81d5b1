"""Jobs: each takes a SparkSession and the tables, and returns a DataFrame. The tables are a folder
that holds them as files, or a mapping of their names to DataFrames.

Jobs that publish (the reconciliation and its reports) write under a working location, by
default a fresh folder below the shared folder named by `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmend import schemas
from parcelmend.operators import aliases, analysis, candidates as cand, matching, repairs, reports, updates, validation
from parcelmend.plans.reconcile import Reconciliation
from parcelmend.settings import RunSettings
from parcelmend.sources.storage import VersionedTable, Workspace, file_marks, written
from parcelmend.sources.tables import Source, check_files, tables_of


def _settings(as_of=None, **changes) -> RunSettings:
    s = RunSettings() if as_of is None else RunSettings(as_of=as_of)
    return s.with_(**changes) if changes else s


def _lazy(spark: SparkSession, folder: Source, as_of=None, lookup=None, **changes) -> Reconciliation:
    """A run that materialises its shared steps in a fresh location but publishes nothing."""
    settings = _settings(as_of, **changes)
    ws = Workspace.fresh(spark, f"query-{settings.run_stamp}")
    return Reconciliation(spark, tables_of(spark, folder), settings, ws, lookup, publish=False)


def _run(spark: SparkSession, folder: Source, as_of=None, work_dir: str | None = None,
         label: str = "reconcile", lookup=None, **changes) -> Reconciliation:
    settings = _settings(as_of, **changes)
    ws = (Workspace.of_run(spark, work_dir, folder, settings) if work_dir
          else Workspace.fresh(spark, f"{label}-{settings.run_stamp}"))
    return Reconciliation(spark, tables_of(spark, folder), settings, ws, lookup)


def _workspace(spark: SparkSession, folder: Source, work_dir: str | None, label: str, settings=None) -> Workspace:
    """A fresh location, or the part of `work_dir` for these inputs and settings."""
    if work_dir:
        return Workspace.of_run(spark, work_dir, folder, settings or label, label)
    return Workspace.fresh(spark, label)


# -- the whole run ---------------------------------------------------------------------------

def reconcile_addresses(spark: SparkSession, folder: Source, as_of=None,
                        work_dir: str | None = None, lookup=None) -> DataFrame:
    """Fill incomplete recent addresses from unambiguous valid matches; publish the snapshot,
    the reports and the summary; return the updates. `lookup` names another source of lot links and
    address records than the tables, such as the live service."""
    return _run(spark, folder, as_of, work_dir, lookup=lookup).run().updates


def resume_reconcile_run(spark: SparkSession, folder: Source, work_dir: str | None = None,
                         as_of=None) -> DataFrame:
    """Run (or finish a stopped run) at a fixed working location; completed steps are reused."""
    if work_dir is None:
        settings = _settings(as_of)
        work_dir = Workspace.fresh(spark, f"resume-{settings.run_stamp}").location
    return _run(spark, folder, as_of, work_dir).run().updates


def backfill_reconcile(spark: SparkSession, folder: Source, as_of=None,
                       work_dir: str | None = None) -> DataFrame:
    """The reconciliation over the whole register history (no 90-day windows)."""
    return _run(spark, folder, as_of, work_dir, label="backfill", lookback_days=None).run().updates


def publish_address_snapshot(spark: SparkSession, folder: Source, as_of=None,
                             work_dir: str | None = None) -> DataFrame:
    return _run(spark, folder, as_of, work_dir).run().address_snapshot


def reconcile_summary(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return _lazy(spark, folder, as_of).summary()


def no_match_report(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return _lazy(spark, folder, as_of).no_match()


def exception_report(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return _lazy(spark, folder, as_of).exceptions()


def address_change_set(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return _lazy(spark, folder, as_of).change_set()


def write_run_reports(spark: SparkSession, folder: Source, as_of=None,
                      work_dir: str | None = None) -> DataFrame:
    """Publish both reports under the run stamp; one row per report with its row count."""
    run = _run(spark, folder, as_of, work_dir)
    stamp = run.settings.run_stamp
    written = [("exceptions", run.exceptions()), ("no_match", run.no_match())]
    rows = None
    for name, df in written:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), F.lit(stamp).alias("run_stamp"),
            F.col("row_count").cast("long"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


# -- candidates ------------------------------------------------------------------------------

def stage_candidates(spark: SparkSession, folder: Source, as_of=None,
                     work_dir: str | None = None) -> DataFrame:
    """Stage the run's candidates (written once, read back)."""
    return _run(spark, folder, as_of, work_dir, label="stage").candidates()


def dealing_candidates(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return cand.dealing_candidates(tables_of(spark, folder), _settings(as_of))


def auto_candidates(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return cand.auto_candidates(tables_of(spark, folder), _settings(as_of))


def candidate_branch_overlap(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return cand.candidate_branch_overlap(tables_of(spark, folder), _settings(as_of))


def distinct_candidate_lots(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return _lazy(spark, folder, as_of).lots()


def incomplete_addresses(spark: SparkSession, folder: Source) -> DataFrame:
    return cand.incomplete_addresses(tables_of(spark, folder)["address"])


def recent_dealings(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return cand.recent_dealings(tables_of(spark, folder)["responsibility_change_event"], _settings(as_of))


def recent_auto_properties(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return cand.recent_auto_properties(tables_of(spark, folder)["property"], _settings(as_of))


def lot_keys(spark: SparkSession, folder: Source) -> DataFrame:
    return cand.lot_keys(tables_of(spark, folder)["lot"])


def current_property_lots(spark: SparkSession, folder: Source) -> DataFrame:
    t = tables_of(spark, folder)
    return cand.current_property_lots(t["property_lot"], t["lot"])


def responsible_party(spark: SparkSession, folder: Source) -> DataFrame:
    t = tables_of(spark, folder)
    return cand.responsible_party(t["responsibility"], t["agency"])


def format_register_addresses(spark: SparkSession, folder: Source) -> DataFrame:
    t = tables_of(spark, folder)
    return cand.formatted_addresses(t["address"], t["suburb"])


# -- lookups and matching --------------------------------------------------------------------

def usable_links(spark: SparkSession, folder: Source) -> DataFrame:
    return matching.usable_links(tables_of(spark, folder)["lot_link"])


def quarantine_lot_links(spark: SparkSession, folder: Source, work_dir: str | None = None) -> DataFrame:
    """Write the links that can never match, with a reason, apart from the usable ones."""
    links = tables_of(spark, folder)["lot_link"]
    ws = _workspace(spark, folder, work_dir, "lot-links")
    ws.materialise("usable_links", lambda: matching.usable_links(links))
    return ws.materialise("quarantine", lambda: matching.quarantine_lot_links(links))


def principal_addresses(spark: SparkSession, folder: Source) -> DataFrame:
    return matching.principal_addresses(tables_of(spark, folder)["source_address"])


def dedupe_source_snapshot(spark: SparkSession, folder: Source, work_dir: str | None = None) -> DataFrame:
    """Write a snapshot with one row per record: rows with equal objectid are copies."""
    ws = _workspace(spark, folder, work_dir, "source-snapshot")
    return ws.materialise("source_address", lambda: tables_of(spark, folder)["source_address"].dropDuplicates(["objectid"]))


def candidate_lot_links(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return _lazy(spark, folder, as_of).links()


def candidate_source_addresses(spark: SparkSession, folder: Source, as_of=None, lookup=None) -> DataFrame:
    return _lazy(spark, folder, as_of, lookup).records()


def linked_source_addresses(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return _lazy(spark, folder, as_of).linked()


def candidate_matches(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return _lazy(spark, folder, as_of).matches()


def counted_matches(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return _lazy(spark, folder, as_of).counted()


def shared_source_matches(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return reports.shared_source_matches(_lazy(spark, folder, as_of).counted())


def no_match_diagnosis(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    run = _lazy(spark, folder, as_of)
    return matching.no_match_diagnosis(run.no_match(), run.tables["lot_link"], run.links(), run.records())


def auto_single_matches(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    """Single matches of the automatic-creation rule alone, from records that its own candidates
    look up."""
    tables = tables_of(spark, folder)
    staged = written(cand.auto_candidates(tables, _settings(as_of)).distinct())
    links = written(matching.candidate_lot_links(cand.distinct_lots(staged), tables["lot_link"]))
    records = matching.candidate_source_addresses(links, tables["source_address"])
    counted = matching.counted_matches(staged, links, records)
    return (matching.single_matches(counted)
            .select("property_id", "address_id", "unique_id", "objectid", "roadname", "roadtype",
                    "housenumberfirst", "suburbname", "postcode"))


# -- validation ------------------------------------------------------------------------------

def normalise_components(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    single = _lazy(spark, folder, as_of).single()
    return validation.with_components(single).select(
        "property_id", "address_id", "unique_id", "objectid", *schemas.ADDRESS_COMPONENTS,
        "address_type_id")


def resolve_suburbs(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    run = _lazy(spark, folder, as_of)
    return validation.with_suburb(run.single(), run.tables["suburb"]).select(
        "property_id", "objectid", "suburb_id")


def vocabulary_canonical(spark: SparkSession, folder: Source) -> DataFrame:
    return validation.vocabulary_canonical(tables_of(spark, folder)["reference_code"])


def validate_road_types(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    run = _lazy(spark, folder, as_of)
    vocab = validation.vocabulary_canonical(run.tables["reference_code"])
    return validation.with_road_types(run.single(), vocab).select(
        "property_id", "road_1_type", "road_2_type", "road_types_valid")


def validate_unit_types(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    run = _lazy(spark, folder, as_of)
    vocab = validation.vocabulary_canonical(run.tables["reference_code"])
    return validation.with_unit_type(run.single(), vocab, run.settings).select(
        "property_id", "unit_type", "unit_type_valid")


def validate_level_types(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    run = _lazy(spark, folder, as_of)
    vocab = validation.vocabulary_canonical(run.tables["reference_code"])
    return validation.with_level_type(run.single(), vocab, run.settings).select(
        "property_id", "level_type", "level_type_valid")


def classify_updates(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return _lazy(spark, folder, as_of).assessed().select(
        "property_id", "address_id", "unique_id", "objectid", *schemas.ADDRESS_COMPONENTS,
        "suburb_id", "address_type_id", "valid", "exception_reason")


def version_updates(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    run = _lazy(spark, folder, as_of)
    valid = run.assessed().filter(F.col("valid"))
    return updates.version_updates(valid, run.tables["address"], run.settings)


def title_case_names(spark: SparkSession, folder: Source) -> DataFrame:
    from parcelmend.functions import title_case
    src = tables_of(spark, folder)["source_address"]
    names = src.select("roadname").filter(F.col("roadname").isNotNull()).distinct()
    return names.select("roadname", title_case("roadname").alias("title"))


# -- reports for people ----------------------------------------------------------------------

def exception_reason_counts(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return reports.exception_reason_counts(_lazy(spark, folder, as_of).exceptions())


def unmatched_source_suburbs(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return reports.unmatched_source_suburbs(_lazy(spark, folder, as_of).assessed())


def unknown_type_values(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    return reports.unknown_type_values(_lazy(spark, folder, as_of).assessed())


def merge_consistent_matches(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    counted = _lazy(spark, folder, as_of).counted()
    return reports.merge_consistent_matches(validation.with_components(counted))


def propose_multi_match_addresses(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    counted = _lazy(spark, folder, as_of).counted()
    return reports.propose_multi_match_addresses(validation.with_components(counted))


def suggest_suburb_aliases(spark: SparkSession, folder: Source) -> DataFrame:
    t = tables_of(spark, folder)
    return aliases.suggest_suburb_aliases(t["source_address"], t["suburb"])


# -- audits and repairs ----------------------------------------------------------------------

def audit_complete_addresses(spark: SparkSession, folder: Source) -> DataFrame:
    return repairs.audit_complete_addresses(tables_of(spark, folder))


def missing_property_lots(spark: SparkSession, folder: Source) -> DataFrame:
    return repairs.missing_property_lots(tables_of(spark, folder))


def repair_unknown_suburbs(spark: SparkSession, folder: Source, as_of=None, work_dir: str | None = None) -> DataFrame:
    """Publish the address table with the suburbs that could be repaired; return every finding."""
    tables, settings = tables_of(spark, folder), _settings(as_of)
    ws = _workspace(spark, folder, work_dir, "suburb-repairs", settings)
    found = ws.materialise("repairs", lambda: repairs.repair_unknown_suburbs(tables))
    ws.materialise("address", lambda: repairs.with_repaired_suburbs(tables["address"], found, settings))
    return found


def repair_lot_keys(spark: SparkSession, folder: Source, work_dir: str | None = None) -> DataFrame:
    """Publish the lot table with the keys that could be repaired; return every finding."""
    tables = tables_of(spark, folder)
    ws = _workspace(spark, folder, work_dir, "lot-key-repairs")
    found = ws.materialise("repairs", lambda: repairs.repair_lot_keys(tables["lot"], tables["lot_link"]))
    ws.materialise("lot", lambda: repairs.with_repaired_keys(tables["lot"], found))
    return found


def update_multi_match_addresses(spark: SparkSession, folder: Source, as_of=None,
                                 work_dir: str | None = None) -> DataFrame:
    """Accept the addresses proposed for properties with several matches, except where a single match
    updates the same address. Publishes the updates, the address table with them, and the proposals
    that aren't valid, with the reason."""
    run = _run(spark, folder, as_of, work_dir, label="multi-match")
    ws, address = run.workspace, run.tables["address"]

    def assessed() -> DataFrame:
        proposals = reports.propose_multi_match_addresses(validation.with_components(run.counted()))
        return repairs.assess_proposals(
            proposals.join(run.updates(), "address_id", "left_anti"), run.tables, run.settings)

    judged = ws.materialise("assessed_proposals", assessed)
    ws.materialise("invalid_proposals", lambda: judged.where(~F.col("valid")))
    changes = ws.materialise("multi_match_updates", lambda: updates.address_updates(judged, address, run.settings))
    ws.materialise("multi_match_address_snapshot", lambda: updates.apply_updates(address, changes))
    return changes


# -- measurements ----------------------------------------------------------------------------

def register_quality_checks(spark: SparkSession, folder: Source) -> DataFrame:
    """Read all twelve tables against their declared schemas (a mismatch fails the job) and
    count key, repetition and reference violations."""
    tables = tables_of(spark, folder)
    names = list(schemas.TABLES)
    for name in names if isinstance(folder, str) else ():
        check_files(spark, folder, name)
    return analysis.register_quality_checks(tables, names)


def batch_lookup_keys(spark: SparkSession, folder: Source, as_of=None, batch_size: int = 200) -> DataFrame:
    run = _lazy(spark, folder, as_of)
    return analysis.batch_keys(run.lots(), "ptlotsecpn", batch_size)


def reference_data_conflicts(spark: SparkSession, folder: Source) -> DataFrame:
    t = tables_of(spark, folder)
    return analysis.reference_data_conflicts(t["suburb"], t["reference_code"])


def lot_link_coverage(spark: SparkSession, folder: Source) -> DataFrame:
    t = tables_of(spark, folder)
    return analysis.lot_link_coverage(t["lot"], t["lot_link"])


def address_completeness_by_suburb(spark: SparkSession, folder: Source) -> DataFrame:
    t = tables_of(spark, folder)
    return analysis.address_completeness_by_suburb(t["address"], t["suburb"])


def incomplete_backlog_by_month(spark: SparkSession, folder: Source) -> DataFrame:
    t = tables_of(spark, folder)
    return analysis.incomplete_backlog_by_month(t["property"], t["address"])


def shared_register_addresses(spark: SparkSession, folder: Source) -> DataFrame:
    return analysis.shared_register_addresses(tables_of(spark, folder)["property"])


def match_key_skew(spark: SparkSession, folder: Source) -> DataFrame:
    return analysis.match_key_skew(tables_of(spark, folder)["source_address"])


def approx_match_key_heavy_hitters(spark: SparkSession, folder: Source, sketch_dir: str | None = None) -> DataFrame:
    """Match keys with at least 1% of the snapshot's rows, counted approximately.

    With a `sketch_dir`, a sketch of each file is kept there, so that the next call reads only files
    that are new or have changed.
    """
    from parcelmend.functions import match_key
    source = tables_of(spark, folder)["source_address"]
    if sketch_dir is None:
        return analysis.approx_heavy_hitters(source.select(match_key().alias("unique_id")), "unique_id")
    marks = file_marks(spark, source)
    table = VersionedTable(spark, sketch_dir)
    version = table.version()
    known = {r.part for r in table.read(version).select("part").collect()} if version else set()
    new = [mark.rsplit(" ", 2)[0] for mark in marks if mark not in known]
    if new:
        part = F.concat_ws(" ", "_metadata.file_path", "_metadata.file_size", F.unix_millis("_metadata.file_modification_time"))
        keys = spark.read.schema(source.schema).parquet(*new).select(match_key().alias("unique_id"), part.alias("part"))
        table.publish(analysis.key_sketches(keys, "unique_id", "part"),
                      version.number + 1 if version else 1, version.files if version else ())
    return analysis.heavy_hitters(table.read().where(F.col("part").isin(marks)), "unique_id")


def approx_summary_counts(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    """The summary's distinct-address counts from HyperLogLog++ sketches (0.5% standard
    error); the updated row count is exact."""
    run = _lazy(spark, folder, as_of)
    tag = F.col("tag")
    tagged = (run.candidates().select(F.lit(0).alias("tag"), "address_id")
              .unionByName(run.exceptions().select(F.lit(2).alias("tag"), "address_id")))
    sketches = tagged.agg(
        F.approx_count_distinct(F.when(tag == 0, F.col("address_id")), 0.005).alias("total"),
        F.approx_count_distinct(F.when(tag == 2, F.col("address_id")), 0.005).alias("exceptions"))
    updated = run.assessed().filter(F.col("valid")).agg(F.count(F.lit(1)).alias("updated"))
    return sketches.select(F.col("total").cast("double").alias("total_approx"),
                           F.lit(updated.scalar()).cast("long").alias("updated"),
                           F.col("exceptions").cast("double").alias("exceptions_approx"))


def match_clusters(spark: SparkSession, folder: Source, as_of=None) -> DataFrame:
    """Connected groups of properties and match keys tied together by matches."""
    return analysis.connected_clusters(_lazy(spark, folder, as_of).matches())


# -- streams ---------------------------------------------------------------------------------

def stream_dealing_candidates(spark: SparkSession, folder: Source, as_of=None,
                              work_dir: str | None = None) -> DataFrame:
    from parcelmend.streaming import jobs as streams
    settings = _settings(as_of)
    ws = Workspace(spark, work_dir) if work_dir else Workspace.fresh(spark, "stream-dealings")
    tables = tables_of(spark, folder)
    events = streams.read_stream(spark, folder, "responsibility_change_event")
    return streams.stream_dealing_candidates(spark, tables, events, ws, settings)


def stream_lot_link_quarantine(spark: SparkSession, folder: Source,
                               work_dir: str | None = None) -> DataFrame:
    from parcelmend.streaming import jobs as streams
    ws = Workspace(spark, work_dir) if work_dir else Workspace.fresh(spark, "stream-lot-links")
    return streams.stream_lot_link_quarantine(
        spark, streams.read_stream(spark, folder, "lot_link"), ws)


def stream_source_snapshot_upsert(spark: SparkSession, folder: Source,
                                  work_dir: str | None = None) -> DataFrame:
    from parcelmend.streaming import jobs as streams
    ws = Workspace(spark, work_dir) if work_dir else Workspace.fresh(spark, "stream-snapshot")
    return streams.stream_source_snapshot_upsert(
        spark, streams.read_stream(spark, folder, "source_address"), ws)


def incremental_reconcile(spark: SparkSession, folder: str, as_of=None, work_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """The reconciliation with properties and change events as streams; call it again with the same
    `work_dir` when more files have arrived."""
    from parcelmend.streaming import jobs as streams
    ws = Workspace(spark, work_dir) if work_dir else Workspace.fresh(spark, "stream-reconcile")
    arriving = [streams.read_stream(spark, folder, name, files_per_batch)
                for name in ("property", "responsibility_change_event")]
    return streams.incremental_reconcile(spark, tables_of(spark, folder), *arriving, ws, _settings(as_of))
