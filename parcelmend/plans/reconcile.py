"""The reconciliation run: candidates -> lookups -> matches -> validation -> updates and reports.

With a Workspace, the run materialises the steps several outputs share (staged candidates,
fetched service rows, counted matches, assessed single matches) and publishes each output
exactly once, atomically. Without one, every step is a lazy plan, which suits looking at one
intermediate result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from parcelmend import schemas
from parcelmend.operators import candidates as cand
from parcelmend.operators import matching, reports, updates, validation
from parcelmend.settings import RunSettings
from parcelmend.sources.storage import Workspace


class SnapshotLookup:
    """Look lots and property ids up in a snapshot of the address service's two layers."""

    def __init__(self, lot_link: DataFrame, source_address: DataFrame):
        self.lot_link = lot_link
        self.source_address = source_address

    def links(self, lots: DataFrame) -> DataFrame:
        return matching.candidate_lot_links(lots, self.lot_link)

    def records(self, links: DataFrame) -> DataFrame:
        return matching.candidate_source_addresses(links, self.source_address)


@dataclass
class ReconcileOutputs:
    updates: DataFrame
    address_snapshot: DataFrame
    exceptions: DataFrame
    no_match: DataFrame
    summary: DataFrame
    location: str | None = None


_LINKS = "service/lot_links"
_RECORDS = "service/source_addresses"


class Reconciliation:
    """One reconciliation over `tables` (a Tables-like mapping of table name to DataFrame)."""

    def __init__(self, spark: SparkSession, tables, settings: RunSettings = RunSettings(),
                 workspace: Workspace | None = None, lookup=None, publish: bool = True):
        self.spark = spark
        self.tables = tables
        self.settings = settings
        self.workspace = workspace
        self.publish = publish
        self.lookup = lookup or SnapshotLookup(tables["lot_link"], tables["source_address"])
        self._memo: dict[str, DataFrame] = {}

    # -- steps -------------------------------------------------------------------------------
    def _step(self, name: str, build, output: bool = False) -> DataFrame:
        """A shared intermediate step is always materialised when there is a workspace; an
        output is published only by a publishing run."""
        if name not in self._memo:
            if self.workspace is not None and (self.publish or not output):
                self._memo[name] = self.workspace.materialise(name, build)
            else:
                self._memo[name] = build()
        return self._memo[name]

    def _empty(self, schema) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def candidates(self) -> DataFrame:
        """Staged candidates: written once per run and read back by every later step."""
        staged = self._step("staged_candidates",
                            lambda: cand.all_candidates(self.tables, self.settings))
        if self.workspace is not None:
            staged.createOrReplaceTempView("staged_candidates")
        return staged

    def lots(self) -> DataFrame:
        return cand.distinct_lots(self.candidates())

    def _has_lots(self) -> bool:
        """Only a materialised run checks; a lazy plan lets empty inputs propagate."""
        return self.workspace is None or not self.candidates().isEmpty()

    def links(self) -> DataFrame:
        def build():
            if not self._has_lots():
                return matching.usable_links(self._empty(schemas.LOT_LINK))
            return self.lookup.links(self.lots())
        return self._step(_LINKS, build)

    def records(self) -> DataFrame:
        def build():
            if not self._has_lots():
                return matching.principal_addresses(self._empty(schemas.SOURCE_ADDRESS))
            return self.lookup.records(self.links())
        return self._step(_RECORDS, build)

    def linked(self) -> DataFrame:
        return matching.linked_source_addresses(self.links(), self.records())

    def matches(self) -> DataFrame:
        return matching.candidate_matches(self.candidates(), self.linked())

    def counted(self) -> DataFrame:
        return self._step("counted_matches", lambda: matching.counted_matches(
            self.candidates(), self.links(), self.records()))

    def single(self) -> DataFrame:
        return matching.single_matches(self.counted())

    def assessed(self) -> DataFrame:
        return self._step("assessed_matches", lambda: validation.assess(
            self.single(), self.tables["suburb"], self.tables["reference_code"], self.settings))

    def updates(self) -> DataFrame:
        return self._step("updates", lambda: updates.address_updates(
            self.assessed(), self.tables["address"], self.settings), output=True)

    def exceptions(self) -> DataFrame:
        return self._step(f"reports/exceptions_{self.settings.run_stamp}",
                          lambda: reports.exception_report(self.counted(), self.assessed()),
                          output=True)

    def no_match(self) -> DataFrame:
        return self._step(f"reports/no_match_{self.settings.run_stamp}",
                          lambda: matching.unmatched_candidates(self.candidates(), self.counted()),
                          output=True)

    def summary(self) -> DataFrame:
        return self._step("summary", lambda: reports.run_summary(
            self.candidates(), self.assessed(), self.exceptions()), output=True)

    def address_snapshot(self) -> DataFrame:
        return self._step("address_snapshot", lambda: updates.apply_updates(
            self.tables["address"], self.updates()), output=True)

    def change_set(self) -> DataFrame:
        return updates.change_set(self.tables["address"], self.updates())

    # -- the whole run -----------------------------------------------------------------------
    def run(self) -> ReconcileOutputs:
        """Compute and publish every output; a rerun of the same location resumes."""
        out = ReconcileOutputs(
            updates=self.updates(),
            address_snapshot=self.address_snapshot(),
            exceptions=self.exceptions(),
            no_match=self.no_match(),
            summary=self.summary(),
            location=self.workspace.location if self.workspace else None,
        )
        return out


def report_paths(location: str, settings: RunSettings) -> dict[str, str]:
    """Where a run at `location` publishes its two reports."""
    return {
        "exceptions": f"{location}/reports/exceptions_{settings.run_stamp}",
        "no_match": f"{location}/reports/no_match_{settings.run_stamp}",
    }


__all__ = ["ReconcileOutputs", "Reconciliation", "SnapshotLookup", "report_paths", "schemas"]
