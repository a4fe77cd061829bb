"""Shared inputs of the jobs over one data folder, each computed once while its files stay the same.

Most reports read the commit attribution, which walks the whole graph, so a
process that runs several jobs over the same folder builds the graph and the
attribution once and reuses the stored results.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import attribution as attr
from tidemark.operators import reports as rp
from tidemark.operators.commits import collapse_commits
from tidemark.operators.graph import CommitGraph, build_graph, store_commits
from tidemark.operators.refs import root_priority
from tidemark.plans.export import ExportResult, export_run, stored_prior_state
from tidemark.session import materialize
from tidemark.sources.parquet_store import file_states
from tidemark.sources.readers import read_table, table_path
from tidemark.sources.schemas import INPUT_SCHEMAS

# The ref listing was taken at this moment; exports of it are stamped with it.
LISTING_TAKEN_AT = "2026-12-01 00:00:00"
# Report date of the monthly calendars over this listing.
REPORT_AS_OF = "2026-11-15"

# Per application and folder: the state of the input files, and what was computed from them.
_OPEN: dict[tuple[str, str], tuple[list, "History"]] = {}


class History:
    """Commit history and refs of one folder of input tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "History":
        key = (spark.sparkContext.applicationId, folder)
        files = [file for name in INPUT_SCHEMAS for file in file_states(spark, table_path(folder, name))]
        if key not in _OPEN or _OPEN[key][0] != files:
            _OPEN[key] = files, cls(spark, folder)
        return _OPEN[key][1]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def commit_log(self) -> DataFrame:
        return self.table("commit_log")

    @property
    def refs(self) -> DataFrame:
        return self.table("refs")

    @cached_property
    def commits(self) -> DataFrame:
        """Collapsed commits with their verdict, first parent and number in the graph."""
        return store_commits(collapse_commits(self.commit_log), "commits")

    @cached_property
    def graph(self) -> CommitGraph:
        return build_graph(self.commits)

    @cached_property
    def fleet_graph(self) -> CommitGraph:
        """Graph of the repositories that keep one long-lived branch per customer site."""
        return build_graph(store_commits(collapse_commits(self.table("fleet_commits")), "fleet-commits"))

    @cached_property
    def roots(self) -> DataFrame:
        return materialize(root_priority(self.refs, self.commits), "roots")

    @cached_property
    def attribution(self) -> DataFrame:
        return materialize(attr.commit_attribution(self.graph, self.roots), "attribution")

    @cached_property
    def lead(self) -> DataFrame:
        """Released commits with their lead days."""
        return rp.commit_lead_times(self.attribution)

    def _export(self, prior) -> ExportResult:
        result = export_run(
            self.commit_log,
            self.refs,
            LISTING_TAKEN_AT,
            prior=prior,
            commits=self.commits,
            roots=self.roots,
            attribution=self.attribution,
        )
        # The commits are stored already, as the attribution.
        state = {name: df if name == "commits" else materialize(df, f"state-{name}") for name, df in result.state.items()}
        return ExportResult(state=state, failed=result.failed)

    @cached_property
    def fresh_export(self) -> ExportResult:
        """The export of the listing into empty tables."""
        return self._export(None)

    @cached_property
    def stored_export(self) -> ExportResult:
        """The export of the listing on top of the stored snapshot, branch and release tables."""
        prior = stored_prior_state(
            self.spark, self.table("stored_snapshots"), self.table("stored_branches"), self.table("stored_releases")
        )
        return self._export(prior)
