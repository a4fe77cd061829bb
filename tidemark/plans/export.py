"""The export run: register repositories, take snapshots, store branches, merge releases, attribute commits.

``export_run`` is pure: from the inputs and the prior state it builds the
next state of the six tables plus the list of failed repositories. A
repository fails when one of its release or branch refs points at a commit
missing from the log or without an author time, or when a commit its roots
reach has no author time; a failed repository contributes nothing, not even
its ``repos`` row. ``sources.parquet_store`` then writes the state with
snapshots last.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.expressions import is_branch, is_release
from tidemark.operators import attribution as attr
from tidemark.operators import tables as tb
from tidemark.operators.commits import collapse_commits
from tidemark.operators.graph import build_graph, store_commits
from tidemark.operators.refs import ref_timestamps, root_priority
from tidemark.session import materialize
from tidemark.sources.schemas import STORED_SCHEMAS

TABLES = ["repos", "snapshots", "branches", "releases", "commits", "commits_parent_child"]


@dataclass
class ExportResult:
    state: dict[str, DataFrame]
    failed: DataFrame  # repo_name, reason

    def counts(self) -> DataFrame:
        """One row per table (the six plus failed_repos) with its row count."""
        parts = [
            df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
            for name, df in [*self.state.items(), ("failed_repos", self.failed)]
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def empty_state(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame([], STORED_SCHEMAS[name]) for name in TABLES}


def failed_repositories(refs: DataFrame, attribution: DataFrame, commits: DataFrame) -> DataFrame:
    """(repo_name, reason) for every repository whose export must not be written."""
    roots = refs.where(is_release() | is_branch())
    timed = ref_timestamps(roots, commits)
    bad_refs = timed.where(F.col("author_ts").isNull()).groupBy("repo_name").agg(
        F.concat(F.lit("ref without a stored commit time: "), F.min("ref_name")).alias("reason")
    )
    untimed = (
        attribution.where(F.col("commit_timestamp").isNull())
        .groupBy("repo_name")
        .agg(F.concat(F.lit("reached commit without author time: "), F.min("commit_hash")).alias("reason"))
    )
    both = bad_refs.unionByName(untimed)
    return both.groupBy("repo_name").agg(F.min("reason").alias("reason"))


def export_run(
    commit_log: DataFrame,
    refs: DataFrame,
    taken_at: dt.datetime | str | None = None,
    prior: dict[str, DataFrame] | None = None,
    commits: DataFrame | None = None,
    roots: DataFrame | None = None,
    attribution: DataFrame | None = None,
) -> ExportResult:
    """Export every repository named in ``commit_log`` or ``refs`` on top of ``prior`` (empty if None).

    The snapshots are taken at ``taken_at`` (UTC), by default now.
    New snapshot ids continue after the largest stored one, in repo_name
    order; branches are appended; releases are merged by key and never
    deleted; commits and parent edges of each exported repository replace
    its earlier rows. Collapsed ``commits``, ranked ``roots`` and the
    ``attribution`` may be passed in when already computed for these inputs.
    """
    spark = commit_log.sparkSession
    prior = prior or empty_state(spark)
    taken_at = taken_at or dt.datetime.now(dt.UTC).replace(tzinfo=None)
    if commits is None:
        commits = store_commits(collapse_commits(commit_log), "export-commits")
    if roots is None:
        roots = materialize(root_priority(refs, commits), "export-roots")
    if attribution is None:
        attribution = materialize(attr.commit_attribution(build_graph(commits), roots), "export-attribution")
    failed = materialize(failed_repositories(refs, attribution, commits), "export-failed")

    def ok(df: DataFrame) -> DataFrame:
        return df.join(failed.select("repo_name"), "repo_name", "left_anti")

    names = ok(commit_log.select("repo_name").unionByName(refs.select("repo_name")).distinct())
    good_refs = ok(refs)
    new_snapshots = materialize(tb.create_snapshots(prior["snapshots"], names, taken_at), "export-snapshots")
    fresh_commits = ok(attribution)
    fresh_edges = attr.commit_parent_edges(fresh_commits, commits)
    state = {
        "repos": tb.upsert_repos(prior["repos"], names),
        "snapshots": prior["snapshots"].unionByName(new_snapshots),
        "branches": tb.append_branches(prior["branches"], tb.branch_rows(good_refs, new_snapshots)),
        "releases": tb.upsert_releases(prior["releases"], tb.release_rows(good_refs, commits)),
        "commits": _replace(prior["commits"], fresh_commits, names),
        "commits_parent_child": _replace(prior["commits_parent_child"], fresh_edges, names),
    }
    return ExportResult(state=state, failed=failed)


def _replace(earlier: DataFrame, fresh: DataFrame, exported: DataFrame) -> DataFrame:
    """Rows of exported repositories come from ``fresh`` only; other repositories keep theirs."""
    kept = earlier.join(exported.select("repo_name"), "repo_name", "left_anti")
    return kept.unionByName(fresh.select(*earlier.columns))


def stored_prior_state(spark: SparkSession, snapshots: DataFrame, branches: DataFrame, releases: DataFrame) -> dict[str, DataFrame]:
    """Prior state from stored snapshot, branch and release tables; commits and edges start empty."""
    repos = (
        snapshots.select("repo_name")
        .unionByName(branches.select("repo_name"))
        .unionByName(releases.select("repo_name"))
        .distinct()
    )
    empty = empty_state(spark)
    return {
        "repos": repos,
        "snapshots": snapshots,
        "branches": branches,
        "releases": releases,
        "commits": empty["commits"],
        "commits_parent_child": empty["commits_parent_child"],
    }
