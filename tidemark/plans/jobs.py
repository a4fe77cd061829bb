"""Jobs over a folder of input tables: each takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler runs; each reads the tables it needs
from ``folder`` (``<folder>/<table>.parquet``) and composes the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import os

from pyspark.sql import functions as F

from tidemark.operators import attribution as attr
from tidemark.operators import branch_history as bh
from tidemark.operators import commits as cm
from tidemark.operators import models as md
from tidemark.operators import push_feed as pf
from tidemark.operators import refs as rf
from tidemark.operators import reports as rp
from tidemark.operators import similarity as sm
from tidemark.operators import tables as tb
from tidemark.plans.export import export_run
from tidemark.plans.history import LISTING_TAKEN_AT, REPORT_AS_OF, History
from tidemark.session import materialize, scratch_folder
from tidemark.sources import jdbc_store
from tidemark.sources import parquet_store as ps
from tidemark.sources.schemas import STORED_SCHEMAS


# ---------------------------------------------------------------- refs


def scan_branches(spark: SparkSession, folder: str) -> DataFrame:
    return rf.scan_branches(History.open(spark, folder).refs)


def scan_tags(spark: SparkSession, folder: str) -> DataFrame:
    return rf.scan_tags(History.open(spark, folder).refs)


def release_tags(spark: SparkSession, folder: str) -> DataFrame:
    return rf.release_tags(History.open(spark, folder).refs)


def ref_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return rf.ref_timestamps(h.refs, h.commit_log)


def refs_by_date(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return rf.refs_by_date(h.refs, h.commit_log)


def root_priority(spark: SparkSession, folder: str) -> DataFrame:
    return History.open(spark, folder).roots


def orphan_refs(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return rf.orphan_refs(h.refs, h.commit_log)


def load_ref_listing(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return rf.load_ref_listing(h.refs, h.commit_log)


# ---------------------------------------------------------------- history checks


def duplicate_commit_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return cm.duplicate_commit_conflicts(History.open(spark, folder).commit_log)


def missing_parents(spark: SparkSession, folder: str) -> DataFrame:
    return cm.missing_parents(History.open(spark, folder).commit_log)


def clock_skew_commits(spark: SparkSession, folder: str) -> DataFrame:
    return cm.clock_skew_commits(History.open(spark, folder).commits)


def repo_activity_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return cm.repo_activity_monthly(History.open(spark, folder).commits)


# ---------------------------------------------------------------- graph walks


def commit_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return History.open(spark, folder).attribution


def commits_per_root(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return attr.commits_per_root(h.attribution, h.roots)


def commit_parent_edges(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return attr.commit_parent_edges(h.attribution, h.commits)


def released_commits(spark: SparkSession, folder: str) -> DataFrame:
    return attr.released_commits(History.open(spark, folder).attribution)


def dangling_commits(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return attr.dangling_commits(h.commits, h.attribution)


def reachable_commits(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return attr.reachable_commits(h.graph, h.refs)


def commit_range(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return attr.commit_range(h.graph, h.refs)


def branch_ahead_behind(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return attr.branch_ahead_behind(h.graph, h.refs)


def branch_ahead_behind_large(spark: SparkSession, folder: str) -> DataFrame:
    """Ahead and behind counts of every customer branch, thousands in a repository."""
    h = History.open(spark, folder)
    return attr.branch_ahead_behind(h.fleet_graph, h.table("fleet_refs"))


def branch_release_level(spark: SparkSession, folder: str) -> DataFrame:
    """The newest release in every customer branch, and how many it lacks."""
    h = History.open(spark, folder)
    return attr.branch_release_level(h.fleet_graph, h.table("fleet_refs"))


def change_rollout(spark: SparkSession, folder: str) -> DataFrame:
    """How many customer branches contain each commit, and how many lack it."""
    h = History.open(spark, folder)
    return attr.change_rollout(h.fleet_graph, h.table("fleet_refs"))


def package_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return attr.package_lead_times(h.graph, h.roots)


def release_changelog(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return attr.release_changelog(h.graph, h.roots)


def first_parent_mainline(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return attr.first_parent_mainline(h.graph, h.refs)


def history_islands(spark: SparkSession, folder: str) -> DataFrame:
    return attr.history_islands(History.open(spark, folder).graph)


def commit_generation_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return attr.commit_generation_numbers(History.open(spark, folder).graph)


def load_commit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse the raw history; quarantined raw rows and collapsed commits are written to a scratch folder."""
    h = History.open(spark, folder)
    collapsed, quarantine = cm.load_commit_history(h.commit_log)
    out = scratch_folder(spark, "load-commit-history")
    quarantine.write.parquet(os.path.join(out, "quarantine"))
    collapsed.write.parquet(os.path.join(out, "commits"))
    return spark.read.schema(collapsed.schema).parquet(os.path.join(out, "commits"))


# ---------------------------------------------------------------- exports and stored tables


def export_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Export the listing into empty tables, publish them (snapshots last) and count what was stored."""
    h = History.open(spark, folder)
    result = h.fresh_export
    target = scratch_folder(spark, "export")
    ps.publish_export(dict(result.state), result.failed, target)
    return _stored_counts(spark, target, result.failed)


def export_onto_stored_state(spark: SparkSession, folder: str) -> DataFrame:
    """Export the listing on top of the stored tables and count the resulting tables."""
    h = History.open(spark, folder)
    result = h.stored_export
    target = scratch_folder(spark, "export-onto")
    ps.publish_export(dict(result.state), result.failed, target)
    return _stored_counts(spark, target, result.failed)


def _stored_counts(spark, target, failed) -> DataFrame:
    tables = ps.read_tables(spark, target)
    rows = [(name, tables[name].count()) for name in ["repos", "snapshots", "branches", "releases", "commits", "commits_parent_child"]]
    rows.append(("failed_repos", failed.count()))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def restart_export_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop an export twice partway, run it again, and count the stored tables.

    The stopped runs never complete, so readers do not see their rows; the
    tables end exactly as after one uninterrupted run.
    """
    h = History.open(spark, folder)
    result = h.fresh_export
    target = scratch_folder(spark, "export-restart")
    for stop in ("releases", "commits"):
        try:
            ps.publish_export(dict(result.state), result.failed, target, stop_after=stop)
        except ps.StoppedRun:
            pass
    if ps.unfinished_runs(spark, target):
        ps.publish_export(dict(result.state), result.failed, target)
    return _stored_counts(spark, target, result.failed)


def persist_state_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six exported tables split by repository, read them back and compare as multisets."""
    h = History.open(spark, folder)
    state = h.fresh_export.state
    target = scratch_folder(spark, "persist")
    ps.write_tables(state, target)
    back = ps.read_tables(spark, target)
    return _compare(spark, state, back)


def _compare(spark, written, back, failures=None) -> DataFrame:
    rows = []
    for name in ["repos", "snapshots", "branches", "releases", "commits", "commits_parent_child"]:
        if failures and name in failures:
            rows.append((name, back[name].count() if back.get(name) is not None else 0, False))
            continue
        a, b = written[name], back[name]
        # Equal as multisets: every row occurs as often on both sides. One exchange of both tables tells.
        marked = a.withColumn("_side", F.lit(1)).union(b.select(*a.columns).withColumn("_side", F.lit(-1)))
        same = a.schema.simpleString() == b.schema.simpleString() and marked.groupBy(*a.columns).agg(F.sum("_side").alias("_more")).where("_more != 0").isEmpty()
        rows.append((name, b.count(), same))
    return spark.createDataFrame(rows, "table_name string, rows bigint, same boolean")


def persist_state_database(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six exported tables to an embedded in-memory database in batches and read them back.

    The embedded database lives inside this Spark process; point ``url`` of
    ``sources.jdbc_store`` at a shared server for a real deployment.
    """
    import uuid

    h = History.open(spark, folder)
    state = h.fresh_export.state
    url = f"jdbc:derby:memory:tidemark{uuid.uuid4().hex};create=true"
    driver = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    failures, back = {}, {}
    for name in STORED_SCHEMAS:
        try:
            jdbc_store.write_table(state[name], url, name, driver=driver)
        except Exception as exc:  # the write of one table failed, e.g. a name longer than its column
            failures[name] = str(exc).splitlines()[0]
        try:
            back[name] = jdbc_store.read_table(spark, url, name, driver=driver)
        except Exception:
            back[name] = None
    return _compare(spark, state, back, failures)


def repo_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    st = History.open(spark, folder).fresh_export.state
    return rp.repo_kpi_summary(st["repos"], st["snapshots"], st["branches"], st["commits"])


def active_branch_count(spark: SparkSession, folder: str) -> DataFrame:
    st = History.open(spark, folder).stored_export.state
    return rp.branch_status_counts(st["snapshots"], st["branches"], st["commits"]).select(
        "repo_name", "snapshot_id", "active_branch_count"
    )


def inactive_branch_count(spark: SparkSession, folder: str) -> DataFrame:
    st = History.open(spark, folder).stored_export.state
    return rp.branch_status_counts(st["snapshots"], st["branches"], st["commits"]).select(
        "repo_name", "snapshot_id", "inactive_branch_count"
    )


def unreleased_commit_count(spark: SparkSession, folder: str) -> DataFrame:
    st = History.open(spark, folder).stored_export.state
    return rp.unreleased_commit_count(st["repos"], st["commits"])


def repo_snapshot_report(
    spark: SparkSession, folder: str, repo: str = "core/monorepo", snapshot_id: int | None = None, as_of: str = "2026-10-01"
) -> DataFrame:
    """Every delivery report of one repository, snapshot and day, over the tables as they are after the export."""
    h = History.open(spark, folder)
    st = h.stored_export.state
    return rp.repo_snapshot_report(h.table("stored_snapshots"), st["branches"], st["commits"], repo, snapshot_id, as_of)


def _store(spark: SparkSession, name: str, rows: DataFrame, added: DataFrame | None = None) -> DataFrame:
    """Write the next version of a stored table, append the ``added`` rows, and read it back."""
    target = scratch_folder(spark, f"stored-{name}")
    ps.write_tables({name: rows}, target)
    if added is not None:
        ps.append_rows({name: added}, target)
    return ps.read_tables(spark, target)[name]


def kpi_history_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery figures of every stored snapshot, from its branches and the releases made until then."""
    h = History.open(spark, folder)
    releases = tb.upsert_releases(h.table("stored_releases"), tb.release_rows(h.refs, h.commit_log))
    return bh.kpi_history_by_snapshot(h.graph, h.table("stored_snapshots"), h.table("stored_branches"), releases)


def compact_branch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the branch history as intervals, and the rows that name no snapshot as they are; return the intervals."""
    h = History.open(spark, folder)
    snapshots, branches = h.table("stored_snapshots"), h.table("stored_branches")
    materialize(bh.rows_without_snapshot(snapshots, branches), "branch-rows-apart")
    return materialize(bh.branch_intervals(snapshots, branches), "branch-intervals")


def push_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return pf.push_lead_times(h.graph, h.table("ref_updates"))


def push_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return pf.push_feed_audit(h.graph, h.table("ref_updates"))


def refresh_from_push_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored branches, releases and attribution up to date from the push feed, and report each repository."""
    h = History.open(spark, folder)
    snapshots, releases, feed = h.table("stored_snapshots"), h.table("stored_releases"), h.table("ref_updates")
    refs = materialize(pf.apply_push_feed(snapshots, h.table("stored_branches"), releases, feed), "refreshed-refs")
    attribution = materialize(attr.commit_attribution(h.graph, rf.root_priority(refs, h.commits)), "refreshed-attribution")
    repositories = snapshots.select("repo_name").union(releases.select("repo_name")).union(feed.select("repo_name"))
    return pf.delivery_state(repositories, refs, attribution)


def upsert_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Store the known repository names together with the registered ones."""
    h = History.open(spark, folder)
    prior = h.table("stored_snapshots").select("repo_name").unionByName(h.table("stored_releases").select("repo_name")).distinct()
    return _store(spark, "repos", tb.upsert_repos(prior, h.table("repo_registry")))


def create_snapshots(spark: SparkSession, folder: str, taken_at: str = LISTING_TAKEN_AT) -> DataFrame:
    """Append one snapshot per listed repository to the stored ones, and return the new rows as stored."""
    h = History.open(spark, folder)
    earlier = h.table("stored_snapshots")
    new = materialize(tb.create_snapshots(earlier, h.refs.select("repo_name"), taken_at), "new-snapshots")
    stored = _store(spark, "snapshots", earlier, new)
    return stored.join(new.select("snapshot_id"), "snapshot_id", "left_semi").select(*new.columns)


def branch_rows(spark: SparkSession, folder: str, taken_at: str = LISTING_TAKEN_AT) -> DataFrame:
    h = History.open(spark, folder)
    new = tb.create_snapshots(h.table("stored_snapshots"), h.refs.select("repo_name"), taken_at)
    return tb.branch_rows(h.refs, new)


def append_branches(spark: SparkSession, folder: str, taken_at: str = LISTING_TAKEN_AT) -> DataFrame:
    """Store the earlier branch rows and those of the new snapshots."""
    h = History.open(spark, folder)
    return _store(spark, "branches", h.table("stored_branches"), branch_rows(spark, folder, taken_at))


def release_rows(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return tb.release_rows(h.refs, h.commit_log)


def upsert_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Store the listed releases over the earlier ones; releases whose tag is gone stay."""
    h = History.open(spark, folder)
    return _store(spark, "releases", tb.upsert_releases(h.table("stored_releases"), tb.release_rows(h.refs, h.commit_log)))


def release_tag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the stored releases differ from the current tags, before a merge overwrites them."""
    h = History.open(spark, folder)
    return tb.release_tag_audit(h.table("stored_releases"), tb.release_rows(h.refs, h.commit_log))


def insert_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the releases whose key is not stored yet (a plain insert of those rows cannot clash)."""
    h = History.open(spark, folder)
    stored = h.table("stored_releases")
    new = tb.release_rows(h.refs, h.commit_log).join(stored.select(*tb.RELEASE_KEY), tb.RELEASE_KEY, "left_anti")
    return tb.insert_releases(stored, new)


def _earlier_roots(h: History) -> DataFrame:
    """Roots from the stored state: stored releases, and branches of each latest stored snapshot."""
    snaps = h.table("stored_snapshots")
    latest = snaps.groupBy("repo_name").agg(
        F.max(F.struct("snapshot_timestamp", "snapshot_id")).getField("snapshot_id").alias("snapshot_id")
    )
    branches = h.table("stored_branches").join(latest, ["repo_name", "snapshot_id"]).select(
        "repo_name", F.col("branch_name").alias("ref_name"), "commit_hash", F.lit(False).alias("is_release")
    ).distinct()
    releases = h.table("stored_releases").select(
        "repo_name", F.col("release_name").alias("ref_name"), "commit_hash", F.lit(True).alias("is_release")
    )
    return materialize(rf.rank_roots(releases.unionByName(branches), h.commits), "earlier-roots")


def save_commits(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    earlier = materialize(attr.commit_attribution(h.graph, _earlier_roots(h)), "earlier-attribution")
    return tb.save_commits(earlier, h.attribution)


def incremental_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the earlier attribution up to date, re-walking only repositories whose commits or roots changed."""
    from tidemark.operators.incremental import update_attribution

    h = History.open(spark, folder)
    earlier_roots = _earlier_roots(h)
    earlier = materialize(attr.commit_attribution(h.graph, earlier_roots), "earlier-attribution")
    return update_attribution(earlier, h.commits, earlier_roots, h.commits, h.roots, h.graph)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return tb.constraint_violations(
        h.table("repo_registry"),
        h.table("stored_snapshots"),
        h.table("stored_branches"),
        h.table("stored_releases"),
        h.commits,
        h.commit_log,
    )


def cascade_repo_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Store snapshots, branches and releases anew after the requested renames and deletions, and count their rows.

    The three tables are one run of the store: readers see all of them changed, or none.
    """
    h = History.open(spark, folder)
    tables = {
        "snapshots": h.table("stored_snapshots"),
        "branches": h.table("stored_branches"),
        "releases": h.table("stored_releases"),
    }
    existing = tables["snapshots"].select("repo_name").unionByName(tables["branches"].select("repo_name")).unionByName(
        tables["releases"].select("repo_name")
    )
    mapping = tb.resolve_repo_changes(h.table("repo_changes"), existing)
    target = scratch_folder(spark, "renamed")
    ps.write_tables(tb.cascade_repo_changes(materialize(mapping, "renames"), tables), target)
    stored = ps.read_tables(spark, target)
    out = None
    for name, df in ((name, stored[name]) for name in tables):
        part = df.groupBy("repo_name").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "repo_name", "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- reports over the attribution


def branch_heads(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return rp.branch_heads(h.table("stored_branches"), h.attribution)


def commit_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return History.open(spark, folder).lead


def lead_time_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return rp.lead_time_by_month(History.open(spark, folder).lead)


def monthly_released_commits(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    h = History.open(spark, folder)
    return rp.monthly_released_commits(h.fresh_export.state["repos"], h.lead.unionByName(_unleaded(h)), as_of)


def _unleaded(h: History) -> DataFrame:
    """Released commits without a commit time: counted as released, absent from lead-time means."""
    return (
        h.attribution.where(F.col("release_timestamp").isNotNull() & F.col("commit_timestamp").isNull())
        .withColumn("lead_days", F.lit(None).cast("bigint"))
    )


def monthly_lead_time(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    h = History.open(spark, folder)
    return rp.monthly_lead_time(h.fresh_export.state["repos"], h.lead, as_of)


def branch_status_detail(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return rp.branch_status_detail(h.refs, h.attribution)


def branch_staleness(spark: SparkSession, folder: str, as_of: str = LISTING_TAKEN_AT[:10]) -> DataFrame:
    h = History.open(spark, folder)
    heads = h.refs.where(F.col("ref_name").startswith("refs/heads/")).select("repo_name", F.col("object_id").alias("commit_hash"))
    return rp.branch_staleness(h.refs, rf.commit_times(h.commit_log, heads), h.attribution, as_of)


def unreleased_work_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return rp.unreleased_work_by_branch(History.open(spark, folder).attribution)


def lead_time_by_release(spark: SparkSession, folder: str) -> DataFrame:
    return rp.lead_time_by_release(History.open(spark, folder).lead)


def lead_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return rp.lead_time_percentiles(History.open(spark, folder).lead)


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return rp.approx_lead_time_quantiles(History.open(spark, folder).lead)


def release_cadence(spark: SparkSession, folder: str) -> DataFrame:
    return rp.release_cadence(History.open(spark, folder).roots)


def monthly_release_volume(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return rp.monthly_release_volume(upsert_releases(spark, folder), as_of)


def release_volume_trend(spark: SparkSession, folder: str) -> DataFrame:
    return rp.release_volume_trend(monthly_release_volume(spark, folder))


def snapshot_branch_changes(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return rp.snapshot_branch_changes(h.table("stored_snapshots"), h.table("stored_branches"))


def branch_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return rp.branch_lifetimes(h.table("stored_snapshots"), h.table("stored_branches"))


def registry_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return rp.registry_reconciliation(h.table("repo_registry"), h.commit_log, h.refs)


# ---------------------------------------------------------------- forks and sketches


def fork_shared_commits(spark: SparkSession, folder: str) -> DataFrame:
    return sm.fork_shared_commits(History.open(spark, folder).commit_log)


def approx_fork_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return sm.approx_fork_similarity(History.open(spark, folder).commit_log)


def approx_distinct_commits(spark: SparkSession, folder: str) -> DataFrame:
    return sm.approx_distinct_commits(History.open(spark, folder).commit_log)


# ---------------------------------------------------------------- learned estimates


def release_eta_model(spark: SparkSession, folder: str, as_of: str = LISTING_TAKEN_AT[:10]) -> DataFrame:
    h = History.open(spark, folder)
    return md.release_eta(h.lead, h.attribution, as_of)


def branch_release_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    h = History.open(spark, folder)
    return md.branch_release_likelihood(h.table("stored_snapshots"), h.table("stored_branches"), h.attribution, h.refs)


def lead_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return md.lead_time_anomalies(History.open(spark, folder).lead)


# ---------------------------------------------------------------- streams over the input folder


def _stream_source(folder: str, table: str) -> str:
    """The table's files as a stream source (a glob, as a file stream reads folders)."""
    return os.path.join(folder, f"{table}*.parquet")


def stream_commit_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from tidemark.streaming import pipelines as pl

    work = scratch_folder(spark, "stream-commits")
    source = _stream_source(folder, "commit_log")
    pl.ingest_commits(spark, source, os.path.join(work, "store"), os.path.join(work, "checkpoint"))
    pl.quarantine_commits(spark, source, os.path.join(work, "store"), os.path.join(work, "quarantine"))
    return pl.ingested_commits_view(spark, os.path.join(work, "store"))


def stream_ref_heads(spark: SparkSession, folder: str) -> DataFrame:
    from tidemark.streaming import pipelines as pl

    work = scratch_folder(spark, "stream-heads")
    pl.follow_ref_heads(spark, _stream_source(folder, "ref_updates"), os.path.join(work, "store"), os.path.join(work, "checkpoint"))
    return pl.ref_heads_view(spark, os.path.join(work, "store"))


def ref_state_as_of(spark: SparkSession, folder: str, moment: str = "2026-09-01 00:00:00") -> DataFrame:
    from tidemark.streaming import pipelines as pl

    return pl.ref_state_as_of(History.open(spark, folder).table("ref_updates"), moment)


def stream_release_detection(spark: SparkSession, folder: str) -> DataFrame:
    from tidemark.streaming import pipelines as pl

    work = scratch_folder(spark, "stream-releases")
    pl.detect_releases(spark, _stream_source(folder, "ref_updates"), os.path.join(work, "store"), os.path.join(work, "checkpoint"))
    return pl.releases_view(spark, os.path.join(work, "store"))


def stream_push_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    from tidemark.streaming import pipelines as pl

    work = scratch_folder(spark, "stream-pushes")
    pl.count_push_activity(spark, _stream_source(folder, "ref_updates"), os.path.join(work, "store"), os.path.join(work, "checkpoint"))
    return pl.push_activity_view(spark, os.path.join(work, "store"))
