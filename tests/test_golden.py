"""Attribution, lead times and reports on a small hand-checked history."""

import datetime as dt

from pyspark.sql import functions as F

from fixtures import GOLDEN_LEAD_DAYS, GOLDEN_OWNER, golden_frames
from tidemark.operators import attribution as attr
from tidemark.operators import reports as rp
from tidemark.operators.commits import collapse_commits
from tidemark.operators.graph import build_graph
from tidemark.operators.refs import root_priority
from tidemark.plans.export import export_run


def _walk(spark):
    commit_log, refs = golden_frames(spark)
    commits = collapse_commits(commit_log)
    roots = root_priority(refs, commit_log)
    graph = build_graph(commits)
    return commit_log, refs, commits, roots, graph, attr.commit_attribution(graph, roots)


def test_root_order(spark):
    _, _, _, roots, _, _ = _walk(spark)
    got = {(r.repo_name, r.root_name): (r.root_rank, r.is_release) for r in roots.collect()}
    assert got[("alpha", "refs/tags/app@1.0.0")] == (1, True)
    assert got[("alpha", "refs/tags/app@1.1.0")] == (2, True)
    assert got[("alpha", "refs/tags/lib@2.0.0")] == (3, True)
    assert got[("alpha", "refs/heads/done")] == (4, False)
    assert got[("alpha", "refs/heads/open")] == (5, False)
    assert got[("alpha", "refs/heads/main")] == (6, False)
    assert ("alpha", "refs/tags/v1.2.0") not in got
    assert got[("beta", "refs/heads/old")] == (1, False)


def test_attribution_and_counts(spark):
    _, _, _, roots, _, attribution = _walk(spark)
    got = {(r.repo_name, r.commit_hash): r.root_name for r in attribution.collect()}
    assert got == GOLDEN_OWNER
    counts = {(r.repo_name, r.root_name): r.commit_count for r in attr.commits_per_root(attribution, roots).collect()}
    assert counts[("alpha", "refs/tags/lib@2.0.0")] == 0
    assert counts[("alpha", "refs/heads/done")] == 0
    assert counts[("alpha", "refs/heads/open")] == 2


def test_lead_times_and_monthly_means(spark):
    _, _, _, _, _, attribution = _walk(spark)
    lead = rp.commit_lead_times(attribution)
    assert {(r.repo_name, r.commit_hash): r.lead_days for r in lead.collect()} == GOLDEN_LEAD_DAYS
    by_month = {(r.repo_name, r.month): (r.commit_count, r.average_lead_time) for r in rp.lead_time_by_month(lead).collect()}
    # alpha: 29 / 6 truncates to 4; gamma: -3 / 2 truncates toward zero to -1.
    assert by_month[("alpha", 1)] == (6, 4)
    assert by_month[("gamma", 3)] == (2, -1)


def test_rounding_moves_to_next_day(spark):
    _, _, _, _, _, attribution = _walk(spark)
    row = attribution.where((F.col("repo_name") == "alpha") & (F.col("commit_hash") == "a2")).first()
    assert row.commit_timestamp == dt.datetime(2023, 1, 15, 0, 0)


def test_export_counts_and_branch_status(spark):
    commit_log, refs = golden_frames(spark)
    state = export_run(commit_log, refs, "2024-03-15 00:00:00").state
    sizes = {k: v.count() for k, v in state.items()}
    assert sizes == {"repos": 3, "snapshots": 3, "branches": 5, "releases": 4, "commits": 14, "commits_parent_child": 12}
    status = {
        r.repo_name: (r.active_branch_count, r.inactive_branch_count)
        for r in rp.branch_status_counts(state["snapshots"], state["branches"], state["commits"]).collect()
    }
    assert status == {"alpha": (1, 2), "beta": (0, 2), "gamma": (0, 0)}
    unreleased = {r.repo_name: r.unreleased_commit_count for r in rp.unreleased_commit_count(state["repos"], state["commits"]).collect()}
    assert unreleased == {"alpha": 3, "beta": 3, "gamma": 0}


def test_monthly_calendar(spark):
    _, _, _, _, _, attribution = _walk(spark)
    lead = rp.commit_lead_times(attribution)
    repos = spark.createDataFrame([("alpha",), ("beta",), ("gamma",)], "repo_name string")
    counts = rp.monthly_released_commits(repos, lead, "2024-03-15")
    assert counts.where("repo_name = 'alpha'").count() == 14
    jan = counts.where("repo_name = 'alpha' AND month_start = DATE '2024-01-01'").first()
    assert jan.commit_count == 3 and jan.month_label == "January 2024"
    means = rp.monthly_lead_time(repos, lead, "2024-01-01")
    assert means.where("repo_name = 'alpha'").count() == 13
    row = means.where("repo_name = 'alpha' AND month_start = DATE '2023-01-01'").first()
    assert row.average_lead_time == 5
    assert means.where("repo_name = 'beta' AND average_lead_time IS NOT NULL").count() == 0
