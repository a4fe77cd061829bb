"""Sketched and learned queries against exact or brute-force answers."""

import datetime as dt
import math

from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.operators import models as md
from tidemark.operators import similarity as sm
from tidemark.operators import tables as tb
from tidemark.plans import jobs
from tidemark.plans.history import History
from tidemark.session import materialize
from tidemark.sources.schemas import COMMIT_LOG


def test_approx_distinct_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.repo_name: r.approx_commits for r in jobs.approx_distinct_commits(spark, folder).collect()}
    log = spark.read.parquet(f"{folder}/commit_log.parquet")
    exact = {r.repo_name: r.n for r in log.groupBy("repo_name").agg(F.countDistinct("commit_hash").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for repo, n in exact.items():
        assert abs(got[repo] - n) <= 0.05 * n, (repo, got[repo], n)
        if n <= 100:
            assert got[repo] == n


def test_approx_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    lead = jobs.commit_lead_times(spark, folder).select("repo_name", "lead_days").collect()
    by_repo = {}
    for r in lead:
        by_repo.setdefault(r.repo_name, []).append(r.lead_days)
    for row in jobs.approx_lead_time_quantiles(spark, folder).collect():
        values = sorted(by_repo[row.repo_name])
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        for p, v in ((0.5, row.median_lead_days), (0.9, row.p90_lead_days)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_minhash_pairs_against_exact_overlap(spark):
    # Made-up repositories: two near-identical forks, one partial fork, one unrelated.
    t = dt.datetime(2024, 1, 1)
    rows = [("base", f"h{i}", t, []) for i in range(400)]
    rows += [("fork", f"h{i}", t, []) for i in range(380)] + [("fork", f"f{i}", t, []) for i in range(20)]
    rows += [("half", f"h{i}", t, []) for i in range(150)] + [("half", f"x{i}", t, []) for i in range(250)]
    rows += [("other", f"o{i}", t, []) for i in range(300)]
    log = spark.createDataFrame(rows, COMMIT_LOG)
    exact = {(r.repo_a, r.repo_b): r.jaccard for r in sm.fork_shared_commits(log).collect()}
    got = {(r.repo_a, r.repo_b): r.jaccard for r in sm.approx_fork_similarity(log).collect()}
    for pair, j in exact.items():
        if j >= 0.55:
            assert pair in got
    for pair, j in got.items():
        assert exact[pair] >= 0.45 and abs(j - exact[pair]) <= 0.05
    assert ("base", "fork") in got and ("base", "half") not in got


def test_cascade_matches_sequential_application(spark):
    folder = data_dir("sf0.01")
    snaps = spark.read.parquet(f"{folder}/stored_snapshots.parquet")
    changes = spark.read.parquet(f"{folder}/repo_changes.parquet")
    got = {(r.repo_name, r.rows) for r in jobs.cascade_repo_changes(spark, folder).where("table_name = 'snapshots'").collect()}
    counts = {}
    for r in snaps.collect():
        counts[r.repo_name] = counts.get(r.repo_name, 0) + 1
    for req in sorted({tuple(r) for r in changes.select("repo_name", "new_name", "requested_at").collect()}, key=lambda x: (x[2], x[0], x[1] or "")):
        old, new = req[0], req[1]
        if old not in counts:
            continue
        n = counts.pop(old)
        if new is not None:
            counts[new] = counts.get(new, 0) + n
    assert got == set(counts.items())


def test_release_estimate_beats_overall_median_on_held_out_commits(spark):
    lead = jobs.commit_lead_times(spark, data_dir("sf0.01"))
    err = md.lead_time_model_error(lead).first()
    assert err.held_out > 0 and err.model_mae <= err.baseline_mae


def test_anomalies_have_large_robust_scores(spark):
    rows = jobs.lead_time_anomalies(spark, data_dir("sf0.001")).collect()
    assert all(abs(r.robust_z) > md.ANOMALY_Z for r in rows)


def test_branch_likelihood_reads_the_attribution_once(spark):
    h = History.open(spark, data_dir("sf0.001"))
    attribution = materialize(h.attribution, "read-once")
    scored = md.branch_release_likelihood(h.table("stored_snapshots"), h.table("stored_branches"), attribution, h.refs)
    assert scored.count() and not any("read-once" in file for file in scored.inputFiles())
