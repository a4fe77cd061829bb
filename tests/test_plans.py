"""Plan checks: filters reach the Parquet scan and scans read only the columns used."""

from conftest import data_dir
from tidemark.operators.commits import collapse_commits
from tidemark.operators.graph import COMMIT_KEY, build_graph, store_commits
from tidemark.plans import jobs
from tidemark.plans.history import History


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_namespace_filter_is_pushed_to_the_scan(spark):
    plan = _plan(jobs.scan_branches(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(ref_name), StringStartsWith(ref_name,refs/heads/)]" in plan


def test_ref_lookup_reads_three_log_columns(spark):
    plan = _plan(jobs.ref_timestamps(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<repo_name:string,commit_hash:string,author_ts:timestamp_ntz>" in plan
    assert "parents" not in plan


def test_commit_rows_are_not_gathered_before_their_exchange(spark):
    before_exchange = _plan(collapse_commits(History.open(spark, data_dir("sf0.001")).commit_log)).split("Exchange")[-1]
    assert "FileScan" in before_exchange and "Aggregate" not in before_exchange


def test_sets_of_releases_are_counted_by_all_tasks(spark):
    for job in (jobs.release_changelog, jobs.package_lead_times):
        counting = _plan(job(spark, data_dir("sf0.001"))).split("MapInPandas")[1]
        assert "RoundRobinPartitioning" in counting.split("Exchange")[1]


def test_commits_are_exchanged_once_and_found_in_their_buckets(spark):
    log = spark.createDataFrame([("a", f"{n:040x}", [f"{n - 1:040x}"] if n else []) for n in range(40)], "repo_name string, commit_hash string, parents array<string>")
    collapsed = collapse_commits(log.selectExpr("*", "timestamp_ntz'2026-01-01' as author_ts"))
    dealt = collapsed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *COMMIT_KEY)
    assert _plan(dealt).count("Exchange") == 1
    heads = log.select("repo_name", "commit_hash").limit(3).localCheckpoint()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for slice_commits in (100, 15):
            found = build_graph(store_commits(collapsed, "test-commits"), slice_commits).seeds(heads)
            assert _plan(found).count("Exchange") == 1
            assert found.count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
