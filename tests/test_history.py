"""Jobs follow their input files and the dates they are given (inputs made up for the tests)."""

import datetime as dt
import tempfile

from tidemark.plans import jobs
from tidemark.sources.schemas import INPUT_SCHEMAS


def _write(spark, folder, name, rows, mode="append"):
    spark.createDataFrame(rows, INPUT_SCHEMAS[name]).write.mode(mode).parquet(f"{folder}/{name}.parquet")


def test_appended_commits_show_in_the_next_report(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-grow-")
    time = dt.datetime(2024, 1, 5)
    count = lambda: sum(r["commits"] for r in jobs.repo_activity_monthly(spark, folder).collect())
    _write(spark, folder, "commit_log", [("r", "c1", time, [])])
    assert count() == 1
    _write(spark, folder, "commit_log", [("r", "c2", time, ["c1"])])
    assert count() == 2


def test_snapshots_carry_the_given_time(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-time-")
    _write(spark, folder, "refs", [("r", "refs/heads/main", "c1", None)])
    _write(spark, folder, "stored_snapshots", [])
    for day in (dt.datetime(2024, 2, 1), dt.datetime(2025, 3, 1)):
        assert [r.snapshot_timestamp for r in jobs.create_snapshots(spark, folder, str(day)).collect()] == [day]
