"""Commit history files in Parquet, JSON and CSV read back to the same rows."""

import os
import tempfile

from pyspark.sql import functions as F

from fixtures import golden_frames
from tidemark.sources.readers import scan_commits


def _rows(df):
    return sorted((r.repo_name, r.commit_hash, r.author_ts, tuple(r.parents or ())) for r in df.collect())


def test_formats_round_trip(spark):
    commit_log, _ = golden_frames(spark)
    base = tempfile.mkdtemp(prefix="tidemark-sources-")
    commit_log.write.parquet(os.path.join(base, "p"))
    commit_log.write.json(os.path.join(base, "j"))
    # CSV keeps parents as one space-separated field and times as epoch seconds.
    commit_log.select(
        "repo_name",
        "commit_hash",
        F.unix_timestamp(F.col("author_ts").cast("timestamp")).cast("string").alias("author_ts"),
        F.array_join(F.coalesce("parents", F.array().cast("array<string>")), " ").alias("parents"),
    ).write.option("header", "true").csv(os.path.join(base, "c"))
    expected = _rows(commit_log)
    assert _rows(scan_commits(spark, os.path.join(base, "p"))) == expected
    assert _rows(scan_commits(spark, os.path.join(base, "j"), "json")) == expected
    assert _rows(scan_commits(spark, os.path.join(base, "c"), "csv")) == expected


def test_csv_times_before_1970(spark):
    path = tempfile.mkdtemp(prefix="tidemark-csv-")
    with open(os.path.join(path, "log.csv"), "w") as out:
        out.write("repo_name,commit_hash,author_ts,parents\nr,a,-86399,\nr,b,0,a\n")
    found = {r.commit_hash: str(r.author_ts) for r in scan_commits(spark, path, "csv").collect()}
    assert found == {"a": "1969-12-31 00:00:01", "b": "1970-01-01 00:00:00"}


def test_many_repositories_do_not_make_as_many_files(spark, tmp_path):
    from tidemark.sources import parquet_store as ps
    from tidemark.sources.schemas import STORED_SCHEMAS

    names = spark.range(500).selectExpr("concat('team/repo-', id) as repo_name", "id as snapshot_id", "timestamp_ntz'2026-12-01' as snapshot_timestamp")
    rows = spark.createDataFrame(names.collect(), STORED_SCHEMAS["snapshots"])
    ps.write_tables({"snapshots": rows}, str(tmp_path))
    assert len(list(tmp_path.rglob("*.parquet"))) <= 100
    assert sorted(ps.read_tables(spark, str(tmp_path))["snapshots"].collect()) == sorted(rows.collect())
