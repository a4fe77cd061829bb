"""Streaming ingestion survives restarts and arrival order (rows made up for the tests)."""

import datetime as dt
import os
import tempfile

from tidemark.operators.commits import load_commit_history
from tidemark.sources.schemas import COMMIT_LOG, REF_UPDATES
from tidemark.streaming import pipelines as pl

T = dt.datetime(2026, 6, 1, 12, 0, 0)
ZERO = "0" * 40


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_commit_ingest_restarts_without_loss_or_doubles(spark):
    rows = [
        ("r", "c1", T, []),
        ("r", "c2", T, ["c1"]),
        ("r", "c2", T, ["c1"]),
        ("r", "c3", None, ["c2"]),
        ("r", "c4", T, ["c2", "c3"]),
        ("r", "c4", T, ["c3", "c2"]),
        ("r", "c5", T, ["c4"]),
        ("r", "c5", T + dt.timedelta(seconds=1), ["c4"]),
        ("s", "c1", dt.datetime(1970, 1, 1), None),
    ]
    work = tempfile.mkdtemp(prefix="tidemark-stream-")
    landing = os.path.join(work, "landing")
    store, checkpoint = os.path.join(work, "store"), os.path.join(work, "checkpoint")
    for i, part in enumerate([rows[:3], rows[3:6], rows[6:]]):
        spark.createDataFrame(part, COMMIT_LOG).write.parquet(os.path.join(landing, f"part{i}"))
        pl.ingest_commits(spark, os.path.join(landing, "part*"), store, checkpoint, max_files=1)
    pl.ingest_commits(spark, os.path.join(landing, "part*"), store, checkpoint)
    expected, _ = load_commit_history(spark.createDataFrame(rows, COMMIT_LOG))
    got = pl.ingested_commits_view(spark, store)
    assert _rows(got) == _rows(expected)
    problems = {r.commit_hash: r.problem for r in got.collect() if r.repo_name == "r"}
    assert problems["c5"] == "conflict" and problems["c3"] == "null_author" and problems["c4"] is None


def test_ref_heads_with_late_and_repeated_events(spark):
    events = [
        (1, "r", "refs/heads/main", ZERO, "a" * 40, T, T),
        (2, "r", "refs/heads/main", "a" * 40, "b" * 40, T + dt.timedelta(hours=1), T + dt.timedelta(days=2)),
        (3, "r", "refs/heads/tmp", ZERO, "c" * 40, T, T),
        (4, "r", "refs/heads/tmp", "c" * 40, ZERO, T + dt.timedelta(hours=2), T + dt.timedelta(hours=2)),
        (2, "r", "refs/heads/main", "a" * 40, "b" * 40, T + dt.timedelta(hours=1), T + dt.timedelta(days=3)),
    ]
    work = tempfile.mkdtemp(prefix="tidemark-heads-")
    landing = os.path.join(work, "landing")
    store, checkpoint = os.path.join(work, "store"), os.path.join(work, "checkpoint")
    # Arrival order: the later push arrives first, the earlier one after it.
    for i, part in enumerate([[events[1]], [events[0], events[2]], [events[3], events[4]]]):
        spark.createDataFrame(part, REF_UPDATES).write.parquet(os.path.join(landing, f"part{i}"))
        pl.follow_ref_heads(spark, os.path.join(landing, "part*"), store, checkpoint)
    got = [(r.ref_name, r.object_id, r.event_id) for r in pl.ref_heads_view(spark, store).collect()]
    assert got == [("refs/heads/main", "b" * 40, 2)]
