"""Stored-table steps, publishing and its restart (inputs made up for the tests)."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from fixtures import golden_frames
from tidemark.operators import tables as tb
from tidemark.plans.export import export_run
from tidemark.sources import parquet_store as ps
from tidemark.sources.schemas import RELEASES, REPO_CHANGES, SNAPSHOTS

T = dt.datetime(2024, 1, 1)


def test_upsert_and_insert_releases(spark):
    stored = spark.createDataFrame([("r", "refs/tags/a@1", T, "c1", "c1"), ("r", "refs/tags/gone@0.1", T, "c0", "c0")], RELEASES)
    rows = spark.createDataFrame(
        [("r", "refs/tags/a@1", T, "c9", "t9"), ("r", "refs/tags/b@2", T, "c2", "c2"), ("r", "refs/tags/c@3", None, "c3", "c3")], RELEASES
    )
    merged = {r.release_name: r.commit_hash for r in tb.upsert_releases(stored, rows).collect()}
    assert merged == {"refs/tags/a@1": "c9", "refs/tags/gone@0.1": "c0", "refs/tags/b@2": "c2"}
    with pytest.raises(tb.DuplicateKeyError):
        tb.insert_releases(stored, rows)
    fresh = rows.where("release_name = 'refs/tags/b@2'")
    assert tb.insert_releases(stored, fresh).count() == 3


def test_create_snapshots_continue_the_counter(spark):
    stored = spark.createDataFrame([("x", 7, T)], SNAPSHOTS)
    names = spark.createDataFrame([("b",), ("a",), ("b",), ("Á",)], "repo_name string")
    got = [(r.repo_name, r.snapshot_id) for r in tb.create_snapshots(stored, names, "2024-02-01 10:00:40").orderBy("snapshot_id").collect()]
    assert got == [("a", 8), ("b", 9), ("Á", 10)]


def test_cascade_applies_requests_in_order(spark):
    snaps = spark.createDataFrame([("a", 1, T), ("b", 2, T), ("d", 3, T)], SNAPSHOTS)
    changes = spark.createDataFrame(
        [("a", "a2", T), ("a2", "a3", T + dt.timedelta(days=1)), ("a2", "a3", T + dt.timedelta(days=1)), ("b", None, T), ("zz", "q", T)],
        REPO_CHANGES,
    )
    mapping = tb.resolve_repo_changes(changes, snaps)
    out = tb.cascade_repo_changes(mapping, {"snapshots": snaps})["snapshots"]
    assert sorted(r.repo_name for r in out.collect()) == ["a3", "d"]
    clash = spark.createDataFrame([("a", "d", T)], REPO_CHANGES)
    with pytest.raises(tb.RenameConflictError):
        tb.resolve_repo_changes(clash, snaps)


def test_random_renames_equal_sequential_application(spark):
    rng = random.Random(5)
    outcomes = set()
    for _ in range(14):
        names = [f"n{i}" for i in range(9)]
        live = {n: n for n in rng.sample(names, 3)}
        requests = [(rng.choice(names), rng.choice([*names, None]), T + dt.timedelta(days=i)) for i in range(rng.randrange(1, 14))]
        existing = spark.createDataFrame([(n,) for n in live], "repo_name string")
        want, conflict = dict(live), False
        for old, new, _ in requests:
            if old in want and old != new:
                conflict = conflict or new in want
                origin = want.pop(old)
                if new is not None:
                    want[new] = origin
        frame = spark.createDataFrame(requests, REPO_CHANGES)
        outcomes.add(conflict)
        if conflict:
            with pytest.raises(tb.RenameConflictError):
                tb.resolve_repo_changes(frame, existing)
            continue
        mapping = tb.resolve_repo_changes(frame, existing)
        table = existing.withColumn("x", F.lit(1))
        got = tb.cascade_repo_changes(mapping, {"t": table})["t"]
        assert sorted(r.repo_name for r in got.collect()) == sorted(want)
    assert outcomes == {True, False}


def _counts(spark, target):
    return {name: df.count() for name, df in ps.read_tables(spark, target).items()}


@pytest.mark.parametrize("stop", ["repos", "commits", "snapshots"])
def test_restart_after_stop_equals_one_run(spark, stop):
    commit_log, refs = golden_frames(spark)
    result = export_run(commit_log, refs, "2024-03-15 00:00:00")
    clean = tempfile.mkdtemp(prefix="tidemark-clean-")
    ps.publish_export(dict(result.state), result.failed, clean)
    target = tempfile.mkdtemp(prefix="tidemark-stopped-")
    with pytest.raises(ps.StoppedRun):
        ps.publish_export(dict(result.state), result.failed, target, stop_after=stop)
    assert len(ps.unfinished_runs(spark, target)) == 1
    assert not any(_counts(spark, target).values())
    ps.publish_export(dict(result.state), result.failed, target)
    assert _counts(spark, target) == _counts(spark, clean)
    for name in ["snapshots", "branches", "commits"]:
        a = ps.read_tables(spark, target)[name]
        b = ps.read_tables(spark, clean)[name]
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_parquet_round_trip_keeps_names_and_times(spark):
    commit_log, refs = golden_frames(spark)
    state = export_run(commit_log, refs, "2024-03-15 00:00:00").state
    target = os.path.join(tempfile.mkdtemp(prefix="tidemark-rt-"), "state")
    ps.write_tables(state, target)
    ps.write_tables(state, target)
    back = ps.read_tables(spark, target)
    for name, df in state.items():
        assert df.exceptAll(back[name]).isEmpty() and back[name].exceptAll(df).isEmpty(), name


def _snapshots(spark, *rows):
    """State of the snapshots and repos tables with these (repository, snapshot id) pairs."""
    snapshots = spark.createDataFrame([(repo, number, T) for repo, number in rows], SNAPSHOTS)
    return {"repos": snapshots.select("repo_name").distinct(), "snapshots": snapshots}


def _stored(spark, target, name="snapshots"):
    return sorted(tuple(r)[:2] for r in ps.read_tables(spark, target)[name].collect())


def test_late_export_does_not_replace_a_newer_one(spark):
    target = tempfile.mkdtemp(prefix="tidemark-order-")
    failed = spark.createDataFrame([], "repo_name string, reason string")
    late = ps.begin_run(spark, target)
    ps.publish_export(_snapshots(spark, ("a", 2)), failed, target)
    ps.publish_export(_snapshots(spark, ("a", 1)), failed, target, run=late)
    assert _stored(spark, target) == [("a", 2)]


def test_repository_that_left_disappears(spark):
    target = tempfile.mkdtemp(prefix="tidemark-left-")
    failed = spark.createDataFrame([], "repo_name string, reason string")
    ps.publish_export(_snapshots(spark, ("a", 1), ("b", 2)), failed, target)
    ps.publish_export(_snapshots(spark, ("b", 3)), failed, target)
    assert _stored(spark, target) == [("b", 3)]
    assert _stored(spark, target, "repos") == [("b",)]


def test_write_tables_replaces_only_the_repositories_written(spark):
    target = tempfile.mkdtemp(prefix="tidemark-some-")
    ps.write_tables(_snapshots(spark, ("a", 1), ("b", 2)), target)
    ps.write_tables({"snapshots": _snapshots(spark, ("b", 3))["snapshots"]}, target)
    assert _stored(spark, target) == [("a", 1), ("b", 3)]
    assert _stored(spark, target, "repos") == [("a",), ("b",)]


def test_large_repository_is_written_by_several_tasks(spark):
    target = tempfile.mkdtemp(prefix="tidemark-hot-")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(0, 100_000, 1, 8).selectExpr("'hot' repo_name", "id snapshot_id", "timestamp_ntz'2024-01-01' snapshot_timestamp")
        ps.write_tables({"snapshots": rows}, target)
    finally:
        spark.conf.set(size, before)
    stored = ps.read_tables(spark, target)["snapshots"]
    assert stored.count() == 100_000 and len(stored.inputFiles()) > 1


def _bytes_of_last_run(target):
    run = max(os.scandir(os.path.join(target, "runs")), key=lambda entry: entry.name).path
    return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(run) for name in names)


def test_small_writes_onto_a_large_table_stay_small(spark):
    target = tempfile.mkdtemp(prefix="tidemark-append-")
    rows = spark.range(200_000).selectExpr("'big' repo_name", "id snapshot_id", "timestamp_ntz'2024-01-01' snapshot_timestamp")
    ps.write_tables({"snapshots": rows}, target)
    whole = _bytes_of_last_run(target)
    ps.append_rows(_snapshots(spark, ("big", -1), ("small", 1)), target)
    assert _bytes_of_last_run(target) < whole / 50
    ps.write_tables({"snapshots": _snapshots(spark, ("small", 2))["snapshots"]}, target)
    assert _bytes_of_last_run(target) < whole / 50
    stored = ps.read_tables(spark, target)["snapshots"]
    assert stored.count() == 200_002
    assert [r.snapshot_id for r in stored.where("repo_name = 'small'").collect()] == [2]


def test_many_small_writes_are_put_together(spark, monkeypatch):
    monkeypatch.setattr(ps, "MAX_LAYERS", 3)
    target = tempfile.mkdtemp(prefix="tidemark-layers-")
    for number in range(7):
        write = ps.append_rows if number % 2 else ps.write_tables
        write({"snapshots": _snapshots(spark, ("a", number))["snapshots"]}, target)
    assert _stored(spark, target) == [("a", 6)]
    ps.append_rows({"snapshots": _snapshots(spark, ("a", 7), ("b", 8))["snapshots"]}, target)
    assert _stored(spark, target) == [("a", 6), ("a", 7), ("b", 8)]


def test_two_runs_never_share_a_number(spark):
    target = tempfile.mkdtemp(prefix="tidemark-number-")
    assert len({ps.begin_run(spark, target) for _ in range(3)}) == 3
