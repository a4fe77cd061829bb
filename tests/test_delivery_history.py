"""Snapshot history and push feed operators against plain Python on random histories (made up for the tests)."""

import datetime as dt
import math
import random
import re

import pytest

from tidemark.operators import branch_history as bh
from tidemark.operators import push_feed as pf
from tidemark.operators.commits import collapse_commits
from tidemark.operators.graph import build_graph
from tidemark.sources import schemas

ZERO = "0" * 40
START = dt.datetime(2020, 1, 1)
RELEASE = re.compile(r"refs/tags/.*@[0-9.]+")


class Histories:
    """Two repositories with snapshots, releases and pushes, and what each commit reaches."""

    def __init__(self, seed: int):
        rng = random.Random(seed)
        self.commits, self.snapshots, self.branches, self.releases, self.events = [], [], [], [], []
        for repo in ("r0", "r1"):
            for i in range(40):
                parents = sorted({f"c{rng.randrange(i)}" for _ in range(rng.choice([1, 1, 2]))}) if i else None
                when = None if rng.random() < 0.1 else START + dt.timedelta(minutes=rng.randrange(600_000), seconds=rng.randrange(60))
                self.commits.append((repo, f"c{i}", when, parents))
            commit = lambda: f"c{rng.randrange(42)}"  # two of these are absent from the log
            for i in range(7):
                number = len(self.snapshots) + 1
                self.snapshots.append((repo, number, START + dt.timedelta(days=60 * i)))
                for name in range(rng.randrange(5)):
                    self.branches.append((repo, number, f"refs/heads/b{name}", rng.choice(["c5", "c30", commit()])))
            self.branches += [self.branches[-1], (repo, self.branches[-1][1], "refs/heads/b0", "c9"), (repo, 999, "refs/heads/b0", "c1")]
            for i in range(5):
                self.releases.append((repo, f"refs/tags/x@{i}", START + dt.timedelta(days=rng.randrange(400)), commit(), "o"))
            for i in range(25):
                name = rng.choice(["refs/heads/b0", "refs/heads/b9", "refs/heads/new", "refs/tags/x@1", "refs/tags/x@9", "refs/tags/v1", "refs/pull/1"])
                pushed = START + dt.timedelta(days=300 + rng.randrange(120))
                event = (i // 2, repo, name, rng.choice([ZERO, commit()]), rng.choice([ZERO, commit(), commit()]), pushed)
                self.events += [(*event, pushed + dt.timedelta(hours=k)) for k in range(rng.choice([1, 1, 2]))]
        self.events.append((1, "r2", "refs/heads/main", ZERO, "c1", START, START))
        self.parents = {(r, h): p or [] for r, h, _, p in self.commits}
        self.times = {(r, h): t for r, h, t, _ in self.commits}

    def reach(self, repo: str, *commits: str) -> set:
        seen, stack = set(), list(commits)
        while stack:
            commit = stack.pop()
            if (repo, commit) in self.parents and commit not in seen:
                seen.add(commit)
                stack += self.parents[repo, commit]
        return seen

    def frame(self, spark, name: str, schema):
        return spark.createDataFrame(getattr(self, name), schema)


@pytest.fixture(scope="module", params=[1, 2])
def given(request, spark):
    h = Histories(request.param)
    h.graph = build_graph(collapse_commits(h.frame(spark, "commits", schemas.COMMIT_LOG)), slice_commits=15)
    return h


def test_kpi_history(given, spark):
    tables = [given.frame(spark, *t) for t in (("snapshots", schemas.SNAPSHOTS), ("branches", schemas.BRANCHES))]
    got = {(r[0], r[1]): tuple(r[3:]) for r in bh.kpi_history_by_snapshot(given.graph, *tables, given.frame(spark, "releases", schemas.RELEASES)).collect()}
    assert len(got) == len(given.snapshots)
    for repo, number, taken in given.snapshots:
        heads = [(b, c) for r, s, b, c in given.branches if (r, s) == (repo, number)]
        shipped = given.reach(repo, *[c for r, _, t, c, _ in given.releases if r == repo and t <= taken])
        commits = given.reach(repo, *[c for _, c in heads])
        waiting = [given.times[repo, c] for c in commits - shipped]
        rounded = [t + dt.timedelta(seconds=30) for t in waiting if t]
        ages = [(taken.date() - t.date()).days for t in rounded]
        mean = math.trunc(sum(ages) / len(ages)) if ages else None
        want = (len({b for b, _ in heads}), len({b for b, c in heads if c in shipped}), len(commits), len(waiting), mean)
        assert got[repo, number] == want, (repo, number)
    # Releases made after a snapshot leave its row alone.
    middle = START + dt.timedelta(days=200)
    early = spark.createDataFrame([r for r in given.releases if r[2] <= middle], schemas.RELEASES)
    again = {(r[0], r[1]): tuple(r[3:]) for r in bh.kpi_history_by_snapshot(given.graph, *tables, early).collect()}
    before = [(r, n) for r, n, t in given.snapshots if t <= middle]
    assert [again[k] for k in before] == [got[k] for k in before]


def test_branch_intervals_rebuild_every_snapshot(given, spark):
    snapshots, branches = given.frame(spark, "snapshots", schemas.SNAPSHOTS), given.frame(spark, "branches", schemas.BRANCHES)
    intervals = bh.branch_intervals(snapshots, branches)
    known = {(r, s) for r, s, _ in given.snapshots}
    used = {b for b in given.branches if b[:2] in known}
    back = [tuple(r) for r in bh.branches_of_intervals(snapshots, intervals).collect()]
    assert len(back) == len(used) and set(back) == used
    apart = bh.rows_without_snapshot(snapshots, branches).select("repo_name", "snapshot_id", "branch_name", "commit_hash").collect()
    assert sorted(map(tuple, apart)) == sorted(b for b in given.branches if b[:2] not in known)
    # No run can be joined with the next one.
    place = {k: i for i, k in enumerate(sorted(known))}
    runs = [(r.repo_name, r.branch_name, r.commit_hash, place[r.repo_name, r.from_snapshot_id], place[r.repo_name, r.to_snapshot_id]) for r in intervals.collect()]
    ends = {(*r[:3], r[4]) for r in runs}
    assert not any((*r[:3], r[3] - 1) in ends and given.snapshots[r[3]][0] == given.snapshots[r[3] - 1][0] for r in runs)


def test_push_lead_times(given, spark):
    events = {e[:6] for e in given.events if e[2].startswith("refs/heads/") or RELEASE.fullmatch(e[2])}
    want = {}
    for repo in ("r0", "r1"):
        own = [e for e in events if e[1] == repo]
        first = {ref: min((e[5], e[0]) for e in own if e[2] == ref) for ref in {e[2] for e in own}}
        old = given.reach(repo, *[e[3] for e in own if (e[5], e[0]) == first[e[2]]])
        reach = [(e[5], RELEASE.fullmatch(e[2]), given.reach(repo, e[4])) for e in own]
        for commit in set().union(*[r for _, _, r in reach]) - old:
            pushed = min(t for t, _, r in reach if commit in r)
            released = min((t for t, is_release, r in reach if is_release and commit in r), default=None)
            want[repo, commit] = (pushed, released, (released.date() - pushed.date()).days if released else None)
    got = pf.push_lead_times(given.graph, given.frame(spark, "events", schemas.REF_UPDATES)).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want and len(got) == len(want)


def test_push_feed_refreshes_refs(given, spark):
    snapshots, branches = given.frame(spark, "snapshots", schemas.SNAPSHOTS), given.frame(spark, "branches", schemas.BRANCHES)
    releases, feed = given.frame(spark, "releases", schemas.RELEASES), given.frame(spark, "events", schemas.REF_UPDATES)
    want = {(r, n): c for r, n, _, c, _ in given.releases}
    last = {r: (t, n) for r, n, t in sorted(given.snapshots, key=lambda s: s[2])}
    for r, n, b, c in given.branches:
        if n == last[r][1]:
            want[r, b] = min(c, want.get((r, b), c))
    for number, repo, ref, _, new, pushed in sorted({e[:6] for e in given.events}, key=lambda e: (e[5], e[0], e[4])):
        if repo in last and pushed <= last[repo][0]:
            continue
        if ref.startswith("refs/heads/"):
            want[repo, ref] = new
        elif RELEASE.fullmatch(ref) and new != ZERO:
            want[repo, ref] = new
    want = {k: c for k, c in want.items() if c != ZERO}
    for events in (feed, feed.union(feed).orderBy("new_id")):
        refs = pf.apply_push_feed(snapshots, branches, releases, events)
        assert {(r.repo_name, r.ref_name): r.object_id for r in refs.collect()} == want


def test_push_feed_audit(given, spark):
    events = sorted({e[:6] for e in given.events}, key=lambda e: (e[1], e[2], e[5], e[0], e[4], e[3]))
    want, last = {}, {}
    for event in events:
        _, repo, ref, old, new, _ = event
        gap = last.get((repo, ref), old) != old
        last[repo, ref] = new
        dropped = None
        if old == ZERO or new == ZERO:
            change = "created" if old == ZERO else "deleted"
        elif (repo, old) not in given.parents or (repo, new) not in given.parents:
            change = "unknown"
        else:
            dropped = len(given.reach(repo, old) - given.reach(repo, new))
            change = "forward" if old in given.reach(repo, new) else "rewritten"
        want[event] = (change, dropped, gap)
    got = pf.push_feed_audit(given.graph, given.frame(spark, "events", schemas.REF_UPDATES)).collect()
    assert {tuple(r[:6]): tuple(r[6:]) for r in got} == want and len(got) == len(want)
    assert {change for change, *_ in want.values()} >= {"created", "deleted", "forward", "rewritten"}
