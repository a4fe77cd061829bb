"""Graph walks against plain sequential walks on random histories."""

import random

from tidemark.operators import attribution as attr
from tidemark.operators.commits import collapse_commits
from tidemark.operators.graph import build_graph
from tidemark.operators.refs import root_priority
from tidemark.sources.schemas import COMMIT_LOG, REFS


def random_history(seed: int, repos: int = 4, size: int = 40):
    rng = random.Random(seed)
    commits, refs = [], []
    import datetime as dt

    for r in range(repos):
        repo = f"r{r}"
        for i in range(size):
            parents = sorted({f"c{rng.randrange(i)}" for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))}) if i else []
            if rng.random() < 0.05:
                parents.append("missing")
            when = dt.datetime(2020, 1, 1) + dt.timedelta(hours=rng.randrange(5000))
            commits.append((repo, f"c{i}", when, parents))
        for k in range(rng.randrange(9)):
            kind = rng.choice(["refs/tags/x@1.", "refs/heads/b"])
            refs.append((repo, f"{kind}{k}", f"c{rng.randrange(size)}", None))
    return commits, refs


def sequential_walk(commits, refs):
    parents = {(r, h): [p for p in ps] for r, h, _, ps in commits}
    times = {(r, h): t for r, h, t, _ in commits}
    owner = {}
    for repo in {r for r, *_ in commits}:
        roots = []
        for r, name, obj, _ in refs:
            if r != repo or (repo, obj) not in times:
                continue
            release = name.startswith("refs/tags/")
            roots.append((0 if release else 1, times[(repo, obj)], name, obj))
        for _, _, name, obj in sorted(roots):
            stack = [obj]
            while stack:
                h = stack.pop()
                if (repo, h) not in times or (repo, h) in owner:
                    continue
                owner[(repo, h)] = name
                stack.extend(parents[(repo, h)])
    return owner


def brute_generations(commits):
    parents = {(r, h): ps for r, h, _, ps in commits}
    memo = {}

    def gen(key):
        if key not in memo:
            r, _ = key
            inside = [(r, p) for p in parents[key] if (r, p) in parents]
            memo[key] = 1 + max((gen(p) for p in inside), default=0)
        return memo[key]

    return {k: gen(k) for k in parents}


def test_attribution_matches_sequential_walk(spark):
    for seed in range(3):
        commits, refs = random_history(seed)
        log = spark.createDataFrame(commits, COMMIT_LOG)
        ref_df = spark.createDataFrame(refs, REFS)
        graph = build_graph(collapse_commits(log))
        got = {(r.repo_name, r.commit_hash): r.root_name for r in attr.commit_attribution(graph, root_priority(ref_df, log)).collect()}
        assert got == sequential_walk(commits, refs)


def test_generations_and_islands_match_brute_force(spark):
    commits, _ = random_history(7, repos=2, size=60)
    graph = build_graph(collapse_commits(spark.createDataFrame(commits, COMMIT_LOG)))
    got = {(r.repo_name, r.commit_hash): r.generation for r in attr.commit_generation_numbers(graph).collect()}
    assert got == brute_generations(commits)
    islands = {(r.repo_name, r.commit_hash): r.island for r in attr.history_islands(graph).collect()}
    # Linked commits share an island, and the island is the smallest hash of its piece.
    for r, h, _, ps in commits:
        for p in ps:
            if (r, p) in islands:
                assert islands[(r, h)] == islands[(r, p)]
    for (r, _), island in islands.items():
        assert islands[(r, island)] == island


def test_deep_chain_needs_few_steps(spark):
    import datetime as dt

    n = 3000
    commits = [("deep", f"c{i}", dt.datetime(2020, 1, 1) + dt.timedelta(minutes=i), [f"c{i - 1}"] if i else []) for i in range(n)]
    log = spark.createDataFrame(commits, COMMIT_LOG)
    refs = spark.createDataFrame([("deep", "refs/heads/main", f"c{n - 1}", None)], REFS)
    graph = build_graph(collapse_commits(log))
    owners = attr.commit_attribution(graph, root_priority(refs, log))
    assert owners.count() == n
    line = attr.first_parent_mainline(graph, refs)
    assert line.agg({"depth": "max"}).first()[0] == n - 1


def test_slices_of_a_repository_give_the_same_walks(spark):
    """Histories cut into slices of seven commits, with author times that don't follow ancestry."""
    commits, refs = random_history(11, repos=3, size=60)
    refs = refs + [(f"r{i}", "refs/heads/main", "c59", None) for i in range(3)]
    log, ref_df = spark.createDataFrame(commits, COMMIT_LOG), spark.createDataFrame(refs, REFS)
    whole = build_graph(collapse_commits(log))
    sliced = build_graph(collapse_commits(log), slice_commits=7)
    assert sliced.is_sliced and not whole.is_sliced
    got = {(r.repo_name, r.commit_hash): r.root_name for r in attr.commit_attribution(sliced, root_priority(ref_df, log)).collect()}
    assert got == sequential_walk(commits, refs)
    for job in (
        attr.history_islands,
        attr.commit_generation_numbers,
        lambda g: attr.branch_ahead_behind(g, ref_df),
        lambda g: attr.first_parent_mainline(g, ref_df),
        lambda g: attr.branch_release_level(g, ref_df),
    ):
        assert sorted(job(sliced).collect(), key=str) == sorted(job(whole).collect(), key=str)


def _ancestors(commits, repo, start):
    parents = {h: ps for r, h, _, ps in commits if r == repo}
    seen, stack = set(), [start]
    while stack:
        h = stack.pop()
        if h in parents and h not in seen:
            seen.add(h)
            stack.extend(parents[h])
    return seen


def test_set_differences_match_brute_force(spark):
    commits, refs = random_history(5, repos=3, size=50)
    refs = refs + [(f"r{i}", "refs/heads/main", "c49", None) for i in range(3)]
    log = spark.createDataFrame(commits, COMMIT_LOG)
    ref_df = spark.createDataFrame(refs, REFS)
    graph = build_graph(collapse_commits(log))

    got = {(r.repo_name, r.branch_name): (r.ahead, r.behind) for r in attr.branch_ahead_behind(graph, ref_df).collect()}
    want = {}
    for repo, name, obj, _ in refs:
        if name.startswith("refs/heads/") and name != "refs/heads/main":
            a, m = _ancestors(commits, repo, obj), _ancestors(commits, repo, "c49")
            want[(repo, name)] = (len(a - m), len(m - a))
    assert got == want

    roots = root_priority(ref_df, log)
    releases = sorted((r.repo_name, r.root_rank, r.root_name, r.commit_hash) for r in roots.collect() if r.is_release)
    want = {}
    for i, (repo, rank, name, commit) in enumerate(releases):
        prev = releases[i - 1] if i and releases[i - 1][0] == repo else None
        before = _ancestors(commits, repo, prev[3]) if prev else set()
        want[(repo, name)] = (prev[2] if prev else None, len(_ancestors(commits, repo, commit) - before))
    got = {(r.repo_name, r.release_name): (r.previous_release, r.commit_count) for r in attr.release_changelog(graph, roots).collect()}
    assert got == want

    reach = {(r.repo_name, r.commit_hash) for r in attr.reachable_commits(graph, ref_df).collect()}
    heads = [(repo, obj) for repo, name, obj, _ in refs if name.startswith("refs/heads/")]
    assert reach == {(repo, h) for repo, obj in heads for h in _ancestors(commits, repo, obj)}


def test_more_branches_and_releases_than_one_set_holds(spark, monkeypatch):
    monkeypatch.setattr(attr, "WALK_BITS", 16)
    rng = random.Random(9)
    commits, _ = random_history(9, repos=2, size=80)
    refs = [(f"r{i}", "refs/heads/master", "c79", None) for i in range(2)] + [("r0", "refs/heads/gone", "nowhere", None)]
    refs += [(f"r{i}", f"refs/heads/site/{k}", f"c{rng.randrange(80)}", None) for i in range(2) for k in range(50)]
    refs += [(f"r{i}", f"refs/tags/site@{k}.0", f"c{rng.randrange(80)}", None) for i in range(2) for k in range(40)]
    log, ref_df = spark.createDataFrame(commits, COMMIT_LOG), spark.createDataFrame(refs, REFS)
    graph = build_graph(collapse_commits(log))
    reach = {(repo, c): _ancestors(commits, repo, c) for repo, _, c, _ in refs}
    branches = [r for r in refs if r[1].startswith("refs/heads/")]

    got = {(r.repo_name, r.branch_name): (r.ahead, r.behind) for r in attr.branch_ahead_behind(graph, ref_df).collect()}
    main = {repo: reach[repo, "c79"] for repo in ("r0", "r1")}
    assert got == {(r, n): (len(reach[r, c] - main[r]), len(main[r] - reach[r, c])) for r, n, c, _ in branches if n != "refs/heads/master"}

    times = {(r, h): t for r, h, t, _ in commits}
    order = {repo: sorted((times[r, c], n, c) for r, n, c, _ in refs if r == repo and "tags" in n) for repo in ("r0", "r1")}
    got = {(r.repo_name, r.branch_name): (r.newest_release, r.releases_behind) for r in attr.branch_release_level(graph, ref_df).collect()}
    want = {}
    for repo, name, commit, _ in branches:
        held = [i for i, (_, _, c) in enumerate(order[repo]) if c in reach[repo, commit]]
        want[repo, name] = (order[repo][held[-1]][1], len(order[repo]) - 1 - held[-1]) if held else (None, len(order[repo]))
    assert got == want

    got = {(r.repo_name, r.release_name): r.commit_count for r in attr.release_changelog(graph, root_priority(ref_df, log)).collect()}
    for repo, releases in order.items():
        before = set()
        for _, name, commit in releases:
            assert got[repo, name] == len(reach[repo, commit] - before)
            before = reach[repo, commit]


def test_rollout_counts_the_branches_with_each_commit(spark):
    commits, refs = random_history(5, repos=3)
    refs += [("r0", "refs/heads/twin", refs[0][2], None), ("r0", "refs/heads/lost", "absent", None)]
    graph = build_graph(collapse_commits(spark.createDataFrame(commits, COMMIT_LOG)), slice_commits=15)
    heads = [(r, _ancestors(commits, r, c)) for r, name, c, _ in refs if name.startswith("refs/heads/")]
    want = {}
    for repo, commit, *_ in commits:
        own = [commit in reached for r, reached in heads if r == repo]
        want[repo, commit] = (sum(own), len(own) - sum(own))
    got = attr.change_rollout(graph, spark.createDataFrame(refs, REFS)).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want and len(got) == len(want)


def test_packages_count_commits_apart(spark):
    """Each package alone, walked release by release, gives the rows it has beside the others."""
    import math
    from datetime import timedelta

    commits, _ = random_history(9, repos=2)
    names = ["@acme/ledger@1.0", "@acme/ledger@1.1", "@acme/ledger@0.9", "core@2", "core@3", "@1.0"]
    refs = [(repo, f"refs/tags/{name}", f"c{(7 * i + k) % 40}", None) for k, repo in enumerate(["r0", "r1"]) for i, name in enumerate(names)]
    log = spark.createDataFrame(commits, COMMIT_LOG)
    times = {(r, h): t + timedelta(seconds=30) for r, h, t, _ in commits}
    want, taken = {}, set()
    for repo, tag, commit, _ in sorted(refs, key=lambda r: (times[r[0], r[2]], r[1])):
        package = tag.removeprefix("refs/tags/").rpartition("@")[0]
        won = {c for c in _ancestors(commits, repo, commit) if (repo, package, c) not in taken}
        taken |= {(repo, package, c) for c in won}
        days = [(times[repo, commit].date() - times[repo, c].date()).days for c in won]
        want[repo, tag] = (package, len(won), math.trunc(sum(days) / len(days)) if days else None)
    got = attr.package_lead_times(build_graph(collapse_commits(log)), root_priority(spark.createDataFrame(refs, REFS), log)).collect()
    assert {(r.repo_name, r.release_name): (r.package, r.commit_count, r.average_lead_time) for r in got} == want


def test_a_line_that_changes_slices_often_needs_few_steps(spark, monkeypatch):
    """Commits with alternating clocks lie in the first and the last slice in turn."""
    import datetime as dt

    from tidemark.operators import graph as gr

    start = dt.datetime(2020, 1, 1)
    commits = [("r", f"c{i:03}", start + dt.timedelta(hours=i + 1000 * (i % 2)), [f"c{i - 1:03}"] if i else []) for i in range(120)]
    graph = build_graph(collapse_commits(spark.createDataFrame(commits, COMMIT_LOG)), slice_commits=30)
    stored = []
    monkeypatch.setattr(gr, "materialize", lambda df, label, write=gr.materialize: stored.append(label) or write(df, label))
    got = {r.commit_hash: r.generation for r in attr.commit_generation_numbers(graph).collect()}
    assert got == {f"c{i:03}": i + 1 for i in range(120)}
    assert len(stored) < 40


def test_packages_that_go_on_in_another_set_of_releases(spark, monkeypatch):
    """Two packages on one line of commits, with more releases than a set of bits holds."""
    import datetime as dt

    monkeypatch.setattr(attr, "WALK_BITS", 8)
    start = dt.datetime(2020, 1, 1)
    commits = [("r", f"c{i:02}", start + dt.timedelta(days=i), [f"c{i - 1:02}"] if i else []) for i in range(40)]
    refs = [("r", f"refs/tags/a@{i}", f"c{i:02}", None) for i in range(1, 40, 2)] + [("r", f"refs/tags/b@{i}", f"c{i:02}", None) for i in range(4, 40, 5)]
    log, ref_df = spark.createDataFrame(commits, COMMIT_LOG), spark.createDataFrame(refs, REFS)
    rows = attr.package_lead_times(build_graph(collapse_commits(log), slice_commits=9), root_priority(ref_df, log)).collect()
    got = {r.release_name: (r.commit_count, r.average_lead_time) for r in rows}
    assert got == {f"refs/tags/a@{i}": (2, 0) for i in range(1, 40, 2)} | {f"refs/tags/b@{i}": (5, 2) for i in range(4, 40, 5)}


def test_counts_for_many_branches_send_the_links_of_a_slice_once(spark, monkeypatch):
    from pyspark.sql import functions as F

    from tidemark.operators import graph as gr

    commits, _ = random_history(3, repos=1)
    graph = build_graph(collapse_commits(spark.createDataFrame(commits, COMMIT_LOG)))

    def count_links(columns, *_):
        def through(links, labels):
            return labels.head(1).assign(commits=len(links), valued=0, total=0)[columns]

        return through

    monkeypatch.setattr(gr, "_through_slice", count_links)
    seeds = graph.nodes.select("part", "id", F.lit(1).cast("long").alias("label")).join(spark.range(20).withColumnRenamed("id", "walk"))
    no_values = graph.nodes.where("false").select("part", "id", F.lit(0).cast("long").alias("value"))
    sent = graph.spread(seeds, count=no_values).agg(F.sum("commits")).first()[0]
    assert sent == graph.links.count() > 0


def test_changed_repositories_are_walked_in_the_given_graph(spark, monkeypatch):
    from tidemark.operators import incremental

    commits, refs = random_history(4)
    refs += [(f"r{i}", "refs/heads/main", "c39", None) for i in range(4)]
    log, now = spark.createDataFrame(commits, COMMIT_LOG), spark.createDataFrame(refs, REFS)
    before = spark.createDataFrame([r for r in refs if r[0] != "r1"] + [("r1", "refs/heads/main", "c20", None)], REFS)
    collapsed = collapse_commits(log)
    graph = build_graph(collapsed)
    earlier_roots, roots = root_priority(before, log), root_priority(now, log)
    earlier = attr.commit_attribution(graph, earlier_roots)
    monkeypatch.setattr(incremental, "build_graph", None)
    updated = incremental.update_attribution(earlier, collapsed, earlier_roots, collapsed, roots, graph)
    assert {(r.repo_name, r.commit_hash): r.root_name for r in updated.collect()} == sequential_walk(commits, refs)


def test_stored_commits_keep_their_first_parent(spark):
    """The first parent is stored as its place among the parents."""
    from tidemark.operators.graph import store_commits

    commits, _ = random_history(6)
    collapsed = collapse_commits(spark.createDataFrame(commits, COMMIT_LOG))
    stored = store_commits(collapsed, "first-parents")
    columns = ["repo_name", "commit_hash", "parents", "first_parent"]
    assert sorted(stored.select(columns).collect(), key=str) == sorted(collapsed.select(columns).collect(), key=str)
    files = spark.read.parquet(*stored.inputFiles())
    assert "first_parent" not in files.columns
