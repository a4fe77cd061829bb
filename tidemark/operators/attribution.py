"""First-release attribution and the other ancestry questions answered by walking the graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from tidemark.functions.expressions import BRANCH_PREFIX, TAG_PREFIX, commit_key, is_branch, is_release, packed_hash, ref_commit, round_to_minute, truncated_mean, unpacked_hash
from tidemark.operators.graph import CommitGraph
from tidemark.operators.ranking import ordered_rank
from tidemark.session import materialize

# Bits that one walk carries for each commit; bit 0 is the member that all others are compared with.
WALK_BITS = 1024

COMMIT_COLUMNS = ["repo_name", "commit_hash", "commit_timestamp", "release_timestamp", "root_name"]


def commit_attribution(graph: CommitGraph, roots: DataFrame) -> DataFrame:
    """Give every reachable commit to the lowest-ranked root that contains it.

    ``roots`` is ``root_priority``'s output: releases by date, then branches by
    date. A root walked in that order keeps the commits that no earlier root
    reached; equivalently each commit takes the smallest rank among the roots
    that reach it, which needs no sequential order and is what is computed.
    release_timestamp is the winning root's author time rounded to the
    minute when it is a release, else null. Unreached commits are omitted.
    """
    ranks = graph.spread(graph.seeds(roots.select("repo_name", "commit_hash", F.col("root_rank").alias("label"))))
    # Names first: the few values that each slice repeats are exchanged with the ranks, not with the hashes.
    winners = roots.select(
        "repo_name",
        F.col("root_rank").alias("label"),
        "root_name",
        F.when(F.col("is_release"), round_to_minute("author_ts")).alias("release_timestamp"),
    )
    return (
        ranks.join(graph.slices.select("part", "repo_name"), "part")
        .join(winners, ["repo_name", "label"])
        .join(graph.nodes.select("id", "packed", "author_ts"), "id")
        .select(
            "repo_name",
            unpacked_hash("packed").alias("commit_hash"),
            round_to_minute("author_ts").alias("commit_timestamp"),
            "release_timestamp",
            "root_name",
        )
    )


def commits_per_root(attribution: DataFrame, roots: DataFrame) -> DataFrame:
    """Commits each root won, zero for a root whose commits all went to earlier roots."""
    counts = attribution.groupBy("repo_name", "root_name").agg(F.count(F.lit(1)).alias("commit_count"))
    return roots.join(counts, ["repo_name", "root_name"], "left").select(
        "repo_name",
        "root_name",
        "root_rank",
        "is_release",
        F.coalesce(F.col("commit_count"), F.lit(0)).cast("bigint").alias("commit_count"),
    )


def commit_parent_edges(attribution: DataFrame, commits: DataFrame) -> DataFrame:
    """One edge per distinct parent of each attributed commit; parents missing from the log are kept."""
    return (
        commits.where(F.size("parents") > 0)
        .select("repo_name", commit_key(commits), F.transform("parents", packed_hash).alias("parents"))
        .join(attribution.select("repo_name", packed_hash("commit_hash").alias("packed")), ["repo_name", "packed"], "left_semi")
        .select("repo_name", "packed", F.explode("parents").alias("parent_hash"))
        .where(F.col("parent_hash").isNotNull())
        .select(
            "repo_name",
            unpacked_hash("packed").alias("commit_child_hash"),
            unpacked_hash("parent_hash").alias("commit_parent_hash"),
        )
    )


def released_commits(attribution: DataFrame) -> DataFrame:
    return attribution.where(F.col("release_timestamp").isNotNull())


def dangling_commits(commits: DataFrame, attribution: DataFrame) -> DataFrame:
    """Commits of the log that no release or branch root contains."""
    return commits.join(attribution.select("repo_name", "commit_hash"), ["repo_name", "commit_hash"], "left_anti").select(
        "repo_name", "commit_hash", "author_ts"
    )


def _branch_heads(refs: DataFrame) -> DataFrame:
    return refs.where(is_branch()).select("repo_name", "ref_name", F.col("object_id").alias("commit_hash"))


def reachable_commits(graph: CommitGraph, refs: DataFrame) -> DataFrame:
    """Branch heads and all their ancestors in the log, each once."""
    reached = graph.spread(graph.seeds(_branch_heads(refs).select("repo_name", "commit_hash", F.lit(0).alias("label"))))
    return reached.join(graph.ids(), "id").select("repo_name", "commit_hash")


def commit_range(graph: CommitGraph, refs: DataFrame) -> DataFrame:
    """Commits some branch contains and no release of the same repository contains.

    One walk: release commits carry label 0 and branch heads label 1, so a
    commit keeps 1 exactly when only branches reach it.
    """
    heads = _branch_heads(refs).select("repo_name", "commit_hash", F.lit(1).alias("label"))
    excluded = refs.where(is_release()).select("repo_name", ref_commit().alias("commit_hash"), F.lit(0).alias("label"))
    reached = graph.spread(graph.seeds(heads.unionByName(excluded)))
    return reached.where(F.col("label") == 1).join(graph.ids(), "id").select("repo_name", "commit_hash")


def _main_heads(refs: DataFrame) -> DataFrame:
    """(repo_name, main_name, main_commit): refs/heads/main, else refs/heads/master."""
    named = refs.where(F.col("ref_name").isin(f"{BRANCH_PREFIX}main", f"{BRANCH_PREFIX}master"))
    return (
        named.groupBy("repo_name")
        .agg(F.min(F.struct(F.col("ref_name") != f"{BRANCH_PREFIX}main", "ref_name", "object_id")).alias("m"))
        .select("repo_name", F.col("m.ref_name").alias("main_name"), F.col("m.object_id").alias("main_commit"))
    )


def bit_set(bit: str) -> Column:
    """Binary with only this bit set, lowest byte first."""
    return F.expr(f"unhex(concat(repeat('00', cast({bit} div 8 as int)), lpad(hex(shiftleft(1, cast({bit} % 8 as int))), 2, '0')))")


@F.pandas_udf(BinaryType())
def _bits_of(places: pd.Series) -> pd.Series:
    return places.map(lambda bits: sum(1 << int(bit) for bit in bits).to_bytes(WALK_BITS // 8, "little"))


def set_members(rows: DataFrame) -> DataFrame:
    """Number the rows of each repository's sets, in the order of their rank (1, 2, ...), over walks of WALK_BITS bits."""
    place = F.col("rank") - 1
    return rows.withColumn("walk", F.floor(place / (WALK_BITS - 1))).withColumn("bit", place % (WALK_BITS - 1) + 1)


def _unpacked(labels: pd.Series) -> np.ndarray:
    """Sets of bits as rows of WALK_BITS zeros and ones."""
    packed = b"".join([bytes(label).ljust(WALK_BITS // 8, b"\0") for label in labels])
    return np.unpackbits(np.frombuffer(packed, np.uint8).reshape(len(labels), -1), axis=1, bitorder="little").astype(np.int64)


def _count_members(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each bit: commits that have it, that have it and bit 0, and that have it and the bit before."""
    for batch in groups:
        for (repo, walk), rows in batch.groupby(["repo_name", "walk"], sort=False):
            total = np.zeros((3, WALK_BITS), dtype=np.int64)
            for first in range(0, len(rows), 1000):
                part = rows.iloc[first : first + 1000]
                bits = _unpacked(part["label"])
                n = part["commits"].to_numpy()
                total[0] += n @ bits
                total[1] += (n * bits[:, 0]) @ bits
                total[2, 1:] += n @ (bits[:, 1:] & bits[:, :-1])
            found = np.flatnonzero(total[0])
            yield pd.DataFrame({"repo_name": repo, "walk": walk, "bit": found, "commits": total[0, found], "with_first": total[1, found], "with_previous": total[2, found]})


def _over_all_tasks(sets: DataFrame) -> DataFrame:
    """Deal out sets of bits evenly: they are few bytes, which would be read by one task, but slow to count."""
    return sets.repartition(sets.sparkSession.sparkContext.defaultParallelism)


def reached_by_member(graph: CommitGraph, seeds: DataFrame) -> DataFrame:
    """Commits that each member of a repository's sets reaches: repo_name, walk, bit and three counts.

    One walk carries the heads of up to WALK_BITS - 1 members as the bits of a
    number. Commits with the same set are counted together where they are walked,
    so no row is made for a pair of member and commit.
    """
    no_values = graph.nodes.where("false").select("part", "id", F.lit(0).cast("long").alias("value"))
    heads = graph.seeds(seeds.select("repo_name", "commit_hash", "walk", bit_set("bit").alias("label")))
    alike = graph.spread(heads, "union", count=no_values).join(graph.slices.select("part", "repo_name"), "part")
    sums = _over_all_tasks(alike.select("repo_name", "walk", "label", "commits")).mapInPandas(_count_members, "repo_name string, walk long, bit long, commits long, with_first long, with_previous long")
    return sums.groupBy("repo_name", "walk", "bit").agg(*[F.sum(c).alias(c) for c in ("commits", "with_first", "with_previous")])


def branch_ahead_behind(graph: CommitGraph, refs: DataFrame) -> DataFrame:
    """For every branch other than main: commits it has that main lacks (ahead) and the reverse (behind).

    Exact for any number of branches: they are packed into sets of bits, with
    main in each. A branch whose commit is absent from the log reaches nothing.
    """
    mains = _main_heads(refs)
    others = _branch_heads(refs).join(mains, "repo_name").where(F.col("ref_name") != F.col("main_name"))
    branches = materialize(set_members(ordered_rank(others, ["repo_name"], ["ref_name"], "rank")), "branch-bits")
    with_main = branches.select("repo_name", "main_commit", "walk").distinct()
    seeds = branches.select("repo_name", "commit_hash", "walk", "bit").union(with_main.select("repo_name", "main_commit", "walk", F.lit(0).cast("long")))
    reached = materialize(reached_by_member(graph, seeds), "branch-reach")
    main = reached.where("bit = 0").select("repo_name", "walk", F.col("commits").alias("main_commits"))
    return (
        branches.join(reached, ["repo_name", "walk", "bit"], "left")
        .join(main, ["repo_name", "walk"], "left")
        .na.fill(0, ["commits", "with_first", "main_commits"])
        .select(
            "repo_name",
            F.col("ref_name").alias("branch_name"),
            (F.col("commits") - F.col("with_first")).alias("ahead"),
            (F.col("main_commits") - F.col("with_first")).alias("behind"),
        )
    )


def branch_release_level(graph: CommitGraph, refs: DataFrame) -> DataFrame:
    """The newest release that each branch contains, and how many newer ones its repository has.

    Releases are ordered by the unrounded author time of their commits, then by
    name. Each release's place spreads to all descendants of its commit, where
    the largest wins; a branch reads it off its own head.
    """
    tags = refs.where(is_release()).select("repo_name", "ref_name", ref_commit().alias("commit_hash"))
    timed = tags.join(graph.nodes.select("repo_name", "commit_hash", "author_ts"), ["repo_name", "commit_hash"]).where("author_ts is not null")
    releases = materialize(ordered_rank(timed, ["repo_name"], ["author_ts", "ref_name"], "rank"), "release-order")
    newest = graph.spread(graph.seeds(releases.select("repo_name", "commit_hash", F.col("rank").alias("label"))), "max", to="descendants")
    held = newest.join(graph.ids(), "id").select("repo_name", "commit_hash", F.col("label").alias("rank"))
    counts = releases.groupBy("repo_name").agg(F.count("*").alias("releases"))
    return (
        _branch_heads(refs)
        .withColumnRenamed("ref_name", "branch_name")
        .join(held, ["repo_name", "commit_hash"], "left")
        .join(releases.select("repo_name", "rank", "ref_name"), ["repo_name", "rank"], "left")
        .join(counts, "repo_name", "left")
        .select(
            "repo_name",
            "branch_name",
            F.col("ref_name").alias("newest_release"),
            (F.coalesce("releases", F.lit(0)) - F.coalesce("rank", F.lit(0))).alias("releases_behind"),
        )
    )


@F.pandas_udf(LongType())
def _set_size(labels: pd.Series) -> pd.Series:
    return labels.map(lambda label: int.from_bytes(label, "little").bit_count())


def change_rollout(graph: CommitGraph, refs: DataFrame) -> DataFrame:
    """For every commit of the log, the branches of its repository that contain it and those that lack it.

    Each branch counts, also several on one commit. A branch whose commit is
    absent from the log contains nothing.
    """
    heads = _branch_heads(refs)
    branches = materialize(set_members(ordered_rank(heads, ["repo_name"], ["ref_name"], "rank")), "rollout-bits")
    reached = graph.spread(graph.seeds(branches.select("repo_name", "commit_hash", "walk", bit_set("bit").alias("label"))), "union")
    held = reached.groupBy("id").agg(F.sum(_set_size("label")).alias("branches_with"))
    every = heads.groupBy("repo_name").agg(F.count("*").alias("branches"))
    number = lambda name: F.coalesce(name, F.lit(0))
    return graph.ids().join(held, "id", "left").join(every, "repo_name", "left").select(
        "repo_name",
        "commit_hash",
        number("branches_with").alias("branches_with"),
        (number("branches") - number("branches_with")).alias("branches_without"),
    )


def _count_firsts(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each bit: the counts of commits that have it and no earlier bit of its package."""
    for batch in groups:
        for (repo, walk), rows in batch.groupby(["repo_name", "walk"], sort=False):
            starts = np.maximum.accumulate(np.arange(WALK_BITS) * _unpacked(rows["starts"].iloc[:1])[0])
            total = np.zeros((3, WALK_BITS), dtype=np.int64)
            for first in range(0, len(rows), 1000):
                part = rows.iloc[first : first + 1000]
                bits = _unpacked(part["label"])
                before = np.cumsum(bits, axis=1) - bits
                total += part[["commits", "valued", "total"]].to_numpy().T @ (bits * (before == before[:, starts]))
            found = np.flatnonzero(total[0])
            yield pd.DataFrame({"repo_name": repo, "walk": walk, "bit": found, "commits": total[0, found], "timed": total[1, found], "days": total[2, found]})


def package_lead_times(graph: CommitGraph, roots: DataFrame) -> DataFrame:
    """For each release, the commits no earlier release of its package contains, and their mean lead time in days.

    The package is the part of the tag's name before its last at sign. The
    releases of a package follow each other in sets of bits, and a commit belongs
    to the first one of each package in its set. Where a package goes on in the
    next set, bit 0 there stands for all of its releases before. Commits without
    an author time count, but have no lead time.
    """
    releases = roots.where("is_release").select(
        "repo_name",
        F.regexp_extract("root_name", f"(?s)^{TAG_PREFIX}(.*)@[^@]*$", 1).alias("package"),
        F.col("root_name").alias("release_name"),
        round_to_minute("author_ts").alias("release_timestamp"),
        "commit_hash",
        "root_rank",
    )
    releases = materialize(set_members(ordered_rank(releases, ["repo_name"], ["package", "root_rank"], "rank")), "package-bits")
    packages = releases.groupBy("repo_name", "package", "walk").agg(F.min("bit").alias("start"))
    starts = packages.where("start > 1").groupBy("repo_name", "walk").agg(F.collect_list("start").alias("starts"))
    earlier = releases.select("repo_name", "package", "commit_hash", F.col("walk").alias("_walk"))
    carried = packages.where("start = 1 and walk > 0").join(earlier, ["repo_name", "package"]).where("_walk < walk")
    seeds = releases.select("repo_name", "commit_hash", "walk", "bit").union(carried.select("repo_name", "commit_hash", "walk", F.lit(0).cast("long")).distinct())

    day = lambda moment: F.unix_date(F.to_date(moment)).cast("long")
    days = graph.nodes.select("part", "id", day(round_to_minute("author_ts")).alias("value"))
    heads = graph.seeds(seeds.select("repo_name", "commit_hash", "walk", bit_set("bit").alias("label")))
    alike = graph.spread(heads, "union", count=days).join(graph.slices.select("part", "repo_name"), "part")
    marked = alike.join(starts.withColumn("starts", _bits_of("starts")), ["repo_name", "walk"], "left")
    marked = marked.select("repo_name", "walk", "label", "commits", "valued", "total", F.coalesce("starts", F.lit(b"")).alias("starts"))
    won = _over_all_tasks(marked).mapInPandas(_count_firsts, "repo_name string, walk long, bit long, commits long, timed long, days long")
    won = won.groupBy("repo_name", "walk", "bit").agg(*[F.sum(c).alias(c) for c in ("commits", "timed", "days")])
    waited = F.col("timed") * day(F.col("release_timestamp")) - F.col("days")
    return releases.join(won, ["repo_name", "walk", "bit"], "left").withColumn("waited", waited).select(
        "repo_name",
        "package",
        "release_name",
        "release_timestamp",
        F.coalesce("commits", F.lit(0)).alias("commit_count"),
        truncated_mean("waited", "timed").alias("average_lead_time"),
    )


def release_changelog(graph: CommitGraph, roots: DataFrame) -> DataFrame:
    """For each release, commits it contains that the release just before it (in root order) does not.

    Releases are packed into sets of bits in root order, each set starting with
    the last release of the one before, so that neighbours always meet.
    """
    releases = set_members(roots.where("is_release").select("repo_name", "root_name", "commit_hash", F.col("root_rank").alias("rank")))
    releases = materialize(releases, "release-bits")
    carried = releases.where(F.col("bit") == WALK_BITS - 1).select("repo_name", "commit_hash", F.col("walk") + 1, F.lit(0).cast("long"))
    reached = reached_by_member(graph, releases.select("repo_name", "commit_hash", "walk", "bit").union(carried))
    previous = releases.select("repo_name", (F.col("rank") + 1).alias("rank"), F.col("root_name").alias("previous_release"))
    return (
        releases.join(reached, ["repo_name", "walk", "bit"], "left")
        .join(previous, ["repo_name", "rank"], "left")
        .select(
            "repo_name",
            F.col("root_name").alias("release_name"),
            "previous_release",
            F.coalesce(F.col("commits") - F.col("with_previous"), F.lit(0)).alias("commit_count"),
        )
    )


def first_parent_mainline(graph: CommitGraph, refs: DataFrame) -> DataFrame:
    """The first-parent line of each repository's main branch (else master), with distance from the tip."""
    tips = _main_heads(refs).select("repo_name", F.col("main_commit").alias("commit_hash"), F.lit(0).cast("long").alias("label"))
    line = graph.spread(graph.seeds(tips), step=1, first_parents=True)
    return line.join(graph.ids(), "id").select("repo_name", "commit_hash", F.col("label").alias("depth"))


def history_islands(graph: CommitGraph) -> DataFrame:
    return graph.components().join(graph.ids(), "id").select("repo_name", "commit_hash", "island")


def commit_generation_numbers(graph: CommitGraph) -> DataFrame:
    return graph.generations().join(graph.ids(), "id").select("repo_name", "commit_hash", "generation")
