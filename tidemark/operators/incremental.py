"""Incremental upkeep of the commit attribution.

A repository's attribution depends only on its own commits and roots. Each
side is summarised per repository by an order-independent fingerprint (row
count and the exact sum of row hashes); repositories whose fingerprints
match keep their earlier rows, and only the others are walked again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.attribution import commit_attribution
from tidemark.operators.graph import CommitGraph, build_graph
from tidemark.session import materialize


def _fingerprint(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    h = F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")
    return df.groupBy("repo_name").agg(F.struct(F.count(F.lit(1)), F.sum(h)).alias(name))


def repo_fingerprints(commits: DataFrame, roots: DataFrame) -> DataFrame:
    """(repo_name, commits_fp, roots_fp) from collapsed commits and ranked roots."""
    c = _fingerprint(commits, ["commit_hash", "author_ts", "parents"], "commits_fp")
    r = _fingerprint(roots, ["root_name", "commit_hash", "root_rank", "is_release"], "roots_fp")
    return c.join(r, "repo_name", "full_outer")


def changed_repositories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Repositories whose commits or roots differ between two fingerprint tables."""
    b = before.select("repo_name", F.col("commits_fp").alias("c0"), F.col("roots_fp").alias("r0"))
    a = after.select("repo_name", F.col("commits_fp").alias("c1"), F.col("roots_fp").alias("r1"))
    both = b.join(a, "repo_name", "full_outer")
    same = F.col("c0").eqNullSafe(F.col("c1")) & F.col("r0").eqNullSafe(F.col("r1"))
    return both.where(~same).select("repo_name")


def update_attribution(
    earlier: DataFrame,
    earlier_commits: DataFrame,
    earlier_roots: DataFrame,
    commits: DataFrame,
    roots: DataFrame,
    graph: CommitGraph | None = None,
) -> DataFrame:
    """The attribution of the current commits and roots, re-walking only changed repositories.

    Equal, row for row, to ``commit_attribution`` over the current inputs,
    provided ``earlier`` was the attribution of ``earlier_commits`` and
    ``earlier_roots``. Given the ``graph`` of the current commits, the changed
    repositories are walked in it; otherwise one is built for them alone.
    """
    changed = changed_repositories(
        repo_fingerprints(earlier_commits, earlier_roots), repo_fingerprints(commits, roots)
    )
    changed = materialize(changed, "changed-repositories")
    if graph is None:
        # Without their numbers the chosen commits are stored anew, and chosen only once.
        graph = build_graph(commits.drop("id").join(changed, "repo_name", "left_semi"))
    redone = commit_attribution(graph, roots.join(changed, "repo_name", "left_semi"))
    kept = earlier.join(changed, "repo_name", "left_anti")
    return kept.unionByName(redone.select(*earlier.columns))
