"""Overlap between repositories' commit sets (forks), exact and sketched, and sketched distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# MinHash banding: 85 bands of 3 hashes. A pair with Jaccard 0.55 shares at
# least one band with probability 1 - (1 - 0.55**3)**85 > 0.9999998.
BANDS = 85
ROWS_PER_BAND = 3


def _commit_sets(commit_log: DataFrame) -> DataFrame:
    return commit_log.select("repo_name", "commit_hash").distinct()


def _set_sizes(sets: DataFrame) -> DataFrame:
    return sets.groupBy("repo_name").agg(F.count(F.lit(1)).alias("size"))


def shared_commit_counts(commit_log: DataFrame) -> DataFrame:
    """(repo_a, repo_b, shared_commits) for every pair of repositories sharing a hash.

    Hashes are first grouped by the exact set of repositories holding them,
    and pairs are formed once per distinct set (weighted by how many hashes
    it holds), so a history shared by many forks is not expanded hash by
    hash. The pairs formed are the pairs that share commits, i.e. the output.
    """
    holders = (
        _commit_sets(commit_log)
        .groupBy("commit_hash")
        .agg(F.array_sort(F.collect_list("repo_name")).alias("holders"))
        .where(F.size("holders") >= 2)
    )
    per_set = holders.groupBy("holders").agg(F.count(F.lit(1)).alias("n"))
    a = per_set.select("holders", "n", F.posexplode("holders").alias("i", "repo_a"))
    pairs = a.select("n", "repo_a", "i", F.explode(F.slice("holders", F.col("i") + 2, F.size("holders"))).alias("repo_b"))
    return pairs.groupBy("repo_a", "repo_b").agg(F.sum("n").cast("bigint").alias("shared_commits"))


def fork_shared_commits(commit_log: DataFrame) -> DataFrame:
    """Pairs of repositories sharing commits, with the count and the exact Jaccard similarity."""
    sizes = _set_sizes(_commit_sets(commit_log))
    shared = shared_commit_counts(commit_log)
    return (
        shared.join(sizes.select(F.col("repo_name").alias("repo_a"), F.col("size").alias("size_a")), "repo_a")
        .join(sizes.select(F.col("repo_name").alias("repo_b"), F.col("size").alias("size_b")), "repo_b")
        .select(
            "repo_a",
            "repo_b",
            "shared_commits",
            (F.col("shared_commits") / (F.col("size_a") + F.col("size_b") - F.col("shared_commits"))).alias("jaccard"),
        )
    )


def minhash_signatures(commit_log: DataFrame, hashes: int = BANDS * ROWS_PER_BAND) -> DataFrame:
    """(repo_name, i, value): for each of ``hashes`` seeded hash functions, the minimum over the repository's commits.

    The minimum combines partially before the shuffle, so each task sends at
    most one value per repository and hash function.
    """
    seeds = F.sequence(F.lit(0), F.lit(hashes - 1))
    rows = commit_log.select("repo_name", "commit_hash").select(
        "repo_name", "commit_hash", F.explode(seeds).alias("i")
    )
    return rows.groupBy("repo_name", "i").agg(F.min(F.xxhash64("i", "commit_hash")).alias("value"))


def approx_fork_similarity(commit_log: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Repository pairs with Jaccard similarity of at least ``threshold``, found by MinHash banding.

    Only pairs that agree on a whole band become candidates; their Jaccard is
    then taken exactly from commit hashes restricted to the candidate
    repositories, so no pair of dissimilar repositories is ever compared.
    """
    sig = minhash_signatures(commit_log)
    bands = sig.withColumn("band", (F.col("i") / ROWS_PER_BAND).cast("int")).groupBy("repo_name", "band").agg(
        F.xxhash64(F.array_sort(F.collect_list(F.struct("i", "value")))).alias("bucket")
    )
    left = bands.select(F.col("repo_name").alias("repo_a"), "band", "bucket")
    right = bands.select(F.col("repo_name").alias("repo_b"), "band", "bucket")
    candidates = left.join(right, ["band", "bucket"]).where(F.col("repo_a") < F.col("repo_b")).select("repo_a", "repo_b").distinct()
    members = candidates.select(F.col("repo_a").alias("repo_name")).unionByName(
        candidates.select(F.col("repo_b").alias("repo_name"))
    ).distinct()
    scoped = commit_log.join(members, "repo_name", "left_semi")
    exact = fork_shared_commits(scoped).join(candidates, ["repo_a", "repo_b"], "left_semi")
    return exact.where(F.col("jaccard") >= threshold).select("repo_a", "repo_b", "jaccard")


def approx_distinct_commits(commit_log: DataFrame, exact_below: int = 1000) -> DataFrame:
    """Estimated distinct commits per repository, unaffected by repeated rows.

    A HyperLogLog++ sketch (relative error about 1%) merges across tasks;
    repositories whose estimate is small are then counted exactly, which
    costs little because they are small.
    """
    approx = commit_log.groupBy("repo_name").agg(F.approx_count_distinct("commit_hash", 0.01).alias("approx"))
    small = approx.where(F.col("approx") < exact_below).select("repo_name")
    exact = (
        commit_log.join(small, "repo_name", "left_semi")
        .groupBy("repo_name")
        .agg(F.countDistinct("commit_hash").alias("exact"))
    )
    return approx.join(exact, "repo_name", "left").select(
        "repo_name", F.coalesce("exact", "approx").cast("double").alias("approx_commits")
    )
