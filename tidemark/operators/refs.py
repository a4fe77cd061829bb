"""Operators over the ref listing: namespaces, releases, commit lookup and root order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import (
    commit_key,
    is_branch,
    is_release,
    is_tag,
    name_too_long,
    packed_hash,
    ref_commit,
    ref_kind,
    unpacked_hash,
)
from tidemark.operators.ranking import ordered_rank

REF_COLUMNS = ["repo_name", "ref_name", "object_id", "peeled_id"]


def scan_branches(refs: DataFrame) -> DataFrame:
    """Refs under refs/heads/, columns unchanged (the prefix filter reaches the Parquet scan)."""
    return refs.where(is_branch()).select(*REF_COLUMNS)


def scan_tags(refs: DataFrame) -> DataFrame:
    """Refs under refs/tags/; other namespaces are never read."""
    return refs.where(is_tag()).select(*REF_COLUMNS)


def release_tags(refs: DataFrame) -> DataFrame:
    """Tags whose whole name is "<name>@<digits and dots>"; version numbers are not compared."""
    return refs.where(is_release()).select(*REF_COLUMNS)


def commit_times(commit_log: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """(repo_name, commit_hash, author_ts): smallest non-null author time per commit.

    With ``keys`` (repo_name, commit_hash), the log is first cut down to those
    commits with a semi join, so a lookup for a few refs does not aggregate the
    whole history; adaptive execution broadcasts ``keys`` when its measured
    size allows and shuffles otherwise. Stored commits may stand for the log:
    their times are the same, and they lie in buckets of the keys.
    """
    log = commit_log.select("repo_name", commit_key(commit_log), "author_ts")
    if keys is not None:
        log = log.join(keys.select("repo_name", packed_hash("commit_hash").alias("packed")).distinct(), ["repo_name", "packed"], "left_semi")
    times = log.groupBy("repo_name", "packed").agg(F.min("author_ts").alias("author_ts"))
    return times.select("repo_name", unpacked_hash("packed").alias("commit_hash"), "author_ts")


def ref_timestamps(refs: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Each ref with the commit behind it and that commit's author time in the same repository.

    author_ts is null when the commit is absent from the log or has no author time.
    """
    resolved = refs.select("repo_name", "ref_name", ref_commit().alias("commit_hash"))
    times = commit_times(commit_log, resolved)
    return resolved.join(times, ["repo_name", "commit_hash"], "left").select(
        "repo_name", "ref_name", "commit_hash", "author_ts"
    )


def refs_by_date(refs: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Branches, and separately all tags, ordered per repository by their commit's author time.

    position 1 is the oldest; ties go by ref_name in code point order; refs
    without a time come last.
    """
    kinds = refs.where(is_branch() | is_tag()).withColumn(
        "kind", F.when(is_branch(), F.lit("branch")).otherwise(F.lit("tag"))
    )
    timed = ref_timestamps(kinds.select(*REF_COLUMNS), commit_log).join(
        kinds.select("repo_name", "ref_name", "kind"), ["repo_name", "ref_name"]
    )
    ranked = ordered_rank(
        timed,
        ["repo_name", "kind"],
        [F.col("author_ts").isNull(), "author_ts", "ref_name"],
        "position",
    )
    return ranked.select("repo_name", "kind", "ref_name", "commit_hash", "author_ts", "position")


def root_priority(refs: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Roots of the commit walk in walk order: every release by date, then every branch by date.

    Roots whose commit is missing from the log or has no author time are left
    out. root_rank counts from 1 per repository.
    """
    candidates = refs.where(is_release() | is_branch()).select(
        "repo_name", "ref_name", ref_commit().alias("commit_hash"), is_release().alias("is_release")
    )
    return rank_roots(candidates, commit_log)


def rank_roots(candidates: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Rank (repo_name, ref_name, commit_hash, is_release) candidates as walk roots.

    Releases come first, each group by unrounded author time, then ref_name
    in code point order; candidates without a timed commit in the log drop out.
    """
    times = commit_times(commit_log, candidates)
    timed = candidates.join(times, ["repo_name", "commit_hash"]).where(F.col("author_ts").isNotNull())
    ranked = ordered_rank(
        timed,
        ["repo_name"],
        [F.when(F.col("is_release"), 0).otherwise(1), "author_ts", "ref_name"],
        "root_rank",
    )
    return ranked.select(
        "repo_name",
        F.col("ref_name").alias("root_name"),
        "commit_hash",
        "author_ts",
        "root_rank",
        "is_release",
    )


def orphan_refs(refs: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Branch and tag refs whose commit has no row in the same repository's log."""
    resolved = refs.where(is_branch() | is_tag()).select(
        "repo_name", "ref_name", ref_commit().alias("commit_hash"), ref_kind().alias("kind")
    )
    present = commit_log.select("repo_name", "commit_hash")
    return resolved.join(present, ["repo_name", "commit_hash"], "left_anti").select(
        "repo_name", "ref_name", "commit_hash", "kind"
    )


def load_ref_listing(refs: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Classify every ref, resolve its commit and flag what the stored tables could not hold."""
    resolved = refs.select(
        "repo_name",
        "ref_name",
        ref_kind().alias("kind"),
        ref_commit().alias("commit_hash"),
        F.col("peeled_id").isNotNull().alias("annotated"),
    )
    present = (
        commit_log.select("repo_name", "commit_hash")
        .join(resolved.select("repo_name", "commit_hash"), ["repo_name", "commit_hash"], "left_semi")
        .distinct()
        .withColumn("commit_in_log", F.lit(True))
    )
    too_long = F.when(F.col("kind").isin("branch", "release"), name_too_long("ref_name")).otherwise(F.lit(False))
    return resolved.join(present, ["repo_name", "commit_hash"], "left").select(
        "repo_name",
        "ref_name",
        "kind",
        "commit_hash",
        "annotated",
        too_long.alias("name_too_long"),
        F.coalesce(F.col("commit_in_log"), F.lit(False)).alias("commit_in_log"),
    )
