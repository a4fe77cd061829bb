"""Operators over the raw commit history: collapsing repeated rows and history checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import out_of_stored_range, packed_hash, unpacked_hash

KEY = ["repo_name", "commit_hash"]


def _parent_set(parents: str = "parents"):
    """A row's parents as a set: null counts as empty, order and repeats are ignored."""
    return F.array_sort(F.array_distinct(F.array_compact(F.coalesce(F.col(parents), F.array().cast("array<string>")))))


def collapse_commits(commit_log: DataFrame) -> DataFrame:
    """One row per (repo_name, commit_hash) with the commit's verdict.

    parents is the sorted distinct union over the commit's rows, author_ts the
    smallest non-null value, raw_rows the number of rows, and problem one of
    'conflict', 'null_author', 'out_of_range' or null. first_parent is the
    smallest first element over the rows (the first element itself when the
    rows agree).

    Rows are exchanged before they are combined. Most commits have one row, so
    combining first would hold every row of an input file in memory and save
    nothing. They are dealt over all shuffle partitions, so that each task
    combines few. Hashes travel packed, and each parent of a row once. The
    packed hash stays as a column: commits can be stored by it as they lie.
    """
    partitions = int(commit_log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = commit_log.select("repo_name", "commit_hash", "author_ts", _parent_set().alias("_set"), "parents").select(
        "repo_name",
        packed_hash("commit_hash").alias("packed"),
        "author_ts",
        F.struct(
            F.transform("_set", packed_hash).alias("_set"),
            F.array_position("_set", F.try_element_at("parents", F.lit(1))).alias("_first_at"),
        ).alias("_variant"),
    )
    agg = rows.repartition(partitions, "repo_name", "packed").groupBy("repo_name", "packed").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count("author_ts").alias("_ts_rows"),
        F.min("author_ts").alias("author_ts"),
        F.max("author_ts").alias("_max_ts"),
        F.collect_set("_variant").alias("_variants"),
    )
    ts_conflict = (F.col("author_ts") != F.col("_max_ts")) | (
        (F.col("_ts_rows") > 0) & (F.col("_ts_rows") < F.col("raw_rows"))
    )
    sets = F.col("_variants._set")
    conflict = ts_conflict | (F.size(F.array_distinct(sets)) > 1)
    problem = (
        F.when(conflict, F.lit("conflict"))
        .when(F.col("author_ts").isNull(), F.lit("null_author"))
        .when(out_of_stored_range("author_ts"), F.lit("out_of_range"))
    )
    firsts = F.transform("_variants", lambda v: unpacked_hash(F.try_element_at(v["_set"], F.nullif(v["_first_at"], F.lit(0)).cast("int"))))
    return agg.select(
        "repo_name",
        "packed",
        unpacked_hash("packed").alias("commit_hash"),
        "author_ts",
        F.array_sort(F.transform(F.array_distinct(F.flatten(sets)), unpacked_hash)).alias("parents"),
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        problem.alias("problem"),
        F.array_min(firsts).alias("first_parent"),
    )


PARTIAL_COLUMNS = ["raw_rows", "ts_rows", "min_ts", "max_ts", "min_set", "max_set", "sets", "first_parent"]


def commit_partials(commit_log: DataFrame) -> DataFrame:
    """Mergeable per-commit summary of a slice of raw rows (one micro-batch, one file).

    Two summaries of the same commit merge with ``merge_commit_partials``;
    merging all slices gives the same verdict as ``collapse_commits`` over
    the union of the rows, whatever the split.
    """
    rows = commit_log.select(
        *KEY,
        "author_ts",
        _parent_set().alias("_set"),
        F.try_element_at(F.col("parents"), F.lit(1)).alias("_first"),
    )
    return rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count("author_ts").alias("ts_rows"),
        F.min("author_ts").alias("min_ts"),
        F.max("author_ts").alias("max_ts"),
        F.min("_set").alias("min_set"),
        F.max("_set").alias("max_set"),
        F.collect_set("_set").alias("sets"),
        F.min("_first").alias("first_parent"),
    )


def merge_commit_partials(partials: DataFrame) -> DataFrame:
    """Combine commit summaries and give the collapsed commit with its verdict (as ``collapse_commits``)."""
    agg = partials.groupBy(*KEY).agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("ts_rows").alias("_ts_rows"),
        F.min("min_ts").alias("author_ts"),
        F.max("max_ts").alias("_max_ts"),
        F.min("min_set").alias("_min_set"),
        F.max("max_set").alias("_max_set"),
        F.flatten(F.collect_list("sets")).alias("_sets"),
        F.min("first_parent").alias("first_parent"),
    )
    ts_conflict = (F.col("author_ts") != F.col("_max_ts")) | (
        (F.col("_ts_rows") > 0) & (F.col("_ts_rows") < F.col("raw_rows"))
    )
    conflict = ts_conflict | (F.col("_min_set") != F.col("_max_set"))
    problem = (
        F.when(conflict, F.lit("conflict"))
        .when(F.col("author_ts").isNull(), F.lit("null_author"))
        .when(out_of_stored_range("author_ts"), F.lit("out_of_range"))
    )
    return agg.select(
        *KEY,
        "author_ts",
        F.array_sort(F.array_distinct(F.flatten("_sets"))).alias("parents"),
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        problem.alias("problem"),
    )


def load_commit_history(commit_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapsed commits (the stored columns) and the quarantined raw rows of problem commits."""
    collapsed = collapse_commits(commit_log)
    stored = collapsed.select("repo_name", "commit_hash", "author_ts", "parents", "raw_rows", "problem")
    bad = collapsed.where(F.col("problem").isNotNull()).select(*KEY)
    quarantine = commit_log.join(bad, KEY, "left_semi")
    return stored, quarantine


def duplicate_commit_conflicts(commit_log: DataFrame) -> DataFrame:
    """Commits with two or more rows, and whether the copies agree exactly or as sets."""
    rows = commit_log.select(
        *KEY,
        "author_ts",
        F.coalesce(F.col("parents"), F.array().cast("array<string>")).alias("_list"),
        _parent_set().alias("_set"),
    )
    agg = rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count("author_ts").alias("_ts_rows"),
        F.min("author_ts").alias("_min_ts"),
        F.max("author_ts").alias("_max_ts"),
        F.min("_list").alias("_min_list"),
        F.max("_list").alias("_max_list"),
        F.min("_set").alias("_min_set"),
        F.max("_set").alias("_max_set"),
    )
    same_ts = ((F.col("_ts_rows") == 0) | (F.col("_ts_rows") == F.col("raw_rows"))) & F.coalesce(
        F.col("_min_ts") == F.col("_max_ts"), F.lit(True)
    )
    return agg.where(F.col("raw_rows") >= 2).select(
        *KEY,
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        (same_ts & (F.col("_min_list") == F.col("_max_list"))).alias("identical"),
        (same_ts & (F.col("_min_set") == F.col("_max_set"))).alias("same_content"),
    )


def parent_links(commit_log: DataFrame) -> DataFrame:
    """Distinct (repo_name, commit_hash, parent_hash) over all rows of the log."""
    return (
        commit_log.select(*KEY, F.explode("parents").alias("parent_hash"))
        .where(F.col("parent_hash").isNotNull())
        .distinct()
    )


def missing_parents(commit_log: DataFrame) -> DataFrame:
    """Parent links that point at a commit absent from the same repository's log."""
    present = commit_log.select("repo_name", F.col("commit_hash").alias("parent_hash")).distinct()
    return parent_links(commit_log).join(present, ["repo_name", "parent_hash"], "left_anti")


def clock_skew_commits(commits: DataFrame) -> DataFrame:
    """Commits authored earlier than one of their parents (collapsed commits in, one row per skewed commit)."""
    child = commits.where(F.col("author_ts").isNotNull()).select(
        *KEY, "author_ts", F.explode("parents").alias("parent_hash")
    )
    parent = commits.select(
        "repo_name", F.col("commit_hash").alias("parent_hash"), F.col("author_ts").alias("parent_ts")
    )
    later = child.join(parent, ["repo_name", "parent_hash"]).where(F.col("parent_ts") > F.col("author_ts"))
    agg = later.groupBy(*KEY, "author_ts").agg(F.max("parent_ts").alias("max_parent_ts"))
    return agg.select(
        *KEY,
        "author_ts",
        "max_parent_ts",
        F.expr("timestampdiff(SECOND, author_ts, max_parent_ts)").cast("bigint").alias("skew_seconds"),
    )


def repo_activity_monthly(commits: DataFrame) -> DataFrame:
    """Commits authored per repository and month, with the count and share of merges."""
    dated = commits.where(F.col("author_ts").isNotNull()).select(
        "repo_name",
        F.trunc(F.to_date("author_ts"), "MM").alias("month_start"),
        (F.size("parents") >= 2).alias("_merge"),
    )
    agg = dated.groupBy("repo_name", "month_start").agg(
        F.count(F.lit(1)).alias("commits"), F.count_if("_merge").alias("merge_commits")
    )
    return agg.select(
        "repo_name",
        "month_start",
        F.col("commits").cast("bigint"),
        F.col("merge_commits").cast("bigint"),
        (F.col("merge_commits") / F.col("commits")).cast("double").alias("merge_share"),
    )
