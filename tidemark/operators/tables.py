"""Maintenance of the six stored tables, each step a pure function from tables to tables.

A step returns the next version of a table; ``sources.parquet_store``
writes it. Keeping the steps pure lets an export be checked before anything
is written and lets a failed repository leave no trace.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import (
    is_branch,
    name_too_long,
    out_of_stored_range,
    ref_commit,
    round_to_minute,
)
from tidemark.operators.commits import missing_parents
from tidemark.operators.ranking import ordered_rank
from tidemark.operators.refs import commit_times, release_tags
from tidemark.session import materialize

RELEASE_KEY = ["repo_name", "release_name"]


def upsert_repos(repos: DataFrame, names: DataFrame) -> DataFrame:
    """Insert each name not yet stored. Names are kept exactly as given (case, spaces, Unicode form)."""
    return repos.select("repo_name").unionByName(names.select("repo_name")).distinct()


def create_snapshots(snapshots: DataFrame, names: DataFrame, taken_at: dt.datetime | str) -> DataFrame:
    """New snapshot rows: one per name in code point order, ids continuing one counter for the whole table.

    Only the new rows are returned. The largest stored id is a single number
    read once, like an identity counter.
    """
    top = snapshots.agg(F.max("snapshot_id").alias("m")).first()["m"] or 0
    ranked = ordered_rank(names.select("repo_name").distinct(), [], ["repo_name"], "position")
    stamp = round_to_minute(F.lit(str(taken_at)).cast("timestamp_ntz"))
    return ranked.select(
        "repo_name",
        (F.lit(top) + F.col("position")).cast("bigint").alias("snapshot_id"),
        stamp.alias("snapshot_timestamp"),
    )


def branch_rows(refs: DataFrame, new_snapshots: DataFrame) -> DataFrame:
    """Branch refs as stored rows stamped with their repository's new snapshot id; no time column."""
    return (
        refs.where(is_branch())
        .join(new_snapshots.select("repo_name", "snapshot_id"), "repo_name")
        .select("repo_name", "snapshot_id", F.col("ref_name").alias("branch_name"), F.col("object_id").alias("commit_hash"))
    )


def release_rows(refs: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Release tags as stored rows, timed by the tagged commit's author time rounded to the minute.

    commit_hash is the commit behind the tag (peeled for annotated tags);
    object_id keeps the tag object. The time is null when the commit is
    absent from the log or has no author time.
    """
    tags = release_tags(refs).select(
        "repo_name", F.col("ref_name").alias("release_name"), ref_commit().alias("commit_hash"), "object_id"
    )
    times = commit_times(commit_log, tags)
    return tags.join(times, ["repo_name", "commit_hash"], "left").select(
        "repo_name",
        "release_name",
        round_to_minute("author_ts").alias("release_timestamp"),
        "commit_hash",
        "object_id",
    )


def append_branches(branches: DataFrame, rows: DataFrame) -> DataFrame:
    """Earlier branch rows unchanged (repeats and orphans included) plus the new snapshot's rows."""
    cols = ["repo_name", "snapshot_id", "branch_name", "commit_hash"]
    return branches.select(*cols).unionByName(rows.select(*cols))


def upsert_releases(releases: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge by (repo_name, release_name): new values win, new keys are inserted, nothing is deleted.

    Rows without a release time are not merged.
    """
    cols = ["repo_name", "release_name", "release_timestamp", "commit_hash", "object_id"]
    new = rows.where(F.col("release_timestamp").isNotNull()).select(*cols)
    kept = releases.select(*cols).join(new.select(*RELEASE_KEY), RELEASE_KEY, "left_anti")
    return kept.unionByName(new)


def release_tag_audit(releases: DataFrame, rows: DataFrame) -> DataFrame:
    """What a merge of ``rows`` would do to each stored release, and which stored ones have lost their tag.

    ``upsert_releases`` changes or inserts exactly those that are new, moved or changed.
    """
    side = lambda df, name: df.select(*RELEASE_KEY, F.struct("commit_hash", "object_id", "release_timestamp").alias(name))
    stored, current = F.col("stored"), F.col("current")
    status = (
        F.when(current.isNull(), "deleted")
        .when(current["release_timestamp"].isNull(), "unresolved")
        .when(stored.isNull(), "new")
        .when(stored["commit_hash"] != current["commit_hash"], "moved")
        .when(stored.eqNullSafe(current), "same")
        .otherwise("changed")
    )
    return side(releases, "stored").join(side(rows, "current"), RELEASE_KEY, "full_outer").select(
        *RELEASE_KEY, stored["commit_hash"].alias("stored_commit"), current["commit_hash"].alias("current_commit"), status.alias("status")
    )


class DuplicateKeyError(ValueError):
    """An insert named a key that is already stored."""


def insert_releases(releases: DataFrame, rows: DataFrame) -> DataFrame:
    """Plain insert: fails, before anything is written, when a row's key is already stored."""
    cols = ["repo_name", "release_name", "release_timestamp", "commit_hash", "object_id"]
    new = rows.where(F.col("release_timestamp").isNotNull()).select(*cols)
    clash = new.join(releases.select(*RELEASE_KEY), RELEASE_KEY, "left_semi")
    if not clash.isEmpty():
        first = clash.first()
        raise DuplicateKeyError(f"release already stored: {first['repo_name']} {first['release_name']}")
    return releases.select(*cols).unionByName(new)


def save_commits(earlier: DataFrame, fresh: DataFrame, key: str = "repo_name") -> DataFrame:
    """Replace every earlier row of each repository present in ``fresh``; keep other repositories."""
    exported = fresh.select(key).distinct()
    return earlier.join(exported, key, "left_anti").unionByName(fresh.select(*earlier.columns))


class RenameConflictError(ValueError):
    """A rename targets a repository name that already has rows."""


def resolve_repo_changes(changes: DataFrame, existing: DataFrame) -> DataFrame:
    """Turn ordered rename and delete requests into a mapping (repo_name, new_name or null for deleted).

    Identical requests count once; requests apply in (requested_at, repo_name)
    order. Whoever holds a name is next touched by the first later request that
    mentions the name, so every request points to at most one other. The pointers
    are followed by doubling, in as many joins as the longest chain of renames
    has binary digits. A request at which two repositories meet is a conflict.
    """
    requests = changes.select("repo_name", "new_name", "requested_at").distinct().where(~F.col("repo_name").eqNullSafe(F.col("new_name")))
    requests = materialize(
        requests.orderBy("requested_at", "repo_name", "new_name").select("repo_name", "new_name", F.monotonically_increasing_id().alias("request")), "requests"
    )
    mentions = (
        requests.select(F.col("repo_name").alias("name"), "request", F.lit(False).alias("holds"))
        .union(requests.where("new_name is not null").select("new_name", "request", F.lit(True)))
        .union(existing.select("repo_name", F.lit(-1).cast("long"), F.lit(True)).distinct())
        .withColumn("next", F.lead("request").over(Window.partitionBy("name").orderBy("request")))
    )
    steps = materialize(mentions.where("holds and next is not null").select("name", "request", "next"), "request-steps")
    starts = steps.where("request = -1").select("name", F.col("next").alias("at"))
    jumps = [steps.where("request >= 0").select(F.col("request").alias("node"), F.col("next").alias("onto"))]
    while not jumps[-1].isEmpty():
        a, b = jumps[-1].alias("a"), jumps[-1].alias("b")
        twice = a.join(b, F.col("a.onto") == F.col("b.node")).select(F.col("a.node").alias("node"), F.col("b.onto").alias("onto"))
        jumps.append(materialize(twice, "request-jumps"))
    ends, reached = starts, starts.select("at")
    for jump in reversed(jumps[:-1]):
        ends = ends.join(jump, F.col("at") == F.col("node"), "left").select("name", F.coalesce("onto", "at").alias("at"))
        reached = reached.union(reached.join(jump, F.col("at") == F.col("node")).select("onto")).distinct()
    live = starts.select("at").union(reached.distinct().join(jumps[0], F.col("at") == F.col("node")).select("onto"))
    clash = live.groupBy("at").count().where("count > 1").join(requests, F.col("at") == F.col("request")).orderBy("request").first()
    if clash:
        raise RenameConflictError(f"cannot rename {clash['repo_name']!r} to {clash['new_name']!r}: that repository has rows")
    return ends.join(requests, F.col("at") == F.col("request")).select(F.col("name").alias("repo_name"), "new_name")


def cascade_repo_changes(mapping: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply a rename/delete mapping to every table at once; unmapped repositories are untouched."""
    out = {}
    for name, table in tables.items():
        cols = table.columns
        joined = table.join(mapping.withColumnRenamed("repo_name", "_old"), F.col("repo_name") == F.col("_old"), "left")
        kept = joined.where(F.col("_old").isNull() | F.col("new_name").isNotNull())
        out[name] = kept.withColumn("repo_name", F.coalesce("new_name", "repo_name")).select(*cols)
    return out


def constraint_violations(
    repos: DataFrame,
    snapshots: DataFrame,
    branches: DataFrame,
    releases: DataFrame,
    commits: DataFrame,
    commit_log: DataFrame,
) -> DataFrame:
    """Rows breaking each rule of the stored tables: keys, references, not-null, name length, date range.

    ``commits`` are collapsed commits (author_ts per commit). Missing commits
    of releases and missing parents are warnings, as their foreign keys were
    never enforced; everything else is an error.
    """

    def extra_rows(df: DataFrame, key: list[str]) -> DataFrame:
        return df.groupBy(*key).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v"))

    def counted(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("v"))

    def rule(table: str, name: str, frame: DataFrame, severity: str = "error") -> DataFrame:
        return frame.select(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("rule"),
            F.col("v").cast("bigint").alias("violations"),
            F.lit(severity).alias("severity"),
        )

    log_keys = commit_log.select("repo_name", "commit_hash").distinct()
    parts = [
        rule("repos", "pk", extra_rows(repos, ["repo_name"])),
        rule("repos", "length", counted(repos.where(name_too_long("repo_name")))),
        rule("snapshots", "pk", extra_rows(snapshots, ["repo_name", "snapshot_id"])),
        rule("snapshots", "fk_repo", counted(snapshots.join(repos.select("repo_name").distinct(), "repo_name", "left_anti"))),
        rule("branches", "pk", extra_rows(branches, ["repo_name", "snapshot_id", "branch_name"])),
        rule(
            "branches",
            "fk_snapshot",
            counted(branches.join(snapshots.select("repo_name", "snapshot_id").distinct(), ["repo_name", "snapshot_id"], "left_anti")),
        ),
        rule("branches", "length", counted(branches.where(name_too_long("branch_name")))),
        rule("releases", "pk", extra_rows(releases, ["repo_name", "release_name"])),
        rule("releases", "length", counted(releases.where(name_too_long("release_name")))),
        rule("releases", "date_range", counted(releases.where(out_of_stored_range("release_timestamp")))),
        rule("releases", "fk_commit", counted(releases.join(log_keys, ["repo_name", "commit_hash"], "left_anti")), "warning"),
        rule("commits", "date_range", counted(commits.where(out_of_stored_range("author_ts")))),
        rule("commits", "not_null", counted(commits.where(F.col("author_ts").isNull()))),
        rule("commits", "fk_parent", counted(missing_parents(commit_log)), "warning"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
