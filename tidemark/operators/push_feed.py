"""State and delivery times from the feed of pushes, which may repeat events and bring them late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import ZERO_ID, is_branch, is_release, packed_hash
from tidemark.operators.attribution import WALK_BITS, reached_by_member
from tidemark.operators.graph import COMMIT_KEY, CommitGraph
from tidemark.operators.ranking import ordered_rank
from tidemark.session import materialize


def distinct_events(ref_updates: DataFrame) -> DataFrame:
    """Each event once: deliveries of an event differ in nothing but their arrival."""
    return ref_updates.drop("received_at").distinct()


def push_lead_times(graph: CommitGraph, ref_updates: DataFrame) -> DataFrame:
    """Days from a commit's first push to the first pushed release that contains it.

    Commits that refs held before their first event are left out: when they
    were pushed is unknown. One pass carries the three questions as separate
    walks: first push, first release, and whether a commit is older than the feed.
    """
    events = distinct_events(ref_updates).where(is_branch() | is_release())
    when = F.unix_micros(F.col("pushed_at").cast("timestamp"))
    walk = lambda number: F.lit(number).cast("long").alias("walk")
    pushed = events.select("repo_name", F.col("new_id").alias("commit_hash"), walk(0), when.alias("label"))
    released = events.where(is_release()).select("repo_name", F.col("new_id").alias("commit_hash"), walk(1), when.alias("label"))
    order = F.struct("pushed_at", "event_id")
    first = events.groupBy("repo_name", "ref_name").agg(F.min(order).alias("first"))
    known = events.join(first, ["repo_name", "ref_name"]).where(order == F.col("first"))
    known = known.select("repo_name", F.col("old_id").alias("commit_hash"), walk(2), F.lit(0).cast("long").alias("label"))
    reached = graph.spread(graph.seeds(pushed.union(released).union(known)), "min")
    of = lambda number: F.min(F.when(F.col("walk") == number, F.col("label")))
    moment = lambda micros: F.timestamp_micros(micros).cast("timestamp_ntz")
    times = reached.groupBy("id").agg(moment(of(0)).alias("first_pushed_at"), moment(of(1)).alias("first_released_at"), of(2).alias("known"))
    return (
        times.where("known is null and first_pushed_at is not null")
        .join(graph.ids(), "id")
        .select(
            "repo_name",
            "commit_hash",
            "first_pushed_at",
            "first_released_at",
            F.datediff(F.to_date("first_released_at"), F.to_date("first_pushed_at")).cast("long").alias("lead_days"),
        )
    )


def _dropped_commits(graph: CommitGraph, moves: DataFrame) -> DataFrame:
    """Commits that ``old_id`` contains and ``new_id`` lacks, for each move between two commits of the log.

    A set of bits carries many moves at once: the new commit of each stands just
    before its old one, and commits are counted that have the second bit alone.
    """
    moves = moves.select("repo_name", "old_id", "new_id").distinct()
    for end in ("old_id", "new_id"):
        moves = moves.withColumn("packed", packed_hash(end)).join(graph.nodes.select(*COMMIT_KEY), COMMIT_KEY, "left_semi").drop("packed")
    place, pairs = F.col("rank") - 1, WALK_BITS // 2
    placed = ordered_rank(moves, ["repo_name"], ["old_id", "new_id"], "rank").select(
        "repo_name", "old_id", "new_id", F.floor(place / pairs).alias("walk"), (2 * (place % pairs) + 1).alias("bit")
    )
    placed = materialize(placed, "move-bits")
    seeds = placed.select("repo_name", F.col("old_id").alias("commit_hash"), "walk", "bit").union(
        placed.select("repo_name", "new_id", "walk", F.col("bit") - 1)
    )
    return placed.join(reached_by_member(graph, seeds), ["repo_name", "walk", "bit"]).select(
        "repo_name", "old_id", "new_id", (F.col("commits") - F.col("with_previous")).alias("dropped_commits")
    )


def push_feed_audit(graph: CommitGraph, ref_updates: DataFrame) -> DataFrame:
    """What each push did to its ref, how many commits it dropped, and whether an event before it is missing.

    A push is 'rewritten' when its new commit lacks something the old one had.
    There is a gap where a ref's old commit isn't the one its previous event left.
    """
    events = ordered_rank(distinct_events(ref_updates), ["repo_name", "ref_name"], ["pushed_at", "event_id", "new_id", "old_id"], "rank")
    events = materialize(events, "feed-order")
    before = events.select("repo_name", "ref_name", (F.col("rank") + 1).alias("rank"), F.col("new_id").alias("left_at"))
    change = (
        F.when(F.col("old_id") == ZERO_ID, "created")
        .when(F.col("new_id") == ZERO_ID, "deleted")
        .when(F.col("dropped_commits").isNull(), "unknown")
        .when(F.col("dropped_commits") == 0, "forward")
        .otherwise("rewritten")
    )
    return (
        events.join(_dropped_commits(graph, events), ["repo_name", "old_id", "new_id"], "left")
        .join(before, ["repo_name", "ref_name", "rank"], "left")
        .select(
            "event_id", "repo_name", "ref_name", "old_id", "new_id", "pushed_at", change.alias("change"), "dropped_commits",
            F.coalesce(F.col("left_at") != F.col("old_id"), F.lit(False)).alias("gap"),
        )
    )


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """The last snapshot of each repository, by time, then id."""
    last = F.max(F.struct("snapshot_timestamp", "snapshot_id")).alias("s")
    return snapshots.groupBy("repo_name").agg(last).select("repo_name", "s.*")


def apply_push_feed(snapshots: DataFrame, branches: DataFrame, releases: DataFrame, ref_updates: DataFrame) -> DataFrame:
    """Refs (repo_name, ref_name, object_id, peeled_id) after the pushes since each repository's last snapshot.

    The last event of a ref decides, whatever the order of arrival: it moves or
    removes a branch, and moves a release, which is never removed. Applying the
    same events again changes nothing.
    """
    last = latest_snapshots(snapshots)
    held = branches.join(last, ["repo_name", "snapshot_id"]).groupBy("repo_name", F.col("branch_name").alias("ref_name")).agg(F.min("commit_hash").alias("held"))
    held = held.union(releases.select("repo_name", F.col("release_name").alias("ref_name"), "commit_hash"))
    events = distinct_events(ref_updates).where(is_branch() | (is_release() & (F.col("new_id") != ZERO_ID)))
    since = events.join(last, "repo_name", "left").where("snapshot_timestamp is null or pushed_at > snapshot_timestamp")
    moved = since.groupBy("repo_name", "ref_name").agg(F.max(F.struct("pushed_at", "event_id", "new_id"))["new_id"].alias("moved"))
    now = held.join(moved, ["repo_name", "ref_name"], "full_outer").select("repo_name", "ref_name", F.coalesce("moved", "held").alias("object_id"))
    return now.where(F.col("object_id") != ZERO_ID).withColumn("peeled_id", F.lit(None).cast("string"))


def delivery_state(repositories: DataFrame, refs: DataFrame, attribution: DataFrame) -> DataFrame:
    """Refs and attributed commits of each of ``repositories``, zero where there are none."""
    held = refs.groupBy("repo_name").agg(F.count_if(is_branch()).alias("branches"), F.count_if(is_release()).alias("releases"))
    commits = attribution.groupBy("repo_name").agg(
        F.count("release_timestamp").alias("released_commits"), F.count_if(F.col("release_timestamp").isNull()).alias("unreleased_commits")
    )
    counts = ["branches", "releases", "released_commits", "unreleased_commits"]
    rows = repositories.select("repo_name").distinct().join(held, "repo_name", "left").join(commits, "repo_name", "left")
    return rows.select("repo_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
