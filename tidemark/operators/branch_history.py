"""Delivery figures as they stood at past snapshots, and the branch history as intervals."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import day_difference, round_to_minute, truncated_mean
from tidemark.operators.attribution import bit_set, set_members
from tidemark.operators.graph import CommitGraph
from tidemark.operators.ranking import ordered_rank
from tidemark.session import materialize


def _bits(sets: pd.Series) -> pd.Series:
    return pd.Series([np.flatnonzero(np.unpackbits(np.frombuffer(s, np.uint8), bitorder="little")) for s in sets], dtype=object)


def _moment(ts: str) -> Column:
    """A timestamp as a whole number that keeps the order."""
    return F.unix_micros(F.col(ts).cast("timestamp"))


def kpi_history_by_snapshot(graph: CommitGraph, snapshots: DataFrame, branches: DataFrame, releases: DataFrame) -> DataFrame:
    """Branch status, unreleased commits and their mean age in days as they stood at every snapshot.

    A release counts from its own time on, so later releases never change an
    earlier row. Two walks answer all snapshots: one gives each commit the set of
    snapshots whose branches hold it, the other the time of its first release.
    """
    numbered = materialize(set_members(ordered_rank(snapshots, ["repo_name"], ["snapshot_timestamp", "snapshot_id"], "rank")), "snapshot-bits")
    heads = materialize(branches.join(numbered, ["repo_name", "snapshot_id"]), "snapshot-heads")
    held = graph.spread(graph.seeds(heads.select("repo_name", "commit_hash", "walk", bit_set("bit").alias("label")).distinct()), "union")
    shipped = graph.spread(graph.seeds(releases.select("repo_name", "commit_hash", _moment("release_timestamp").alias("label"))), "min")
    shipped = materialize(shipped.select("id", F.col("label").alias("first_release")), "first-release")

    commit_day = F.to_date(round_to_minute("author_ts")).alias("commit_day")
    # Slices stand for their repositories until the commits are counted: a number travels instead of a name.
    alike = (
        held.join(shipped, "id", "left")
        .join(graph.nodes.select("id", commit_day), "id")
        .groupBy("part", "walk", "label", "first_release", "commit_day")
        .agg(F.count("*").alias("n"))
        .join(graph.slices.select("part", "repo_name"), "part")
    )
    by_snapshot = alike.select(
        "repo_name", "walk", F.explode(F.pandas_udf(_bits, "array<long>")("label")).alias("bit"), "first_release", "commit_day", "n"
    ).join(numbered, ["repo_name", "walk", "bit"])
    open_then = F.coalesce(F.col("first_release") > _moment("snapshot_timestamp"), F.lit(True))
    aged = open_then & F.col("commit_day").isNotNull()
    commits = by_snapshot.groupBy("repo_name", "snapshot_id").agg(
        F.sum("n").alias("commits"),
        F.sum(F.when(open_then, F.col("n")).otherwise(0)).alias("unreleased_commits"),
        F.sum(F.when(aged, F.col("n") * day_difference("snapshot_timestamp", "commit_day"))).alias("days"),
        F.sum(F.when(aged, F.col("n"))).alias("aged"),
    )
    # The heads look up their commits, so that the history stays where it is stored.
    branch = ["snapshot_id", "branch_name"]
    found = graph.seeds(heads.select("repo_name", "commit_hash", F.col("repo_name").alias("of"), *branch, "snapshot_timestamp"))
    released = found.join(shipped, "id").where(F.col("first_release") <= _moment("snapshot_timestamp"))
    names = (
        heads.select("repo_name", *branch, F.lit(False).alias("released"))
        .union(released.select("of", *branch, F.lit(True)))
        .groupBy("repo_name", "snapshot_id", "branch_name")
        .agg(F.max("released").alias("released"))
        .groupBy("repo_name", "snapshot_id")
        .agg(F.count("*").alias("branches"), F.count_if("released").alias("released_branches"))
    )
    counts = ["branches", "released_branches", "commits", "unreleased_commits"]
    return (
        snapshots.join(names, ["repo_name", "snapshot_id"], "left")
        .join(commits, ["repo_name", "snapshot_id"], "left")
        .select(
            "repo_name",
            "snapshot_id",
            "snapshot_timestamp",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
            truncated_mean("days", "aged").alias("average_age_days"),
        )
    )


def branch_intervals(snapshots: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per run of consecutive snapshots that hold the same branch at the same commit.

    Rows of unknown snapshots are left out (see ``rows_without_snapshot``).
    """
    ranked = ordered_rank(snapshots, ["repo_name"], ["snapshot_timestamp", "snapshot_id"], "place")
    key = ["repo_name", "branch_name", "commit_hash"]
    held = branches.distinct().join(ranked.select("repo_name", "snapshot_id", "place"), ["repo_name", "snapshot_id"])
    # Within a run the place in the repository and the place among the own rows rise together.
    run = F.col("place") - F.row_number().over(Window.partitionBy(*key).orderBy("place"))
    return (
        held.withColumn("run", run)
        .groupBy(*key, "run")
        .agg(
            F.min_by("snapshot_id", "place").alias("from_snapshot_id"),
            F.max_by("snapshot_id", "place").alias("to_snapshot_id"),
            F.count("*").alias("snapshots"),
        )
        .drop("run")
    )


def rows_without_snapshot(snapshots: DataFrame, branches: DataFrame) -> DataFrame:
    return branches.join(snapshots, ["repo_name", "snapshot_id"], "left_anti")


def branches_of_intervals(snapshots: DataFrame, intervals: DataFrame) -> DataFrame:
    """The branch rows of every snapshot, rebuilt from the intervals."""
    ranked = materialize(ordered_rank(snapshots, ["repo_name"], ["snapshot_timestamp", "snapshot_id"], "place").select("repo_name", "snapshot_id", "place"), "places")
    first = ranked.withColumnRenamed("snapshot_id", "from_snapshot_id").withColumnRenamed("place", "first")
    places = F.explode(F.sequence("first", F.col("first") + F.col("snapshots") - 1)).alias("place")
    return (
        intervals.join(first, ["repo_name", "from_snapshot_id"])
        .select("repo_name", "branch_name", "commit_hash", places)
        .join(ranked, ["repo_name", "place"])
        .select("repo_name", "snapshot_id", "branch_name", "commit_hash")
    )
