"""Streaming ingestion of commit history files and of the ref push feed.

Every pipeline reads its source as a file stream with a fixed schema, keeps
its progress in a checkpoint folder, and upserts into a table through
``sinks.batch_writer``; the ``*_view`` functions read the current result.
No watermark is set: late rows are never dropped, and the state kept per
key (one row per ref, per day, per event id) is spread over the cluster by
key like any shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.expressions import ZERO_ID, is_release
from tidemark.operators.commits import commit_partials, merge_commit_partials
from tidemark.sources.schemas import COMMIT_LOG, REF_UPDATES
from tidemark.streaming.sinks import batch_writer, latest_by_key, read_batches, run_available


# A delivered event: a repeated delivery differs only in received_at.
EVENT_IDENTITY = ["event_id", "repo_name", "ref_name", "old_id", "new_id", "pushed_at"]


def commit_file_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(COMMIT_LOG)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def ref_update_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REF_UPDATES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


# ---------------------------------------------------------------- commits

PARTIALS_SCHEMA = (
    "repo_name string, commit_hash string, raw_rows bigint, ts_rows bigint, min_ts timestamp_ntz, "
    "max_ts timestamp_ntz, min_set array<string>, max_set array<string>, sets array<array<string>>, first_parent string"
)


def ingest_commits(spark: SparkSession, source: str, store: str, checkpoint: str, max_files: int | None = None) -> None:
    """Summarise each micro-batch of commit rows per commit and store the summaries exactly once."""
    stream = commit_file_stream(spark, source, max_files)
    writer = batch_writer(os.path.join(store, "partials"), lambda batch, _: commit_partials(batch))
    run_available(stream.writeStream.foreachBatch(writer), checkpoint)


def ingested_commits_view(spark: SparkSession, store: str) -> DataFrame:
    """Current collapsed commits: all stored summaries merged (as ``load_commit_history``)."""
    partials = read_batches(spark, os.path.join(store, "partials"), PARTIALS_SCHEMA).drop("batch_id")
    return merge_commit_partials(partials)


def quarantine_commits(spark: SparkSession, source: str, store: str, target: str) -> DataFrame:
    """Write the raw rows of commits whose merged verdict is a problem, as they appear in the source files."""
    bad = ingested_commits_view(spark, store).where(F.col("problem").isNotNull()).select("repo_name", "commit_hash")
    rows = spark.read.schema(COMMIT_LOG).parquet(source).join(bad, ["repo_name", "commit_hash"], "left_semi")
    rows.write.mode("overwrite").parquet(target)
    return spark.read.schema(COMMIT_LOG).parquet(target)


# ---------------------------------------------------------------- ref heads


def follow_ref_heads(spark: SparkSession, source: str, store: str, checkpoint: str, max_files: int | None = None) -> None:
    """Keep the latest event of every ref, by (pushed_at, event_id), whatever order events arrive in."""
    stream = ref_update_stream(spark, source, max_files)
    latest = stream.groupBy("repo_name", "ref_name").agg(
        F.max(F.struct("pushed_at", "event_id", "new_id")).alias("last")
    )
    flat = latest.select(
        "repo_name", "ref_name", F.col("last.pushed_at").alias("pushed_at"), F.col("last.event_id").alias("event_id"), F.col("last.new_id").alias("new_id")
    )
    run_available(flat.writeStream.outputMode("update").foreachBatch(batch_writer(os.path.join(store, "heads"))), checkpoint)


def ref_heads_view(spark: SparkSession, store: str) -> DataFrame:
    rows = read_batches(
        spark, os.path.join(store, "heads"), "repo_name string, ref_name string, pushed_at timestamp_ntz, event_id bigint, new_id string"
    )
    current = latest_by_key(rows, ["repo_name", "ref_name"], ["pushed_at", "event_id", "new_id"])
    return current.where(F.col("new_id") != ZERO_ID).select(
        "repo_name", "ref_name", F.col("new_id").alias("object_id"), "pushed_at", "event_id"
    )


def ref_state_as_of(ref_updates: DataFrame, moment: str) -> DataFrame:
    """Every ref's object as it stood at ``moment``, by replaying the feed up to it (repeated events once)."""
    upto = ref_updates.where(F.col("pushed_at") <= F.lit(moment).cast("timestamp_ntz"))
    latest = upto.groupBy("repo_name", "ref_name").agg(F.max(F.struct("pushed_at", "event_id", "new_id")).alias("last"))
    return latest.where(F.col("last.new_id") != ZERO_ID).select(
        "repo_name",
        "ref_name",
        F.col("last.new_id").alias("object_id"),
        F.col("last.pushed_at").alias("pushed_at"),
        F.col("last.event_id").alias("event_id"),
    )


# ---------------------------------------------------------------- release detection

RELEASES_SCHEMA = "repo_name string, ref_name string, object_id string, first_pushed_at timestamp_ntz, events bigint"


def detect_releases(spark: SparkSession, source: str, store: str, checkpoint: str, max_files: int | None = None) -> None:
    """Track every release tag pushed to the feed; announce each release once, in the batch that first sees it."""
    stream = ref_update_stream(spark, source, max_files)
    events = stream.where(is_release() & (F.col("new_id") != ZERO_ID)).dropDuplicates(EVENT_IDENTITY)
    releases = events.groupBy("repo_name", "ref_name").agg(
        F.min(F.struct("pushed_at", "event_id", "new_id")).alias("first"), F.count(F.lit(1)).alias("events")
    )
    flat = releases.select(
        "repo_name",
        "ref_name",
        F.col("first.new_id").alias("object_id"),
        F.col("first.pushed_at").alias("first_pushed_at"),
        F.col("events").cast("bigint").alias("events"),
    )
    table = os.path.join(store, "releases")
    announced = os.path.join(store, "announced")
    upsert = batch_writer(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id)
        rows = read_batches(spark, table, RELEASES_SCHEMA)
        now = rows.where(F.col("batch_id") == batch_id)
        earlier = rows.where(F.col("batch_id") < batch_id).select("repo_name", "ref_name")
        new = now.join(earlier, ["repo_name", "ref_name"], "left_anti")
        batch_writer(announced)(new.select("repo_name", "ref_name", "object_id", "first_pushed_at"), batch_id)

    run_available(flat.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def releases_view(spark: SparkSession, store: str) -> DataFrame:
    rows = read_batches(spark, os.path.join(store, "releases"), RELEASES_SCHEMA)
    return latest_by_key(rows, ["repo_name", "ref_name"], ["object_id", "first_pushed_at", "events"])


# ---------------------------------------------------------------- daily push activity


def count_push_activity(spark: SparkSession, source: str, store: str, checkpoint: str, max_files: int | None = None) -> None:
    """Daily pushes, creations and deletions per repository (events once each), and refs touched per day.

    Two streaming aggregations share the source: one over distinct events,
    one over distinct (repository, day, ref); each has its own checkpoint.
    """
    stream = ref_update_stream(spark, source, max_files)
    day = F.to_date("pushed_at").alias("day")
    events = stream.dropDuplicates(EVENT_IDENTITY).groupBy("repo_name", day).agg(
        F.count(F.lit(1)).alias("pushes"),
        F.count_if(F.col("old_id") == ZERO_ID).alias("creates"),
        F.count_if(F.col("new_id") == ZERO_ID).alias("deletes"),
    )
    run_available(
        events.writeStream.outputMode("update").foreachBatch(batch_writer(os.path.join(store, "events"))),
        os.path.join(checkpoint, "events"),
    )
    touched = (
        stream.select("repo_name", day, "ref_name").dropDuplicates().groupBy("repo_name", "day").agg(
            F.count(F.lit(1)).alias("refs_touched")
        )
    )
    run_available(
        touched.writeStream.outputMode("update").foreachBatch(batch_writer(os.path.join(store, "touched"))),
        os.path.join(checkpoint, "touched"),
    )


def push_activity_view(spark: SparkSession, store: str) -> DataFrame:
    events = latest_by_key(
        read_batches(spark, os.path.join(store, "events"), "repo_name string, day date, pushes bigint, creates bigint, deletes bigint"),
        ["repo_name", "day"],
        ["pushes", "creates", "deletes"],
    )
    touched = latest_by_key(
        read_batches(spark, os.path.join(store, "touched"), "repo_name string, day date, refs_touched bigint"),
        ["repo_name", "day"],
        ["refs_touched"],
    )
    return events.join(touched, ["repo_name", "day"], "full_outer").select(
        "repo_name",
        "day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["pushes", "creates", "deletes", "refs_touched"]],
    )
