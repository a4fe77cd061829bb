"""Spark session settings and the shared scratch folder for materialised steps."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def create_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "tidemark") -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no web UI.

    On a cluster leave ``master`` unset and let the launcher decide; size
    ``shuffle_partitions`` to the data (adaptive execution coalesces small
    partitions and splits skewed ones at run time).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; iterative jobs write their steps there."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: iterative jobs need a folder shared by all executors to cut lineage"
        )
    return root


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the checkpoint root, unique to this call."""
    return os.path.join(checkpoint_root(spark), "tidemark", f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh scratch folder and read it back.

    This cuts the lineage of iterative plans (the plan, and its size
    estimate, stop growing) and survives lost executors, because the rows
    live in the shared checkpoint folder rather than on one machine.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    # Commit ids are hex text, which only an entropy coder such as zstd makes smaller.
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, label: str, keys: list[str]) -> DataFrame:
    """Like ``materialize``, with the rows in buckets of ``keys``.

    A join or grouping by these keys then exchanges only the other side. The
    session's catalog must know a table to read its buckets; its entry is
    dropped at once, and the files stay.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_folder(spark, label)
    table = f"tidemark_{uuid.uuid4().hex}"
    # Dealt out in the same way, each task writes the file of one bucket.
    dealt = df.repartition(buckets, *keys)
    dealt.write.format("parquet").option("compression", "zstd").option("path", path).bucketBy(buckets, *keys).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return stored
