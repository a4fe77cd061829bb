"""Exactly-once upsert sinks for Structured Streaming micro-batches.

Each micro-batch writes its rows to ``<path>/batch_id=<n>/`` and overwrites
only that partition, so a batch replayed after a failure replaces its own
earlier output instead of adding to it; together with the query checkpoint
this gives exactly-once results. The current table is the latest version of
every key across batches, resolved when read; ``compact`` folds old batches
into one base version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (optionally transformed) micro-batch under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch, batch_id) if transform else batch
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All written micro-batch rows with their batch_id; empty when nothing was written yet."""
    from tidemark.sources.parquet_store import path_exists

    full = f"{schema}, batch_id bigint"
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(path)


def latest_by_key(rows: DataFrame, key: list[str], value_cols: list[str]) -> DataFrame:
    """The row of the highest batch_id for each key (an upsert resolved at read time)."""
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("v"))
    return latest.select(*key, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def run_available(query_builder, checkpoint: str) -> None:
    """Run a streaming query over all input available now, then stop (restartable from ``checkpoint``)."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
