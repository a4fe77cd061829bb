"""Readers of the input tables, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.schemas import COMMIT_LOG, INPUT_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table ``<folder>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(folder, name))


def scan_commits(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read exported commit history files in Parquet, JSON or CSV with the fixed commit schema.

    CSV has no array type: there the parents are one space-separated string
    and the author time is either a timestamp text or epoch seconds.
    """
    if fmt == "parquet":
        return spark.read.schema(COMMIT_LOG).parquet(path)
    if fmt == "json":
        return spark.read.schema(COMMIT_LOG).json(path)
    if fmt == "csv":
        raw = (
            spark.read.option("header", "true")
            .schema("repo_name string, commit_hash string, author_ts string, parents string")
            .csv(path)
        )
        seconds = raw.author_ts.cast("bigint")
        from_epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
            F.floor(seconds / 86400).cast("int"), F.lit(0), F.lit(0), F.pmod(seconds, F.lit(86400))
        )
        ts = F.when(raw.author_ts.rlike("^-?[0-9]+$"), from_epoch).otherwise(raw.author_ts.cast("timestamp_ntz"))
        parents = F.filter(F.split(F.coalesce(raw.parents, F.lit("")), " "), lambda p: p != "")
        return raw.select("repo_name", "commit_hash", ts.alias("author_ts"), parents.alias("parents"))
    raise ValueError(f"unsupported commit history format: {fmt}")
