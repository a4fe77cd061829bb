"""The six stored tables as Parquet files, one folder per write.

Layout: ``<target>/runs/<run>/<table>/repo_group=<number>/part-*.parquet``.
The name of a repository decides its group, and a file holds its rows in the
order of the names. So the number of files follows the data, not the number of
repositories, and a reader of one repository skips all others.

Every write is a run with its own folder and, once all of its tables are
written, a ``_COMPLETE`` marker. An export holds the complete tables. A smaller
write holds only its own rows: its marker names the earlier runs it builds on,
and ``replaced`` lists the repositories whose earlier rows it takes the place
of. After ``MAX_LAYERS`` such runs the tables are written whole again.

Readers take the latest complete run and those it names, so they never see half
a write, and rows that left a table are gone. Runs are ordered by when they
began: one that finishes late never replaces one that began after it. A run
that stopped stays hidden; to restart it, publish again.

Earlier runs are kept for readers that still use them.
"""

from __future__ import annotations

import os
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.schemas import STORED_SCHEMAS, WRITE_ORDER

BEGUN = "_BEGUN"
COMPLETE = "_COMPLETE"
REPLACED = "replaced"
GROUP = "repo_group"
REPO_GROUPS = 32
# Runs that one read puts together at most.
MAX_LAYERS = 10


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def file_states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and time of change of a file, or of each file in a folder; empty if there is none."""
    fs, p = _fs(spark, path)
    found = fs.listStatus(p) if fs.exists(p) else []
    return sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in found)


def _runs(spark: SparkSession, target: str) -> list[str]:
    """Folders of all runs, earliest first."""
    base = os.path.join(target, "runs")
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    return [os.path.join(base, name) for name in sorted(status.getPath().getName() for status in fs.listStatus(p))]


def _is_complete(spark: SparkSession, run: str) -> bool:
    return path_exists(spark, os.path.join(run, COMPLETE))


def unfinished_runs(spark: SparkSession, target: str) -> list[str]:
    """Runs that have not completed; readers do not see them."""
    return [run for run in _runs(spark, target) if not _is_complete(spark, run)]


def begin_run(spark: SparkSession, target: str) -> str:
    """Take the next place in the order of runs and return the run's folder.

    Begin before reading the inputs of an export: a later export then wins
    even if it finishes first.
    """
    runs = _runs(spark, target)
    number = int(os.path.basename(runs[-1])) + 1 if runs else 1
    while True:
        run = os.path.join(target, "runs", f"{number:012d}")
        fs, claim = _fs(spark, os.path.join(run, BEGUN))
        try:
            fs.create(claim, False).close()
            return run
        except Py4JJavaError:
            # Another run took this number at the same moment.
            if not fs.exists(claim):
                raise
            number += 1


class StoppedRun(RuntimeError):
    """Raised by a recovery drill that stops an export after a given table."""


def publish_export(
    state: dict[str, DataFrame], failed: DataFrame, target: str, run: str | None = None, stop_after: str | None = None
) -> str:
    """Write the complete next state as one run, snapshots last, and make it visible.

    ``run`` comes from ``begin_run``; by default the run begins now.
    ``stop_after`` names a table after which the run stops with
    ``StoppedRun``; it exists to rehearse recovery. Returns the run's folder.
    """
    spark = failed.sparkSession
    run = run or begin_run(spark, target)
    failed.write.parquet(os.path.join(run, "failed_repos"))
    return _write_run(spark, state, run, stop_after)


def _write_run(
    spark: SparkSession, state: dict[str, DataFrame], run: str, stop_after: str | None = None, onto: list[str] = ()
) -> str:
    for name in WRITE_ORDER:
        if name in state:
            _write_table(state[name], os.path.join(run, name), name)
        if stop_after == name:
            raise StoppedRun(f"stopped after writing {name}")
    fs, marker = _fs(spark, os.path.join(run, COMPLETE))
    out = fs.create(marker, False)
    out.write("\n".join(map(os.path.basename, onto)).encode())
    out.close()
    return run


def _layers(spark: SparkSession, target: str) -> list[str]:
    """The runs that make up the stored tables, earliest first; none if nothing is stored."""
    complete = [run for run in _runs(spark, target) if _is_complete(spark, run)]
    if not complete:
        return []
    fs, marker = _fs(spark, os.path.join(complete[-1], COMPLETE))
    stream = fs.open(marker)
    onto = bytes(stream.readAllBytes()).decode().split()
    stream.close()
    return [*[os.path.join(target, "runs", name) for name in onto], complete[-1]]


def _write_table(df: DataFrame, path: str, name: str) -> None:
    """Write one table split by groups of repositories; a large group is written by several tasks."""
    columns = STORED_SCHEMAS[name].fieldNames()
    rows = df.select(*columns)
    if columns == ["repo_name"]:
        rows.write.parquet(path)
    else:
        grouped = rows.withColumn(GROUP, F.pmod(F.xxhash64("repo_name"), F.lit(REPO_GROUPS)))
        grouped = grouped.hint("rebalance", GROUP).sortWithinPartitions(GROUP, "repo_name")
        grouped.write.option("compression", "zstd").partitionBy(GROUP).parquet(path)


def _add(state: dict[str, DataFrame], target: str, replace: bool) -> None:
    """Store rows on top of the stored ones, instead of those of the same repositories if ``replace``."""
    spark = next(iter(state.values())).sparkSession
    run = begin_run(spark, target)
    layers = _layers(spark, target)
    written = reduce(DataFrame.union, [df.select("repo_name") for df in state.values()]).distinct()
    if len(layers) < MAX_LAYERS:
        if replace and layers:
            written.write.parquet(os.path.join(run, REPLACED))
        _write_run(spark, state, run, onto=layers)
        return
    stored = read_tables(spark, target)
    kept = {name: stored[name].join(written, "repo_name", "left_anti") if replace else stored[name] for name in state}
    _write_run(spark, stored | {name: kept[name].unionByName(df.select(*kept[name].columns)) for name, df in state.items()}, run)


def write_tables(state: dict[str, DataFrame], target: str) -> None:
    """Store the given tables; stored rows of repositories that are not in them stay.

    Tables that are not given keep all their rows. Only the given rows are written.
    """
    _add(state, target, replace=True)


def append_rows(state: dict[str, DataFrame], target: str) -> None:
    """Store the given rows beside all stored ones; only the given rows are written."""
    _add(state, target, replace=False)


def read_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The stored tables with their fixed schemas; empty where nothing is stored."""
    layers = _layers(spark, target)
    tables = {}
    for name, schema in STORED_SCHEMAS.items():
        parts, replaced = [], None
        for run in reversed(layers):
            path = os.path.join(run, name)
            if not path_exists(spark, path):
                continue
            rows = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
            parts.append(rows if replaced is None else rows.join(replaced, "repo_name", "left_anti").select(*rows.columns))
            if path_exists(spark, os.path.join(run, REPLACED)):
                later = spark.read.schema("repo_name string").parquet(os.path.join(run, REPLACED))
                replaced = later if replaced is None else replaced.union(later)
        tables[name] = reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)
    return tables
