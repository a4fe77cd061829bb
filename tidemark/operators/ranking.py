"""Distributed ordered ranking.

``row_number()`` over a window sorts each window partition inside one task,
and a window without a partition key sends every row to a single task. Ranks
here are computed instead over a range-partitioned sort: each task numbers its
own slice, and a small table of per-slice counts (at most one row per group
and slice) turns the local numbers into ranks. No group, however large, has
to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize


def ordered_rank(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[Column | str],
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... within each ``partition_cols`` group, in ``order_cols`` order.

    The order must be total within a group (end it with a unique column), so
    the ranks do not depend on how the rows are split.
    """
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    keys = [F.col(c) for c in partition_cols] + order_exprs
    sliced = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    # Fix the numbering once: both uses below must see the same ids.
    sliced = materialize(sliced, "ranked")
    sliced = sliced.withColumn("_slice", F.shiftright("_row", 33))
    per_slice = sliced.groupBy(*partition_cols, "_slice").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*partition_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = per_slice.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # Rows without a group name are a group as well.
    join_keys = [*partition_cols, "_slice"]
    per_slice = per_slice.select("_first", "_offset", *[F.col(c).alias(f"_of_{c}") for c in join_keys])
    ranked = sliced.join(per_slice, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in join_keys]).withColumn(
        rank_col, (F.col("_row") - F.col("_first") + 1 + F.col("_offset")).cast("bigint")
    )
    return ranked.drop("_row", "_slice", "_first", "_offset", *[f"_of_{c}" for c in join_keys])
