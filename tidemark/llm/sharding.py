"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a key in which equal texts are neighbours. Instead of
sampling, the exact bytes below candidate boundaries are counted in parallel,
and the candidates around each wanted splitter are refined until the count is
within tolerance. Then each row's shard is known and rows are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ranking import ordered_rank

KEY_BITS = 62
PROBE_BITS = 10


def content_key(text: Column, *tie_breakers: Column) -> Column:
    """A 62-bit key: 31 bits from the text, then 31 that spread rows of equal text."""
    half = F.lit((1 << 31) - 1)
    high = F.shiftleft(F.xxhash64(text).bitwiseAND(half), 31)
    return high.bitwiseOR(F.xxhash64(F.lit(1), *tie_breakers).bitwiseAND(half))


def splitters(keyed: DataFrame, shards: int, tolerance: float = 0.0001) -> list[int]:
    """Keys at which shards 1, 2, ... begin, so that the bytes (``size``) below each are near its equal share.

    ``keyed`` holds ``key`` and ``size`` and is read once per refinement, at
    most seven times. The driver sees one count per probe, however many rows.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    if not total:
        return [0] * (shards - 1)
    allowed = tolerance * total / shards
    wanted = [total * (i + 1) / shards for i in range(shards - 1)]
    found: list[int | None] = [None] * len(wanted)
    # For each splitter: start of the range that holds it, and the bytes below that start.
    ranges = [(0, 0)] * len(wanted)
    shift = KEY_BITS
    while any(f is None for f in found):
        step = max(shift - PROBE_BITS, 0)
        starts = sorted({ranges[i][0] for i, f in enumerate(found) if f is None})
        inside = F.shiftright("key", shift).isin([s >> shift for s in starts])
        counts = keyed.where(inside).groupBy(F.shiftright("key", step).alias("probe")).agg(F.sum("size").alias("bytes"))
        bytes_at = sorted((r["probe"] << step, r["bytes"]) for r in counts.collect())
        for i, target in enumerate(wanted):
            if found[i] is not None:
                continue
            start, below = ranges[i]
            for probe, size in bytes_at:
                if start <= probe < start + (1 << shift):
                    if below + size >= target:
                        break
                    below += size
            after = below + size
            if min(target - below, after - target) <= allowed or step == 0:
                found[i] = probe if target - below <= after - target else probe + (1 << step)
            ranges[i] = (probe, below)
        shift = step
    return found


def shard_by_bytes(keyed: DataFrame, shards: int, tolerance: float = 0.0001) -> DataFrame:
    """Replace ``key`` by ``shard`` (0 to shards - 1) and ``slot`` (from 0, gapless in each shard).

    ``keyed`` needs ``key``, ``size`` and ``doc_id``, and keeps its other columns.
    """
    shard = F.lit(0)
    for begin in splitters(keyed, shards, tolerance):
        shard = shard + (F.col("key") >= begin).cast("int")
    ranked = ordered_rank(keyed.withColumn("shard", shard), ["shard"], ["key", "doc_id"], "slot")
    return ranked.withColumn("slot", F.col("slot") - 1).drop("key")
