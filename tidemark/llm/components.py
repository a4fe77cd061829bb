"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``src, dst`` (long), labelled by the smallest node.

    Alternates two steps until nothing changes: hang every larger neighbour
    of a node on its smallest neighbour, then every smaller one. The number of
    links never grows, and the steps follow the logarithm of the component size.
    Joins are kept as sorted merges: each step would broadcast another table, and
    the driver holds those of many steps at once.
    """
    links = materialize(edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).where("u != v"), "links")
    seen = _digest(links)
    while seen[0]:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(lowest.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = materialize(larger, "links")
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest.hint("merge"), "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(smaller.union(lowest.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = _digest(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())
