"""Near-duplicate documents by SimHash fingerprints and an anchor-point covering.

Equal fingerprints are merged first. The rest are compared only around shared
anchors. The anchors are the codewords of the Hamming code of 31 bits, which
lie within one bit of every value. Two fingerprints that differ in at most
three bits differ in at most one bit of their first or their second 31 bits;
there, the anchor next to one of them lies within two bits of the other. So
each fingerprint stands at its own anchor and is replicated to every anchor
within two bits, and no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import materialize

SEED = 42
MAX_BITS = 3
BLOCK = (1 << 31) - 1


def simhash(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a text; zero if it has no word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), dtype="<u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint of a text column over word shingles, repeats included."""

    @F.pandas_udf("long")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of_batches(text.cast("string"))


def _bit(position: Column) -> Column:
    """The value with only this bit (from 1) set; zero for position 0."""
    return F.when(position == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftleft", F.lit(1).cast("long"), (position - 1).cast("int"))
    )


def _syndrome(block: Column) -> Column:
    """The XOR of the positions (from 1) of the set bits: the bit that leads to the next codeword."""
    total = F.lit(0)
    for k in range(5):
        mask = sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1)
        total = total + (F.bit_count(block.bitwiseAND(F.lit(mask).cast("long"))) % 2) * (1 << k)
    return total


def _anchors(fingerprints: DataFrame) -> DataFrame:
    """Each fingerprint with its own anchor (``home``) and all anchors in reach, for both halves."""
    halves = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("half"), F.shiftrightunsigned("fp", 31 * i).bitwiseAND(F.lit(BLOCK)).alias("block"))
                for i in range(2)
            ]
        )
    )
    split = fingerprints.select("fp", halves.alias("h")).select("fp", "h.half", "h.block")
    split = split.withColumn("syndrome", _syndrome(F.col("block")))
    home = F.col("block").bitwiseXOR(_bit(F.col("syndrome")))
    two_away = F.transform(
        F.filter(
            F.sequence(F.lit(1), F.lit(31)),
            lambda i: (F.col("syndrome") != 0) & (i < i.bitwiseXOR(F.col("syndrome"))),
        ),
        lambda i: F.col("block").bitwiseXOR(_bit(i)).bitwiseXOR(_bit(i.bitwiseXOR(F.col("syndrome")))),
    )
    return split.select("fp", "half", home.alias("home"), F.concat(F.array(home), two_away).alias("reach"))


def near_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``src < dst`` of distinct fingerprints that differ in one to three bits."""
    placed = _anchors(fingerprints)
    at_home = placed.select("half", F.col("home").alias("anchor"), F.col("fp").alias("a"))
    in_reach = placed.select("half", F.explode("reach").alias("anchor"), F.col("fp").alias("b"))
    near = at_home.join(in_reach.hint("merge"), ["half", "anchor"]).where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    )
    return near.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct()


def near_duplicate_groups(fingerprinted: DataFrame) -> DataFrame:
    """Add ``component`` (a fingerprint shared by the group) and ``component_id`` (its smallest doc_id).

    Takes ``doc_id`` and ``fp``; ``fingerprinted`` is read twice, so hand in a
    stored table. A group without any doc_id has a null ``component_id``.
    Only the last join may gather its smaller table in the driver.
    """
    distinct = materialize(fingerprinted.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    groups = connected_components(near_fingerprints(distinct.select("fp")))
    labelled = distinct.join(groups.withColumnRenamed("node", "fp").hint("merge"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = labelled.select("fp", "component").join(smallest.hint("merge"), "component")
    return fingerprinted.join(members, "fp")
