"""Ranked word search of a set of items over all documents, by document FP-trees.

Only words of the items matter for the scores, so each document shrinks to a
short vector of those words, ordered from frequent to rare. A task puts its
vectors, some thousands at a time, into a tree in which documents share the path
of their common first words. Every subtree knows the largest count of each word
and the smallest length penalty below it; no document there can score more than
these two allow. Each item walks the tree depth first and skips subtrees that
can't reach its ten best so far, so the result is exact.

Null texts have no words and are never found. Repeated documents are ranked each,
repeated items are answered once, and an item without words has no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

# Letters and digits, with A-Z lowered; every other ASCII character parts words. Bytes of other characters stay.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Items searched in one pass over the documents, by bytes of their texts: bounds the words and the driver's part.
PASS_BYTES = 4_000_000
# Counts that a task holds at a time, in documents times words.
CELLS = 20_000_000
# Subtrees of up to this many documents are scored whole.
LEAF = 32

VECTORS = "doc_id long, n long, words array<int>, counts array<int>"
HITS = "item int, doc_id long, score long"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def _item_vectors(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Number of words of each document, and its counts of the known ones; documents without words drop out."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = words_of(text)
                if words:
                    counts = Counter(map(known.get, words))
                    counts.pop(None, None)
                    rows.append((doc_id, len(words), list(counts), list(counts.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "words", "counts"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(count, VECTORS)


def contribution(counts: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """What a word adds to a score before its weight: grows with its count, falls with the length penalty."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * penalty)


@dataclass
class DocumentTree:
    """Documents in the order of their word vectors; the nodes of their tree in depth-first order.

    counts: words by documents; start, end: documents of a node; after: the node
    that follows its subtree; most, least: the largest counts (words by nodes)
    and the smallest penalty in it.
    """

    doc_ids: list
    penalty: np.ndarray
    counts: np.ndarray
    start: list[int]
    end: list[int]
    after: list[int]
    most: np.ndarray
    least: np.ndarray

    @classmethod
    def build(cls, doc_ids: list, penalty: np.ndarray, vectors: list[tuple[int, ...]], counts: list[np.ndarray], n_words: int) -> DocumentTree:
        """``vectors`` hold the word numbers of each document in ascending order, frequent words first."""
        order = sorted(range(len(vectors)), key=vectors.__getitem__)
        table = np.zeros((n_words, len(order)), dtype=np.int64)
        for at, doc in enumerate(order):
            table[list(vectors[doc]), at] = counts[doc]
        vectors, penalty = [vectors[doc] for doc in order], penalty[order]
        start, end, parent, leaf = [], [], [], []
        waiting = [(0, len(order), -1)]
        while waiting:
            first, last, above = waiting.pop()
            node = len(start)
            start.append(first), end.append(last), parent.append(above)
            leaf.append(last - first <= LEAF or vectors[first] == vectors[last - 1])
            if not leaf[-1]:
                waiting += [(a, b, node) for a, b in reversed(_branches(vectors, first, last))]
        most = np.zeros((n_words, len(start)), dtype=np.int64)
        least = np.full(len(start), np.iinfo(np.int64).max)
        after = [node + 1 for node in range(len(start))]
        for node in reversed(range(len(start))):
            if leaf[node]:
                most[:, node] = table[:, start[node] : end[node]].max(axis=1)
                least[node] = penalty[start[node] : end[node]].min()
            above = parent[node]
            if above >= 0:
                np.maximum(most[:, above], most[:, node], out=most[:, above])
                least[above] = min(least[above], least[node])
                after[above] = max(after[above], after[node])
        return cls([doc_ids[doc] for doc in order], penalty, table, start, end, after, most, least)

    def search(self, words: np.ndarray, weights: np.ndarray, best: list[tuple], k: int) -> list[tuple]:
        """``best`` joined with the documents that belong among the ``k`` best, as (-score, no id, id)."""
        bounds = weights @ contribution(self.most[words], self.least)
        node = 0
        while node < len(self.start):
            least = -best[-1][0] if len(best) == k else 1
            if bounds[node] < least:
                node = self.after[node]
                continue
            if self.after[node] == node + 1:
                own = slice(self.start[node], self.end[node])
                scores = weights @ contribution(self.counts[words, own], self.penalty[own])
                found = np.flatnonzero(scores >= least)
                if len(found):
                    ids = [self.doc_ids[self.start[node] + at] for at in found]
                    best = sorted(best + [(-int(s), i is None, i or 0) for s, i in zip(scores[found], ids)])[:k]
            node += 1
        return best


def _branches(vectors: list[tuple[int, ...]], first: int, last: int) -> list[tuple[int, int]]:
    """Ranges of documents that go on with the same word after their common ones; small neighbours stay together."""
    depth = len(commonprefix([vectors[first], vectors[last - 1]]))
    edges = [at for at in range(first + 1, last) if vectors[at][depth : depth + 1] != vectors[at - 1][depth : depth + 1]]
    ranges: list[tuple[int, int]] = []
    for a, b in zip([first, *edges], [*edges, last]):
        if len(ranges) > 1 and b - ranges[-1][0] <= LEAF:
            ranges[-1] = ranges[-1][0], b
        else:
            ranges.append((a, b))
    return ranges


def _search_pass(docs: DataFrame, items: list[list[bytes]], k: int) -> DataFrame:
    """The best documents of each item (its distinct words), by its place in ``items``; up to ``k`` from each task."""
    known = {word: number for number, word in enumerate(sorted({w for words in items for w in words}))}
    vectors = materialize(_item_vectors(docs, known), "item-vectors")
    n_docs, n_words = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    by_frequency = sorted(range(len(known)), key=lambda word: -holding.get(word, 0))
    place = np.argsort(by_frequency)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(w, 0) + 1))) for w in by_frequency], dtype=np.int64)
    queries = [np.sort(place[[known[w] for w in words]]) for words in items]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple]] = [[] for _ in queries]
        for batch in batches:
            step = max(LEAF, CELLS // len(place))
            for first in range(0, len(batch), step):
                part = batch.iloc[first : first + step]
                penalty = np.array([100 - 90 + 90 * int(n) * n_docs // n_words for n in part["n"]], dtype=np.int64)
                sorts = [np.argsort(place[words]) for words in part["words"]]
                tree = DocumentTree.build(
                    [None if pd.isna(i) else int(i) for i in part["doc_id"]],
                    penalty,
                    [tuple(place[words][s].tolist()) for words, s in zip(part["words"], sorts)],
                    [counts[s] for counts, s in zip(part["counts"], sorts)],
                    len(place),
                )
                best = [tree.search(words, weight[words], found, k) for words, found in zip(queries, best)]
        rows = [(item, None if no_id else doc, -score) for item, found in enumerate(best) for score, no_id, doc in found]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"]).astype({"doc_id": "Int64"})

    # Ids travel as whole numbers; a null id would turn a column of plain numbers into floats.
    return vectors.select(F.col("doc_id").cast("string"), "n", "words", "counts").mapInPandas(search, HITS)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each item with their rank and score, equal scores by doc_id.

    The items are the queries; they are read in passes of bounded size.
    """
    texts = materialize(items.select("item_id", F.col("text").cast("string")).distinct(), "search-items")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    found = []
    for number in range(passes):
        chosen = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        asked = [(row["item_id"], words) for row in chosen if (words := sorted(set(words_of(row["text"]))))]
        if not asked:
            continue
        hits = _search_pass(docs, [words for _, words in asked], k)
        names = docs.sparkSession.createDataFrame([(n, i) for n, (i, _) in enumerate(asked)], f"item int, item_id {texts.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(best.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return texts.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
