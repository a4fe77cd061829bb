"""Document quality by co-training a text view and a metadata view.

Two classifiers see different sides of a document: its words and their
shapes, or its source, language and length. Over some rounds each labels
the unlabelled documents it is most sure of for the other. On labelled
documents kept apart, both are calibrated, and their log-odds are added. The
same is done for two questions: is the text good, and is it toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.linear import Logistic, fit_logistic, hashed, sigmoid

SHAPE = (
    (re.compile(rb"[A-Z\xc3][A-Z\x80-\xc3]+"), b"A"),
    (re.compile(rb"[a-z\x80-\xff]+"), b"a"),
    (re.compile(rb"[0-9]+"), b"0"),
)
METADATA = ("source", "lang", "n_chars")
BEGINNING = 6


def text_features(text: str | None) -> np.ndarray:
    """Hashed words, the beginnings and shapes that make up a share of them, and how varied they are.

    The endings of a word may each be rare; its first ``BEGINNING`` bytes add
    up over all of them. A beginning has one feature for each doubling of its
    share from 1/128 to 1/8.
    """
    words = (text or "").encode("utf-8", "replace").split()
    counts = Counter(words)
    shapes: Counter = Counter()
    beginnings: Counter = Counter()
    tokens = set()
    for word, n in counts.items():
        plain = word.lower().strip(b".,;:!?*#$%&|\"'()")
        tokens.add(b"w:" + plain)
        if len(plain) > BEGINNING:
            beginnings[plain[:BEGINNING]] += n
        for pattern, sign in SHAPE:
            word = pattern.sub(sign, word)
        shapes[word[-6:]] += n
    variety = int(10 * len(counts) / max(len(words), 1))
    for beginning, n in beginnings.items():
        level = min((128 * n // len(words)).bit_length(), 5)
        tokens.update(b"b:%s:%d" % (beginning, k) for k in range(1, level + 1))
    tokens |= {b"s:%s:%d" % (s, min(int(np.log2(20 * n / len(words))), 4)) for s, n in shapes.items() if 20 * n >= len(words)}
    tokens |= {b"v:%d:%d" % (variety, len(words).bit_length())}
    return hashed(tokens)


def metadata_features(source: str | None, lang: str | None, n_chars: float | None) -> np.ndarray:
    length = int(n_chars).bit_length() if n_chars is not None and n_chars == n_chars else -1
    return hashed([f"{k}={v}".encode("utf-8", "replace") for k, v in (("source", source), ("lang", lang), ("length", length))])


@dataclass
class TwoViews:
    """Calibrated classifiers of both views for one question."""

    text: Logistic
    metadata: Logistic
    text_scale: tuple[float, float]
    metadata_scale: tuple[float, float]
    prior: float

    def probability(self, text: np.ndarray, metadata: np.ndarray) -> float:
        a, b = self.text_scale
        c, d = self.metadata_scale
        return float(sigmoid(a * self.text.margin(text) + b + c * self.metadata.margin(metadata) + d - self.prior))


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and offset that turn margins into log-odds (Platt), by Newton steps with a small ridge."""
    x = np.column_stack([margins, np.ones(len(margins))])
    w = np.zeros(2)
    for _ in range(25):
        p = sigmoid(x @ w)
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        w -= np.clip(np.linalg.solve(hessian, x.T @ (p - labels) + 0.1 * w), -2, 2)
    return max(float(w[0]), 0.0), float(w[1])


def co_train(
    text: list[np.ndarray], metadata: list[np.ndarray], labels: np.ndarray, rounds: int = 2, share: float = 0.05
) -> TwoViews:
    """Fit both views; ``labels`` are 0, 1 or NaN. Each round a view passes on the surest ``share`` at each end."""
    known = np.flatnonzero(~np.isnan(labels))
    apart = known[::4]
    taught = {v: labels.copy() for v in ("text", "metadata")}
    for v in taught.values():
        v[apart] = np.nan
    open_rows = np.flatnonzero(np.isnan(labels))
    pick = lambda rows, at: [rows[i] for i in at]
    for turn in range(rounds + 1):
        models = {}
        for name, rows in (("text", text), ("metadata", metadata)):
            use = np.flatnonzero(~np.isnan(taught[name]))
            models[name] = fit_logistic(pick(rows, use), taught[name][use])
        if turn == rounds or not len(open_rows):
            break
        for name, rows, other in (("text", text, "metadata"), ("metadata", metadata, "text")):
            p = sigmoid(models[name].margins(pick(rows, open_rows)))
            n = max(1, int(share * len(open_rows)))
            order = np.argsort(p, kind="stable")
            low, high = order[:n], order[-n:]
            taught[other][open_rows[low[p[low] < 0.05]]] = 0.0
            taught[other][open_rows[high[p[high] > 0.95]]] = 1.0
    rate = (labels[known].sum() + 0.5) / (len(known) + 1)
    scales = [_calibrate(models[n].margins(pick(r, apart)), labels[apart]) for n, r in (("text", text), ("metadata", metadata))]
    return TwoViews(models["text"], models["metadata"], *scales, float(np.log(rate / (1 - rate))))


def _features(docs: DataFrame) -> list[Column]:
    return [
        F.col("text").cast("string").alias("text"),
        F.col("source").cast("string").alias("source"),
        F.col("lang").cast("string").alias("lang"),
        F.col("n_chars").cast("double").alias("n_chars"),
    ]


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 6_000) -> dict[str, TwoViews]:
    """Models for ``quality`` and ``toxic`` from about ``sample_rows`` labelled rows and half as many unlabelled ones.

    Rows are chosen by hash. Conflicting labels of one doc_id count as the
    worse one; null labels count as missing.
    """
    judged = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    n_labels, n_docs = judged.count(), docs.count()
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    near = docs.where(chance < max(sample_rows / max(n_labels, 1), sample_rows / max(n_docs, 1)))
    joined = near.select("doc_id", *_features(docs)).join(judged.where(chance < sample_rows / max(n_labels, 1)), "doc_id", "left")
    labelled = F.col("quality").isNotNull() | F.col("toxic").isNotNull()
    chosen = joined.where(labelled).limit(2 * sample_rows).union(
        joined.where(~labelled & (chance < 0.5 * sample_rows / max(n_docs, 1))).limit(sample_rows)
    )

    @F.pandas_udf("array<int>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    rows = chosen.select(words("text").alias("x"), *METADATA, "quality", "toxic").toPandas()
    text = [np.asarray(x, dtype=np.int32) for x in rows["x"]]
    metadata = [metadata_features(*r) for r in rows[list(METADATA)].itertuples(index=False)]
    return {q: co_train(text, metadata, rows[q].to_numpy(dtype=np.float64)) for q in ("quality", "toxic")}


def score_quality(models: dict[str, TwoViews], text: Column, source: Column, lang: Column, n_chars: Column) -> Column:
    """Struct of ``quality`` and ``toxic`` probabilities and ``kept``: more likely good than not, and not toxic."""

    @F.pandas_udf("quality double, toxic double, kept boolean")
    def of_batches(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            rows = []
            for t, *about in zip(*columns):
                x, m = text_features(t), metadata_features(*about)
                quality, toxic = (models[q].probability(x, m) for q in ("quality", "toxic"))
                rows.append((quality, toxic, quality >= 0.5 and toxic < 0.5))
            yield pd.DataFrame(rows, columns=["quality", "toxic", "kept"])

    return of_batches(text.cast("string"), source.cast("string"), lang.cast("string"), n_chars.cast("double"))
