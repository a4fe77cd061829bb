"""Text quality rules run as a short-circuit cascade.

Every rule rejects on its own, so their order changes the cost and never the
verdict. Each rule's time and share of rejections are measured on a sample,
and the rules run by rejections per unit of cost; a rejected text meets no
further rule.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[str, dict[str, int]], bool]


RULES = (
    Rule("symbols", lambda text, s: 2 * s["n_symbols"] > s["n_words"]),
    Rule("duplicate lines", lambda text, s: 2 * s["n_dup_lines"] > text.count("\n") + 1),
    Rule("word length", lambda text, s: not 2 * s["n_words"] <= s["word_chars"] <= 15 * s["n_words"]),
    Rule("capitals", lambda text, s: 2 * sum(map(str.isupper, text)) > s["word_chars"]),
    Rule("letters", lambda text, s: 2 * sum(map(str.isalpha, text)) < s["word_chars"]),
    Rule("exclamations", lambda text, s: 2 * text.count("!") > s["n_words"]),
    Rule("one word over and over", lambda text, s: 20 * len(set(text.split())) < min(s["n_words"], 1000)),
)


def text_stats(text: str) -> dict[str, int]:
    """Counts of words, their characters, symbols, repeated lines and words in repeated 8-word windows."""
    # bytes.split() splits at the six ASCII white-space characters and nothing else
    words = text.encode("utf-8", "replace").split()
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line.encode("utf-8", "replace").split():
            repeated_lines += line in seen
            seen.add(line)
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(text.count(c) for c in " \t\n\v\f\r"),
        "n_symbols": sum(text.count(c) for c in SYMBOLS),
        "n_dup_lines": repeated_lines,
        "n_repeat_words": _repeated_words(words),
    }


def _repeated_words(words: list[bytes], width_doublings: int = 3) -> int:
    """Words covered by windows of 8 words that occur twice or more.

    Windows are numbered by doubling: equal pairs of equal halves are equal.
    """
    if len(words) < 1 << width_doublings:
        return 0
    ids = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    for k in range(width_doublings):
        half = 1 << k
        ids = pd.factorize(ids[:-half] * len(words) + ids[half:])[0].astype(np.int64)
    windows = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[: len(windows)] += windows
    edges[1 << width_doublings :] -= windows
    return int((np.cumsum(edges[:-1]) > 0).sum())


def cascade_order(docs: DataFrame, sample_docs: int = 500) -> list[int]:
    """Indices of ``RULES``, most rejections per second first, measured on the first ``sample_docs`` texts at hand."""
    sample = docs.select(F.col("text").cast("string")).where("text is not null").limit(sample_docs)
    texts = [(r["text"], text_stats(r["text"])) for r in sample.collect()]
    gain = []
    for rule in RULES:
        begin = time.perf_counter()
        rejected = sum(rule.rejects(text, stats) for text, stats in texts)
        gain.append((rejected + 0.5) / (time.perf_counter() - begin + 1e-6))
    return sorted(range(len(RULES)), key=lambda i: -gain[i])


def apply_rules(docs: DataFrame, sample_docs: int = 500) -> DataFrame:
    """``doc_id``, the text statistics, ``base_failed`` and ``kept`` for each document.

    ``base_failed``: under 20 words, or over 30% of them in repeated windows;
    such texts, null and empty ones among them, meet no rule and are not kept.
    """
    order = cascade_order(docs, sample_docs)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                stats = text_stats(text)
                failed = stats["n_words"] < 20 or 100 * stats["n_repeat_words"] > 30 * stats["n_words"]
                kept = not failed and not any(RULES[i].rejects(text, stats) for i in order)
                rows.append((doc_id, *stats.values(), failed, kept))
            out = pd.DataFrame(rows, columns=["doc_id", *STATS, "base_failed", "kept"])
            yield out.astype({"doc_id": "Int64"})

    schema = "doc_id long, " + ", ".join(f"{s} long" for s in STATS) + ", base_failed boolean, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(judge, schema)
