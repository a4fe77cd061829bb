"""Language identification in two steps: the family, then the language in it.

Texts are vectors of hashed byte trigrams. One linear support vector machine
per family picks the family; within it, one machine per pair of languages
votes for one of the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.linear import fit_svm, sigmoid

TRIGRAMS = 4096
UNKNOWN = "und"
# ISO 639-1 codes by language family; a code not listed forms a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}


def trigram_vector(text: str) -> np.ndarray:
    """Square roots of hashed byte-trigram counts of the lower-cased text, scaled to length one."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.zeros(TRIGRAMS)
    for at in range(0, len(data) - 2, 1 << 20):
        part = data[at : at + (1 << 20) + 2].astype(np.uint32)
        grams = part[:-2] | part[1:-1] << 8 | part[2:] << 16
        counts += np.bincount((grams * np.uint32(2654435761)) >> 20, minlength=TRIGRAMS)
    vector = np.sqrt(counts)
    return (vector / max(np.linalg.norm(vector), 1e-9)).astype(np.float32)


@dataclass
class LanguageModel:
    """Machines by family name, and by pair of languages within each family."""

    families: dict[str, np.ndarray]
    languages: dict[str, dict[tuple[str, str], np.ndarray]]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score; ``und`` and 0 for a text without a letter."""
        if not text or not any(map(str.isalpha, text)) or not self.families:
            return UNKNOWN, 0.0
        vector = np.append(trigram_vector(text), np.float32(1))
        family, sure = _best(self.families, vector)
        language, sure_within = _most_votes(self.languages[family], vector)
        return language, sure * sure_within


def _best(machines: dict[str, np.ndarray], vector: np.ndarray) -> tuple[str, float]:
    if len(machines) == 1:
        return next(iter(machines)), 1.0
    margins = {name: float(vector @ w) for name, w in machines.items()}
    best = max(margins, key=margins.get)
    return best, float(sigmoid(2 * margins[best]))


def _most_votes(machines: dict[tuple[str, str], np.ndarray], vector: np.ndarray) -> tuple[str, float]:
    """The language that wins most pairs, ties by summed margins, and how sure its pairs are on average."""
    margins: dict[str, list[float]] = {}
    for (one, other), w in machines.items():
        if one == other:
            return one, 1.0
        margin = float(vector @ w)
        margins.setdefault(one, []).append(margin)
        margins.setdefault(other, []).append(-margin)
    best = max(margins, key=lambda name: (sum(m > 0 for m in margins[name]), sum(margins[name])))
    return best, float(sigmoid(2 * np.mean(margins[best])))


def _one_versus_one(x: np.ndarray, names: np.ndarray) -> dict[tuple[str, str], np.ndarray]:
    """A machine for each pair of names, positive for the first; a single name is paired with itself."""
    found = sorted(set(names))
    if len(found) == 1:
        return {(found[0], found[0]): np.zeros(x.shape[1] + 1, dtype=np.float32)}
    machines = {}
    for one, other in combinations(found, 2):
        of_pair = (names == one) | (names == other)
        machines[one, other] = fit_svm(x[of_pair], np.where(names[of_pair] == one, 1.0, -1.0).astype(np.float32))
    return machines


def _one_versus_rest(x: np.ndarray, names: np.ndarray) -> dict[str, np.ndarray]:
    found = sorted(set(names))
    if len(found) == 1:
        return {found[0]: np.zeros(x.shape[1] + 1, dtype=np.float32)}
    return {name: fit_svm(x, np.where(names == name, 1.0, -1.0).astype(np.float32)) for name in found}


def fit_language_model(labelled: DataFrame, rows_per_language: int = 800) -> LanguageModel:
    """Fit on about ``rows_per_language`` rows of each language (never over twice that), chosen by hash.

    Rows without text or ``lang`` teach nothing.
    """
    known = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({}, {})
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(rows_per_language / n)).otherwise(share)

    @F.pandas_udf("binary")
    def vectors(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: trigram_vector(t).tobytes())

    sample = known.where(chance < share).limit(2 * rows_per_language * len(sizes))
    rows = sample.select("lang", vectors("text").alias("x")).collect()
    x = np.stack([np.frombuffer(r["x"], dtype=np.float32) for r in rows])
    langs = np.array([r["lang"] for r in rows], dtype=object)
    families = np.array([FAMILY_OF.get(lang, lang) for lang in langs], dtype=object)
    within = {f: _one_versus_one(x[families == f], langs[families == f]) for f in set(families)}
    return LanguageModel(_one_versus_rest(x, families), within)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return of_batches(text.cast("string"))
