"""Packing of tokenised documents into fixed-length training sequences.

Documents are tokenised where they lie; only their lengths travel. Pieces are
spread over tasks by hash, and each task fills sequences by vector best fit: a
sequence has a token, a document-count and an attention-cost capacity, and a
piece goes where all three hold and the weighted norm of what is left is
smallest. Longest pieces are placed first within a bounded block, and
sequences with room left stay open for the next block.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_DOCUMENT = 1
ID_BYTES = 4
# Longer words are rare and would crowd the memory of words.
LONGEST_REMEMBERED = 64
# Latin letters and signs: composed already, and lowered one by one.
PLAIN_WORD = regex.compile(r"[!-~\u00a1-\u024f]*").fullmatch
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long"


@dataclass(frozen=True)
class Capacities:
    """Limits of one sequence, and the weight of each limit in the choice of a sequence.

    The default document count and attention cost (the sum of squared piece
    lengths) are the largest that a full sequence can reach, so that only tokens
    close a sequence; lower them to bound the number of documents or the cost.
    What is left of all three decides where a piece goes.
    """

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)


class WordIds:
    """Token ids of texts, with each word encoded once and remembered.

    For tokenizers that drop white space and never join words across it. Where
    the tokenizer only lowers plain words and splits them by a pattern, the
    parts are remembered too: "The", "the" and "the," share one.
    """

    def __init__(self, tokenizer_file: str, remembered_chars: int = 10_000_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.remembered_chars = Tokenizer.from_file(tokenizer_file), remembered_chars
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.chars = 0
        self.split, self.marks = _plain_word_rules(json.loads(self.tokenizer.to_str()))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit numbers."""
        words = text.replace("\n", " ").split(" ")
        if self.chars > self.remembered_chars:
            self.known.clear()
            self.parts.clear()
            self.chars = 0
        new = set(words).difference(self.known)
        if new:
            self._learn(new)
        ids = b"".join(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
            else:
                self.chars += len(word)
        return ids

    def _learn(self, new: set[str]) -> None:
        others = []
        for word in new:
            if self.split and len(word) <= LONGEST_REMEMBERED and PLAIN_WORD(word) and not self.marks(word):
                self.known[word] = b"".join([self.parts.get(part) or self._part(part) for part in self.split(word.lower())])
            else:
                others.append(word)
        if others:
            encoded = self.tokenizer.encode(others, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded.ids, dtype="<u4").tobytes()
            ends = ID_BYTES * np.searchsorted(np.array(encoded.word_ids, dtype=np.int64), np.arange(len(others)), side="right")
            start = 0
            for word, end in zip(others, ends.tolist()):
                self.known[word] = ids[start:end]
                start = end

    def _part(self, part: str) -> bytes:
        # The model reads bytes as characters, which for ASCII are the same.
        read = part if part.isascii() else "".join(p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part))
        self.parts[part] = ids = b"".join([token.id.to_bytes(ID_BYTES, "little") for token in self.tokenizer.model.tokenize(read)])
        self.chars += len(part)
        return ids


def _plain_word_rules(rules: dict):
    """How to split a lowered plain word, and how to find special tokens in it; no split for other kinds of tokenizers."""
    steps = [step["type"] for step in (rules["normalizer"] or {}).get("normalizers", [])]
    cuts = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
    marks = regex.compile("|".join(regex.escape(token["content"]) for token in rules["added_tokens"]) or r"(?!)").search
    if steps != ["NFC", "Replace", "Lowercase"] or [cut["type"] for cut in cuts] != ["Split", "ByteLevel"]:
        return None, marks
    if cuts[0]["behavior"] != "Removed" or not cuts[0]["invert"] or cuts[1]["add_prefix_space"] or cuts[1]["use_regex"]:
        return None, marks
    return regex.compile(cuts[0]["pattern"]["Regex"]).findall, marks


@lru_cache(maxsize=1)
def shared_word_ids(tokenizer_file: str) -> WordIds:
    """One memory of words per Python worker, used by all tasks that it runs."""
    return WordIds(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, piece_tokens: int = 4096) -> DataFrame:
    """One row per piece of each document: its place, length and checksum of its token ids.

    A null text counts as empty and yields the closing id alone. Only
    documents longer than ``piece_tokens`` are cut.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        word_ids = shared_word_ids(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = word_ids.encode(text or "") + END_OF_DOCUMENT.to_bytes(ID_BYTES, "little")
                for piece, start in enumerate(range(0, len(ids) // ID_BYTES, piece_tokens)):
                    part = ids[ID_BYTES * start : ID_BYTES * (start + piece_tokens)]
                    rows.append((doc_id, piece, start, len(part) // ID_BYTES, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(encode, PIECE_SCHEMA)


class OpenSequences:
    """Sequences of one task that still have room, as arrays of what each limit has left."""

    def __init__(self, capacities: Capacities, first_id: int):
        self.full = np.array([capacities.tokens, capacities.documents, capacities.attention], dtype=np.float64)
        self.weights = np.array(capacities.weights)
        self.next_id = first_id
        self.ids = np.empty(0, dtype=np.int64)
        self.left = np.empty((0, 3))
        self.n = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of this length, and the piece's offset in it."""
        need = np.array([length, 1.0, float(length) ** 2])
        after = self.left[: self.n] - need
        fits = np.flatnonzero((after >= 0).all(axis=1))
        if len(fits):
            norm = ((after[fits] / self.full) ** 2) @ self.weights
            at = int(fits[np.argmin(norm)])
        else:
            at = self._open()
        offset = int(self.full[0] - self.left[at, 0])
        self.left[at] -= need
        sequence = int(self.ids[at])
        if (self.left[at] <= 0).any():
            self.n -= 1
            self.left[at], self.ids[at] = self.left[self.n], self.ids[self.n]
        return sequence, offset

    def _open(self) -> int:
        if self.n == len(self.ids):
            room = max(256, self.n)
            self.ids = np.concatenate([self.ids, np.zeros(room, dtype=np.int64)])
            self.left = np.concatenate([self.left, np.zeros((room, 3))])
        self.ids[self.n], self.left[self.n] = self.next_id, self.full
        self.next_id += 1
        self.n += 1
        return self.n - 1

    def close_fullest(self, keep: int) -> None:
        """Keep only the ``keep`` sequences with most token room open."""
        if self.n > keep:
            order = np.argsort(-self.left[: self.n, 0], kind="stable")[:keep]
            self.ids, self.left, self.n = self.ids[order], self.left[order], keep


def pack(pieces: DataFrame, capacities: Capacities = Capacities(), block_pieces: int = 10_000, carried: int = 1_000) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    ``block_pieces`` bounds what a task holds and sorts at a time, and
    ``carried`` how many sequences stay open from one block to the next. The
    pieces of a task are sorted by hash, so a task that runs again gives the
    same result. Pieces must fit an empty sequence.
    """

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        sequences = OpenSequences(capacities, (task.partitionId() if task else 0) << 33)
        for block in _blocks(batches, block_pieces):
            block = block.sort_values("length", ascending=False, kind="stable")
            placed = [sequences.place(n) for n in block["length"]]
            yield block.assign(sequence_id=[p[0] for p in placed], offset=[p[1] for p in placed])
            sequences.close_fullest(carried)

    key = F.xxhash64("doc_id", "piece", "ids_crc32")
    spread = pieces.repartition(key).sortWithinPartitions(key, "doc_id", "piece", "start", "length", "ids_crc32")
    return spread.mapInPandas(fill, PACKED_SCHEMA)


def _blocks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for batch in batches:
        while len(batch):
            room = size - sum(map(len, held))
            held.append(batch.iloc[:room])
            batch = batch.iloc[room:]
            if sum(map(len, held)) == size:
                yield pd.concat(held, ignore_index=True)
                held = []
    if held:
        yield pd.concat(held, ignore_index=True)
