"""SentencePiece BPE encoding by backtracking, and decoding.

A text's encoding is the one row of pieces in which every two neighbours stay
apart when their joined text is merged again. It is found from left to right:
an Aho-Corasick automaton gives the longest piece at each place, shorter ones
are tried when it doesn't fit its left neighbour, and places from which no piece
leads on are marked in a bit field, so that none is tried twice. The time is
linear in the length of a text, whatever its scripts and spaces.

Null texts count as empty and have no ids; repeated rows are encoded each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Longer runs are rare and would crowd the memory of runs met before.
LONGEST_REMEMBERED = 64
NEVER = float("-inf")


class Edges(NamedTuple):
    """Parts at the two ends of a piece in the order of its merges, each with the scores at which it comes and goes."""

    first: list[tuple[str, float, float]]
    last: list[tuple[str, float, float]]
    ordered: bool

    @classmethod
    def of(cls, character: str) -> Edges:
        return cls([(character, -NEVER, NEVER)], [(character, -NEVER, NEVER)], True)


class PieceModel:
    """Pieces and scores of a BPE model file with byte fallback and without text normalisation."""

    def __init__(self, model_file: str, remembered_chars: int = 8_000_000):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        given = SentencePieceProcessor(model_file=model_file)
        every = range(given.get_piece_size())
        plain = [i for i in every if not (given.is_control(i) or given.is_unknown(i) or given.is_byte(i) or given.is_unused(i))]
        self.ids = {given.id_to_piece(i): i for i in plain}
        self.stored = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        self.scores = {given.id_to_piece(i): given.get_score(i) for i in plain}
        bytes_of = {int(given.id_to_piece(i)[3:5], 16): i for i in every if given.is_byte(i)}
        self.byte_ids = [bytes_of[b] for b in range(256)]
        self.shown = [b"" if given.is_control(i) else " ⁇ ".encode() for i in every]
        for piece, i in self.ids.items():
            self.shown[i] = piece.replace(SPACE, " ").encode()
        for byte, i in bytes_of.items():
            self.shown[i] = bytes([byte])
        self.edges = {piece: edges for piece in self.ids if (edges := self._edges(piece))}
        self.matcher = ahocorasick.Automaton()
        for piece in self.edges:
            self.matcher.add_word(piece, len(piece))
        self.matcher.make_automaton()
        self.longest_piece = max(map(len, self.edges))
        # Between two characters that no piece holds side by side, the encodings of both sides are independent.
        self.joined = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        crossing = [p for p in self.ids if SPACE in p.lstrip(SPACE) or (len(p) > 1 and "\n" in p)]
        self.runs = re.compile(r"[\s\S]+" if crossing else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.room, self.known = remembered_chars, {}
        self.left = self.room
        self.stay_apart = lru_cache(maxsize=300_000)(self._stay_apart)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, with the space that the model puts before it."""
        runs = self.runs.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join([self.known.get(run) or self._encode_run(run) for run in runs]), dtype="<i4")

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids, without the space before it."""
        return b"".join(map(self.shown.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")

    def _encode_run(self, run: str) -> bytes:
        # Cutting words of letters alone would seldom help.
        cuts = [] if run[1:].isalpha() else [at for at, pair in enumerate(zip(run, run[1:]), 1) if pair not in self.joined]
        if not cuts:
            return self._encode_part(run)
        parts = [run[start:end] for start, end in zip([0, *cuts], [*cuts, len(run)])]
        return self._remember(run, b"".join([self.known.get(part) or self._encode_part(part) for part in parts]))

    def _encode_part(self, part: str) -> bytes:
        return self._remember(part, b"".join([self.stored.get(piece) or self._stored_bytes(piece) for piece in self._split(part)]))

    def _stored_bytes(self, character: str) -> bytes:
        """Ids of a character outside the vocabulary: one for each of its bytes."""
        return np.array([self.byte_ids[b] for b in character.encode("utf-8")], dtype="<i4").tobytes()

    def _remember(self, run: str, ids: bytes) -> bytes:
        if len(run) <= LONGEST_REMEMBERED:
            self.left -= len(run)
            if self.left < 0:
                self.known.clear()
                self.left = self.room
            self.known[run] = ids
        return ids

    def _longest(self, run: str, start: int) -> int:
        """Length of the longest piece at a place; one where only a character outside the vocabulary stands."""
        for last, size in self.matcher.iter_long(run[start : start + self.longest_piece]):
            return size if last + 1 == size else 1
        return 1

    def _split(self, run: str) -> list[str]:
        dead = bytearray(len(run) // 8 + 1)
        found, start, size = [""], 0, self._longest(run, 0)
        while start < len(run):
            while size:
                end = start + size
                piece = run[start:end]
                if (size == 1 or piece in self.edges) and not dead[end >> 3] >> (end & 7) & 1 and self.stay_apart(found[-1], piece):
                    break
                size -= 1
            if size:
                found.append(piece)
                start = end
                size = self._longest(run, start)
            else:
                dead[start >> 3] |= 1 << (start & 7)
                size = len(found.pop())
                start -= size
                size -= 1
        return found[1:]

    def _merge(self, text: str) -> tuple[list[str], list[tuple[str, float, bool, bool]]]:
        """The pieces that merging leaves of a text, best score first, then leftmost; and what was merged on the way.

        A merge is the new part, its score, and whether it stands first and last.
        """
        parts, merged = list(text), []
        while len(parts) > 1:
            scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == NEVER:
                break
            at = scores.index(best)
            merged.append((parts[at] + parts[at + 1], best, at == 0, at == len(parts) - 2))
            parts[at : at + 2] = [merged[-1][0]]
        return parts, merged

    def _edges(self, piece: str) -> Edges | None:
        """The parts that stand at either end of a piece while it is merged; None if merging never yields it."""
        parts, merged = self._merge(piece)
        if parts != [piece]:
            return None
        first, last = [(piece[0], -NEVER, NEVER)], [(piece[-1], -NEVER, NEVER)]
        for part, score, is_first, is_last in merged:
            for edge, touched in ((first, is_first), (last, is_last)):
                if touched:
                    edge[-1] = *edge[-1][:2], score
                    edge.append((part, score, NEVER))
        scores = [score for _, score, _, _ in merged]
        return Edges(first, last, all(a > b for a, b in zip(scores, scores[1:])))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces again gives the same two pieces.

        They don't if parts at the seam would merge while both stand there.
        Where scores fall from merge to merge they tell the order; otherwise
        the joined text is merged anew.
        """
        if not left:
            return True
        before, after = self.edges.get(left) or Edges.of(left), self.edges.get(right) or Edges.of(right)
        if not (before.ordered and after.ordered):
            return self._merge(left + right)[0] == [left, right]
        for a, a_since, a_until in before.last:
            for b, b_since, b_until in after.first:
                score = self.scores.get(a + b)
                if score is not None:
                    when = min(score, a_since, b_since)
                    if when > a_until and when >= b_until:
                        return False
        return True


@lru_cache(maxsize=1)
def shared_model(model_file: str) -> PieceModel:
    """One model per Python worker, used by all tasks that it runs."""
    return PieceModel(model_file)


def encode_documents(docs: DataFrame, model_file: str, with_decoded: bool = False, rows_at_once: int = 200) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and ids, on request with the text decoded from them.

    Texts go through a worker ``rows_at_once`` at a time, so that its memory
    doesn't follow the size of Spark's batches. The model file must lie at this
    path on every machine.
    """
    columns = ["doc_id", "ids", *["decoded"] * with_decoded]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>" + ", decoded string" * with_decoded

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared_model(model_file)
        for batch in batches:
            for first in range(0, len(batch), rows_at_once):
                part = batch.slice(first, rows_at_once)
                ids = [model.encode(text or "") for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                out = [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))]
                if with_decoded:
                    out.append(pa.array(map(model.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(out, columns)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encode, schema)
