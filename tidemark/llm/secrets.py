"""Secrets in texts: known shapes, and strings too random to be words.

All positions are code points from 0, ends exclusive. Known shapes (assigned
passwords and tokens, access keys, long hex strings) are found by pattern.
Beyond them, long unbroken strings are scanned with a sliding window whose
Shannon entropy is kept up by the counts of the character that enters and the
one that leaves; the threshold follows the characters within the window, so a
key counts as what it is when a name or path is joined to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import bind

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# kind, pattern, group whose length counts, least length
SHAPES = (
    ("assign", ASSIGN, 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Plain words between separators and UUIDs are harmless and left out before the scan.
HARMLESS = (
    r"(?<![A-Za-z0-9])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|(?=[A-Za-z]{3})(?:(?:[A-Z]?[a-z]{2,}+|[A-Z][a-z])++|[A-Z]++)[0-9]{0,4}+)(?![A-Za-z0-9])"
)
PLACEHOLDER = r"(?i)example|sample|placeholder|xxxx|your[_-]?"
# Entropy in bits per character that marks a window as random, by the characters in it. In 20 random
# characters hex digits reach 3.4 on average, one case with digits 3.8, and all others 4.0; fewer than
# one window in a hundred stays below the thresholds. Windows without a digit or a letter never count.
HEX_BITS, ALPHANUMERIC_BITS, OTHER_BITS = 2.6, 3.3, 3.4
# The counts of digits, letters, characters beside hex digits, and symbols in a window, five bits each.
COUNTED = [
    c.isdigit() + (c.isalpha() << 5) + ((c not in "0123456789abcdefABCDEF-") << 10) + ((not c.isalnum()) << 15) for c in map(chr, range(128))
]
# Long strings are scanned, and long texts and lists of matches gone through, in pieces of this size.
PIECE = 256
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _carry(items: Column, move: Callable, emit: Callable, kind: str) -> Column:
    """Go through ``items`` with a position that starts at 0, and collect what each of them gives.

    ``move(at, item)`` is the position after an item and ``emit(at, item)`` an
    array of ``kind``. Results are gathered piece by piece, so that adding one
    copies few others.
    """
    none = F.array().cast(f"array<{kind}>")

    def piece(at: Column, some: Column) -> Column:
        given = lambda s, item: F.concat(s["out"], emit(s["at"], item).cast(f"array<{kind}>")).alias("out")
        start = F.struct(at.alias("at"), none.alias("out"))
        return F.aggregate(some, start, lambda s, item: F.struct(move(s["at"], item).alias("at"), given(s, item)))

    def through(bound: Column) -> Column:
        def step(state: Column, first: Column) -> Column:
            add = lambda done: F.struct(done["at"].alias("at"), F.concat(state["outs"], F.array(done["out"])).alias("outs"))
            return bind(piece(state["at"], F.slice(bound, first, F.lit(PIECE))), add)

        firsts = F.when(F.size(bound) > 0, F.sequence(F.lit(1), F.size(bound), F.lit(PIECE))).otherwise(F.array().cast("array<int>"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("outs"))
        return F.aggregate(firsts, start, step, lambda state: F.flatten(state["outs"]))

    return bind(items, through)


def _matches(text: Column, pattern: str, group: int, least: int, kind: str, rank: int, accept: Callable | None = None) -> Column:
    """Spans of the non-overlapping matches whose group is long enough and whose text ``accept`` takes.

    Splitting at the pattern gives the text between matches, and so the
    place of each match.
    """
    length = lambda found: F.transform(found, lambda m: F.char_length(m))
    taken = lambda m: F.struct(F.char_length(m).alias("size"), (accept(m) if accept else F.lit(True)).alias("taken"))
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    named = [length(F.split(text, pattern, -1)).alias("gap"), F.transform(whole, taken).alias("match")]
    if group:
        named.append(length(F.regexp_extract_all(text, F.lit(pattern), F.lit(group))).alias("counted"))
    # After the last match there is only a gap.
    parts = F.filter(F.arrays_zip(*named), lambda p: p["match"].isNotNull())
    end = lambda at, part: at + part["gap"] + part["match"]["size"]

    def span(at: Column, part: Column) -> Column:
        fields = F.struct((at + part["gap"]).alias("start"), F.lit(rank).alias("rank"), end(at, part).alias("end"), F.lit(kind).alias("kind"))
        counted = part["counted"] if group else part["match"]["size"]
        return F.when((counted >= least) & part["match"]["taken"], F.array(fields)).otherwise(F.array().cast(SPAN))

    return F.when(text.rlike(pattern), _carry(parts, end, span, SPAN[6:-1])).otherwise(F.array().cast(SPAN))


def _has_random_window(value: Column) -> Column:
    """Whether the Shannon entropy of some window reaches the threshold of the characters in it."""
    weight = lambda n: F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))
    counted = F.array(*map(F.lit, COUNTED))

    def threshold(kinds: Column) -> Column:
        count = lambda place: F.shiftright(kinds, 5 * place).bitwiseAND(31)
        plain = F.when(count(2) == 0, HEX_BITS).when(count(3) == 0, ALPHANUMERIC_BITS).otherwise(OTHER_BITS)
        return F.when((count(0) > 0) & (count(1) > 0), plain).otherwise(F.lit(99.0))

    def scan(codes: Column) -> Column:
        start = F.struct(
            F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("kinds"), F.lit(False).alias("random")
        )

        def step(state: Column, i: Column) -> Column:
            enters, leaves = F.get(codes, i), F.coalesce(F.get(codes, i - WINDOW), F.lit(-1))
            n_in = F.get(state["counts"], enters)
            n_out = F.get(state["counts"], leaves)
            change = F.when(enters == leaves, F.lit(0.0)).otherwise(
                weight(n_in + 1) - weight(n_in) + F.when(leaves >= 0, weight(n_out - 1) - weight(n_out)).otherwise(F.lit(0.0))
            )
            counts = F.transform(
                state["counts"], lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int")
            )
            total = state["sum"] + change
            kinds = state["kinds"] + F.get(counted, enters) - F.coalesce(F.get(counted, leaves), F.lit(0))
            entropy = F.log2(F.lit(float(WINDOW))) - total / WINDOW
            random = (i >= WINDOW - 1) & (entropy >= threshold(kinds))
            moved = F.struct(counts.alias("counts"), total.alias("sum"), kinds.alias("kinds"), random.alias("random"))
            return F.when(state["random"], state).otherwise(moved)

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda s: s["random"])

    # Each piece reaches into the next one, so that no window is missed.
    pieces = F.regexp_extract_all(value, F.lit(f"(?=(.{{{WINDOW},{PIECE + WINDOW - 1}}})).{{1,{PIECE}}}"), F.lit(1))
    return F.exists(pieces, lambda piece: bind(F.transform(F.split(piece, ""), lambda c: F.ascii(c)), scan))


def _random_strings(text: Column) -> Column:
    """Spans of long unbroken strings that hold a random window beside harmless parts."""
    judge = lambda value: F.when(value.rlike(PLACEHOLDER), F.lit(False)).otherwise(_has_random_window(value))
    suspicious = lambda value: bind(F.regexp_replace(value, HARMLESS, ""), judge)
    return _matches(text, CANDIDATE, 0, WINDOW, "entropy", len(SHAPES), suspicious)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``base_spans`` (known shapes) and ``secret_spans`` (with the random strings outside them).

    Both are sorted by start, then by kind in the order of ``SHAPES``. A null
    or empty text has no spans. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    shapes = [_matches(text, p, group, least, kind, rank) for rank, (kind, p, group, least) in enumerate(SHAPES)]
    found = docs.withColumn("base_spans", F.array_sort(F.concat(*shapes)))
    # Known shapes are blanked, so that a random string joined to one is still found.
    rest = redact(text, F.col("base_spans"), " ", keep_length=True)
    return found.withColumn("secret_spans", bind(rest, lambda r: F.array_sort(F.concat("base_spans", _random_strings(r)))))


def redact(text: Column, spans: Column, mask: str = "[secret]", keep_length: bool = False) -> Column:
    """The text with each run of overlapping spans replaced by ``mask``, or each character in them if ``keep_length``.

    Spans must be sorted by start.
    """
    after = lambda at, span: F.greatest(at, span["end"])

    def kept(at: Column, span: Column) -> Column:
        masks = span["end"] - F.greatest(at, span["start"]) if keep_length else (span["start"] >= at).cast("int")
        return F.array(F.struct(at.alias("start"), F.greatest(span["start"] - at, F.lit(0)).alias("length"), F.greatest(masks, F.lit(0)).alias("masks")))

    def rebuild(pieces: Column) -> Column:
        """The text put together again from its pieces, so that no cut has to count from its beginning."""

        def cut(start: Column, length: Column) -> Column:
            inside = start % PIECE
            first = F.floor(start / PIECE).cast("int") + 1
            whole = F.slice(pieces, first, F.floor((inside + length) / PIECE).cast("int") + 1)
            return F.substring(F.array_join(whole, ""), inside + 1, length)

        places = _carry(spans, after, kept, "struct<start:int,length:int,masks:int>")
        parts = F.transform(places, lambda p: F.concat(cut(p["start"], p["length"]), F.repeat(F.lit(mask), p["masks"])))
        last = F.array_max(F.transform(spans, lambda span: span["end"]))
        return F.concat(F.array_join(parts, ""), cut(last, F.char_length(text) - last))

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.when(F.size(spans) == 0, text).otherwise(bind(pieces, rebuild))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
