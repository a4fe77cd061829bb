"""Documents that hold passages of a benchmark, found by spaced-seed hashing.

A spaced seed is a mask over consecutive words: words at 0 are ignored, so a
hit survives a changed word there. The hashes of both sides are joined, and
around each hit the two word sequences are laid side by side and compared
word by word, which tolerates substitutions anywhere.

The masks are chosen together: whichever 3 of 15 words are changed, one of them
still fits. Items of fewer words are cut into one part more than words may
change, so that one part is unchanged, and the parts are looked up whole.

Each text is read once. A bitmap of the benchmark's hashes, small enough for
every task, tells which places of a text may be hits; only these leave the scan,
each with the words around it, so no text is shuffled. Words are compared by
their 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import bind
from tidemark.session import materialize

MASKS = ("1101001011", "1110010101", "101000110011", "1111101")
# Bits of the bitmap for each hash in it, and the most 64-bit groups it has. A fuller bitmap lets more places
# through to the join, and none less.
BITS_PER_HASH, MAX_GROUPS = 64, 1 << 18
# A benchmark of at most so many hashes, some 50 MB, is sent to every task; a larger one meets the hits by a shuffle.
MAX_BROADCAST_HASHES = 1_000_000


def words(text: Column) -> Column:
    """Hashes of the lower-case words of letters and digits; punctuation and symbols separate them."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    split = F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))
    return F.transform(split, lambda word: F.xxhash64(word))


def _seed(w: Column, at: Column, mask: str) -> Column:
    """Hash of the words that ``mask`` keeps, laid at a place; a mask without 0 keeps a run of words."""
    return F.xxhash64(F.lit(int(mask, 2)), *[F.get(w, at + k) for k, bit in enumerate(mask) if bit == "1"])


def _seeds(w: Column, masks: list[str]) -> list[Column]:
    """For each mask, the array of its hashes at all places where it fits."""

    def along(mask: str) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - len(mask))
        return F.transform(F.when(F.size(w) >= len(mask), places).otherwise(F.array().cast("array<int>")), lambda at: _seed(w, at, mask))

    return [along(mask) for mask in masks]


def _parts(items: DataFrame, window: int, min_equal: float) -> DataFrame:
    """``_item, words, item_at, length``: the parts of items shorter than ``window``, one more than words may change."""
    size = F.size("words")
    n_parts = (size - F.ceil(F.lit(min_equal) * size) + 1).cast("int")
    edge = lambda k: F.floor(k * F.col("size") / F.col("n_parts")).cast("int")
    cut = items.where((size > 0) & (size < window)).select(
        "_item", "words", size.alias("size"), n_parts.alias("n_parts"), F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("k")
    )
    return cut.select("_item", "words", edge(F.col("k")).alias("item_at"), (edge(F.col("k") + 1) - edge(F.col("k"))).alias("length"))


def _bitmap(seeds: DataFrame) -> tuple[Column, int]:
    """An array of 64-bit groups with one bit set for each seed, and its size."""
    groups = min(max(seeds.count() * BITS_PER_HASH // 64, 1), MAX_GROUPS)
    group = F.pmod("seed", F.lit(groups)).alias("id")
    bits = seeds.groupBy(group).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("seed")))).alias("bits"))
    full = seeds.sparkSession.range(groups).join(bits, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    return full.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "bits"))), lambda g: g["bits"])).scalar(), groups


def _bit(seed: Column) -> Column:
    return F.shiftrightunsigned(seed, 58).cast("int")


def _possible_hits(texts: DataFrame, seeds: DataFrame, masks: list[str], reach: int) -> DataFrame:
    """``_doc, seed, text_before, place, around``: places whose hash may be among ``seeds``.

    ``around`` has ``reach`` words on both sides, and the hashed words begin at
    ``place`` in it; ``text_before`` is the hash one place earlier.
    """
    bitmap, groups = _bitmap(seeds)

    def search(given: Column) -> Column:
        w, bits = given["words"], given["bits"]

        def is_set(seed: Column) -> Column:
            group = F.get(bits, F.pmod(seed, F.lit(groups)).cast("int"))
            return F.call_function("shiftright", group, _bit(seed)).bitwiseAND(F.lit(1)) == 1

        def hits(found: Column) -> Column:
            at = F.filter(F.sequence(F.lit(0), F.size(found)), lambda i: is_set(F.get(found, i)))

            def hit(i: Column) -> Column:
                first = F.greatest(i - reach, F.lit(0))
                return F.struct(F.get(found, i).alias("seed"), F.get(found, i - 1).alias("text_before"), (i - first).alias("place"), F.slice(w, first + 1, F.lit(2 * reach)).alias("around"))

            return F.transform(at, hit)

        return F.concat(*[bind(found, hits) for found in _seeds(w, masks)])

    found = texts.withColumn("bits", bitmap).select("_doc", bind(F.struct("words", "bits"), search).alias("hits"))
    # A plain explode would have the optimizer search each text once more, to drop those without hits beforehand.
    return found.select("_doc", F.explode_outer("hits").alias("hit")).where("hit is not null").select("_doc", "hit.*")


def contaminated(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", window: int = 15, min_equal: float = 0.8
) -> DataFrame:
    """``key, item_id, n_equal``: documents that hold a passage of a benchmark item.

    A passage counts when, in some run of ``window`` words of the item (or the
    whole item, if shorter), at least ``min_equal`` of the words stand at the
    same places in the document; ``n_equal`` is the largest number of equal words over the whole
    item. ``key`` must identify a text; rows with a null key or text and items
    without a word give no result, and neither do empty tables. Repeated rows
    count once. Time grows with the length of a text, also where one word
    repeats; memory grows with the longest item.
    """
    texts = docs.select(F.col(key).alias("_doc"), words(F.col("text")).alias("words")).where(F.col("_doc").isNotNull())
    items = materialize(
        benchmark.select("item_id", words(F.col("text")).alias("words")).distinct().withColumn("_item", F.xxhash64("item_id", "words")),
        "benchmark",
    )
    parts = _parts(items, window, min_equal)
    runs = ["1" * r["length"] for r in parts.select("length").distinct().collect()]
    whole = F.coalesce(F.lit(None).cast("long"), *[F.when(F.col("length") == len(run), _seed(F.col("words"), F.col("item_at"), run)) for run in runs])
    masked = items.select("_item", F.explode(F.array(*_seeds(F.col("words"), MASKS))).alias("seeds"))
    placed = masked.select("_item", "seeds", F.posexplode("seeds").alias("item_at", "seed"))
    seeds = placed.select("_item", "item_at", "seed", F.get("seeds", F.col("item_at") - 1).alias("item_before"))
    seeds = seeds.union(parts.select("_item", "item_at", whole, F.lit(None).cast("long")))
    seeds = materialize(seeds.distinct(), "seeds")
    longest = items.agg(F.max(F.size("words"))).first()[0] or 0
    small = seeds.count() <= MAX_BROADCAST_HASHES
    sent = lambda table: F.broadcast(table) if small else table
    # Long enough for the item's words before and after any of its places.
    hits = _possible_hits(texts, seeds, [*MASKS, *runs], max(longest, 1)).join(sent(seeds), "seed")
    # Where the places before match as well, they lay both sides together in the same way.
    hits = hits.where(~F.coalesce(F.col("text_before") == F.col("item_before"), F.lit(False)))
    beside = hits.join(sent(items.select("_item", "item_id", F.col("words").alias("item_words"))), "_item")
    start = F.col("place") - F.col("item_at")
    equal = F.transform("item_words", lambda word, k: F.coalesce((F.get("around", start + k) == word).cast("int"), F.lit(0)))
    total = lambda flags: F.aggregate(flags, F.lit(0), lambda a, b: a + b)

    def judged(flags: Column) -> Column:
        width = F.least(F.size(flags), F.lit(window))
        best = F.array_max(F.transform(F.sequence(F.lit(1), F.size(flags) - width + 1), lambda i: total(F.slice(flags, i, width))))
        return F.when(best >= F.lit(min_equal) * width, total(flags))

    compared = beside.select(F.col("_doc").alias(key), "item_id", bind(equal, judged).alias("n_equal"))
    return compared.groupBy(key, "item_id").agg(F.max("n_equal").alias("n_equal")).where("n_equal is not null")
