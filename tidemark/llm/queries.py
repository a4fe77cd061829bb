"""The corpus operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    chat,
    cotraining,
    decontamination,
    html_text,
    language,
    lexical_search,
    packing,
    pieces,
    quality_rules,
    secrets,
    sharding,
    simhash,
    turn_repair,
)
from tidemark.session import materialize

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
SHARDS = 8


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest(text):
    return F.sha2(F.encode(text, "utf-8"), 256)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document in sequences of at most 4096 tokens; the folder of tokenizers defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack(packing.token_pieces(docs, path))


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_documents(table(spark, folder, "documents"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a third of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.fit_language_model(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language.identify_language(F.col("text"), model).alias("p"))
    return predicted.select("doc_id", "held_out", "p.lang_pred", "p.score")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind, *_ in secrets.SHAPES],
        _digest(secrets.spans_text(F.col("base_spans"))).alias("base_sha256"),
        secrets.spans_text(F.col("secret_spans")).alias("spans"),
    )


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    pages = table(spark, folder, "pages").select("page_id", "url", html_text.extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row per document and item."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document, with near-equal bytes per shard."""
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    keyed = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        sharding.content_key(F.col("text"), F.col("doc_id")).alias("key"),
    )
    placed = sharding.shard_by_bytes(materialize(keyed, "shard-keys"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return quality_rules.apply_rules(table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest doc_id among its near copies."""
    docs = table(spark, folder, "documents").select("doc_id", simhash.fingerprint(F.col("text")).alias("fp"))
    groups = simhash.near_duplicate_groups(materialize(docs, "simhash"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of each formatted conversation and of its loss mask, read back from the output."""
    chats = chat.format_chats(conversations)
    turns = chat.parse(F.col("formatted"))
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = chats.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        _digest(told).alias("turns_sha256"),
        chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id", "n_turns", "turns_sha256", F.char_length("loss").cast("long").alias("loss_chars"),
        _digest(F.col("loss")).alias("loss_sha256"), "formatted_chars",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity of each document, and whether it is worth keeping."""
    docs = table(spark, folder, "documents")
    models = cotraining.fit_quality(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", cotraining.score_quality(models, *[F.col(c) for c in ("text", *cotraining.METADATA)]).alias("s"))
    return scored.select("doc_id", "s.quality", "s.toxic", "s.kept")


def repair_digests(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired text for each of ``conversations``, also those without rows."""
    repaired = turn_repair.repair_conversations(rows)
    told = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    every = conversations.select("conv_id").distinct().alias("c")
    return every.join(repaired.alias("r"), F.col("c.conv_id").eqNullSafe(F.col("r.conv_id")), "left").select(
        "c.conv_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        _digest(F.coalesce(told, F.lit(""))).alias("repaired_sha256"),
    )


def piece_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of the SentencePiece ids of each document, and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES)
    encoded = pieces.encode_documents(table(spark, folder, "documents"), path, with_decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
