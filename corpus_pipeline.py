"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps,
with their columns; the last returns the places of their pieces. ``run``
stores the result of each stage and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import cotraining, decontamination, secrets, simhash
from tidemark.llm.queries import pack_documents, table
from tidemark.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier finds poor or toxic; without labels it can't tell, which is an error."""
    labels = table(spark, folder, "labels")
    if labels.isEmpty():
        raise ValueError("the quality classifier needs labelled documents, and the labels table is empty")
    models = cotraining.fit_quality(docs, labels)
    scores = cotraining.score_quality(models, *[F.col(c) for c in ("text", *cotraining.METADATA)])
    return docs.select(F.struct("*").alias("row"), scores.alias("scores")).where("scores.kept").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    rows = docs.select("doc_id", F.struct("*").alias("row"), simhash.fingerprint(F.col("text")).alias("fp"))
    groups = simhash.near_duplicate_groups(materialize(rows, "simhash"))
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return first.dropDuplicates(["component"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    keyed = docs.select(F.struct("*").alias("row"), "text", F.xxhash64("doc_id", "text").alias("key"))
    leaks = decontamination.contaminated(keyed, table(spark, folder, "benchmark"), key="key").select("key").distinct()
    # Stored first, so that their measured size decides how the texts meet them.
    return keyed.join(materialize(leaks, "leaks"), "key", "left_anti").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mark; no document goes."""
    found = secrets.find_secrets(docs.select("text", F.struct("*").alias("row")))
    clean = found.select("row", secrets.redact(F.col("text").cast("string"), F.col("secret_spans")).alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.char_length("clean").cast(docs.schema["n_chars"].dataType)}
    return clean.select(*[changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
