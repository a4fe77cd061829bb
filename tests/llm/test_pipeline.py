"""The corpus pipeline on small tables; secrets and texts here are made up for the tests."""

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm.language import LanguageModel, fit_language_model

KEY = "AKIA" + "Q7RZ5TWY2KXM4NPB"


def test_pipeline_packs_what_the_stages_keep(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    packed = corpus_pipeline.run(spark, data_dir("sf0.001")).toPandas()
    known = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 0 < len(set(packed.doc_id)) < len(known) and set(packed.doc_id) <= known
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        assert pieces.length.sum() <= 4096
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum().tolist()[:-1]]


def test_redaction_keeps_all_columns(spark):
    rows = [(1, f"key {KEY} end", "en", "web", 3, "own", "own"), (2, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _clean string, row string")
    out = {r.doc_id: r for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()}
    assert KEY not in out[1].text and out[1].text.startswith("key ") and out[1].n_chars == len(out[1].text)
    assert (out[1]["_clean"], out[1].row) == ("own", "own") and not out[2].text


def test_missing_labels_are_an_error(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, "A text.", "en", "web", 7)], "doc_id long, text string, lang string, source string, n_chars long")
    with pytest.raises(ValueError, match="labels"):
        corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(i, t, lang) for i in range(4) for t, lang in (("the cat", "en"), ("die Katze", "de"))], "doc_id long, text string, lang string")
    model = fit_language_model(docs.withColumn("text", F.concat("text", F.col("doc_id").cast("string"))))
    assert [model.predict(t)[0] for t in ("½", "² 3", "_ !", "", None)] == ["und"] * 5
    assert model.predict("the cat")[0] == "en"
    assert LanguageModel({}, {}).predict("the cat") == ("und", 0.0)
