"""Every operator on nulls, empty and long texts, repeated rows, an empty
table, and extra columns whose names clash with its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm.decontamination import find_leaks
from tidewater.llm.license_scan import find_licenses
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.llm.packing import pack_documents
from tidewater.llm.preferences import format_preferences
from tidewater.llm.quality_rules import quality_rules
from tidewater.llm.secret_scan import find_secrets
from tidewater.llm.surrogates import replace_private
from tidewater.llm.toxicity import score, train
from tidewater.llm.url_filter import filter_urls

SCHEMA = """doc_id long, text string, lang string, source string, n_chars long, kept int, score string, words int,
            key string, secrets int, label string, bands int"""
LONG = "word " * 60_000 + "x" * 200_000
TEXTS = [None, "", " \n\t ", "one", LONG, "same text twice", "same text twice", "é" * 10 + "\0 \U0001F600 |"]


def table(spark, texts=TEXTS):
    rows = [(k, t, None, "s", None, 1, "a", 2, "b", 3, "c", 4) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", *rows[0][2:]), (None, None, *rows[0][2:]), rows[5]]
                                 if texts else [], SCHEMA)


def leaks(docs):
    return find_leaks(docs, docs.select(F.col("doc_id").alias("item_id"), F.lit("a b c d e f g h i").alias("text")))


ONE_ROW_EACH = {
    "near_duplicates": near_duplicates,
    "licenses": find_licenses,
    "urls": lambda docs: filter_urls(docs.withColumn("url", F.col("text"))),
    "toxicity": lambda docs: score(docs, train(docs, docs.select("doc_id", F.lit(1).alias("label")))),
    "secrets": find_secrets,
    "quality": quality_rules,
    "surrogates": lambda docs: replace_private(docs, "k"),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_every_row_comes_back(spark, name):
    docs = table(spark)
    got = ONE_ROW_EACH[name](docs)
    assert got.count() == docs.count()
    assert sorted(str(r[0]) for r in got.select("doc_id").collect()) == sorted(
        str(r[0]) for r in docs.select("doc_id").collect())
    assert ONE_ROW_EACH[name](table(spark, [])).count() == 0


def test_packing_and_leaks(spark):
    docs = table(spark)
    pieces = pack_documents(docs)
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n")).where("doc_id IN (0, 1, 5)").collect()
    assert {r.doc_id: r.n for r in whole} == {0: 1, 1: 1, 5: 2 * 4}
    assert pack_documents(table(spark, [])).count() == 0
    assert leaks(docs).count() == 0
    assert leaks(table(spark, [])).count() == 0


def test_preferences(spark):
    schema = "pair_id long, side string, turn int, role string, text string, prompt string, rows int"
    rows = [(1, "chosen", 0, None, None, "", 1), (1, "chosen", 0, None, None, "", 1), (2, "rejected", 0, "user", "x", "", 1),
            (None, "chosen", 0, "user", "x", "", 1), (3, "chosen", None, "user", "x", "", 1)]
    got = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {1, 2}
    assert got[1].prompt == "" and got[1].chosen == "<|start|>user\n<|end|>\n" and got[1].rejected == ""
    assert got[2].chosen == "" and got[2].rejected_mask == []
    assert format_preferences(spark.createDataFrame([], schema)).count() == 0


def test_pipeline_stages(spark, tmp_path):
    item = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id long, text string")
    item.write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (table(spark), table(spark, [])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, str(tmp_path)).count()
    kept = corpus_pipeline.redact_secrets(spark, table(spark), str(tmp_path)).select("kept", "secrets").distinct()
    assert [tuple(r) for r in kept.collect()] == [(1, 3)]


def test_pipeline_stages_tell_rows_apart_without_ids(spark, tmp_path):
    item = "which river flows through the old town of the capital"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["one text of its own about ships", "another text that tells of trees", "a copy of some words", "a copy of some words"]
    for ids in ([None] * 5, [7] * 5):
        docs = spark.createDataFrame(list(zip(ids, [*texts, f"so {item} now"], strict=True)), "doc_id long, text string")
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
        assert sorted(r.text for r in kept) == sorted({*texts, f"so {item} now"})
        kept = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()
        assert sorted(r.text for r in kept) == sorted(texts)
