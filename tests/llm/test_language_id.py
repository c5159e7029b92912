"""Languages of held-out texts, of odd ones, and of a language with few texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketstar.llm.language_id import identify_languages
from marketstar.llm.text import id_remainder


def test_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").where("lang IS NOT NULL")
    held_out = id_remainder("doc_id", 3) == 1
    # A language of which only a few texts are left to learn from must not be lost.
    rare = (F.col("lang") != "es") | (F.xxhash64("doc_id") % 40 == 0)
    found = identify_languages(docs, ~held_out & rare).join(docs.where(held_out).select("doc_id", "lang", "text"), "doc_id")
    found = found.where(F.length("text") > 100)
    right = {r.lang: r.share for r in found.groupBy("lang").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("share")).collect()}
    assert len(right) == 4 and min(right.values()) > 0.97


def test_odd_rows(spark):
    rows = [(1, "the words are plain and short", "en", 1), (2, "les mots sont simples et courts", "fr", 1), (3, "² ½ ① 12 _", "en", 1), (None, "the words " * 100_000, "en", 1), (4, None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, F.lit(True)).collect()}
    assert found == {1: "en", 2: "fr", 3: "und", None: "en", 4: "und"}
    assert identify_languages(docs.limit(0), F.lit(True)).collect() == []
