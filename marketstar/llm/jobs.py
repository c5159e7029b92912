"""Jobs over the tables of a corpus folder, one per operator.

Each reads whole tables (``documents``, ``pages``, ``labels``, ``benchmark``) and
returns one row per document, page or finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketstar.llm.bpe import Codec, encode_documents, rank_file, token_digests
from marketstar.llm.decontaminate import find_leaks
from marketstar.llm.filter_audit import audit_filters
from marketstar.llm.language_id import identify_languages
from marketstar.llm.line_dedup import drop_shared_lines, line_digests
from marketstar.llm.line_rules import clean_lines
from marketstar.llm.main_text import extract_main_text
from marketstar.llm.ngram_join import link_documents
from marketstar.llm.quality import classify_quality
from marketstar.llm.secrets import find_secrets, secret_digests
from marketstar.llm.suffix_model import score_texts
from marketstar.llm.text import id_remainder
from marketstar.llm.vector_search import search_vectors


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the similarity."""
    return find_leaks(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Every document's log10 probability, learnt from four fifths of them."""
    held_out = id_remainder("doc_id", 5) == 1
    return score_texts(_table(spark, source, "documents"), ~held_out).withColumn("held_out", held_out)


def token_ids(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document's BPE token ids and of the text decoded from them."""
    return token_digests(encode_documents(_table(spark, source, "documents"), Codec.from_file(rank_file())))


def line_quality(spark: SparkSession, source: str) -> DataFrame:
    """Line rules and base figures of every document."""
    return clean_lines(_table(spark, source, "documents")).drop("text")


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return link_documents(_table(spark, source, "documents"))


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Where documents hold passwords, keys and other secrets."""
    return secret_digests(find_secrets(_table(spark, source, "documents")))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Every document's quality, learnt from the labelled ones."""
    return classify_quality(_table(spark, source, "documents"), _table(spark, source, "labels"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Every document's language, learnt from two thirds of them."""
    held_out = id_remainder("doc_id", 3) == 1
    return identify_languages(_table(spark, source, "documents"), ~held_out).withColumn("held_out", held_out)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, source, "pages"))


def unshared_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the lines that it shares with later ones."""
    return line_digests(drop_shared_lines(_table(spark, source, "documents")))


def filter_orders(spark: SparkSession, source: str) -> DataFrame:
    """What quality filters remove in every order that they can run in."""
    return audit_filters(_table(spark, source, "documents"), _table(spark, source, "labels"))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The five vectors closest to every fiftieth one."""
    vectors = _table(spark, source, "embeddings")
    return search_vectors(vectors, vectors.where("vec_id % 50 = 0"))
