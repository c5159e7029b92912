"""The language model: exact base figures, and better predictions on held-out text."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketstar.llm.suffix_model import score_texts
from marketstar.llm.text import id_remainder


def words(text):
    return (text or "").encode().lower().split() + [b"\n"]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 1


def base(rows):
    counts = Counter(w for i, t in rows if not held_out(i) for w in words(t))
    n, v = sum(counts.values()), len(counts)
    return {
        i: (len(words(t)), sum(counts[w] > 0 for w in words(t)), n, sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words(t)))
        for i, t in rows
    }


# Odd texts made up for the test.
ODD = [(10**6, None), (10**6 + 1, ""), (10**6 + 2, " \t\n"), (10**6 + 3, "Ünseen-Wörter überall 🙂"), (10**6 + 4, "x" * 400_000), (10**6 + 5, "The the THE")]


@pytest.mark.parametrize("common_share", [1e-6, 1e-3])
def test_scores(spark, data_dir, common_share):
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).select("doc_id", "text")
    docs = docs.union(spark.createDataFrame(ODD, "doc_id long, text string")).withColumn("score", F.lit("x"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    got = {r.doc_id: r for r in score_texts(docs, id_remainder("doc_id", 5) != 1, common_share=common_share).collect()}
    want = base(rows)
    assert got.keys() == want.keys()
    for i, (n_tokens, n_known, n, score) in want.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n_tokens, n_known, n), i
        assert r.base_score == pytest.approx(score, rel=1e-9)
        assert math.isfinite(r.score) and r.score < 0


def test_predicts_held_out_text_better_than_token_frequencies(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.1" / "documents.parquet"))
    unseen = score_texts(docs, id_remainder("doc_id", 5) != 1).where(id_remainder("doc_id", 5) == 1)
    score, base_score = unseen.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.98 * base_score


def test_repeated_rows_count_once(spark):
    docs = spark.createDataFrame([(1, "a b a c"), (1, "a b a c"), (1, "a b"), (None, "a")], "doc_id long, text string")
    rows = score_texts(docs, F.lit(True), common_share=0.2).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known) for r in rows) == [("1", 3, 3), ("1", 5, 5), ("None", 2, 2)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, id_remainder("doc_id", 5) != 1).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    row = score_texts(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)


def plain_scores(texts, trained):
    """The suffix tree's scores, context by context."""
    after = {}
    for text in trained:
        line = b"\n" * 5 + b" ".join(words(text))
        for k in range(5, len(line)):
            for d in range(6 if line[k - 1 : k + 1] != b"\n\n" else 0):
                after.setdefault(line[k - d : k], Counter())[line[k]] += 1
    single = after[b""]

    def chance(context, byte):
        if not context:
            return (single[byte] + 0.5) / (single.total() + 128)
        n, above = after.get(context, Counter()), chance(context[1:], byte)
        gain = sum(k * math.log(k / n.total() / chance(context[1:], b)) for b, k in n.items())
        return (n[byte] + 5 * above) / (n.total() + 5) if n.total() >= 2 and gain >= 3 else above

    lines = [b"\n" * 5 + b" ".join(words(text)) for text in texts]
    return [sum(math.log10(chance(line[k - 5 : k], line[k])) for k in range(5, len(line))) for line in lines]


@pytest.mark.parametrize("common_share", [1e-6, 0.01, 0.2])
def test_rare_contexts_count_like_frequent_ones(spark, common_share):
    texts = ["the cat sat on the mat", "the quick brown fox", "a quick brown dog sat", "", "zebra quick quartz", "quartz and zebra", "the zebra Ünd the quarry"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(score_texts(docs, F.col("doc_id") < 10, common_share=common_share).collect())
    assert [r.score for r in got] == pytest.approx(plain_scores(texts, texts[:10]), rel=1e-5)


def test_contexts_stay_when_the_corpus_grows(spark):
    texts = ["qzxjv kwqyx"] * 4 + ["ab " * 2_000_000, "qzxjv kwqyx"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = score_texts(docs, F.col("doc_id") < 5).where("doc_id = 5").first().score
    assert score > -6  # without these contexts, each of its 13 bytes is a surprise
