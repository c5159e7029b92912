"""Page text, line rules, languages and quality on small odd rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketstar.llm.language_id import identify_languages
from marketstar.llm.line_rules import LineRules, clean_lines, judge_text, repeated_words
from marketstar.llm.main_text import main_text
from marketstar.llm.quality import classify_quality
from marketstar.llm.text import id_remainder


def test_main_text():
    page = '<body><nav><a>Menu</a></nav><div class="ad">Buy.</div><article><h1>A &amp; B</h1><p>One <b>two</b>\n three.<p>Four.</article><footer>x</footer>'
    assert main_text(page) == "A & B\n\nOne two three.\n\nFour."
    assert main_text("") == main_text("<script>var a = '</p>';</script>") == ""


def test_repeated_words():
    assert repeated_words(b"a b c d e x a b c d e".split()) == 10
    assert repeated_words(b"a a a a a a".split()) == 6 and repeated_words([]) == 0


def test_page_furniture_fails_and_prose_stays():
    # Lines made up for the test.
    furniture = [
        "Home About us Products Blog Contact", "Follow us on Facebook and Twitter", "Copyright 2020 Example Ltd", "© 2021 Example",
        "Wir verwenden Cookies, um unsere Seite zu verbessern.", "Startseite Produkte Über uns Kontakt Impressum",
        "Nous utilisons des cookies.", "Inicio Productos Tienda Contacto Aviso legal", "Home | About | Blog | Contact",
    ]
    prose = [
        "She came home and told us about the news.", "The shop on the corner sells products that nobody else has",
        "He holds the copyright of the book.", "Cookies taste best while they are warm.", "Il rentre à la maison avec son frère",
    ]
    fails = lambda line: LineRules().fails(line, line.encode().split())
    assert [line for line in furniture if not fails(line)] == []
    assert [line for line in prose if fails(line)] == []


WORDS = "aa bb cc dd ee #x a|b".split()


@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=12).map(" ".join), max_size=8).map("\n".join))
@settings(max_examples=300, deadline=None)
def test_base_figures_against_their_definitions(text):
    words = text.split()
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = text.split("\n")
    n_words, chars, symbols, dup_lines, repeat_words, failed, kept, _ = judge_text(text, LineRules())
    assert (n_words, chars, symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
    assert dup_lines == sum(bool(line.split()) and line in lines[:k] for k, line in enumerate(lines))
    assert repeat_words == len(repeated)
    assert failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (failed and kept)


def test_null_empty_and_repeated_rows(spark):
    text = "The words of this made-up text differ from each other, as words mostly do."
    rows = [(1, text, "en", "s"), (1, text, "en", "s"), (2, None, None, None), (3, "", "en", "s"), (None, "123 456", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.kept for r in clean_lines(docs).collect()] == [True, True, False, False, False]
    assert [r.lang_pred for r in identify_languages(docs, F.lit(True)).collect()] == ["en", "en", "und", "und", "und"]
    assert [r.kept for r in classify_quality(docs, labels).collect()] == [True, True, False, False, True]


def test_all_unlabelled_documents_teach(spark):
    # Texts made up for the test; the last ids by hash are the only ones of their source.
    ids = [r.id for r in spark.range(21_000).orderBy(F.xxhash64("id")).collect()]
    good, bad = "Some plain words, which say little but end well.", "BUY | NOW | $$$ !!! ### BUY | NOW | $$$ !!! BUY!"
    assert len(good) == len(bad)  # so that the page view has nothing but the source
    rows = [(i, bad if k % 2 else good, "en", "worse" if k % 2 else "better") for k, i in enumerate(ids[:20_500])]
    rows += [(i, bad, "en", "late") for i in ids[20_500:]]
    labels = spark.createDataFrame([(i, 1 - k % 2) for k, i in enumerate(ids[:400])], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    scores = classify_quality(docs, labels).join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.avg("page_score")).collect()
    assert dict(map(tuple, scores))["late"] < 0.2


def test_quality_on_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(str(data_dir / "sf0.1" / f"{name}.parquet")) for name in ("documents", "labels"))
    unseen = id_remainder("doc_id", 4) == 1
    scored = classify_quality(docs, labels.where(~unseen)).join(labels.where(unseen), "doc_id")
    share = {r.quality: r.kept for r in scored.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.99 and share[0] < 0.03, share
