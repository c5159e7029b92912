"""Page extraction on wrappers, menus and comments that only ratios can tell."""

from __future__ import annotations

import re

import pytest

from marketstar.llm.main_text import extract_main_text, main_text

ARTICLE = "<h1>A title</h1><p>Some long text, with commas, and stops. It goes on, and on.</p><p>Short.</p>"
TEXT = "A title\n\nSome long text, with commas, and stops. It goes on, and on.\n\nShort."
MENU = "<ul>" + "".join(f"<li><a href='/{k}'>Menu entry {k}</a></li>" for k in range(9)) + "</ul>"
COMMENT = "<article class='comment'><p>First! I like this, really, a lot, yes.</p></article>"


@pytest.mark.parametrize("page", [
    f"<nav>{MENU}</nav><div class='has-sidebar'><article>{ARTICLE}</article><div class='sidebar'>Other things, here.</div></div><footer>(c) us.</footer>",
    f"<div class='content-sidebar-wrap'><div class='elementor-widget'>{ARTICLE}</div></div><footer>All rights, 2020.</footer>",
    f"<body class='no-comments'><main>{ARTICLE}</main></body>",
    f"<main><article>{ARTICLE}</article>{COMMENT}</main>",
    f"<main><article>{ARTICLE}</article><section id='comments'>{12 * COMMENT}</section></main>",
    f"<div>{MENU}</div><div>{ARTICLE}</div>",
    f"{ARTICLE}<div>{MENU}</div>",
    f"<div><h1>A title</h1><div>{ARTICLE.partition('</h1>')[2]}</div></div><div class='widget'>Buy, now.</div>",
    f"<form><div>{ARTICLE}</div></form>",
])
def test_article_in_its_frame(page):
    assert main_text(page) == TEXT


def test_odd_rows(spark):
    long_page = f"<div class='ad'>Buy.</div><article>{'<p>One, two.</p>' * 50_000}</article>"
    rows = [(1, "u", None, 7), (2, None, "", 7), (3, "u", ARTICLE, 7), (3, "u", ARTICLE, 7), (None, "u", "no markup at all", 7), (4, "u", long_page, 7)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    found = sorted((tuple(r) for r in extract_main_text(pages).collect()), key=repr)
    long_text = "\n\n".join(["One, two."] * 50_000)
    assert found == sorted([(1, "u", "", 0), (2, None, "", 0), *2 * [(3, "u", TEXT, len(TEXT))], (None, "u", "no markup at all", 16), (4, "u", long_text, len(long_text))], key=repr)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_given_pages_do_not_need_the_article_tag(spark, data_dir):
    pages = [r.html for r in spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").where("html IS NOT NULL").collect()]
    for page in pages:
        assert main_text(re.sub("<(/?)article", r"<\1div", page)) == main_text(page)
