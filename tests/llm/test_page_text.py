"""Main text of web pages; all pages are made up for the tests."""

import time

import pytest

from cropcast.llm.page_text import LABELLED_BLOCKS, extract_main_text, fit_tree, main_text, text_blocks

LONG = "The council met on Tuesday to talk about the price of maize and what can be done before the rains come again this year."
MARKED = f"""<!DOCTYPE html><html><head><title>Maize &amp; more</title><style>p {{color: red}}</style><script>var a = "</p>";</script></head>
<body class="has-sidebar"><header class="site-header"><h1>The Daily</h1></header><nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
<div id="cookie-notice">We use cookies to make this site work for you and for those who pay for it, as is usual everywhere.</div>
<article><header><h1><a href="/x">Maize &amp; rain</a></h1></header><p>{LONG}<p>Short&nbsp;one.</p><!-- <p>old text</p> --><p>Fish &lt;b&gt; ch<i>ip</i>s,<br>twice</p>
<div class="ad">Buy now, while it lasts and as long as you like, in all our shops and on the road between them.</div><p>No.</p></article>
<aside>{LONG}</aside><form><label>Your name</label><input name=n><textarea>{LONG}</textarea></form>
<section id="comments"><h2>2 Comments</h2><article><p>{LONG}</p></article></section><footer>&copy; The Daily</footer></body></html>"""
PLAIN = f"""<table><tr><td><a href=a>Home</a><td><a href=b>News</a><td><a href=c>About us</a></table><div><div>A dry year for farmers</div><div>{LONG}</div>
<div>They agreed.</div><div>{LONG} {LONG}</div></div><h3>Comments (2)</h3><div>{LONG}</div><div><a href=d>Imprint</a> <a href=e>Contact</a></div>"""


@pytest.fixture(scope="module")
def tree():
    return fit_tree()


def test_article_without_its_surroundings(tree):
    assert main_text(MARKED, tree) == f"Maize & rain {LONG} Short one. Fish <b> chips, twice No."


def test_page_without_telling_elements(tree):
    assert main_text(PLAIN, tree) == f"A dry year for farmers {LONG} They agreed. {LONG} {LONG}"


def test_blocks_carry_words_and_link_density():
    found = text_blocks('<div>one <a href="?a>b">two three</a> four</div><p>five<p class="ad">six')
    assert [tuple(block) for block in found] == [("one two three four", 4, 0.5, 0), ("five", 1, 0.0, 0), ("six", 1, 0.0, -1)]


def test_the_tree_fits_its_table(tree):
    right = sum(tree.decide(block[:-1]) == block.main for block in LABELLED_BLOCKS)
    assert right >= 0.9 * len(LABELLED_BLOCKS)


def test_odd_pages(spark, tree):
    rows = [(1, "u", None), (2, None, ""), (None, "u", "no markup at all"), (3, "u", "<article>cut off <a hre"), (3, "u", "<article>cut off <a hre"), (4, "u", "1 < 2 <article>a < b</article>")]
    pages = spark.createDataFrame([(*row, "x", 1) for row in rows], "page_id long, url string, html string, text string, n_chars int")
    found = sorted((row["page_id"] or 0, row["text"], row["n_chars"]) for row in extract_main_text(pages).collect())
    assert [row[1] for row in found[1:]] == ["", "", "cut off", "cut off", "a < b"] and len(found) == len(rows)
    assert all(n == len(text) for _, text, n in found) and extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("part", ["<a ", "<!-- ", "<script>", '<a href="x>', "<div>", "<b>x</i>", "<", "&", "</p "])
def test_time_follows_the_length(tree, part):
    start = time.perf_counter()
    main_text(part * 60_000, tree)
    assert time.perf_counter() - start < 5
