"""Main-text extraction: held-out layouts, and the cutting of pages into blocks. All pages are made up."""

import itertools
import time

import pytest

from recurra.llm.labelled_pages import labelled_pages
from recurra.llm.main_text import blocks, main_texts, text_features, train


@pytest.fixture(scope="module")
def model():
    return train(labelled_pages())


def test_blocks():
    page = """<html><head><title>T &amp; t</title><script>var a="</p>";</script></head><body class="x y-z">one <b>two</b>
      three<br>four<p>five &lt;b&gt;<!-- no --><p title="a>b">six<a href=x>seven</a></p><style>p{}</style>&nbsp;</body>"""
    assert [b.text for b in blocks(page)] == ["T & t", "one two three four", "five <b>", "sixseven"]
    assert [b.linked for b in blocks(page)] == [0, 0, 0, 5]
    assert blocks(page)[1].path == ("html", "body", ".x", ".y", ".z")
    assert blocks("") == blocks("<p>") == [] and blocks("a < b <c")[0].text == "a < b <c"
    assert blocks("<a href='x" * 2000)


def test_held_out_pages(model):
    right = total = exact = 0
    pages = [blocks(p) for p in labelled_pages(200, seed=77)]
    for page in pages:
        same = [a == b.marked for a, b in zip(model.decode(page), page)]
        right, total, exact = right + sum(same), total + len(same), exact + all(same)
    assert right / total > 0.99 and exact / len(pages) > 0.95


PAGE = """<html><head><title>News</title></head><body><header><h2>Site</h2><a href=/>Home</a></header>
<nav><ul><li><a href=a>Sport</a><li><a href=b>Money</a></ul></nav><div class="cookie-banner"><p>We use cookies.</p></div>
<article><h1>A storm</h1><p>It rained  all
day.</p><p>Yes.</p><div class="ad">Buy now!</div><p>Then &amp; only then it stopped.</p></article>
<aside class="sidebar"><p>Most read</p></aside><section id="comments"><h3>Comments</h3><p>I saw it rain too, all day long.</p></section>
<form><label>Mail</label><button>Send</button></form><footer>&copy; News</footer></body></html>"""


def test_a_whole_page_and_odd_rows(spark, model):
    rows = [(1, "u", PAGE, 5), (2, None, None, 5), (3, "u", "", 5), (None, "u", "<nav><a href=x>menu</a></nav>", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = {x.page_id: (x.text, x.n_chars) for x in main_texts(pages, model).collect()}
    text = "A storm\nIt rained all day.\nYes.\nThen & only then it stopped."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), None: ("", 0)}
    assert main_texts(pages.limit(0), model).collect() == []


def test_deep_nesting_takes_linear_time():
    page = "".join(f"<div class=x{'abcdefghij'[i % 10]}>text {i}" for i in range(40_000))
    start = time.process_time()
    found = blocks(page)
    assert len(found) == 40_000 and found[-1].text == "text 39999" and ".xj" in found[-1].path
    assert time.process_time() - start < 20


def test_decoding_finds_the_best_of_all_labellings(model):
    for page in (blocks(p)[:9] for p in labelled_pages(20, seed=5)):
        def total(labels):
            own = sum(sum(model.weights.get(f, 0.0) for f in ("#bias", *b.path, *text_features(b))) for b, main in zip(page, labels) if main)
            return own + sum(model.steps[a][b] for a, b in zip(labels, labels[1:]))
        best = max(itertools.product((False, True), repeat=len(page)), key=total)
        assert abs(total(best) - total(model.decode(page))) < 1e-9
