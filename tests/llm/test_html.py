import itertools
import random

import pytest

from trackreel.llm import html

# Made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{a:b}</style></head><body>
<nav><ul><li><a href="/x">Menu one</a></li></ul></nav><div class="ad">Buy now, buy a lot of things today</div>
<%s><h1>A title &amp; more</h1><p><b>First   <i>bold</i>
line.<br><p>Ti.</p><script>var t="</p>";</script><!-- <p>hidden</p> --><p>caf&eacute; 1 &lt; 2</p>
<form>Your name <input></form><p>End.</p></%s><div id="comments"><p>A reader says this and that</p></div>
<footer>&copy; someone</footer></body></html>"""
TEXT = "A title & more First bold line. Ti. café 1 < 2 End."


def test_main_text_of_marked_and_unmarked_pages():
    weights = html.learn_weights([html.blocks(PAGE % ("article", "article"))])
    assert html.main_text(PAGE % ("article", "article"), weights) == TEXT
    assert html.main_text(PAGE % ("section", "section"), weights) == TEXT


def test_cut_off_and_odd_markup():
    weights = html.learn_weights([])
    assert html.main_text("<article><p>One two<p>three &am", weights) == "One two three &am"
    assert html.main_text("<article><p>One</p><div class='x", weights) == "One"
    assert html.main_text("plain words only", weights) == "plain words only"
    assert html.main_text("<nav>Menu</nav>", weights) == html.main_text("", weights) == ""
    assert html.main_text("<div class='content no-sidebar'><p>Kept</p></div>", weights) == "Kept"


@pytest.mark.parametrize("mark", ["article", "section"])
@pytest.mark.parametrize(
    "page, text",
    [
        ("<html><head><title>T</title><meta charset=x><body><{0}><p>One two three</{0}>", "One two three"),
        ('<div id="page" class="page sidebar-left"><nav>Menu</nav><{0}><p>All of it</p></{0}></div>', "All of it"),
        ('<{0}><h2 id="skip-lists">Skip lists</h2><p>They are fast.</p></{0}>', "Skip lists They are fast."),
        ('<{0}><p>See <a class="related-link" href=x>this</a> and more.</p></{0}>', "See this and more."),
        ('<{0}><p>Read <span class="share-count">9</span> times by us.</p></{0}>', "Read 9 times by us."),
        ("<{0}><p>Then <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds.</p></{0}>", "Then x=1 holds."),
        ('<form id="all"><{0}><p>A page within a form</p></{0}></form>', "A page within a form"),
        ('<{0}><p>Words of it</p><div class="ad-box">Buy</div><p>and the end</p></{0}>', "Words of it and the end"),
        ('<{0}><p>Short.</p></{0}><div id="comments"><p>I say much more than that</p></div>', "Short."),
        ('<{0}><ul><li class="share">Tell all<li>First point<li>Second one</ul></{0}>', "First point Second one"),
        ("<{0}><p>my<x-y>ster</x-y>y<img src=a>!</p></{0}>", "mystery!"),
    ],
)
def test_common_markup(mark, page, text):
    weights = html.learn_weights([html.blocks(PAGE % ("article", "article"))])
    assert html.main_text(page.replace("{0}", mark), weights) == text


def test_a_section_within_an_article_may_have_any_id():
    page = '<article><p>Before it</p><section id="related-work"><h2>Related work</h2><p>Others</p></section></article>'
    assert html.main_text(page, html.learn_weights([])) == "Before it Related work Others"


def test_best_run_against_all_runs():
    draw = random.Random(5)
    for _ in range(300):
        n = draw.randrange(1, 8)
        gains = [draw.randrange(-4, 6) for _ in range(n)]
        costs = [draw.randrange(0, 4) for _ in range(n)]
        value = lambda a, b: sum(gains[a:b]) - sum(costs[a + 1 : b])
        best = max([0, *(value(a, b) for a, b in itertools.combinations(range(n + 1), 2))])
        a, b = html.best_run(gains, costs)
        assert (value(a, b) if b else 0) == best


def test_rows_of_odd_tables(spark):
    rows = [(1, None, None, "x"), (2, "u", "", "x"), (None, "u", PAGE % ("article", "article"), "x")]
    schema = "page_id long, url string, html string, text string"
    got = {r.page_id: r for r in html.page_texts(spark.createDataFrame(rows * 2, schema)).collect()}
    assert (got[1].text, got[2].text, got[None].text, got[None].n_chars) == ("", "", TEXT, len(TEXT))
    assert html.page_texts(spark.createDataFrame([], schema)).count() == 0
