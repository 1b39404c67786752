"""Main text of made-up pages, written by hand or from one template."""

import os
import re
from html import unescape

from ordermart.llm import pages


def test_article_without_its_surroundings():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
    <header>Site</header><nav><ul><li><a href="/x">Menu</a></ul></nav><div class="cookie-notice">We use</div>
    <!-- <p>no</p> --><article data-x="a>b"><h1>A &amp; B</h1><p>One <b>two</b>three,
      a < b&nbsp;c<br>four<p>five<div class='ad'><p>Buy</div><script>var t="</p><p>no";</script>
    <form><input> Send</form><p>six<section id=comments><p>first!</section></article>
    <aside>More</aside><footer>&copy; us</footer>"""
    assert pages.main_text(html) == "A & B One twothree, a < b c four five six"


def test_odd_pages():
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<p> <br>") == ""
    assert pages.main_text("plain &lt;b&gt; text") == "plain <b> text"
    assert pages.main_text('<article><p class="x>cut off') == "cut off"
    assert pages.main_text("<article><p>cut o") == "cut o"
    assert pages.main_text("<div>" * 3000 + "deep") == "deep"


def test_words_of_the_template_are_no_slot(spark):
    rows = [
        (i, f"https://a.example/{i}", f"<div><p>Read our terms</p><h1>Title {i}</h1><p>Text {'x' * i}</p><i>!</i></div>", "h")
        for i in range(12)
    ]
    rows += [(99, "https://b.example/", "<p>Read our terms</p>", "h"), (100, None, None, None), rows[3]]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = pages.extract(frame).collect()
    texts = {r.page_id: (r.text, r.n_chars) for r in got}
    assert len(got) == len(rows)
    assert texts[5] == ("Title 5 Text xxxxx", 18)
    assert texts[99] == ("Read our terms", 14) and texts[100] == ("", 0)
    assert pages.extract(frame.limit(0)).collect() == []


def _texts(spark, pages_):
    rows = [(i, "https://a.example/", html) for i, html in enumerate(pages_)]
    return [r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_copies_of_a_page_are_no_template(spark):
    html = "<div><h1>Title</h1><p>First</p><i>Second</i><b>Third</b></div><!-- {} -->"
    assert _texts(spark, [html.format(i) for i in range(12)]) == ["Title First SecondThird"] * 12


def test_odd_pages_leave_the_template_of_the_others(spark):
    html = "<div><p>Read our terms</p><h1>Title {0}</h1><p>Text {0}</p><i>!</i></div>"
    other = "<table><caption>Shop</caption><tr><td>Item {0}<tfoot>Prices may change</tfoot></table>"
    got = _texts(spark, [None, "", "<p>Moved</p>"] + [html.format(i) for i in range(10)] + [other.format(i) for i in range(10)])
    assert got == ["", "", "Moved"] + [f"Title {i} Text {i}" for i in range(10)] + [f"Item {i}" for i in range(10)]


def test_quoted_article_fills_a_slot(spark):
    html = "<div><p>Read our terms</p><h1>Title {}</h1><section>{}</section><i>!</i></div>"
    quoted = "<p>One</p><p>Two</p><p>Three</p><p>Four</p>"
    got = _texts(spark, [html.format(i, quoted if i < 9 else f"<p>Own {i}</p>") for i in range(20)])
    assert got == [f"Title {i} " + ("One Two Three Four" if i < 9 else f"Own {i}") for i in range(20)]


def test_names_of_the_layout_keep_the_content():
    for html in (
        '<body class="has-sidebar"><p>Text</p><div class="sidebar">More</div></body>',
        '<main class="no-sidebar"><p>Text</p></main>',
        '<div class="with-menu"><article class="post comments-open">Text<article class="comment">Hi</article></article></div>'
        '<div id="comments"><article>Hello</article></div>',
        '<div class="has-sidebar"><p>Text</p></div>',
    ):
        assert pages.main_text(html) == "Text"


def test_sample_pages_give_their_paragraphs(spark, data_root):
    frame = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    got = {r.page_id: r.text for r in pages.extract(frame).collect()}
    for row in frame.collect():
        article = row.html[row.html.index("<article>"):row.html.index("</article>")]
        text = re.sub("<[a-z/][^>]*>", " ", article)
        assert got[row.page_id].split() == unescape(text).split()
