"""Main text of small pages written for the tests."""

import time

import pytest

from shelfspark.llm import page_text
from shelfspark.llm.page_text import extract_text, main_text


def test_article_without_what_surrounds_it():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-menu">
    <header>Shop</header><nav><ul><li><a href=/>Home</a></ul></nav><div class="top ad">Buy</div><!-- <p>no</p> -->
    <article><header><h1>Tom &amp; Jerry</h1></header><p>First <b>bold</b>\n  part<br>goes on<p title="a > b">Second&nbsp;one
    <script>var t = "</p><p>no</p>";</script><ul><li>x<li>y</ul><table><tr><td>1<td>2</table>
    <form><button>no</button></form><section id="comments"><p>first!</section></article>
    <aside>no</aside><div role="navigation">no</div><footer>&copy;</footer></body></html>"""
    assert main_text(page, set()) == "Tom & Jerry\nFirst bold part goes on\nSecond one\nx\ny\n1\n2"


def test_odd_sources():
    for source, text in [
        (None, ""), ("", ""), ("plain < text", "plain < text"), ("<p>cut <a hre", "cut"), ("<p>a</b></i>b", "ab"), ("</p></div>", ""),
        ("<div>" * 5000 + "deep", "deep"), ("<p>" + "word " * 50_000, ("word " * 50_000).strip()), ("<nav>never closed <p>x", ""),
    ]:
        assert main_text(source, set()) == text


def test_marked_wrappers_keep_the_article():
    article = "<main><h1>Title</h1><p>Words</p><div class=share>no</div></main>"
    for page in [
        f'<div class="content-sidebar-wrap">{article}<aside>no</aside></div>',
        f"<form id=page><nav>no</nav><div class=menu-open><div>{article}</div></div><footer>no</footer></form>",
        f"<head><title>no</title><body>{article}",  # the head is never closed
    ]:
        assert main_text(page, set()) == "Title\nWords"


def test_layouts_without_an_article_element():
    words = "Words of the text that the page is for. " * 3
    for page in [
        f'<div class="content-sidebar-wrap"><div id="content"><h1>Title</h1><p>{words}</div><aside>no</aside></div>',
        f"<form id=page><nav>no</nav><div><h1>Title</h1><p>{words}</div><footer>no</footer></form>",
        f"<h1>Title</h1><p>{words}</p><div class=ad>no</div><form><p>no</form>",
        f"<head><title>no</title><body><h1>Title</h1><p>{words}",
    ]:
        assert main_text(page, set()) == f"Title\n{words.strip()}"


def test_articles_that_are_comments_or_teasers():
    aside = "<aside><article><h2>no</h2></article></aside>"
    comments = '<section id="comments"><article class="comment">no</article><article>no</article></section>'
    assert main_text(f"<article>Text</article>{aside}{comments}", set()) == "Text"
    assert main_text(f"<div><p>Text that is longer than comments</div>{aside}{comments}", set()) == "Text that is longer than comments"
    assert main_text('<article class="post comments-open"><p>Text</p></article><footer>no</footer>', set()) == "Text"


def test_long_and_broken_pages_take_time_in_proportion():
    for page in ["<div>" * 100_000 + "x", "<b>x" + "</i>" * 100_000, "<b><p>" * 50_000 + "x", "<div class=menu>" * 50_000 + "x", "<article>x" * 50_000]:
        start = time.process_time()
        main_text(page, set())
        assert time.process_time() - start < 5


@pytest.mark.parametrize("held", [page_text.HELD_TEMPLATES, 0])
def test_boxes_with_changing_words_recur_by_their_shape(spark, monkeypatch, held):
    """Nothing in the markup of menu and foot says what they are, and their words and number of links differ."""
    monkeypatch.setattr(page_text, "HELD_TEMPLATES", held)

    def page(i):
        links = "".join(f"<li><a href=/{i}/{n}>link {i} {n}</a></li>" for n in range(1 + i % 4))
        body = "<h2>Ingredients</h2>" + f"<p>Recipe {i} is made of many good things.</p>" * (2 + i % 3)
        return f"<body><div class=a1><ul>{links}</ul></div><div class=b><h1>Dish {i}</h1>{body}</div><div class=c>Page {i} of 12</div></body>"

    pages = spark.createDataFrame([(i, f"https://a.example/{i}", page(i)) for i in range(12)], "page_id bigint, url string, html string")
    text = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert text == {i: "\n".join([f"Dish {i}", "Ingredients", *[f"Recipe {i} is made of many good things."] * (2 + i % 3)]) for i in range(12)}


def test_templates_recur_on_many_pages_of_a_host(spark):
    box = "<div><p>Call us today</p><p>Open 9-5</p></div>"  # nothing in its markup says that it is a template
    rows = [
        (i, f"https://a.example/{i}", f"<body>{box}<article><h1>T{i}</h1><p>Same words.</p><p>Text {i}</p></article></body>", "x")
        for i in range(12)
    ]
    rows += [(100, "https://b.example/", f"<body>{box}<article><p>Once</p></article></body>", "x")]
    rows += [(200 + i, f"https://c.example/{i}", f"<body>{box}<p>A copy</p></body>", "x") for i in range(20)]
    rows += [(300, None, None, None), (0, *rows[0][1:])]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = extract_text(pages).collect()
    assert len(found) == len(rows)
    text = {r.page_id: r.text for r in found}
    assert text[3] == "T3\nSame words.\nText 3"
    assert text[100] == "Call us today\nOpen 9-5\nOnce"
    assert text[205] == "Call us today\nOpen 9-5\nA copy"  # twenty copies are one page
    assert text[300] == "" and all(r.n_chars == len(r.text) for r in found)
    assert extract_text(pages.limit(0)).count() == 0


def test_templates_of_a_section_of_a_large_host(spark):
    box = "<div><p>Call us today</p></div>"
    rows = [(i, f"https://a.example/{i}", f"<body>{box if i < 12 else ''}<p>Text {i}</p></body>") for i in range(1500)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {i: f"Text {i}" for i in range(1500)}
