"""Link resolution, listing stubs and page kinds on made-up pages."""

from pyspark.sql import functions as F

from shelfspark.functions.urls import is_product_url, resolve
from shelfspark.operators import links as L

PAGE = "https://www.toolyard.example/c/tools/cat12?page=2#top"


def test_resolve_relative_reference_forms(spark):
    cases = [
        ("https://other.example/x", "https://other.example/x"),
        ("//img.example/a.jpg", "https://img.example/a.jpg"),
        ("/p/a/1", "https://www.toolyard.example/p/a/1"),
        ("?page=3", "https://www.toolyard.example/c/tools/cat12?page=3"),
        ("#reviews", "https://www.toolyard.example/c/tools/cat12?page=2#reviews"),
        ("sub/cat13", "https://www.toolyard.example/c/tools/sub/cat13"),
        ("../offers/cat1", "https://www.toolyard.example/c/offers/cat1"),
        ("  /p/b/2  ", "https://www.toolyard.example/p/b/2"),
        ("mailto:a@b.example", "mailto:a@b.example"),
        ("", None),
        ("   ", None),
        ("JavaScript:void(0)", None),
        (None, None),
    ]
    df = spark.createDataFrame([(PAGE, h, e) for h, e in cases], "base string, href string, expected string")
    for r in df.select("href", "expected", resolve(F.col("base"), F.col("href")).alias("got")).collect():
        assert r.got == r.expected, r.href


def test_product_url_test_uses_the_path(spark):
    df = spark.createDataFrame([("https://s.example/p/a",), ("https://s.example/c/p/",), ("https://s.example/x?u=/p/",)], "u string")
    assert [r.t for r in df.select(is_product_url(F.col("u")).alias("t")).collect()] == [True, False, False]


def test_cards_fallback_and_kinds(pages):
    base = "https://www.toolyard.example/c/tools/cat12"
    cards = (
        '<div id="product-card-12345678901" class="product-card"><a data-qaid="product_description" '
        'href="/p/bolt/123ab"> Bolt </a></div>'
        '<div id="product-card-XY1" class="product-card"><a data-qaid="product_description" href="/c/x/cat9">Cat</a></div>'
        '<li class="product-listing"><h3><a href="/p/nut/77">Nut</a></h3></li>'
    )
    bare = '<a data-qaid="product_description" href="/p/washer/55"></a><a class="product-link" href="/c/a/cat3">x</a>'
    branch = '<div class="category-grid"><a href="/c/tools/cat12/b">self</a><a href="/c/tools/cat13">13</a><a href="/p/a/1">p</a><a href="/c/tools/cat13">again</a></div>'
    parsed = pages([(base, cards), (base + "?page=2", bare), (base + "/b", branch), (base + "/e", "<p>nothing</p>")])
    got = {(r.listing_url, r.pos): (r.url, r.name, r.sku) for r in L.listing_cards(parsed).collect()}
    assert got == {
        (base, 0): ("https://www.toolyard.example/p/bolt/123ab", "Bolt", "123ab"),
        (base, 2): ("https://www.toolyard.example/p/nut/77", "Nut", "77"),
    }
    fb = [(r.pos, r.name, r.sku) for r in L.listing_link_fallback(parsed).collect()]
    assert fb == [(0, "Product", "55")]
    edges = {(r.src, r.dst, r.pos) for r in L.category_links(parsed).collect()}
    assert edges == {(base + "/b", "https://www.toolyard.example/c/tools/cat13", 1)}
    kinds = {r.url: r.kind for r in L.classify_pages(parsed).collect()}
    assert kinds == {base: "listing", base + "?page=2": "listing", base + "/b": "branch", base + "/e": "dead_end"}


def test_saved_html_files_scan(spark, tmp_path):
    from shelfspark.sources.captures import scan_html_files

    root = tmp_path / "saved"
    (root / "p" / "bolt").mkdir(parents=True)
    (root / "p" / "bolt" / "123ab.html").write_text("<title>Bolt £1</title>", encoding="utf-8")
    got = scan_html_files(spark, str(root), "https://www.toolyard.example").collect()
    assert [(r.url, r.html) for r in got] == [("https://www.toolyard.example/p/bolt/123ab.html", "<title>Bolt £1</title>")]
