"""Jobs take only the parts of a page that they use, and find the same as with all parts. All pages are made up."""

from datetime import datetime

import pytest

from shelfspark import schema as S
from shelfspark.operators import captures
from shelfspark.operators.extract import extract_elements
from shelfspark.plans import history, jobs, shop, upkeep

HOST = "https://shop.example"
HEAD = '<title>Shop</title><a href="/">Home</a><div class="category-nav"><a href="/c/cat2">More</a></div>'
SIZES = "".join(f"<tr><td>{k}</td><td>{v}</td></tr>" for k, v in (("Length", "2m"), ("Width", "100mm"), ("Product Thickness", "20mm"), ("Product Type", "Board")))
LISTING = '<div id="product-card-{0}"><h3><a href="/p/item/{0}">Item {0}</a></h3></div>'
DATA = '<script type="application/ld+json">{{"@type": "Product", "sku": "{}", "brand": "Oak", "offers": {{"price": "{}"}}}}</script>'


def product(n, price, more=""):
    return (
        f'{HEAD}<h1 itemprop="name">Board {n}</h1><span itemprop="price">£{price}</span><img class="brand-logo" alt="Elm">'
        f'<ul data-qaid="pdp-product-bullets"><li>Planed</li></ul><input id="qty" value="1"><table>{SIZES}</table>{more}'
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pages = [
        ("/c/cat1", 1, "A", HEAD + "".join(map(LISTING.format, (1, 2, 3)))),
        ("/c/cat1", 30, "A", HEAD + "".join(map(LISTING.format, (1, 2)))),
        ("/c/cat2", 1, "A", HEAD + '<a class="product-link" href="/p/item/4">Item 4</a>'),
        ("/p/item/1", 2, "A", product(1, 10, '<span data-qaid="pdp-product-id">77</span>')),
        ("/p/item/1", 3, "B", product(1, 11, '<span data-qaid="pdp-product-id">77</span>')),
        ("/p/item/1", 30, "A", product(1, 12, '<span data-qaid="pdp-product-id">77</span>')),
        ("/p/item/2", 2, "A", product(2, 20, DATA.format(77, 21))),
        ("/p/item/3", 2, "A", product(3, 30, '<meta itemprop="sku" content="78">')),
        ("/p/item/4", 1, "A", "<title>Access Denied</title>" + product(4, 39)),
        ("/p/item/4", 2, "A", product("sand 25kg", 40, "<table><tr><td>Weight</td><td>25kg</td></tr></table>")),
    ]
    rows = [(i, HOST + url, datetime(2026, 9, 1 + hour // 24, hour % 24), region, 200, html) for i, (url, hour, region, html) in enumerate(pages)]
    at = tmp_path_factory.mktemp("parts")
    for name, table, schema in (
        ("page_captures", rows, S.CAPTURES), ("crawl_seeds", [(0, f"{HOST}/c/cat1"), (1, f"{HOST}/c/cat2")], S.SEEDS), ("stored_products", [], S.STORED),
    ):
        spark.createDataFrame(table, schema).write.parquet(f"{at}/{name}.parquet")
    return str(at)


@pytest.mark.parametrize("job", [
    jobs.build_catalog, upkeep.postgres_load, jobs.resolve_links, jobs.duplicate_skus, jobs.calculate_volume,
    jobs.completeness_by_category, jobs.category_links, jobs.jsonld_products, history.price_index, history.range_history,
    jobs.region_price_spread, jobs.listing_link_fallback, jobs.jsonld_overlay, upkeep.recrawl_plan, jobs.classify_pages,
    jobs.listing_cards,
], ids=lambda job: job.__name__)
def test_parts_of_pages_that_a_job_reads(spark, folder, monkeypatch, job):
    read = []

    def spy(pages, only=None):
        read.append(only)
        return extract_elements(pages, only=only)

    def rows():
        return sorted(job(spark, folder).collect(), key=str)

    for module in (shop, captures):
        monkeypatch.setattr(module, "extract_elements", spy)
    found = rows()
    assert found and read and None not in read
    for module in (shop, captures):
        monkeypatch.setattr(module, "extract_elements", lambda pages, only=None: extract_elements(pages))
    assert found == rows()
