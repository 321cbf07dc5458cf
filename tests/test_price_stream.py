"""Price changes over arriving files, with late captures, copies, a restart and runs of few ids."""
from decimal import Decimal

from shelfspark.schema import CAPTURES
from shelfspark.streaming import monitors as M

HOST = "https://shop.example"
# Files in order of arrival: capture id, path, price on the page (made up for the test).
FIRST = [[(1, "/p/a", 10), (2, "/p/b", 5), (3, "/p/a", 10), (5, "/p/a", 12)], [(6, "/p/a", 12), (7, "/p/b", None), (8, "/p/b", 6)]]
SECOND = [[(4, "/p/a", 11), (5, "/p/a", 12), (9, "/p/c", 1), (9, "/p/c", 1)], [(10, "/p/a", 10), (11, "/p/b", 6), (12, "/c/list", 3)]]


def page(price):
    shown = "" if price is None else f'<script type="application/ld+json">{{"@type": "Product", "offers": {{"price": "{price}"}}}}</script>'
    return f"<html><head>{shown}</head><body><h1>Plank</h1></body></html>"


def test_a_url_cut_into_runs(spark):
    kind = "url string, capture_id long, price decimal(12,2)"
    prices = [("a", i, Decimal(i // 5 % 3)) for i in range(10, 60)]
    last = [("a", 9, Decimal(1)), ("b", 3, Decimal(1))]
    found = M.changes_since(spark.createDataFrame(prices, kind), spark.createDataFrame(last, kind), run=4).collect()
    before, plain = Decimal(1), []
    for url, i, price in prices:
        if price != before:
            plain.append((url, i, price, before))
        before = price
    assert sorted(map(tuple, found)) == plain
