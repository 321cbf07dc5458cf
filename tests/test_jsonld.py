"""JSON-LD shapes and measure parsing on arbitrary text (inputs invented for the test)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfspark.functions.measures import measure_unit, normalize
from shelfspark.operators.jsonld import jsonld_products

URL = "https://www.toolyard.example/p/x/1"


def _page(*scripts):
    return "".join(f'<script type="application/ld+json">{s}</script>' for s in scripts)


def test_shapes(pages):
    html = _page(
        '{"@graph":[{"@type":"Product","sku":"G"}]}',
        '{"@type":"Offer","price":"1"}',
        "[1, {\"@type\":\"Product\",\"sku\":\"L\",\"image\":[\"a\",\"b\"],\"offers\":[]}]",
        '{"@type":["Product"],"sku":"T"}',
        "not json",
        '{"@type":"Product","brand":{"@type":"Brand"},"description":"x &amp; y","image":"one.jpg","offers":{"price":12.345}}',
    )
    got = {(r.script_pos, r.item_pos): r for r in jsonld_products(pages([(URL, html)])).collect()}
    assert set(got) == {(2, 1), (5, 0)}
    a, b = got[(2, 1)], got[(5, 0)]
    assert (a.sku, a.images, a.price) == ("L", ["a", "b"], None)
    assert (b.brand, b.description, b.images, str(b.price)) == (None, "x &amp; y", ["one.jpg"], "12.35")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=20), min_size=1, max_size=60))
def test_measures_never_fail(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(
        normalize(F.col("v"), "length").alias("a"),
        normalize(F.col("v"), "volume").alias("b"),
        normalize(F.col("v"), "area").alias("c"),
        measure_unit(F.col("v")).alias("u"),
    ).collect()
    assert len(out) == len(values)
