"""Product field rules on small made-up pages (all markup invented for the test)."""

import pytest

from shelfspark.plans.records import product_records

SHOP = "https://www.toolyard.example"


def page(heading=None, og=None, sku_el=None, brand=None, price=None, jsonld=(), specs=(), images=(),
         desc=(), bullets=(), qty=None):
    parts = ["<html><head><title>T | Shop</title>"]
    if og:
        parts.append(f'<meta property="og:title" content="{og}">')
    for j in jsonld:
        parts.append(f'<script type="application/ld+json">{j}</script>')
    parts.append("</head><body>")
    if heading:
        parts.append(f'<h1 data-qaid="pdp-product-name">{heading}</h1>')
    if sku_el:
        parts.append(f'<span data-qaid="pdp-product-id">{sku_el}</span>')
    if brand is not None:
        parts.append(f'<img data-qaid="pdp-brand-logo" alt="{brand}">')
    if price:
        parts.append(f'<div data-qaid="pdp-price"><span>{price}</span></div>')
    if images:
        parts.append('<div data-qaid="product-images_thumbnails">')
        parts.extend(f'<img src="{s}">' for s in images)
        parts.append("</div>")
    if qty is not None:
        parts.append(f'<input id="qty" value="{qty}">')
    for d in desc:
        parts.append(f'<p data-qaid="pdp-product-overview">{d}</p>')
    if bullets:
        parts.append('<ul data-qaid="pdp-product-bullets">' + "".join(f"<li>{b}</li>" for b in bullets) + "</ul>")
    if specs:
        parts.append("<table>" + "".join(f"<tr><td>{k}</td><td>{v}</td></tr>" for k, v in specs) + "</table>")
    parts.append("</body></html>")
    return "".join(parts)


def one(pages, html, url=f"{SHOP}/p/thing/123ab", region=None):
    rows = product_records(pages([(url, html)], region)).collect()
    assert len(rows) == 1
    return rows[0]


def test_name_cut_and_og_fallback(pages):
    r = one(pages, page(heading="Wood Screws (Zinc) 200 Pack (123AB)"))
    assert r.name == "Wood Screws"
    r = one(pages, page(og="Only OG (X1)"))
    assert r.name == "Only OG (X1)"


def test_sku_precedence(pages):
    assert one(pages, page(sku_el="(ab12)")).sku == "ab12"
    assert one(pages, page()).sku == "123ab"
    js = '{"@type":"Product","sku":461}'
    assert one(pages, page(sku_el="(ab12)", jsonld=[js])).sku == "461"


def test_price_text_and_jsonld_precedence(pages):
    assert str(one(pages, page(price="£1,299.99")).price) == "1299.99"
    assert one(pages, page(price="£0.00")).price is None
    no_price = '{"@type":"Product","offers":{"@type":"Offer"}}'
    assert str(one(pages, page(price="£10.00", jsonld=[no_price])).price) == "10.00"
    offer_list = '[{"@type":"WebPage"},{"@type":"Product","brand":"TextBrand","offers":[{"price":"7.485"},{"price":"9"}]}]'
    r = one(pages, page(price="£10.00", brand="LogoBrand", jsonld=[offer_list, "{bad json"]))
    assert str(r.price) == "7.49"
    assert r.brand == "TextBrand"


def test_duplicate_keys_last_wins(pages):
    js = '{"@type":"Product","sku":"A","sku":"B","brand":{"name":"Obj"}}'
    r = one(pages, page(jsonld=[js]))
    assert (r.sku, r.brand) == ("B", "Obj")


def test_images_cleaned(pages):
    imgs = ["/i/a_small.jpg?w=1", "/i/a_medium.jpg", "/i/Placeholder.png", "//img.example/b.jpg,"]
    r = one(pages, page(images=imgs))
    assert r.images == [f"{SHOP}/i/a.jpg", "https://img.example/b.jpg"]


def test_dimensions_metric_row_wins(pages):
    specs = [("Length", '12"'), ("Length (Metric)", "305mm"), ("Length", "9 m"), ("Width", "1 m"),
             ("Product Thickness", "3.5 mm"), ("Height", "2 m"), ("Shipping Weight", "3kg"),
             ("Coverage Depth", "4 m")]
    r = one(pages, page(specs=specs))
    assert r.length_m == pytest.approx(0.305)
    assert r.width_m == pytest.approx(1.0)
    assert r.thickness_m == pytest.approx(0.0035)
    assert r.weight_raw is None and r.coverage_raw is None
    assert r.volume_m3 == pytest.approx(0.0010675, abs=1e-6) and r.volume_source == "calculated"


def test_calculated_volume_vector(pages):
    specs = [("Length", "10 m"), ("Width", "1 m"), ("Product Thickness", "3.5 mm")]
    r = one(pages, page(specs=specs))
    assert (r.volume_m3, r.volume_source) == (0.035, "calculated")


def test_bulk_estimate_and_non_bulk(pages):
    r = one(pages, page(heading="Sharp Sand", specs=[("Volume", "850kg")]))
    assert (r.weight_raw, r.volume_m3, r.volume_source) == ("850kg", 0.51, "estimated")
    r = one(pages, page(heading="Tile Grout", specs=[("Volume", "5kg")]))
    assert (r.weight_raw, r.volume_m3, r.volume_source) == ("5kg", None, None)


def test_stated_volume_and_rates(pages):
    r = one(pages, page(specs=[("Volume", "5L"), ("Coverage", "2m² per litre"), ("Pieces in Pack", "10")]))
    assert (r.volume_m3, r.volume_source) == (0.005, "stated")
    assert (r.coverage_m2, r.coverage_raw, r.pieces_in_pack) == (None, "2m² per litre", "10")


def test_description_parts_and_bullets(pages):
    text = "A long description of the thing that is over thirty characters."
    js = '{"@type":"Product","description":"JSON text that is long enough to count here."}'
    r = one(pages, page(jsonld=[js], desc=[text], bullets=["First bullet point", " ", "Second"]))
    assert r.description == (
        "JSON text that is long enough to count here.\n\n" + text + "\n\nKey Features:\n• First bullet point\n• Second"
    )
    r = one(pages, page(desc=["short"]))
    assert r.description is None


def test_defaults_and_quantity(pages):
    r = one(pages, page(qty=" 3 "), region=None)
    assert (r.supplier, r.region, r.quantity) == ("Toolyard", "UK (Default)", 3)
    r = one(pages, page(qty="1.5"), region="  Store SE14 ")
    assert (r.region, r.quantity) == ("Store SE14", None)
