"""The per-page HTML reader on malformed markup."""

from shelfspark.operators.html_tree import build, first_title, read_slots
from shelfspark.profile import SHOP_PROFILE


def test_unclosed_paragraphs_close_at_next_block():
    tb = build("<footer><p>one<p>two</footer><div>x</div>")
    ps = tb.by_tag["p"]
    assert [p.text() for p in ps] == ["one", "two"]
    assert ps[1].parent.tag == "footer"


def test_closing_tag_inside_script_is_text():
    tb = build('<p>a<script>if(a<b){document.write("</p>")}</script>b</p>')
    (p,) = tb.by_tag["p"]
    assert p.text() == "ab"


def test_dt_dd_outside_dl_close_each_other():
    tb = build("<div class='spec-row'><dt>Length<dd>10 m</div>")
    dt, dd = tb.by_tag["dt"][0], tb.by_tag["dd"][0]
    assert dt.text() == "Length" and dd.text() == "10 m"
    assert dd.parent.tag == "div"


def test_entities_decoded_and_void_elements_not_parents():
    tb = build('<div><img src="a.jpg?w=1&amp;h=2"><span>&pound;1 &amp; 2</span></div>')
    img = tb.by_tag["img"][0]
    assert img.attrs["src"] == "a.jpg?w=1&h=2"
    assert tb.by_tag["span"][0].parent.tag == "div"
    assert tb.by_tag["span"][0].text() == "£1 & 2"


def test_first_title_stops_early_and_is_rcdata():
    html = "<html><head><title>Access <b>Denied</b></title><title>two</title></head>"
    assert first_title(html) == "Access <b>Denied</b>"
    assert first_title("<p>no title</p>") is None


def test_table_rows_th_is_not_a_cell():
    html = (
        "<table><tr><th>Spec</th><th>Value</th></tr>"
        "<tr><td>Length<td>10 m<tr><td>Width</td></tr></table>"
    )
    slots = read_slots(html, SHOP_PROFILE)
    assert slots["spec_rows"] == [[], ["Length", "10 m"], ["Width"]]


def test_card_link_and_category_slot():
    html = (
        '<div class="category-nav"><a href="/c/x/cat1">X</a><a href="">More</a></div>'
        '<a class="tile"><h3>T</h3></a>'
        '<div id="product-card-ABC" class="product-card"><h3 class="t"><a href="/p/a/abc">A</a></h3></div>'
    )
    slots = read_slots(html, SHOP_PROFILE)
    assert slots["cat_links"] == ["/c/x/cat1", "", None]
    assert slots["cards"] == [{"card_id": "product-card-ABC", "href": "/p/a/abc", "text": "A", "price": None}]


def test_bullets_carry_parent():
    html = '<ul data-qaid="pdp-product-bullets"><li>a<li>b</ul><ul class="x _5QgGW8"><li>c</ul>'
    slots = read_slots(html, SHOP_PROFILE)
    parents = [b["parent"] for b in slots["bullets"]]
    assert parents[0] == parents[1] != parents[2]
