"""Product fields read from a parsed page, as column expressions.

Every function takes the page url and its `slots` struct (see
`shelfspark.operators.extract`) and returns a column, so all fields of a
product are computed in one projection over the parsed pages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.text import blank_to_null, clean_text, last_path_segment, strip_ws
from shelfspark.functions.urls import resolve_stripped, url_parts
from shelfspark.schema import PRICE

DEFAULT_SUPPLIER = "Toolyard"
DEFAULT_REGION = "UK (Default)"


def product_name(slots: Column) -> Column:
    """Heading text cut before a bracketed suffix; og:title (uncut) without a heading."""
    h = clean_text(slots["heading"])
    cut = F.when(
        h.contains("(") & h.contains(")"), blank_to_null(strip_ws(F.substring_index(h, "(", 1)))
    ).otherwise(h)
    og = blank_to_null(strip_ws(slots["og_title"]))
    return F.when(h.isNotNull(), cut).otherwise(og)


def product_sku(url: Column, slots: Column) -> Column:
    """SKU element without brackets, else the SKU meta tag, else the url's last segment."""
    element = blank_to_null(strip_ws(F.translate(clean_text(slots["sku_text"]), "()", "")))
    meta = blank_to_null(strip_ws(slots["sku_meta"]))
    return F.coalesce(element, meta, last_path_segment(url))


def product_brand(slots: Column) -> Column:
    """alt text of the brand logo, trimmed of Unicode white space."""
    return blank_to_null(strip_ws(slots["brand_alt"]))


def price_from_text(text: Column) -> Column:
    """Digits and dots of a price text as decimal(12,2); null if unreadable or zero."""
    digits = F.regexp_replace(clean_text(text), r"[^0-9.]", "")
    value = digits.try_cast(PRICE)
    return F.when(value != 0, value)


def product_price(slots: Column) -> Column:
    return price_from_text(slots["price_text"])


def product_quantity(slots: Column) -> Column:
    """value of the order-quantity input as an int; null unless a whole number."""
    v = strip_ws(slots["quantity"])
    return F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("int"))


def product_images(url: Column, slots: Column, parts: Column | None = None) -> Column:
    """Gallery image urls: resolved, query cut, size suffixes removed, deduplicated.

    `parts` may pass url_parts(url) computed once for the page.
    """
    p = parts if parts is not None else url_parts(url)
    picked = F.transform(
        slots["images"],
        lambda img: strip_ws(F.when(strip_ws(img["src"]) != "", img["src"]).otherwise(img["data_src"])),
    )

    def clean(h):
        usable = (h != "") & ~F.lower(h).startswith("javascript:")
        u = F.substring_index(F.when(usable, resolve_stripped(p, h)), "?", 1)
        u = F.regexp_replace(u, r",+$", "")
        return F.regexp_replace(u, "_small|_medium|_thumbnail", "")

    cleaned = F.filter(
        F.transform(picked, clean),
        lambda u: u.isNotNull() & (u != "") & ~F.lower(u).contains("placeholder"),
    )
    distinct = F.array_distinct(cleaned)
    return F.when(F.size(distinct) > 0, distinct)


def product_defaults(
    store_region: Column, supplier: str = DEFAULT_SUPPLIER, region: str = DEFAULT_REGION
) -> tuple[Column, Column]:
    """(supplier, region): the supplier parameter and the capture's store region."""
    r = blank_to_null(strip_ws(store_region))
    return F.lit(supplier), F.coalesce(r, F.lit(region))


def _dup(a: Column, b: Column) -> Column:
    """Either text contains the other's first 50 characters."""
    return a.contains(F.substring(b, 1, 50)) | b.contains(F.substring(a, 1, 50))


def description_parts(slots: Column, jsonld_description: Column) -> Column:
    """JSON-LD description, then the first long, non-duplicate page block."""
    jd = blank_to_null(strip_ws(jsonld_description))
    cands = F.transform(slots["descriptions"], clean_text)
    chosen = F.get(
        F.filter(
            cands,
            lambda c: c.isNotNull()
            & (F.length(c) > 30)
            & ~F.coalesce(_dup(c, jd), F.lit(False)),
        ),
        0,
    )
    return F.array_compact(F.array(jd, chosen))


def description_text(parts: Column) -> Column:
    return F.when(F.size(parts) > 0, F.array_join(parts, "\n\n"))


def page_bullets(slots: Column) -> Column:
    """Bullet texts sharing the first bullet's parent, cleaned, empties dropped."""
    b = slots["bullets"]
    first_parent = F.get(b, 0)["parent"]
    same = F.filter(b, lambda x: x["parent"] == first_parent)
    return F.filter(F.transform(same, lambda x: clean_text(x["text"])), lambda t: t.isNotNull())


def description_with_bullets(parts: Column, bullets: Column) -> Column:
    """Parts plus a 'Key Features:' block unless a part already holds the bullets."""
    head = F.substring(F.get(bullets, 0), 1, 30)
    present = F.exists(parts, lambda p: p.contains(head))
    block = F.concat(
        F.lit("Key Features:"),
        F.array_join(F.transform(bullets, lambda t: F.concat(F.lit("\n• "), t)), ""),
    )
    all_parts = F.when((F.size(bullets) > 0) & ~present, F.concat(parts, F.array(block))).otherwise(parts)
    return description_text(all_parts)
