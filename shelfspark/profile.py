"""Site profile: which page elements feed which extraction slot.

A profile is plain data, so a shop with different markup only needs a new
profile, not new code. Each slot is a tuple of selectors; within a slot the
alternatives form a union and matches are returned in document order (the
first match in the document wins, not the first alternative). Description
candidates are the exception: each one is its own slot, tried in order.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Sel:
    """A small structural selector.

    tag:        element name, or None for any element
    attrs:      (name, op, value) tests; op is '=' (equal), '*=' (substring)
                or 'has' (attribute present)
    inside:     an ancestor must match this selector
    has_child:  a direct child element must have this tag
    text_has:   the element's text must contain this substring
    """

    tag: str | None = None
    attrs: tuple[tuple[str, str, str], ...] = ()
    inside: "Sel | None" = None
    has_child: str | None = None
    text_has: str | None = None


def _div_class(part: str) -> Sel:
    return Sel("div", (("class", "*=", part),))


@dataclass(frozen=True)
class Profile:
    """Selectors for every slot read by the extraction step."""

    category_links: tuple[Sel, ...]
    next_page: tuple[Sel, ...]
    cards: tuple[Sel, ...]
    card_link: tuple[Sel, ...]
    bare_links: tuple[Sel, ...]
    title: tuple[Sel, ...]
    name: tuple[Sel, ...]
    name_fallback: tuple[Sel, ...]
    sku: tuple[Sel, ...]
    sku_fallback: tuple[Sel, ...]
    brand: tuple[Sel, ...]
    price: tuple[Sel, ...]
    jsonld: tuple[Sel, ...]
    images: tuple[Sel, ...]
    spec_rows: tuple[Sel, ...]
    quantity: tuple[Sel, ...]
    descriptions: tuple[tuple[Sel, ...], ...]
    bullets: tuple[Sel, ...]
    # cells of a specification row: first kind found wins (td, else dt/dd)
    spec_cells: tuple[tuple[str, ...], ...] = field(default=(("td",), ("dt", "dd")))
    # price shown on a product card (first match inside the card)
    card_price: tuple[Sel, ...] = field(default=(Sel("span", (("class", "*=", "price"),)),))


SHOP_PROFILE = Profile(
    category_links=(
        Sel("a", inside=Sel("div", (("data-qaid", "=", "image-grid-tile"),))),
        Sel("a", inside=_div_class("category")),
        Sel("a", inside=_div_class("range-list")),
        Sel("a", inside=_div_class("sl-visual-nav")),
        Sel("a", (("class", "*=", "sub-cat"),)),
        Sel("a", (("class", "*=", "dxKLYq"),)),
        Sel("a", has_child="h3"),
    ),
    next_page=(Sel("a", (("data-qaid", "=", "pagination-button-next"),)),),
    cards=(
        Sel("div", (("id", "*=", "product-card"),)),
        Sel("div", (("class", "*=", "product-card"),)),
        Sel("div", (("data-qaid", "=", "product-listing-item"),)),
        Sel("li", (("class", "*=", "product-listing"),)),
    ),
    card_link=(
        Sel("a", (("data-qaid", "=", "product_description"),)),
        Sel("a", inside=Sel("h3")),
        Sel("a", (("class", "*=", "product-title"),)),
    ),
    bare_links=(
        Sel("a", (("data-qaid", "=", "product_description"),)),
        Sel("a", (("class", "*=", "product-link"),)),
    ),
    title=(Sel("title"),),
    name=(
        Sel("h1", (("itemprop", "=", "name"),)),
        Sel("h1", (("class", "*=", "product-name"),)),
        Sel("h1", (("data-qaid", "=", "pdp-product-name"),)),
    ),
    name_fallback=(Sel("meta", (("property", "=", "og:title"),)),),
    sku=(
        Sel("span", (("data-qaid", "=", "pdp-product-id"),)),
        Sel("span", inside=Sel("h1"), text_has="("),
    ),
    sku_fallback=(Sel("meta", (("itemprop", "=", "sku"),)),),
    brand=(
        Sel("img", (("data-qaid", "=", "pdp-brand-logo"),)),
        Sel("img", (("class", "*=", "brand-logo"),)),
    ),
    price=(
        Sel("span", (("itemprop", "=", "price"),)),
        Sel("span", inside=Sel("div", (("data-qaid", "=", "pdp-price"),))),
    ),
    jsonld=(Sel("script", (("type", "=", "application/ld+json"),)),),
    images=(
        Sel("img", inside=Sel("div", (("data-qaid", "=", "product-images_thumbnails"),))),
        Sel("img", inside=_div_class("product-image")),
        Sel("img", inside=Sel("div", (("class", "=", "image-gallery"),))),
    ),
    spec_rows=(
        Sel("tr", inside=Sel("table")),
        Sel("div", (("class", "*=", "row"),), inside=_div_class("specification")),
        Sel("div", inside=Sel("dl", (("class", "*=", "specification"),))),
    ),
    quantity=(
        Sel("input", (("id", "=", "qty"),)),
        Sel("input", (("data-qaid", "=", "pdp-product-quantity"),)),
    ),
    descriptions=(
        (Sel("p", (("data-qaid", "=", "pdp-product-overview"),)),),
        (Sel(None, (("id", "=", "product_additional_details_container"),)),),
        (Sel(None, (("itemprop", "=", "description"),)),),
        (Sel("div", (("class", "*=", "product-description"),)),),
        (Sel("div", (("data-qaid", "=", "pdp-description"),)),),
    ),
    bullets=(
        Sel("li", inside=Sel("ul", (("data-qaid", "=", "pdp-product-bullets"),))),
        Sel("li", inside=Sel("ul", (("class", "*=", "_5QgGW8"),))),
    ),
)
