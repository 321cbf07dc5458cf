"""Links, listing stubs and page kinds, read from parsed pages.

Per-page results are built as arrays on the page's own row (resolution,
filtering and de-duplication included), so they need no shuffle; the
exploded views are thin `explode` projections of those arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.text import clean_text, last_path_segment
from shelfspark.functions.urls import resolve, url_parts, usable_href

# Slots of a page that its product stubs come from, and all those that a crawl reads.
STUB_SLOTS = ("cards", "bare_links")
SITE_SLOTS = ("title", "cat_links", "next_href", *STUB_SLOTS)


def resolve_links(pages: DataFrame) -> DataFrame:
    """Every anchor target as an absolute url: (src, pos, href, dst).

    pos counts all `a` elements with an href; empty and javascript targets
    are dropped after counting.
    """
    rows = pages.select(F.col("url").alias("src"), F.posexplode("slots.links").alias("pos", "href"))
    return rows.filter(usable_href(F.col("href"))).select(
        "src", F.col("pos").cast("int"), "href", resolve(F.col("src"), F.col("href")).alias("dst")
    )


def page_edges(url: Column, slots: Column, parts: Column | None = None) -> Column:
    """array<struct<dst, pos>>: distinct category targets of a page, least pos each.

    Targets must contain 'cat', must not contain '/p/' and must not be the
    page itself. De-duplication sorts the page's own array (by dst, then pos)
    and keeps the first of each run, so it is O(n log n) per page.
    """
    raw = F.transform(
        slots["cat_links"], lambda h, i: F.struct(resolve(url, h, parts).alias("dst"), i.alias("pos"))
    )
    kept = F.filter(
        raw,
        lambda e: e["dst"].isNotNull()
        & e["dst"].contains("cat")
        & ~e["dst"].contains("/p/")
        & (e["dst"] != url),
    )
    return F.array_sort(kept)


def first_of_runs(sorted_edges: Column) -> Column:
    return F.filter(
        sorted_edges,
        lambda e, i: (i == 0) | (F.get(sorted_edges, i - 1)["dst"] != e["dst"]),
    )


def with_edges(pages: DataFrame) -> DataFrame:
    """Add `edges` (see page_edges) to parsed pages."""
    staged = pages.withColumn("_parts", url_parts(F.col("url")))
    staged = staged.withColumn("_sorted_edges", page_edges(F.col("url"), F.col("slots"), F.col("_parts")))
    return staged.withColumn("edges", first_of_runs(F.col("_sorted_edges"))).drop("_sorted_edges", "_parts")


def category_links(pages: DataFrame) -> DataFrame:
    """Category graph edges: one row per distinct (src, dst) with least pos."""
    return with_edges(pages).select(
        F.col("url").alias("src"), F.explode("edges").alias("e")
    ).select("src", "e.dst", F.col("e.pos").cast("int").alias("pos"))


def _card_sku(card_id: Column, url: Column) -> Column:
    stripped = F.regexp_replace(card_id, "product-card-", "")
    return F.when(F.length(stripped).between(1, 10), stripped).otherwise(last_path_segment(url))


def page_cards(url: Column, slots: Column, parts: Column | None = None) -> Column:
    """array<struct<pos, url, name, sku>> of a page's product cards."""
    raw = F.transform(
        slots["cards"],
        lambda c, i: F.struct(
            i.alias("pos"),
            resolve(url, c["href"], parts).alias("url"),
            clean_text(c["text"]).alias("name"),
            c["card_id"].alias("card_id"),
        ),
    )
    kept = F.filter(raw, lambda c: F.coalesce(c["url"].contains("/p/"), F.lit(False)))
    return F.transform(
        kept,
        lambda c: F.struct(c["pos"], c["url"], c["name"], _card_sku(c["card_id"], c["url"]).alias("sku")),
    )


def page_bare_links(url: Column, slots: Column, parts: Column | None = None) -> Column:
    """array<struct<pos, url, name, sku>> of bare product links, only on pages without cards."""
    raw = F.transform(
        slots["bare_links"],
        lambda a, i: F.struct(
            i.alias("pos"),
            resolve(url, a["href"], parts).alias("url"),
            F.coalesce(clean_text(a["text"]), F.lit("Product")).alias("name"),
        ),
    )
    kept = F.filter(raw, lambda a: F.coalesce(a["url"].contains("/p/"), F.lit(False)))
    stubs = F.transform(kept, lambda a: F.struct(a["pos"], a["url"], a["name"], last_path_segment(a["url"]).alias("sku")))
    return F.when(F.size(slots["cards"]) == 0, stubs).otherwise(F.array().cast(stubs_type()))


def stubs_type() -> str:
    return "array<struct<pos:int,url:string,name:string,sku:string>>"


def with_stubs(pages: DataFrame) -> DataFrame:
    """Add `stubs`: card stubs, or bare-link stubs on pages with no card."""
    staged = pages.withColumn("_parts", url_parts(F.col("url")))
    u, s, p = F.col("url"), F.col("slots"), F.col("_parts")
    return staged.withColumn("stubs", F.concat(page_cards(u, s, p), page_bare_links(u, s, p))).drop("_parts")


def listing_cards(pages: DataFrame) -> DataFrame:
    return pages.select(
        F.col("url").alias("listing_url"), F.explode(page_cards(F.col("url"), F.col("slots"))).alias("s")
    ).select("listing_url", F.col("s.pos").cast("int").alias("pos"), "s.url", "s.name", "s.sku")


def listing_link_fallback(pages: DataFrame) -> DataFrame:
    return pages.select(
        F.col("url").alias("listing_url"), F.explode(page_bare_links(F.col("url"), F.col("slots"))).alias("s")
    ).select("listing_url", F.col("s.pos").cast("int").alias("pos"), "s.url", "s.name", "s.sku")


def page_kind(stubs: Column, edges: Column) -> Column:
    return (
        F.when(F.size(stubs) > 0, F.lit("listing"))
        .when(F.size(edges) > 0, F.lit("branch"))
        .otherwise(F.lit("dead_end"))
    )


def next_url(url: Column, slots: Column) -> Column:
    """Resolved target of a page's next-page link; null when absent or unusable."""
    return resolve(url, slots["next_href"])


def page_nodes(pages: DataFrame) -> DataFrame:
    """One row per parsed page: url, kind, edges, stubs and next_url.

    This is everything the walk, the pagination chains and the listing phase
    read from a page; it is small enough to materialise once per run.
    """
    staged = with_stubs(with_edges(pages))
    return staged.select(
        "url",
        page_kind(F.col("stubs"), F.col("edges")).alias("kind"),
        "edges",
        "stubs",
        next_url(F.col("url"), F.col("slots")).alias("next_url"),
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    return page_nodes(pages).select("url", "kind")


def union_listings(chains: DataFrame, walk: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every product sighting on the walked chains, duplicates kept.

    chains: (head_url, url, page_no); walk: (url, path); nodes: (url, stubs).
    A listing page shared by two chains gives its stubs once per head.
    """
    paths = walk.select(F.col("url").alias("head_url"), "path")
    stubs = nodes.select(F.col("url").alias("listing_url"), "stubs")
    rows = (
        chains.join(paths, "head_url")
        .join(stubs, F.col("url") == F.col("listing_url"))
        .select("head_url", "path", "page_no", "listing_url", F.explode("stubs").alias("s"))
    )
    return rows.select(
        "head_url", "path", "page_no", "listing_url",
        F.col("s.pos").cast("int").alias("pos"), "s.url", "s.name", "s.sku",
    )


def first_seen_products(sightings: DataFrame) -> DataFrame:
    """One row per product url: its first sighting in walk order.

    Order: the head's walk path (element-wise, shorter prefix first), then
    page_no, then pos. A partial `min` per url keeps a product listed in
    many categories from gathering all its sightings in one task.
    """
    order = F.struct("path", "page_no", "pos", "listing_url", "head_url", "name", "sku")
    first = sightings.groupBy("url").agg(F.min(order).alias("f"))
    return first.select("url", "f.name", "f.sku", "f.listing_url", "f.head_url", "f.path", "f.page_no", "f.pos")


def card_prices(pages: DataFrame) -> DataFrame:
    """Price text shown on each product card: (listing_url, pos, card_price).

    pos is the card's index among the page's cards, as in listing_cards.
    """
    from shelfspark.operators.fields import price_from_text

    cards = pages.select(F.col("url").alias("listing_url"), F.posexplode("slots.cards").alias("pos", "c"))
    return cards.select("listing_url", F.col("pos").cast("int").alias("pos"), price_from_text(F.col("c.price")).alias("card_price"))
