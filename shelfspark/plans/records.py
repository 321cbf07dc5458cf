"""Typed product records from parsed product pages.

All rules (precedence, JSON-LD overlay, unit conversion, the specification
pivot and the volume rules) are column expressions over one parsed page, so
this is a single map stage: no shuffle, whatever the number of pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.urls import url_parts
from shelfspark.operators import fields as FL
from shelfspark.operators import jsonld as J
from shelfspark.operators import specs as SP
from shelfspark.schema import CATALOG_COLUMNS

# Slots of a page that product records come from; the others serve the crawl.
RECORD_SLOTS = (
    "heading", "og_title", "sku_text", "sku_meta", "brand_alt", "price_text", "jsonld", "images", "spec_rows",
    "quantity", "descriptions", "bullets",
)


def page_details(pages: DataFrame) -> DataFrame:
    """Intermediate per-page columns shared by the record and its reports.

    `pages` has url and slots (plus any pass-through columns). Adds: name,
    page_sku, page_brand, page_price, quantity, images_page, jl (JSON-LD
    overlay values), specs, rows (classified and converted), dims, attrs.
    """
    s = F.col("slots")
    staged = pages.withColumns(
        {
            "jl_products": J.page_products(s["jsonld"]),
            "specs": SP.page_spec_rows(s["spec_rows"]),
            "url_parts": url_parts(F.col("url")),
        }
    )
    staged = staged.withColumns(
        {
            "jl": J.overlay_values(F.col("jl_products")),
            "rows": SP.with_measures(SP.classified_rows(F.col("specs"))),
        }
    )
    return staged.withColumns(
        {
            "name": FL.product_name(s),
            "page_sku": FL.product_sku(F.col("url"), s),
            "page_brand": FL.product_brand(s),
            "page_price": FL.product_price(s),
            "quantity": FL.product_quantity(s),
            "images_page": FL.product_images(F.col("url"), s, F.col("url_parts")),
            "dims": SP.pivot_dimensions(F.col("rows")),
            "attrs": SP.pivot_attributes(F.col("rows")),
            "parts": FL.description_parts(s, F.col("jl.description")),
            "bullets": FL.page_bullets(s),
        }
    )


def records_from_details(
    details: DataFrame,
    supplier: str = FL.DEFAULT_SUPPLIER,
    region: str = FL.DEFAULT_REGION,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    sup, reg = FL.product_defaults(F.col("store_region"), supplier, region)
    estimated = SP.bulk_estimate(F.col("name"), F.col("specs"), F.col("attrs.volume_m3"))
    calculated = SP.calculated_volume(
        F.col("dims.length_m"), F.col("dims.width_m"), F.col("dims.thickness_m")
    )
    out = details.withColumns({"est_volume": estimated, "calc_volume": calculated})
    volume_source = (
        F.when(F.col("attrs.volume_m3").isNotNull(), F.lit("stated"))
        .when(F.col("est_volume").isNotNull(), F.lit("estimated"))
        .when(F.col("calc_volume").isNotNull(), F.lit("calculated"))
    )
    cols = {
        "url": F.col("url"),
        "name": F.col("name"),
        "sku": F.coalesce(F.col("jl.sku"), F.col("page_sku")),
        "supplier": sup,
        "price": F.coalesce(F.col("jl.price"), F.col("page_price")),
        "images": F.coalesce(F.col("images_page"), F.col("jl.images")),
        "region": reg,
        "brand": F.coalesce(F.col("jl.brand"), F.col("page_brand")),
        "quantity": F.col("quantity"),
        "pieces_in_pack": F.col("attrs.pieces_in_pack"),
        "coverage_m2": F.col("attrs.coverage_m2"),
        "coverage_raw": F.col("attrs.coverage_raw"),
        "volume_m3": F.coalesce(F.col("attrs.volume_m3"), F.col("est_volume"), F.col("calc_volume")),
        "volume_source": volume_source,
        "length_m": F.col("dims.length_m"),
        "width_m": F.col("dims.width_m"),
        "thickness_m": F.col("dims.thickness_m"),
        "weight_raw": F.col("attrs.weight_raw"),
        "product_type": F.col("attrs.product_type"),
        "material": F.col("attrs.material"),
        "description": FL.description_with_bullets(F.col("parts"), F.col("bullets")),
    }
    return out.select(*keep, *[cols[c].alias(c) for c in CATALOG_COLUMNS])


def product_records(
    pages: DataFrame,
    supplier: str = FL.DEFAULT_SUPPLIER,
    region: str = FL.DEFAULT_REGION,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One typed catalogue row per parsed product page.

    `pages` is an extracted frame with url, store_region and slots; `keep`
    names pass-through columns (such as capture_id) placed first.
    """
    return records_from_details(page_details(pages), supplier, region, keep)
