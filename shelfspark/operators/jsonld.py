"""JSON-LD product data, read with Spark's variant type (JVM side).

Each `application/ld+json` script must be one JSON value as a whole; invalid
JSON gives null and is skipped. A top-level array yields its elements, any
other value is one item. Only objects whose '@type' is exactly the string
'Product' count; '@graph' wrappers are not read. Duplicate keys are allowed
and the last one counts (see `shelfspark.session.REQUIRED_CONF`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.text import strip_ws

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _let(value: Column, use) -> Column:
    """`use` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def strict_json(body: Column) -> Column:
    """A JSON text as a variant, null unless the whole text is one JSON value.

    The parser stops after the first value, so text after it goes unnoticed.
    Inside brackets it must be part of the array, and as a member of an object
    it cannot be a second value.
    """
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    member = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return _let(listed, lambda found: F.when((F.size(found) == 1) & member.isNotNull(), F.get(found, F.lit(0))))


def items(body: Column) -> Column:
    """array<variant> of the items of one script body (empty when invalid)."""
    return _let(strict_json(body), _items)


def _items(v: Column) -> Column:
    return (
        F.when(v.isNull(), F.array().cast("array<variant>"))
        .when(_kind(v).startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
        .otherwise(F.array(v))
    )


def is_product(item: Column) -> Column:
    t = F.try_variant_get(item, "$", "variant")
    typ = F.try_variant_get(t, '$["@type"]', "variant")
    return F.coalesce(
        (_kind(typ) == "STRING") & (F.try_variant_get(typ, "$", "string") == "Product"),
        F.lit(False),
    )


def _string(v: Column) -> Column:
    return F.when(_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def product_fields(item: Column) -> Column:
    """struct(sku, brand, description, images, price) of one product object."""
    sku = F.try_variant_get(item, "$.sku", "variant")
    brand = F.try_variant_get(item, "$.brand", "variant")
    desc = F.try_variant_get(item, "$.description", "variant")
    image = F.try_variant_get(item, "$.image", "variant")
    offers = F.try_variant_get(item, "$.offers", "variant")
    offer = F.when(_kind(offers).startswith("ARRAY"), F.try_variant_get(offers, "$[0]", "variant")).otherwise(
        offers
    )
    price = F.try_variant_get(offer, "$.price", "variant")
    image_list = F.try_variant_get(image, "$", "array<variant>")
    images = (
        F.when(_kind(image) == "STRING", F.array(F.try_variant_get(image, "$", "string")))
        .when(
            _kind(image).startswith("ARRAY")
            & F.forall(image_list, lambda x: _kind(x) == "STRING"),
            F.transform(image_list, lambda x: F.try_variant_get(x, "$", "string")),
        )
    )
    return F.struct(
        F.when(_kind(sku) == "STRING", F.try_variant_get(sku, "$", "string"))
        .when(_kind(sku).rlike(_NUMERIC), F.to_json(sku))
        .alias("sku"),
        F.when(_kind(brand) == "STRING", F.try_variant_get(brand, "$", "string"))
        .when(_kind(brand).startswith("OBJECT"), _string(F.try_variant_get(brand, "$.name", "variant")))
        .alias("brand"),
        _string(desc).alias("description"),
        images.alias("images"),
        F.when(
            (_kind(price) == "STRING") | _kind(price).rlike(_NUMERIC),
            F.try_variant_get(price, "$", "decimal(12,2)"),
        ).alias("price"),
    )


def page_products(jsonld: Column) -> Column:
    """array<struct> of product fields over all scripts of a page, in order."""
    all_items = F.flatten(F.transform(jsonld, items))
    return F.transform(F.filter(all_items, is_product), product_fields)


def _last_set(values: Column) -> Column:
    kept = F.filter(values, lambda x: x.isNotNull())
    return F.get(kept, F.size(kept) - 1)


def _nonblank(s: Column) -> Column:
    return F.when(strip_ws(s) != "", s)


def overlay_values(products: Column) -> Column:
    """Last non-null value per field across a page's product objects.

    Blank strings count as null, so an unusable later value never erases a
    good earlier one.
    """
    return F.struct(
        _last_set(F.transform(products, lambda p: _nonblank(p["sku"]))).alias("sku"),
        _last_set(F.transform(products, lambda p: _nonblank(p["brand"]))).alias("brand"),
        _last_set(F.transform(products, lambda p: p["price"])).alias("price"),
        _last_set(F.transform(products, lambda p: _nonblank(p["description"]))).alias("description"),
        _last_set(F.transform(products, lambda p: F.when(F.size(p["images"]) > 0, p["images"]))).alias(
            "images"
        ),
    )


def jsonld_products(pages: DataFrame) -> DataFrame:
    """One row per product object found in a page's JSON-LD scripts.

    `pages` is an extracted frame (url, slots). Columns: url, script_pos,
    item_pos, sku, brand, description, images, price.
    """
    scripts = pages.select("url", F.posexplode(F.col("slots.jsonld")).alias("script_pos", "body"))
    objs = scripts.select(
        "url", "script_pos", F.posexplode(items(F.col("body"))).alias("item_pos", "item")
    ).filter(is_product(F.col("item")))
    return objs.select(
        "url",
        F.col("script_pos").cast("int"),
        F.col("item_pos").cast("int"),
        product_fields(F.col("item")).alias("f"),
    ).select("url", "script_pos", "item_pos", "f.*")


def script_validity(jsonld: Column) -> Column:
    """struct(n_scripts, n_invalid) of a page's JSON-LD scripts."""
    return F.struct(
        F.size(jsonld).alias("n_scripts"),
        F.size(F.filter(jsonld, lambda b: strict_json(b).isNull())).alias("n_invalid"),
    )
