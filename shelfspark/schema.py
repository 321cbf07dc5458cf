"""Declared schemas of the inputs and of the typed catalogue."""

from __future__ import annotations

from pyspark.sql import types as T

CAPTURES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("store_region", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

SEEDS = T.StructType(
    [T.StructField("seed_pos", T.LongType()), T.StructField("url", T.StringType())]
)

PRICE = T.DecimalType(12, 2)

# The product database table, all text except id and price, in column order.
LEGACY_COLUMNS = [
    "id", "url", "name", "sku", "brand", "price", "region", "supplier",
    "select_task", "all_images", "material_unit",
]
ADDED_COLUMNS = [
    "description", "quantity", "pieces_in_pack", "coverage_m2", "volume_m3",
    "product_length_m", "product_width", "product_thickness", "product_weight_kg",
    "product_type", "material",
]
DB_COLUMNS = LEGACY_COLUMNS + ADDED_COLUMNS


def _db_type(name: str) -> T.DataType:
    if name == "id":
        return T.LongType()
    if name == "price":
        return PRICE
    return T.StringType()


STORED = T.StructType([T.StructField(c, _db_type(c)) for c in DB_COLUMNS])
LEGACY = T.StructType([T.StructField(c, _db_type(c)) for c in LEGACY_COLUMNS])

# The typed catalogue: one row per product url.
CATALOG = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("price", PRICE),
        T.StructField("images", T.ArrayType(T.StringType())),
        T.StructField("region", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("pieces_in_pack", T.StringType()),
        T.StructField("coverage_m2", T.DoubleType()),
        T.StructField("coverage_raw", T.StringType()),
        T.StructField("volume_m3", T.DoubleType()),
        T.StructField("volume_source", T.StringType()),
        T.StructField("length_m", T.DoubleType()),
        T.StructField("width_m", T.DoubleType()),
        T.StructField("thickness_m", T.DoubleType()),
        T.StructField("weight_raw", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("material", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

LISTING_COLUMNS = ["url", "name", "sku", "listing_url", "head_url", "path", "page_no", "pos"]
