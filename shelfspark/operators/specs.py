"""Specification rows: key rules, unit conversion and the per-product pivot.

All rows of a page travel in one array on the page's row, so "first row
wins" and "last row wins" are array operations on that row: no explode, no
shuffle and no dependence on row order across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.measures import convert_prepared, prepare
from shelfspark.functions.text import collapse_ws

# Ordered key rules: the first rule whose key test matches takes the row.
# (attribute, key contains any of, key equals any of, extra condition name)
KEY_RULES = [
    ("volume", ("volume",), (), "kg_is_weight"),
    ("pieces", ("pieces in pack",), (), None),
    ("length", ("length",), (), None),
    ("width", ("width",), (), None),
    ("thickness", ("thickness", "depth", "height"), (), "product_or_metric"),
    ("weight", ("weight",), (), "not_shipping_or_package"),
    ("product_type", ("product type",), ("type",), None),
    ("coverage", ("coverage",), (), None),
    ("material", ("material",), (), None),
]

DIMENSIONS = ("length", "width", "thickness")


def _key_test(key: Column, contains, equals) -> Column:
    test = F.lit(False)
    for c in contains:
        test = test | key.contains(c)
    for e in equals:
        test = test | (key == e)
    return test


def _condition(name: str | None, attribute: str, key: Column, value: Column) -> Column:
    if name is None:
        return F.lit(attribute)
    if name == "kg_is_weight":
        return F.when(F.lower(value).contains("kg"), F.lit("weight")).otherwise(F.lit("volume"))
    if name == "product_or_metric":
        return F.when(key.contains("product") | key.contains("(metric)"), F.lit(attribute))
    if name == "not_shipping_or_package":
        return F.when(~(key.contains("shipping") | key.contains("package")), F.lit(attribute))
    raise ValueError(name)


def classify_key(key: Column, value: Column) -> Column:
    """Attribute of a specification row; null when no rule takes it or it fails its rule."""
    expr = None
    for attribute, contains, equals, cond in KEY_RULES:
        test = _key_test(key, contains, equals)
        result = _condition(cond, attribute, key, value)
        expr = F.when(test, result) if expr is None else expr.when(test, result)
    return expr.otherwise(F.lit(None).cast("string"))


def page_spec_rows(spec_rows: Column) -> Column:
    """array<struct<pos, key, value>> of a page's kept specification rows.

    key is the lower-cased first cell, value the second, both with white
    space collapsed; rows with under two cells or a value that is empty or
    '-' are dropped, but still count for pos.
    """
    rows = F.transform(
        spec_rows,
        lambda cells, i: F.struct(
            i.alias("pos"),
            F.size(cells).alias("n"),
            F.lower(collapse_ws(F.get(cells, 0))).alias("key"),
            collapse_ws(F.get(cells, 1)).alias("value"),
        ),
    )
    kept = F.filter(rows, lambda r: (r["n"] >= 2) & (r["value"] != "") & (r["value"] != "-"))
    return F.transform(kept, lambda r: F.struct(r["pos"], r["key"], r["value"]))


def classified_rows(specs: Column) -> Column:
    """Add attribute and converted measure (metres, cubic or square metres)."""
    return F.transform(
        specs,
        lambda r: F.struct(
            r["pos"].alias("pos"),
            r["key"].alias("key"),
            r["value"].alias("value"),
            classify_key(r["key"], r["value"]).alias("attribute"),
        ),
    )


MEASURED = DIMENSIONS + ("volume", "coverage")


def with_measures(classified: Column) -> Column:
    """Add metres, cubic_metres and square_metres to classified rows.

    The value text is prepared once per measured row, then converted.
    """
    prepared = F.transform(
        classified,
        lambda r: F.struct(
            r["pos"].alias("pos"),
            r["key"].alias("key"),
            r["value"].alias("value"),
            r["attribute"].alias("attribute"),
            F.when(r["attribute"].isin(*MEASURED), prepare(r["value"])).alias("prep"),
        ),
    )

    def conv(r):
        a = r["attribute"]
        return F.struct(
            r["pos"].alias("pos"),
            r["key"].alias("key"),
            r["value"].alias("value"),
            a.alias("attribute"),
            F.when(a.isin(*DIMENSIONS), convert_prepared(r["prep"], "length")).alias("metres"),
            F.when(a == "volume", convert_prepared(r["prep"], "volume")).alias("cubic_metres"),
            F.when(a == "coverage", convert_prepared(r["prep"], "area")).alias("square_metres"),
        )

    return F.transform(prepared, conv)


def _last(arr: Column) -> Column:
    return F.get(arr, F.size(arr) - 1)


def dimension(rows: Column, name: str) -> Column:
    """Metres of one dimension: last readable '(metric)' row, else first readable row."""
    cands = F.filter(rows, lambda r: (r["attribute"] == name) & r["metres"].isNotNull())
    metric = F.filter(cands, lambda r: r["key"].contains("(metric)"))
    return F.coalesce(_last(metric)["metres"], F.get(cands, 0)["metres"])


def pivot_dimensions(rows: Column) -> Column:
    return F.struct(*[dimension(rows, d).alias(f"{d}_m") for d in DIMENSIONS])


def _last_value(rows: Column, attribute: str) -> Column:
    return _last(F.filter(rows, lambda r: r["attribute"] == attribute))


def pivot_attributes(rows: Column) -> Column:
    """Last row wins for pieces, weight, type, material and coverage; stated
    volume is the last volume row that converts."""
    coverage = _last_value(rows, "coverage")
    volume = _last(F.filter(rows, lambda r: (r["attribute"] == "volume") & r["cubic_metres"].isNotNull()))
    return F.struct(
        _last_value(rows, "pieces")["value"].alias("pieces_in_pack"),
        _last_value(rows, "weight")["value"].alias("weight_raw"),
        _last_value(rows, "product_type")["value"].alias("product_type"),
        _last_value(rows, "material")["value"].alias("material"),
        coverage["value"].alias("coverage_raw"),
        coverage["square_metres"].alias("coverage_m2"),
        volume["cubic_metres"].alias("volume_m3"),
    )


def weight_rows(specs: Column) -> Column:
    """Volume rows that state a weight in kg, kept as raw weight text."""
    return F.filter(
        specs, lambda r: r["key"].contains("volume") & F.lower(r["value"]).contains("kg")
    )


BULK_KEYWORDS = (
    "sand", "gravel", "aggregate", "ballast", "stone", "cobble", "pebble", "topsoil",
    "chippings", "bulk bag",
)
# cubic metres per kilogram of loose bulk material
BULK_DENSITY_FACTOR = "0.0006"


def bulk_estimate(
    name: Column,
    specs: Column,
    stated_volume: Column,
    keywords=BULK_KEYWORDS,
    factor: str = BULK_DENSITY_FACTOR,
) -> Column:
    """Volume estimated from weight for bulk materials that state no volume.

    The first kg volume row whose digits and dots read as a number gives
    the weight; volume = kg x factor, rounded half up to 4 decimals.
    """
    lname = F.lower(name)
    is_bulk = F.lit(False)
    for k in keywords:
        is_bulk = is_bulk | lname.contains(k)
    kgs = F.filter(
        F.transform(
            weight_rows(specs),
            lambda r: F.regexp_replace(r["value"], r"[^0-9.]", "").try_cast("decimal(30,10)"),
        ),
        lambda x: x.isNotNull(),
    )
    kg = F.get(kgs, 0)
    est = F.round(kg * F.lit(factor).cast("decimal(10,6)"), 4).cast("double")
    return F.when(F.coalesce(is_bulk, F.lit(False)) & stated_volume.isNull() & kg.isNotNull(), est)


def calculated_volume(length: Column, width: Column, thickness: Column) -> Column:
    """length x width x thickness to 6 decimals, when all three are above 0."""
    return F.when(
        (length > 0) & (width > 0) & (thickness > 0), F.round(length * width * thickness, 6)
    )
