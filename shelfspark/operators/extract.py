"""Parse each captured page once into a nested row of raw slot values.

This is the only step that runs Python on executors: Spark has no HTML
reader, and the captured markup is not XML. Pages stream through
`mapInArrow` in Arrow batches; the output is one row per input row with every
slot of the profile (see `shelfspark.profile`). All field rules are applied
afterwards as column expressions on this row, so the parse happens once per
page however many fields are read from it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.functions.text import collapse_ws
from shelfspark.operators.html_tree import first_title, read_slots
from shelfspark.profile import SHOP_PROFILE, Profile

_S = T.StringType()

SLOTS = T.StructType(
    [
        T.StructField("title", _S),
        T.StructField("links", T.ArrayType(_S)),
        T.StructField("cat_links", T.ArrayType(_S)),
        T.StructField("next_href", _S),
        T.StructField("has_next", T.BooleanType()),
        T.StructField(
            "cards",
            T.ArrayType(
                T.StructType(
                    [T.StructField("card_id", _S), T.StructField("href", _S), T.StructField("text", _S),
                     T.StructField("price", _S)]
                )
            ),
        ),
        T.StructField(
            "bare_links",
            T.ArrayType(T.StructType([T.StructField("href", _S), T.StructField("text", _S)])),
        ),
        T.StructField("heading", _S),
        T.StructField("og_title", _S),
        T.StructField("sku_text", _S),
        T.StructField("sku_meta", _S),
        T.StructField("brand_alt", _S),
        T.StructField("price_text", _S),
        T.StructField("jsonld", T.ArrayType(_S)),
        T.StructField(
            "images",
            T.ArrayType(T.StructType([T.StructField("src", _S), T.StructField("data_src", _S)])),
        ),
        T.StructField("spec_rows", T.ArrayType(T.ArrayType(_S))),
        T.StructField("quantity", _S),
        T.StructField("descriptions", T.ArrayType(_S)),
        T.StructField(
            "bullets",
            T.ArrayType(T.StructType([T.StructField("text", _S), T.StructField("parent", T.IntegerType())])),
        ),
    ]
)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(dt)


_SLOTS_ARROW = _arrow_type(SLOTS)
# Pages whose values are held as Python objects at one time; they take many times the room of the page's text.
PAGES_AT_ONCE = 64


def read_batches(batches, profile: Profile, only: tuple[str, ...] | None = None):
    """Batches with an html column as smaller ones that have a column of slots in its place."""
    for batch in batches:
        names = [n for n in batch.schema.names if n != "html"]
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            part = batch.slice(start, PAGES_AT_ONCE)
            read = [None if h is None else read_slots(h, profile, only) for h in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + [pa.array(read, type=_SLOTS_ARROW)], names=names + ["slots"])


def extract_elements(pages: DataFrame, profile: Profile = SHOP_PROFILE, only: tuple[str, ...] | None = None) -> DataFrame:
    """Every column of `pages` except html, plus a `slots` struct of raw values.

    `pages` needs `url` and `html`. Every column is sent through Python, so
    select only what later steps need before calling, and name the slots they
    read in `only` if these are few: all others are null then. Pages whose html
    is null give a null `slots`.
    """
    keep = [f for f in pages.schema.fields if f.name != "html"]
    out_schema = T.StructType(keep + [T.StructField("slots", SLOTS)])
    return pages.mapInArrow(lambda batches: read_batches(batches, profile, only), out_schema)


@F.arrow_udf(T.StringType())
def page_title(html: pa.Array) -> pa.Array:
    """Text of each page's first title element (raw, not collapsed).

    Parsing stops at the end of the title, so this is cheap even on pages
    that are otherwise large.
    """
    return pa.array([first_title(h.as_py()) for h in html], type=pa.string())


def blocked_by_title(title: Column) -> Column:
    """Anti-bot or gateway error page, judged from its title."""
    t = collapse_ws(title)
    by_title = t.contains("Access Denied") | t.rlike(r"(?<![\p{L}\p{N}])(403|504)(?![\p{L}\p{N}])")
    return F.coalesce(by_title, F.lit(False))


def blocked_by_source(html: Column) -> Column:
    """Gateway error page, judged from its source."""
    return F.coalesce(F.lower(html).contains("the request could not be satisfied"), F.lit(False))
