"""Sizes, volumes and weights that product names state, as in 'Board 2400 x 1200 x 12.5mm' or 'Paint 5Ltr'.

A name is cut into amounts: a number with the word behind it, and whatever is
joined to it by a sign such as 'x', '-' or '/'. What an amount means is decided
on the whole of it, so '2 x 5L', '10-20kg', '1/2L' and '5L per m2' state nothing,
although each of them holds a number with a unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions import measures as M
from shelfspark.functions.text import collapse_ws
from shelfspark.operators.specs import calculated_volume

# Conversion factors to kilograms, by unit token.
WEIGHT_UNITS = {"kg": 1.0, "g": 0.001}

_FLAGS = "(?iU)"
_TIMES = "[x×]"
_NUMBER = r"(?>[0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?|\.[0-9]+)"
_END = rf"(?={_TIMES}\s*\.?[0-9]|[^\p{{L}}\p{{N}}]|$)"
_WORD = rf'(?!{_TIMES}\s*\.?[0-9]|(?:to|per)\b)(?:\p{{L}}+?[23²³]?|")'
_ITEM = rf"{_NUMBER}(?:\s*{_WORD})?{_END}"
# a dash between spaces makes a range only behind a bare number: '5kg - 2 pack' is none
_JOIN = rf"(?:\s*(?:{_TIMES}|[*/⁄]|to\b|per\b)\s*|[-–—]|(?<=[0-9])\s+[-–—]\s+)"
AMOUNT = rf"{_FLAGS}(?<![\p{{L}}\p{{N}}./⁄])(?<!\bper\s){_ITEM}(?:{_JOIN}{_ITEM})*(?:\s*/|\s+per\b)?"


def _one_of(units) -> str:
    """Pattern for any of the unit tokens; a last 2 or 3 may be a superscript."""
    longest_first = sorted(units, key=lambda u: (-len(u), u))
    return "(?:" + "|".join(u.replace("2", "[2²]").replace("3", "[3³]") for u in longest_first) + ")"


_LENGTH = _one_of(M.LENGTH_UNITS)
SIZE = rf"{_FLAGS}^{_NUMBER}\s*{_LENGTH}?(?:\s*{_TIMES}\s*{_NUMBER}\s*{_LENGTH}?)?\s*{_TIMES}\s*{_NUMBER}\s*{_LENGTH}$"
VOLUME = rf"{_FLAGS}^{_NUMBER}\s*{_one_of(M.VOLUME_UNITS)}$"
WEIGHT = rf"{_FLAGS}^{_NUMBER}\s*{_one_of(WEIGHT_UNITS)}$"


def _kind(text: Column) -> Column:
    return F.when(text.rlike(SIZE), "size").when(text.rlike(VOLUME), "volume").when(text.rlike(WEIGHT), "weight")


def _size_metres(text: Column) -> Column:
    """The values of a size in metres, greatest first; a number without unit takes the next one's."""
    parts = F.split(text, rf"{_FLAGS}\s*{_TIMES}\s*")
    units = F.transform(parts, lambda p: F.regexp_extract(p, rf"{_FLAGS}{_LENGTH}$", 0))
    numbers = F.transform(parts, lambda p: F.regexp_extract(p, _NUMBER, 0))
    own_or_next = F.transform(
        numbers, lambda n, i: F.concat(n, F.get(F.filter(F.slice(units, i + 1, 3), lambda u: u != ""), 0))
    )
    return F.sort_array(F.transform(own_or_next, M.normalize_length), asc=False)


def _kilograms(text: Column) -> Column:
    prepared = M.prepare(text)
    number = F.regexp_extract(prepared, _NUMBER, 0).try_cast("double")
    return number * F.when(prepared.endswith("kg"), WEIGHT_UNITS["kg"]).otherwise(WEIGHT_UNITS["g"])


def with_stated(rows: DataFrame) -> DataFrame:
    """Add what the column `name` states: size (metres, greatest first), volume and weight.

    volume (m3) and weight (kg) are structs of the text as written, the amount
    and `rest`, the name without that text. A kind that the name has twice is null, as
    is every kind for a null name.
    """
    amounts = F.regexp_extract_all("name", F.lit(AMOUNT), F.lit(0))
    rows = rows.withColumn("_amounts", amounts)
    rows = rows.withColumn("_kinds", F.transform("_amounts", _kind))

    def only(kind: str) -> Column:
        """Place of the one amount of this kind."""
        places = F.filter(F.transform("_kinds", lambda k, i: F.when(k == kind, i)), lambda i: i.isNotNull())
        return F.when(F.size(places) == 1, F.get(places, 0))

    rows = rows.withColumns({f"_{kind}": only(kind) for kind in ("size", "volume", "weight")})

    def measure(kind: str, convert) -> Column:
        place = F.col(f"_{kind}")
        text = F.get("_amounts", place)
        between = F.split("name", AMOUNT)
        pieces = F.transform(between, lambda b, i: F.concat(b, F.when(i == place, "").otherwise(F.coalesce(F.get("_amounts", i), F.lit("")))))
        return F.when(place.isNotNull(), F.struct(text.alias("text"), convert(text).alias("amount"), F.array_join(pieces, "").alias("rest")))

    stated = rows.withColumns({
        "stated_size": F.when(F.col("_size").isNotNull(), _size_metres(F.get("_amounts", F.col("_size")))),
        "stated_volume": measure("volume", M.normalize_volume),
        "stated_weight": measure("weight", _kilograms),
    })
    return stated.drop("_amounts", "_kinds", "_size", "_volume", "_weight")


def complete_from_names(records: DataFrame) -> DataFrame:
    """Fill null measures of product records from their names; adds from_name, the columns filled so.

    A volume that neither page nor name states is calculated where the filled
    dimensions allow it. Values that a record has never change.
    """
    rows = with_stated(records)
    stated = {
        "length_m": F.get("stated_size", F.lit(0)), "thickness_m": F.get("stated_size", F.lit(2)), "volume_m3": F.col("stated_volume.amount"),
        "weight_raw": F.col("stated_weight.text"), "width_m": F.get("stated_size", F.lit(1)),
    }
    filled = F.array(*[F.when(F.col(c).isNull() & value.isNotNull(), c) for c, value in stated.items()])
    rows = rows.withColumn("from_name", F.array_compact(filled))
    rows = rows.withColumns({c: F.coalesce(c, value) for c, value in stated.items()})
    calculated = F.when(F.col("volume_m3").isNull(), calculated_volume(F.col("length_m"), F.col("width_m"), F.col("thickness_m")))
    source = F.when(F.array_contains("from_name", "volume_m3"), "name").when(calculated.isNotNull(), "calculated").otherwise(F.col("volume_source"))
    rows = rows.withColumns({"volume_m3": F.coalesce("volume_m3", calculated), "volume_source": source})
    return rows.select(*records.columns, "from_name")


def pack_savings(records: DataFrame) -> DataFrame:
    """Unit prices of products that differ only in the size of the pack, against the smallest packs.

    Products belong together if brand, unit and the name without its one weight
    or volume are equal. Only the extremes of each group are gathered, so a
    group may have any number of products.
    """
    rows = with_stated(records.filter("price > 0").select("url", "brand", "name", "price"))
    volume, weight = F.col("stated_volume"), F.col("stated_weight")
    rows = rows.filter(volume.isNull() != weight.isNull()).withColumn("m", F.coalesce(volume, weight)).filter("m.amount > 0")
    family = F.lower(collapse_ws(F.col("m.rest"))).alias("family")
    rows = rows.select("url", "brand", family, F.when(volume.isNull(), "kg").otherwise("m3").alias("unit"), "m.amount", "price")
    rows = rows.withColumn("unit_price", F.col("price").cast("double") / F.col("amount"))
    group = ["brand", "family", "unit"]
    amounts = rows.groupBy(*group, "amount").agg(F.min("unit_price").alias("least"))
    extremes = amounts.groupBy(*group).agg(F.min("amount").alias("smallest"), F.max("amount").alias("largest"))
    extremes = extremes.filter(F.col("largest") > F.col("smallest") * (1 + 1e-9))

    def same(left: DataFrame, right: DataFrame) -> Column:
        return left["brand"].eqNullSafe(right["brand"]) & (left["family"] == right["family"]) & (left["unit"] == right["unit"])

    small = amounts.alias("a").join(extremes.alias("e"), same(amounts, extremes)).filter("a.amount <= e.smallest * (1 + 1e-9)")
    base = small.groupBy(*[F.col(f"e.{c}").alias(f"of_{c}") for c in group]).agg(F.min("a.least").alias("base"))
    matches = F.col("brand").eqNullSafe(F.col("of_brand")) & (F.col("family") == F.col("of_family")) & (F.col("unit") == F.col("of_unit"))
    return rows.join(base, matches).select(
        "url", *group, "amount", "price", "unit_price", (F.col("unit_price") / F.col("base")).alias("relative_price")
    )
