"""Unit normalisation of specification values, as column expressions.

A measure must hold exactly one number, optionally followed by a unit token.
Ranges ('10-20mm'), products ('1.2m x 2.4m'), fractions and rates ('2m² per
litre', '1m²/Ltr') give null, as do unknown units. No unit means the value is
already in the target unit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.text import collapse_ws

# One number, then an optional unit token; anything else around it must be free of digits.
MEASURE_PATTERN = r'^[^0-9]*?([0-9]+(?:\.[0-9]+)?|\.[0-9]+) *([a-z]+[23]?|")?[^0-9]*$'

# Conversion factors to metres, cubic metres and square metres, by unit token.
LENGTH_UNITS = {
    "mm": 0.001,
    "cm": 0.01,
    "m": 1.0, "metre": 1.0, "metres": 1.0, "meter": 1.0, "meters": 1.0,
    '"': 0.0254, "in": 0.0254, "inch": 0.0254, "inches": 0.0254, "imperial": 0.0254,
    "ft": 0.3048,
}
VOLUME_UNITS = {
    "ml": 0.000001, "cm3": 0.000001,
    "l": 0.001, "ltr": 0.001, "ltrs": 0.001, "litre": 0.001, "litres": 0.001,
    "liter": 0.001, "liters": 0.001,
    "m3": 1.0,
}
AREA_UNITS = {"mm2": 0.000001, "cm2": 0.0001, "m2": 1.0}

UNITS = {"length": LENGTH_UNITS, "volume": VOLUME_UNITS, "area": AREA_UNITS}


def prepare(value: Column) -> Column:
    """Lower-case, superscripts to digits, no commas, collapsed white space."""
    return collapse_ws(F.regexp_replace(F.translate(F.lower(value), "²³", "23"), ",", ""))


def _readable(prepared: Column) -> Column:
    return ~prepared.contains("/") & ~prepared.contains(" per ") & prepared.rlike(MEASURE_PATTERN)


def unit_of_prepared(p: Column) -> Column:
    """Unit token of prepared text: '' when it has none, null when unreadable."""
    return F.when(_readable(p), F.regexp_extract(p, MEASURE_PATTERN, 2))


def measure_unit(value: Column) -> Column:
    """The unit token of a measure: '' when it has none, null when unreadable."""
    return unit_of_prepared(prepare(value))


def convert_prepared(p: Column, kind: str) -> Column:
    """Value of prepared text (see prepare) in the target unit of `kind`."""
    factors = UNITS[kind]
    number = F.regexp_extract(p, MEASURE_PATTERN, 1).try_cast("double")
    unit = F.regexp_extract(p, MEASURE_PATTERN, 2)
    lookup = F.create_map(*[x for k, v in factors.items() for x in (F.lit(k), F.lit(v))])
    factor = F.when(unit == "", F.lit(1.0)).otherwise(F.try_element_at(lookup, unit))
    return F.when(_readable(p), number * factor)


def normalize(value: Column, kind: str) -> Column:
    """Value in metres ('length'), cubic metres ('volume') or square metres ('area')."""
    return convert_prepared(prepare(value), kind)


def normalize_length(value: Column) -> Column:
    return normalize(value, "length")


def normalize_volume(value: Column) -> Column:
    return normalize(value, "volume")


def normalize_area(value: Column) -> Column:
    return normalize(value, "area")
