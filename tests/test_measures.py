"""Unit conversion vectors: exactly one number and a known unit token."""

import pytest
from pyspark.sql import functions as F

from shelfspark.functions.measures import measure_unit, normalize

VECTORS = [
    ("length", "3.5 mm", 0.0035), ("length", "45cm", 0.45), ("length", "10 m", 10.0),
    ("length", "1,200 mm", 1.2), ("length", '12"', 0.3048), ("length", "250", 250.0),
    ("length", "approx. 2.4m", 2.4), ("length", "6 ft", 1.8288), ("length", "12 imperial", 0.3048),
    ("length", '1/2"', None), ("length", "10-20mm", None), ("length", "1.2m x 2.4m", None),
    ("length", "n/a", None), ("length", "2 furlongs", None), ("length", "10 mm", 0.01),
    ("volume", "310ml", 0.00031), ("volume", "5Ltr", 0.005), ("volume", "5L", 0.005),
    ("volume", "0.5 m3", 0.5), ("volume", "0.5 m³", 0.5), ("volume", "2 gal", None),
    ("area", "7.5 m²", 7.5), ("area", "20 m2", 20.0), ("area", "500 cm2", 0.05),
    ("area", "2m² per litre", None), ("area", "1m²/Ltr", None), ("area", "1Ltr for 5m²", None),
    ("area", "1-2kg per Ltr", None),
]


@pytest.mark.parametrize("kind", ["length", "volume", "area"])
def test_vectors(spark, kind):
    rows = [(v, e) for k, v, e in VECTORS if k == kind]
    df = spark.createDataFrame(rows, "value string, expected double")
    got = df.select("value", "expected", normalize(F.col("value"), kind).alias("got")).collect()
    for r in got:
        if r.expected is None:
            assert r.got is None, r.value
        else:
            assert r.got == pytest.approx(r.expected, rel=1e-12), r.value


def test_units(spark):
    df = spark.createDataFrame([("10 mm",), ("250",), ("1/2",), ("a-b",)], "value string")
    got = [r.u for r in df.select(measure_unit(F.col("value")).alias("u")).collect()]
    assert got == ["mm", "", None, None]
