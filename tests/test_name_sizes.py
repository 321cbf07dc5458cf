"""What product names state. All names are made up."""

from decimal import Decimal

import pytest

from shelfspark import schema as S
from shelfspark.operators import name_sizes as N

NAMES = [  # name, size in metres, m3, kg
    ("Board 2400 x 1200 x 12.5mm", [2.4, 1.2, 0.0125], None, None),
    ("MEMBRANE 1.5M X 8M", [8, 1.5], None, None),
    ("Slab 600×600×1,200 mm, 20 Pack", [1.2, 0.6, 0.6], None, None),
    ("Shelf 1200mmx60cmx1in (1000228)", [1.2, 0.6, 0.0254], None, None),
    ('Pipe 12" x 6" - 2 Pack', [0.3048, 0.1524], None, None),
    ("Paint 5LTR (463GAKY)", None, 0.005, None),
    ("Sealer,310 ml", None, 0.00031, None),
    ("Bulk Bag 0.5 m³ 850kg", None, 0.5, 850),
    ("Mix 10KG - 2 Pack", None, None, 10),
    ("Seeds 500 g 30 x 20cm", [0.3, 0.2], None, 0.5),
    ("Paint 2 x 5L", None, None, None),
    ("Paint 5L x 2", None, None, None),
    ("Paint 4 Tins x 5L", None, None, None),
    ("Gravel 10-20kg", None, None, None),
    ("Gravel 10 - 20kg", None, None, None),
    ("Gravel 10 to 20kg", None, None, None),
    ("Oil 1/2L or 2½L", None, None, None),
    ("Slurry 5L/m2 and 3kg per m²", None, None, None),
    ("Adhesive X19L 25kgs5", None, None, None),
    ("Twin 5L and 5L, 3kg", None, None, 3),
    ("Rail 2.4m", None, None, None),
    ("Box 1 x 2 x 3 x 4m", None, None, None),
    ("Screws 4mm x 50", None, None, None),
    ("Plain", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


def test_measures_of_names(spark):
    rows = N.with_stated(spark.createDataFrame([(i, n[0]) for i, n in enumerate(NAMES)], "id int, name string")).collect()
    for r in rows:
        name, size, volume, weight = NAMES[r.id]
        found = (r.stated_size, r.stated_volume and r.stated_volume.amount, r.stated_weight and r.stated_weight.amount)
        assert found == (size and pytest.approx(size), volume and pytest.approx(volume), weight and pytest.approx(weight)), name


def records(spark, rows):
    """Records with the given columns; all others are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in S.CATALOG_COLUMNS) for r in rows], S.CATALOG)


def test_only_missing_measures_are_filled(spark):
    rows = N.complete_from_names(records(spark, [
        {"url": "a", "name": "Board 2 x 1 x 0.5m 10KG", "width_m": 7.0},
        {"url": "b", "name": "Tub 5L 300 x 200 x 100mm", "weight_raw": "6 kg"},
        {"url": "c", "name": "Tub 5L", "volume_m3": 1.0, "volume_source": "stated"},
        {"url": "d", "name": None},
    ]))
    assert rows.columns == [*S.CATALOG_COLUMNS, "from_name"]
    found = {r.url: (r.length_m, r.width_m, r.thickness_m, r.weight_raw, r.volume_m3, r.volume_source, r.from_name) for r in rows.collect()}
    assert found == {
        "a": (2.0, 7.0, 0.5, "10KG", 7.0, "calculated", ["length_m", "thickness_m", "weight_raw"]),
        "b": (pytest.approx(0.3), pytest.approx(0.2), pytest.approx(0.1), "6 kg", 0.005, "name", ["length_m", "thickness_m", "volume_m3", "width_m"]),
        "c": (None, None, None, None, 1.0, "stated", []),
        "d": (None, None, None, None, None, None, []),
    }


def test_larger_packs_against_the_smallest(spark):
    products = [
        ("a", None, "Filler 1.5KG", 12), ("b", None, "FILLER  5kg", 30), ("c", None, "filler 1500g", 15), ("d", "X", "Filler 9kg", 1),
        ("e", "X", "Oil 1L (5 Pack)", 4), ("f", "X", "Oil 2L (5 Pack)", 10), ("g", "X", "Oil 2L (6 Pack)", 10), ("h", None, "Filler 20kg", 0),
        ("i", "X", "Glue 1kg", 3), ("j", "X", "Glue 1000g", 4), ("k", "X", "Tub 1kg 1L", 3), ("l", "X", "Tub 2kg 1L", 3), ("m", None, None, 3),
    ]
    rows = N.pack_savings(records(spark, [{"url": u, "brand": b, "name": n, "price": Decimal(p)} for u, b, n, p in products])).collect()
    found = {r.url: (r.brand, r.family, r.unit, r.relative_price) for r in rows}
    assert found == {
        "a": (None, "filler", "kg", pytest.approx(1)), "b": (None, "filler", "kg", pytest.approx(0.75)), "c": (None, "filler", "kg", pytest.approx(1.25)),
        "e": ("X", "oil (5 pack)", "m3", pytest.approx(1)), "f": ("X", "oil (5 pack)", "m3", pytest.approx(1.25)),
    }
