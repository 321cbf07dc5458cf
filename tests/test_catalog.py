"""Catalogue typing, layout mapping, upsert and the CSV export round trip."""

import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import types as T

from shelfspark import schema as S
from shelfspark.operators import catalog as K
from shelfspark.sql import reference_sql


def _stored_row(**kw):
    row = {c: None for c in S.DB_COLUMNS}
    row.update(kw)
    return tuple(row[c] for c in S.DB_COLUMNS)


def test_typed_stored_sentinels(spark):
    rows = [
        _stored_row(id=1, url="u1", name=" N/A ", price=Decimal("0.00"), all_images="a.jpg, , b.jpg",
                    quantity="2", coverage_m2="2m² per litre", volume_m3="0.035000 m3 (Calculated)",
                    product_length_m="10", product_weight_kg="6.6 kg"),
        _stored_row(id=2, url="u2", name="Bolt", price=Decimal("3.10"), all_images="N/A", quantity="1.5",
                    coverage_m2="7.5", volume_m3="0.5100 m3 (Est. from density)"),
        _stored_row(id=3, url=None, name="lost"),
    ]
    df = spark.createDataFrame(rows, S.STORED)
    got = {r.url: r for r in K.typed_stored_catalog(df).collect()}
    assert set(got) == {"u1", "u2"}
    a, b = got["u1"], got["u2"]
    assert a.name is None and a.price is None and a.images == ["a.jpg", "b.jpg"] and a.quantity == 2
    assert a.coverage_m2 is None and a.coverage_raw == "2m² per litre"
    assert (a.volume_m3, a.volume_source, a.length_m, a.weight_raw) == (0.035, "calculated", 10.0, "6.6 kg")
    assert b.images is None and b.quantity is None and b.coverage_m2 == 7.5
    assert (b.volume_m3, b.volume_source) == (0.51, "estimated")


def test_projection_plain_numbers_and_labels(spark):
    row = {c: None for c in S.CATALOG_COLUMNS}
    row.update(url="u", images=["a", "b"], quantity=3, length_m=10.0, thickness_m=0.0035, coverage_m2=1e-7,
               volume_m3=0.51, volume_source="estimated")
    calc = dict(row, url="v", volume_m3=0.035, volume_source="calculated")
    stated = dict(row, url="w", volume_m3=0.5, volume_source="stated")
    df = spark.createDataFrame([tuple(r[c] for c in S.CATALOG_COLUMNS) for r in (row, calc, stated)], S.CATALOG)
    got = {r.url: r for r in K.catalog_projection(df).collect()}
    u = got["u"]
    assert (u.all_images, u.quantity, u.product_length_m, u.product_thickness, u.coverage_m2) == (
        "a, b", "3", "10", "0.0035", "0.0000001")
    assert u.volume_m3 == "0.5100 m3 (Est. from density)"
    assert got["v"].volume_m3 == "0.035000 m3 (Calculated)"
    assert got["w"].volume_m3 == "0.5"


def _catalog(spark, rows):
    full = []
    for r in rows:
        d = {c: None for c in S.CATALOG_COLUMNS}
        d.update(r)
        full.append(tuple(d[c] for c in S.CATALOG_COLUMNS))
    return spark.createDataFrame(full, S.CATALOG)


def test_upsert_latest_wins_and_is_idempotent(spark):
    from datetime import datetime

    cat = _catalog(spark, [{"url": "a", "brand": "Old"}, {"url": "b", "brand": "Keep"}])
    upd = _catalog(spark, [{"url": "a", "brand": None, "name": "new"}, {"url": "a", "brand": "Older"},
                           {"url": "c", "brand": "New"}])
    stamps = [datetime(2026, 10, 2), datetime(2026, 10, 1), datetime(2026, 9, 1)]
    upd = spark.createDataFrame(
        [tuple(r) + (i, stamps[i]) for i, r in enumerate(upd.collect())],
        T.StructType(S.CATALOG.fields + [T.StructField("capture_id", T.LongType()),
                                         T.StructField("fetched_at", T.TimestampType())]),
    )
    once = K.upsert_products(cat, upd)
    twice = K.upsert_products(once, upd)
    got = {r.url: (r.name, r.brand) for r in once.collect()}
    assert got == {"a": ("new", None), "b": (None, "Keep"), "c": (None, "New")}
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    assert sorted(map(tuple, K.upsert_products(cat, upd.repartition(3)).collect())) == sorted(
        map(tuple, once.collect()))


def _duck(data_dir, sf):
    con = duckdb.connect()
    for t in ("page_captures", "stored_products", "legacy_products", "crawl_seeds"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{sf}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", ["typed_stored_catalog", "late_captures", "migrate_legacy_catalog"])
def test_jobs_match_reference_sql(spark, data_dir, name):
    from shelfspark.plans import jobs

    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.01")
    cols = df.columns
    mine = sorted(tuple(_norm(v) for v in r) for r in df.collect())
    con = _duck(data_dir, "sf0.01")
    con.execute("SET TimeZone='UTC'")
    ref = con.execute(f"SELECT {', '.join(cols)} FROM ({reference_sql(name)})").fetchall()
    theirs = sorted(tuple(_norm(v) for v in r) for r in ref)
    assert len(mine) == len(theirs)
    assert mine == theirs


def test_declared_schema_mismatch_fails(spark, tmp_path):
    from shelfspark.sources.captures import SchemaMismatch, scan_pages

    good = str(tmp_path / "good")
    spark.createDataFrame([], S.CAPTURES).write.parquet(good)
    assert scan_pages(spark, good).columns == [f.name for f in S.CAPTURES.fields]
    bad = str(tmp_path / "bad")
    spark.createDataFrame([(1, "u", "x")], "capture_id long, url string, page string").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        scan_pages(spark, bad)
