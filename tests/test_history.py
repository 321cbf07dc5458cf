"""Product versions and price index against plain Python."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from shelfspark import schema as S
from shelfspark.plans import history as H
from shelfspark.plans import jobs
from shelfspark.plans.shop import Shop

START = datetime(2026, 9, 1)
RECORDS = T.StructType([T.StructField("capture_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()), *S.CATALOG.fields])


def plain_versions(rows):
    out, by_url = [], {}
    for r in {r["capture_id"]: r for r in rows}.values():
        by_url.setdefault(r["url"], []).append(r)
    for url, captures in by_url.items():
        captures.sort(key=lambda r: (r["fetched_at"], r["capture_id"]))
        versions = []
        for i, r in enumerate(captures):
            changed = None if not i else [c for c in H.COMPARED if r[c] != captures[i - 1][c]]
            if changed is None or changed:
                versions.append([url, len(versions) + 1, r["fetched_at"], None, 0, changed, *[r[c] for c in S.CATALOG_COLUMNS if c not in ("url", "region")]])
                if changed:
                    versions[-2][3] = r["fetched_at"]
            versions[-1][4] += 1
        out += versions
    return sorted(out, key=lambda v: v[:2])


def test_versions_of_a_busy_and_a_quiet_product(spark):
    """Late captures, equal times, copies, nulls that come and go, and runs cut every four captures."""
    rng, rows = random.Random(3), []
    for i in range(300):
        row = dict.fromkeys([f.name for f in RECORDS.fields]) | {"capture_id": i, "url": "busy" if i % 3 else f"u{i % 7}"}
        row |= {"fetched_at": START + timedelta(hours=rng.randrange(60)), "region": rng.choice("ab"), "price": rng.choice([None, Decimal("1.50"), Decimal("2.00")])}
        row |= {"images": rng.choice([None, [], ["x", "y"], ["xy"]]) if i % 5 == 0 else ["x"], "length_m": rng.choice([1.0, None]) if i % 4 == 0 else 1.0}
        rows += [row] * (1 + (i % 11 == 0))
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], RECORDS)
    found = sorted((list(r) for r in H.versions_of(frame, run=4).collect()), key=lambda v: v[:2])
    assert found == plain_versions(rows)


def test_versions_of_the_shop(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = [r.asDict() for r in H.capture_records(Shop.from_folder(spark, folder)).collect()]
    found = H.product_versions(spark, folder).collect()
    assert sorted((list(r) for r in found), key=lambda v: v[:2]) == plain_versions(rows)
    last = {r.url: r for r in found if r.valid_to is None}
    records = jobs.product_records(spark, folder).collect()
    assert len(last) == len(records)
    assert all(last[r.url][c] == r[c] for r in records for c in H.COMPARED)


def plain_index(rows):
    latest = {}
    for r in sorted(rows, key=lambda r: (r[3], r[2])):
        latest[r[0]] = r[1]
    out = []
    for kind in set(latest.values()):
        captures = sorted((r for r in rows if latest[r[0]] == kind and r[4] and r[4] > 0), key=lambda r: (r[3], r[2]))
        before, index = None, 100.0
        for day in sorted({r[3].date() for r in captures}):
            now = {r[0]: float(r[4]) for r in captures if r[3].date() <= day}
            if before is not None:
                index *= math.prod(now[u] / p for u, p in before.items()) ** (1 / len(before))
            out.append((kind or "", day, len(now), index))
            before = now
    return sorted(out)


def test_index_of_a_made_up_shop(spark):
    """Products with gaps, new ones, two prices a day, prices of zero, null types and a type that changes."""
    rng = random.Random(5)
    rows = [
        (f"u{rng.randrange(12)}", None, i, START + timedelta(hours=rng.randrange(24 * 25)), rng.choice([None, Decimal(0), *[Decimal(rng.randrange(100, 900)) / 100] * 6]))
        for i in range(250)
    ]
    rows = [(u, None if u == "u1" else "new" if u == "u2" and t.day > 10 else "brick" if u < "u5" else "sand", i, t, p) for u, _, i, t, p in rows]
    frame = spark.createDataFrame(rows, "url string, product_type string, capture_id long, fetched_at timestamp, price decimal(12,2)")
    found = sorted((r.product_type or "", r.day, r.products, r.price_index) for r in H.price_index_of(frame).collect())
    expected = plain_index(rows)
    assert [f[:3] for f in found] == [e[:3] for e in expected]
    assert [f[3] for f in found] == pytest.approx([e[3] for e in expected])
    assert isinstance(found[0][1], date)


def test_index_of_the_shop(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    records = H.capture_records(Shop.from_folder(spark, folder)).select("url", "product_type", "capture_id", "fetched_at", "price").distinct()
    found = sorted((r.product_type or "", r.day, r.products, r.price_index) for r in H.price_index(spark, folder).collect())
    expected = plain_index([tuple(r) for r in records.collect()])
    assert [f[:3] for f in found] == [e[:3] for e in expected]
    assert [f[3] for f in found] == pytest.approx([e[3] for e in expected])


def plain_range(captures):
    pages, shown_on = {}, {}
    for page, i, at, shown in sorted(set((p, i, t, tuple(s)) for p, i, t, s in captures), key=lambda c: (c[2], c[1])):
        pages.setdefault(page, []).append((at, shown))
    for page, seen in pages.items():
        for n, (at, shown) in enumerate(seen):
            for url in shown:
                shown_on.setdefault(url, {}).setdefault(page, []).append(n)
    out = []
    for url, places in shown_on.items():
        times = [pages[p][n][0] for p, ns in places.items() for n in ns]
        now = sum(ns[-1] == len(pages[p]) - 1 for p, ns in places.items())
        gone = None if now else max(pages[p][ns[-1] + 1][0] for p, ns in places.items())
        out.append((url, min(times), max(times), now, gone))
    return sorted(out)


def test_range_of_a_made_up_shop(spark):
    """Products that move, come back and vanish, captures at equal times, copies, and pages that list nothing."""
    rng, rows = random.Random(7), []
    for i in range(200):
        page = f"page{i % 4}"
        shown = [] if page == "page3" or i % 13 == 0 else [f"p{n}" for n in range(12) if rng.random() < (0.05 if i > 100 and n < 6 else 0.3)]
        rows += [(page, i, START + timedelta(hours=rng.randrange(150)), shown)] * (1 + (i % 9 == 0))
    frame = spark.createDataFrame(rows, "page string, capture_id long, fetched_at timestamp, shown array<string>")
    found = sorted(map(tuple, H.range_history_of(frame).collect()))
    assert found == plain_range(rows)
    assert {f[4] is None for f in found} == {True, False}


def test_range_of_the_shop(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = [tuple(r) for r in H.shown_products(Shop.from_folder(spark, folder)).collect()]
    found = sorted(map(tuple, H.range_history(spark, folder).collect()))
    assert found == plain_range(rows)
    now = {r.url for r in jobs.listing_cards(spark, folder).collect()} | {r.url for r in jobs.listing_link_fallback(spark, folder).collect()}
    assert {f[0] for f in found if f[3]} == now
