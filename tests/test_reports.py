"""Reports without reference SQL, checked against brute force over their inputs."""

from datetime import datetime, timedelta
from decimal import Decimal

from shelfspark.plans import jobs
from shelfspark.plans.ordering import in_ranges, prior_running_max, value_changes
from pyspark.sql import functions as F


def test_renamed_products_brute_force(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    from shelfspark.plans.shop import Shop

    recs = Shop.from_folder(spark, sf).records(keep=("fetched_at",)).select("url", "sku", "fetched_at").collect()
    by_sku = {}
    for r in recs:
        if r.sku is not None:
            by_sku.setdefault(r.sku, []).append(r)
    expected = set()
    for sku, rows in by_sku.items():
        if len(rows) < 2:
            continue
        cur = max(rows, key=lambda r: (r.fetched_at, r.url)).url
        expected |= {(r.url, sku, cur) for r in rows if r.url != cur}
    got = {(r.url, r.sku, r.current_url) for r in jobs.renamed_products(spark, sf).collect()}
    assert got == expected


def test_value_changes_across_buckets_matches_lag(spark):
    t0 = datetime(2026, 9, 1)
    prices = [5, 5, 6, 6, 6, 5, 7, 7]
    rows = [("hot", i, t0 + timedelta(minutes=25 * i), Decimal(p)) for i, p in enumerate(prices)]
    rows += [("cold", 100, t0, Decimal(1)), ("cold", 101, t0 + timedelta(days=3), Decimal(1))]
    df = spark.createDataFrame(rows, "url string, capture_id long, fetched_at timestamp, price decimal(12,2)")
    hour = F.floor(F.unix_micros("fetched_at") / F.lit(3_600_000_000)).cast("long")
    got = sorted((r.url, r.capture_id, r.previous_price) for r in value_changes(
        df, "url", ["fetched_at", "capture_id"], "price", hour).collect())
    assert got == [("cold", 100, None), ("hot", 0, None), ("hot", 2, Decimal(5)), ("hot", 5, Decimal(6)),
                   ("hot", 6, Decimal(5))]


def test_prior_running_max_matches_brute_force(spark):
    import random

    rng = random.Random(3)
    t0 = datetime(2026, 9, 1)
    rows = [(i, t0 + timedelta(seconds=rng.randint(0, 10_000))) for i in [*range(0, 3000, 3), 10**12]]  # with a large gap
    df = spark.createDataFrame(rows, "capture_id long, fetched_at timestamp")
    got = {r.capture_id: r.prior_max for r in prior_running_max(df, "capture_id", "fetched_at").collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows share a range
    ranges = [r["count"] for r in in_ranges(df, "capture_id").groupBy("_part").count().collect()]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(ranges) > 5 and max(ranges) < 400
    best = None
    for cid, ts in rows:
        assert got[cid] == best
        best = ts if best is None else max(best, ts)


def test_image_host_census_brute_force(spark, data_dir):
    import re

    from shelfspark.plans.shop import Shop

    sf = f"{data_dir}/sf0.01"
    recs = Shop.from_folder(spark, sf).records().select("url", "images").collect()
    counts = {}
    for r in recs:
        for img in r.images or []:
            m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", img)
            host = m.group(1).lower() if m else None
            urls, n = counts.get(host, (set(), 0))
            urls.add(r.url)
            counts[host] = (urls, n + 1)
    expected = {(h, len(u), n) for h, (u, n) in counts.items()}
    got = {(r.host, r.products, r.images) for r in jobs.image_host_census(spark, sf).collect()}
    assert got == expected


def test_distinct_urls_by_region_within_tolerance(spark, data_dir):
    from shelfspark.plans.shop import Shop

    sf = f"{data_dir}/sf0.01"
    usable = Shop.from_folder(spark, sf).flags().filter("usable").collect()
    exact = {}
    for r in usable:
        exact.setdefault(r.store_region, set()).add(r.url)
    got = {r.store_region: r.urls for r in jobs.approx_distinct_urls_by_region(spark, sf).collect()}
    assert set(got) == set(exact)
    for region, urls in exact.items():
        n = len(urls)
        if n < 100:
            assert got[region] == n
        else:
            assert abs(got[region] - n) <= 0.05 * n


def test_price_quantiles_rank_tolerance(spark, data_dir):
    import math

    from shelfspark.plans.shop import Shop

    sf = f"{data_dir}/sf0.01"
    groups = {}
    for r in Shop.from_folder(spark, sf).records().filter("price is not null").select("product_type", "price").collect():
        groups.setdefault(r.product_type, []).append(r.price)
    got = {r.product_type: r for r in jobs.approx_price_quantiles(spark, sf).collect()}
    assert set(got) == set(groups)
    for t, prices in groups.items():
        prices.sort()
        n = len(prices)
        assert got[t].n == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (t, q)


def test_listing_price_drift_brute_force(spark, data_dir):
    from shelfspark.operators.fields import price_from_text
    from shelfspark.plans.shop import Shop
    from pyspark.sql import functions as F

    sf = f"{data_dir}/sf0.01"
    shop = Shop.from_folder(spark, sf)
    listings = {r.url: (r.listing_url, r.pos) for r in shop.listings().collect()}
    cards = {}
    for r in shop.site_pages().select("url", F.posexplode("slots.cards").alias("pos", "c")).select(
            "url", "pos", price_from_text(F.col("c.price")).alias("p")).collect():
        cards[(r.url, r.pos)] = r.p
    pages = {r.url: r.price for r in shop.records().collect()}
    expected = set()
    for url, key in listings.items():
        card, page = cards.get(key), pages.get(url)
        if card is not None and page is not None and card != page:
            expected.add((url, card, page))
    got = {(r.url, r.card_price, r.page_price) for r in jobs.listing_price_drift(spark, sf).collect()}
    assert got == expected


def test_region_price_spread_brute_force(spark, data_dir):
    from shelfspark.plans.jobs import capture_prices
    from shelfspark.plans.shop import Shop

    sf = f"{data_dir}/sf0.01"
    rows = capture_prices(Shop.from_folder(spark, sf)).collect()
    last = {}  # price of the last capture per url, day and region
    for r in sorted(rows, key=lambda r: (r.fetched_at, r.capture_id)):
        last.setdefault((r.url, r.fetched_at.date()), {})[r.store_region] = r.price
    expected = {(u, d, len(p), min(p.values()), max(p.values())) for (u, d), p in last.items() if len(set(p.values())) > 1}
    got = {(r.url, r.day, r.regions, r.min_price, r.max_price) for r in jobs.region_price_spread(spark, sf).collect()}
    assert got == expected


def test_crawl_reports_brute_force(spark, data_dir):
    from shelfspark.plans.shop import Shop

    sf = f"{data_dir}/sf0.01"
    shop = Shop.from_folder(spark, sf)
    chains = shop.chains().collect()
    nxt = {r.url: r.next_url for r in shop.site_nodes().collect()}
    by_head = {}
    for r in chains:
        by_head.setdefault(r.head_url, {})[r.url] = r.page_no
    expected = set()
    for head, pages in by_head.items():
        last = max(pages, key=pages.get)
        target = nxt.get(last)
        if target in pages:
            expected.add((head, last, target, pages[target], len(pages)))
    got = {tuple(r) for r in jobs.pagination_cycles(spark, sf).collect()}
    assert got == expected

    sightings = shop.sightings().collect()
    heads, counts = {}, {}
    for r in sightings:
        heads.setdefault(r.url, set()).add(r.head_url)
        counts[r.url] = counts.get(r.url, 0) + 1
    expected = {(u, len(h), counts[u]) for u, h in heads.items() if len(h) >= 2}
    assert {tuple(r) for r in jobs.multi_category_products(spark, sf).collect()} == expected

    stored = {r.url for r in shop.stored().collect() if r.url is not None}
    listed = shop.listings().collect()
    expected = {}
    for s in shop.seeds().collect():
        rows = [r for r in listed if r.path[0] == s.seed_pos]
        expected[s.seed_pos] = (s.url, len(rows), sum(1 for r in rows if r.url in stored))
    got = {r.seed_pos: (r.url, r.products, r.stored) for r in jobs.department_product_counts(spark, sf).collect()}
    assert got == expected


def test_record_reports_brute_force(spark, data_dir):
    from shelfspark.plans.shop import Shop

    sf = f"{data_dir}/sf0.01"
    shop = Shop.from_folder(spark, sf)
    recs = shop.records().collect()

    got = {r.field: (r.filled, r.missing) for r in jobs.field_completeness(spark, sf).collect()}
    for f, (filled, missing) in got.items():
        n = sum(1 for r in recs if (r[f] is not None and (f != "images" or len(r[f]) > 0)))
        assert (filled, missing) == (n, len(recs) - n), f

    skus = {}
    for r in recs:
        if r.sku is not None:
            skus.setdefault(r.sku, set()).add(r.url)
    expected = {(s, tuple(sorted(u)), len(u)) for s, u in skus.items() if len(u) >= 2}
    assert {(r.sku, tuple(r.urls), r.n) for r in jobs.duplicate_skus(spark, sf).collect()} == expected

    brands = {}
    for r in recs:
        brands.setdefault(r.brand, []).append(r.price)
    got = {r.brand: (r.products, r.priced) for r in jobs.brand_summary(spark, sf).collect()}
    assert got == {b: (len(p), sum(x is not None for x in p)) for b, p in brands.items()}

    stored = {r.url: r.price for r in shop.catalog().collect()}
    current = {r.url: r.price for r in recs}
    expected = {(u, stored[u], current[u]) for u in stored
                if u in current and stored[u] is not None and current[u] is not None and stored[u] != current[u]}
    assert {(r.url, r.stored_price, r.current_price) for r in jobs.price_changes(spark, sf).collect()} == expected

    listed = {r.url: r.sku for r in shop.listings().collect()}
    expected = {(u, s, current_sku) for u, s in listed.items()
                for current_sku in [next((r.sku for r in recs if r.url == u), None)]
                if s is not None and current_sku is not None and s.strip().lower() != current_sku.strip().lower()}
    assert {(r.url, r.listing_sku, r.page_sku) for r in jobs.sku_mismatch(spark, sf).collect()} == expected


def test_upsert_job_replaces_rows_by_latest_capture(spark, data_dir):
    from shelfspark.plans.shop import Shop

    sf = f"{data_dir}/sf0.01"
    shop = Shop.from_folder(spark, sf)
    recs = {r.url: r for r in shop.records().collect()}
    expected = {u: r for u, r in recs.items()}
    for r in shop.catalog().collect():
        expected.setdefault(r.url, r)
    got = {r.url: r for r in jobs.upsert_products(spark, sf).collect()}
    assert set(got) == set(expected)
    for u, r in got.items():
        assert tuple(r) == tuple(expected[u]), u


def test_diff_stale_orphan_brute_force(spark, data_dir):
    from shelfspark.functions.urls import is_product_url
    from shelfspark.plans.shop import Shop
    from pyspark.sql import functions as F

    sf = f"{data_dir}/sf0.01"
    shop = Shop.from_folder(spark, sf)
    cat = {r.url: r for r in shop.catalog().collect()}
    recs = {r.url: r for r in shop.records().collect()}
    fields = sorted(["name", "sku", "brand", "price", "images", "quantity", "pieces_in_pack", "coverage_m2",
                     "volume_m3", "length_m", "width_m", "thickness_m", "weight_raw", "product_type",
                     "material", "description"])
    doubles = {"coverage_m2", "volume_m3", "length_m", "width_m", "thickness_m"}
    expected = {}
    for u in cat.keys() & recs.keys():
        changed = []
        for f in fields:
            a, b = cat[u][f], recs[u][f]
            if (a is None) != (b is None):
                changed.append(f)
            elif a is not None:
                if f in doubles:
                    if abs(a - b) > 1e-9 * max(abs(a), abs(b)):
                        changed.append(f)
                elif a != b:
                    changed.append(f)
        if changed:
            expected[u] = changed
    got = {r.url: list(r.changed) for r in jobs.catalog_diff(spark, sf).collect()}
    assert got == expected

    flags = shop.flags().collect()
    usable = {r.url for r in flags if r.usable}
    caps = {}
    for r in flags:
        caps.setdefault(r.url, set()).add(r.capture_id)
    stored_ids = {r.url: r.id for r in shop.stored().collect() if r.url is not None}
    expected = {(u, i, len(caps.get(u, ()))) for u, i in stored_ids.items() if u not in usable}
    assert {(r.url, r.id, r.captures) for r in jobs.stale_catalog_entries(spark, sf).collect()} == expected

    seen = {r.url for r in shop.sightings().collect()}
    product_usable = {r.url for r in shop.flags().filter(is_product_url(F.col("url"))).filter("usable").collect()}
    expected = {(u, len(caps[u])) for u in product_usable if u not in seen}
    assert {(r.url, r.captures) for r in jobs.orphan_product_pages(spark, sf).collect()} == expected


def test_census_reports_brute_force(spark, data_dir):
    from shelfspark.plans.shop import Shop

    sf = f"{data_dir}/sf0.01"
    shop = Shop.from_folder(spark, sf)
    rows = jobs.classify_spec_keys(spark, sf).collect()
    census = {}
    for r in rows:
        c = census.setdefault((r.key, r.attribute), [0, set()])
        c[0] += 1
        c[1].add(r.url)
    got = {(r.key, r.attribute): (r.rows, r.pages) for r in jobs.spec_key_census(spark, sf).collect()}
    assert got == {k: (n, len(u)) for k, (n, u) in census.items()}

    per_key = {}
    for r in jobs.spec_rows(spark, sf).collect():
        per_key[r.key] = per_key.get(r.key, 0) + 1
    top = jobs.spec_key_heavy_hitters(spark, sf).collect()
    assert len(top) == min(20, len(per_key))
    assert all(per_key[r.key] == r.est_rows for r in top)
    c20 = sorted(per_key.values(), reverse=True)[min(20, len(per_key)) - 1]
    assert all(r.est_rows >= c20 for r in top)

    flags = {r.capture_id: r for r in shop.flags().collect()}
    groups = {}
    for r in flags.values():
        g = groups.setdefault((r.fetched_at.date(), r.store_region), [0, 0, 0])
        g[0] += 1
        g[1] += int(r.blocked)
        g[2] += int(r.reason == "empty")
    got = {(r.day, r.store_region): [r.captures, r.blocked, r.empty] for r in jobs.blocked_capture_rate(spark, sf).collect()}
    assert got == groups

    listed = shop.listings().collect()
    recs = {r.url: r for r in shop.records().collect()}
    expected = {}
    for r in listed:
        e = expected.setdefault(r.head_url, [0, 0, 0, 0, 0, 0])
        e[0] += 1
        p = recs.get(r.url)
        if p is not None:
            e[1] += 1
            e[2] += p.price is not None
            e[3] += p.brand is not None
            e[4] += None not in (p.length_m, p.width_m, p.thickness_m)
            e[5] += p.volume_m3 is not None
    got = {r.head_url: [r.listed, r.extracted, r.with_price, r.with_brand, r.with_dimensions, r.with_volume]
           for r in jobs.completeness_by_category(spark, sf).collect()}
    assert got == expected


def _py_measure(value, factors):
    import re

    p = " ".join(value.lower().translate(str.maketrans("²³", "23")).replace(",", "").split())
    if "/" in p or " per " in p:
        return None, None
    m = re.fullmatch(r'[^0-9]*?([0-9]+(?:\.[0-9]+)?|\.[0-9]+) *([a-z]+[23]?|")?[^0-9]*', p)
    if not m:
        return None, None
    unit = m.group(2) or ""
    factor = 1.0 if unit == "" else factors.get(unit)
    return unit, (None if factor is None else float(m.group(1)) * factor)


def test_measures_match_an_independent_reading(spark, data_dir):
    import pytest

    from shelfspark.functions.measures import AREA_UNITS, LENGTH_UNITS, VOLUME_UNITS

    sf = f"{data_dir}/sf0.01"
    for job, col, factors in ((jobs.normalize_length, "metres", LENGTH_UNITS),
                              (jobs.normalize_volume, "cubic_metres", VOLUME_UNITS),
                              (jobs.normalize_area, "square_metres", AREA_UNITS)):
        rows = job(spark, sf).collect()
        assert rows
        for r in rows:
            _, want = _py_measure(r.value, factors)
            if want is None:
                assert r[col] is None, r.value
            else:
                assert r[col] == pytest.approx(want, rel=1e-12), r.value


def test_broken_links_brute_force(spark, data_dir):
    import re

    from shelfspark.plans.shop import Shop

    sf = f"{data_dir}/sf0.01"
    shop = Shop.from_folder(spark, sf)
    captured = {r.url for r in shop.captures().select("url").collect()}
    origin = re.compile(r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)")
    expected = {}
    for r in jobs.resolve_links(spark, sf).collect():
        a, b = origin.match(r.src), origin.match(r.dst)
        if a and b and a.group(1).lower() == b.group(1).lower() and a.group(2).lower() == b.group(2).lower() \
                and r.dst not in captured:
            e = expected.setdefault(r.dst, [set(), 0])
            e[0].add(r.src)
            e[1] += 1
    got = {r.dst: (r.n_sources, r.n_links) for r in jobs.broken_links(spark, sf).collect()}
    assert got == {d: (len(s), n) for d, (s, n) in expected.items()}


def test_jsonld_shapes_match_python_json(spark, data_dir):
    import json

    from shelfspark.plans.shop import Shop

    sf = f"{data_dir}/sf0.01"
    shapes = {}
    for r in Shop.from_folder(spark, sf).product_pages().select("url", "slots.jsonld").collect():
        scripts = r.jsonld or []
        if not scripts:
            shape = "none"
        else:
            parsed, valid = [], 0
            for body in scripts:
                try:
                    v = json.loads(body)
                except ValueError:
                    continue
                valid += 1
                parsed.extend(v if isinstance(v, list) else [v])
            if any(isinstance(i, dict) and i.get("@type") == "Product" for i in parsed):
                shape = "product"
            elif valid == 0:
                shape = "invalid"
            else:
                shape = "no_product"
        shapes[shape] = shapes.get(shape, 0) + 1
    assert {r.shape: r.pages for r in jobs.jsonld_shape_census(spark, sf).collect()} == shapes


def test_jsonld_products_match_python_json(spark, data_dir):
    import json
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    from shelfspark.plans.shop import Shop

    def price_of(offers):
        offer = offers[0] if isinstance(offers, list) and offers else offers
        p = offer.get("price") if isinstance(offer, dict) else None
        if isinstance(p, bool) or not isinstance(p, (int, Decimal, str)):
            return None
        try:
            return Decimal(str(p)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None

    sf = f"{data_dir}/sf0.01"
    expected = set()
    for r in Shop.from_folder(spark, sf).product_pages().select("url", "slots.jsonld").collect():
        for sp, body in enumerate(r.jsonld or []):
            try:
                v = json.loads(body, parse_float=Decimal)
            except ValueError:
                continue
            for ip, item in enumerate(v if isinstance(v, list) else [v]):
                if not (isinstance(item, dict) and item.get("@type") == "Product"):
                    continue
                sku = item.get("sku")
                sku = sku if isinstance(sku, str) else (str(sku) if isinstance(sku, (int, Decimal)) and not isinstance(sku, bool) else None)
                brand = item.get("brand")
                brand = brand if isinstance(brand, str) else (
                    brand.get("name") if isinstance(brand, dict) and isinstance(brand.get("name"), str) else None)
                desc = item.get("description") if isinstance(item.get("description"), str) else None
                img = item.get("image")
                imgs = (img,) if isinstance(img, str) else (
                    tuple(img) if isinstance(img, list) and all(isinstance(x, str) for x in img) else None)
                expected.add((r.url, sp, ip, sku, brand, desc, imgs, price_of(item.get("offers"))))
    got = {(r.url, r.script_pos, r.item_pos, r.sku, r.brand, r.description,
            tuple(r.images) if r.images is not None else None, r.price)
           for r in jobs.jsonld_products(spark, sf).collect()}
    assert got == expected


def _collapse(t):
    if t is None:
        return None
    c = " ".join(t.split())
    return c or None


def _resolve_py(base, href):
    from urllib.parse import urljoin

    h = href.strip() if href is not None else ""
    if not h or h.lower().startswith("javascript:"):
        return None
    return urljoin(base, h)


def test_page_fields_match_python_rules(spark, data_dir):
    import re
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    from shelfspark.plans.records import page_details
    from shelfspark.plans.shop import Shop

    sf = f"{data_dir}/sf0.01"
    details = page_details(Shop.from_folder(spark, sf).product_pages()).select(
        "url", "slots", "name", "page_sku", "page_brand", "page_price", "quantity", "images_page").collect()
    assert details
    for r in details:
        s = r.slots
        h = _collapse(s.heading)
        if h is not None:
            name = (h.split("(", 1)[0].strip() or None) if ("(" in h and ")" in h) else h
        else:
            name = (s.og_title or "").strip() or None
        assert r.name == name, r.url

        el = _collapse(s.sku_text)
        el = el.replace("(", "").replace(")", "").strip() if el else None
        sku = el or ((s.sku_meta or "").strip() or None) or r.url.split("?")[0].split("#")[0].rsplit("/", 1)[-1]
        assert r.page_sku == sku, r.url

        assert r.page_brand == ((s.brand_alt or "").strip() or None), r.url

        digits = re.sub(r"[^0-9.]", "", _collapse(s.price_text) or "")
        try:
            price = Decimal(digits).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if digits else None
        except InvalidOperation:
            price = None
        assert r.page_price == (price if price else None), r.url

        q = (s.quantity or "").strip()
        assert r.quantity == (int(q) if re.fullmatch(r"[+-]?[0-9]+", q) and -2**31 <= int(q) < 2**31 else None), r.url

        imgs = []
        for img in s.images:
            src = img.src if (img.src or "").strip() else img.data_src
            u = _resolve_py(r.url, src)
            if u is None:
                continue
            u = re.sub(r",+$", "", u.split("?", 1)[0])
            u = re.sub("_small|_medium|_thumbnail", "", u)
            if u and "placeholder" not in u.lower() and u not in imgs:
                imgs.append(u)
        assert (r.images_page or []) == imgs, r.url


def test_descriptions_match_python_rules(spark, data_dir):
    from shelfspark.plans.records import page_details
    from shelfspark.plans.shop import Shop

    sf = f"{data_dir}/sf0.01"
    rows = page_details(Shop.from_folder(spark, sf).product_pages()).select(
        "url", "slots", F.col("jl.description").alias("jd")).collect()
    got = {r.url: r.description for r in jobs.description_bullets(spark, sf).collect()}

    def dup(a, b):
        return a[:50] in b or b[:50] in a

    for r in rows:
        jd = r.jd.strip() if r.jd is not None and r.jd.strip() else None
        parts = [jd] if jd else []
        for c in r.slots.descriptions:
            c = _collapse(c)
            if c and len(c) > 30 and not any(dup(c, p) for p in parts):
                parts.append(c)
                break
        bullets = r.slots.bullets
        if bullets:
            first_parent = bullets[0].parent
            texts = [_collapse(b.text) for b in bullets if b.parent == first_parent]
            texts = [t for t in texts if t]
            if texts and not any(texts[0][:30] in p for p in parts):
                parts.append("Key Features:" + "".join("\n• " + t for t in texts))
        assert got[r.url] == ("\n\n".join(parts) if parts else None), r.url
