"""Named jobs over a folder of shop tables.

Each job takes (spark, folder), where the folder holds page_captures,
crawl_seeds, stored_products and legacy_products as `<table>.parquet`, and
returns a DataFrame. Jobs that write (snapshots, exports, rejects) write
under the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark import schema as S
from shelfspark.functions import measures as M
from shelfspark.functions.text import strip_ws
from shelfspark.functions.urls import is_product_url
from shelfspark.operators import captures as C
from shelfspark.operators import catalog as K
from shelfspark.operators import jsonld as J
from shelfspark.operators import links as L
from shelfspark.operators import specs as SP
from shelfspark.operators.extract import extract_elements
from shelfspark.plans import ordering as O
from shelfspark.plans.records import RECORD_SLOTS, page_details
from shelfspark.plans.records import product_records as records_of
from shelfspark.plans.shop import Shop
from shelfspark.session import materialize, work_path
from shelfspark.sources.captures import check_files

log = logging.getLogger("shelfspark")

# Slots of a page that a product's SKU comes from.
SKU_SLOTS = ("sku_text", "sku_meta", "jsonld")


def _shop(spark: SparkSession, folder: str) -> Shop:
    return Shop.from_folder(spark, folder)


def _product_rows(pages: DataFrame) -> DataFrame:
    """Parsed product pages with their kept and classified specification rows."""
    d = pages.select(
        "url", F.posexplode(SP.with_measures(SP.classified_rows(SP.page_spec_rows(F.col("slots.spec_rows"))))).alias("i", "r")
    )
    return d.select("url", "r.*").withColumn("pos", F.col("pos").cast("int"))


# -- captures --------------------------------------------------------------

def flag_blocked_pages(spark, folder):
    return C.flag_blocked_pages(_shop(spark, folder).captures())


def ingest_captures(spark, folder):
    """Accepted captures, written as a table with the rejects beside it.

    A file whose columns differ from the declared ones fails the job.
    """
    shop = _shop(spark, folder)
    check_files(spark, shop.captures_path, S.CAPTURES)
    accepted, rejects = C.ingest_captures(shop.captures())
    out = work_path(spark, "ingest")
    accepted.write.parquet(f"{out}/accepted")
    rejects.write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/accepted")


def latest_captures(spark, folder):
    shop = _shop(spark, folder)
    return C.latest_captures(shop.captures(), shop.flags())


def extract_elements_job(spark, folder):
    shop = _shop(spark, folder)
    return extract_elements(shop.latest().select("url", "capture_id", "html"))


# -- links and listings ----------------------------------------------------

def resolve_links(spark, folder):
    return L.resolve_links(_shop(spark, folder).all_pages(only=("links",)))


def category_links(spark, folder):
    return L.category_links(_shop(spark, folder).all_pages(only=("cat_links",)))


def listing_cards(spark, folder):
    return L.listing_cards(_shop(spark, folder).all_pages(only=("cards",)))


def listing_link_fallback(spark, folder):
    return L.listing_link_fallback(_shop(spark, folder).all_pages(only=L.STUB_SLOTS))


def classify_pages(spark, folder):
    return L.classify_pages(_shop(spark, folder).all_pages(only=L.SITE_SLOTS))


def category_walk(spark, folder):
    return _shop(spark, folder).walk()


def category_reach_all_depths(spark, folder):
    w = _shop(spark, folder).walk(max_depth=None)
    return w.select("url", "depth", "kind", (F.col("depth") > 3).alias("beyond_limit"))


def pagination_chain(spark, folder):
    return _shop(spark, folder).chains()


def union_listings(spark, folder):
    return _shop(spark, folder).sightings()


def crawl_listings(spark, folder):
    """Listing phase; the walk, its category edges, the chains and the listings are written out."""
    shop = _shop(spark, folder)
    listings = shop.listings()
    out = work_path(spark, "crawl")
    shop.walk().write.parquet(f"{out}/walk")
    shop.walked_edges().write.parquet(f"{out}/edges")
    shop.chains().write.parquet(f"{out}/chains")
    listings.write.parquet(f"{out}/listings")
    return spark.read.parquet(f"{out}/listings")


def new_products(spark, folder):
    shop = _shop(spark, folder)
    return K.new_products(shop.listings(), shop.stored())


def limit_products(spark, folder, n: int | None = 100):
    shop = _shop(spark, folder)
    cands = K.new_products(shop.listings(), shop.stored()).select(*S.LISTING_COLUMNS)
    if not n:
        return cands
    return cands.orderBy("path", "page_no", "pos", "url").limit(n)


def multi_category_products(spark, folder):
    s = _shop(spark, folder).sightings()
    return (
        s.groupBy("url")
        .agg(F.count_distinct("head_url").alias("heads"), F.count("*").alias("sightings"))
        .filter(F.col("heads") >= 2)
    )


def run_counts(spark, folder):
    shop = _shop(spark, folder)
    per_page = shop.sightings().groupBy("head_url", "page_no").agg(F.count("*").alias("products"))
    rows = shop.chains().join(per_page, ["head_url", "page_no"], "left").select(
        "head_url", "page_no", F.col("url").alias("listing_url"),
        F.coalesce(F.col("products"), F.lit(0)).cast("long").alias("products"),
    )
    from pyspark.sql import Window

    w = Window.partitionBy("head_url").orderBy("page_no").rowsBetween(Window.unboundedPreceding, 0)
    out = rows.withColumn("running_total", F.sum("products").over(w).cast("long"))
    path = work_path(spark, "run-counts")
    out.write.parquet(path)
    saved = spark.read.parquet(path)
    totals = saved.agg(F.sum("products").alias("stubs"), F.count("*").alias("rows")).first()
    log.info("collected %d product stubs; %d rows saved", totals.stubs or 0, totals.rows)
    return saved


def pagination_cycles(spark, folder):
    shop = _shop(spark, folder)
    chains = shop.chains()
    last = chains.groupBy("head_url").agg(
        F.max_by("url", "page_no").alias("last_url"), F.count("*").cast("int").alias("pages")
    )
    nxt = shop.site_nodes().select(F.col("url").alias("last_url"), F.col("next_url").alias("target_url"))
    back = chains.select("head_url", F.col("url").alias("target_url"), F.col("page_no").alias("target_page_no"))
    return last.join(nxt, "last_url").join(back, ["head_url", "target_url"]).select(
        "head_url", "last_url", "target_url", "target_page_no", "pages"
    )


def orphan_product_pages(spark, folder):
    shop = _shop(spark, folder)
    flagged = shop.flags().filter(is_product_url(F.col("url")))
    per_url = flagged.select("url", "capture_id", "usable").dropDuplicates(["capture_id"]).groupBy("url").agg(
        F.count("*").alias("captures"), F.count_if("usable").alias("n_usable")
    ).filter(F.col("n_usable") > 0)
    seen = shop.sightings().select("url")
    return per_url.join(seen, "url", "left_anti").select("url", "captures")


def broken_links(spark, folder):
    shop = _shop(spark, folder)
    links = L.resolve_links(shop.all_pages(only=("links",)))
    origin = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)"
    same = (F.lower(F.regexp_extract("src", origin, 1)) == F.lower(F.regexp_extract("dst", origin, 1))) & (
        F.lower(F.regexp_extract("src", origin, 2)) == F.lower(F.regexp_extract("dst", origin, 2))
    ) & F.col("dst").rlike(origin)
    captured = shop.captures().select(F.col("url").alias("dst")).distinct()
    # counted first, so that a link on every page is one row when it is joined
    counted = links.filter(same).groupBy("dst").agg(F.count_distinct("src").alias("n_sources"), F.count("*").alias("n_links"))
    return counted.join(captured, "dst", "left_anti")


def department_product_counts(spark, folder):
    shop = _shop(spark, folder)
    stored = K.stored_urls(shop.stored()).distinct().withColumn("is_stored", F.lit(1))
    per_seed = (
        shop.listings()
        .join(stored, "url", "left")
        .groupBy(F.col("path")[0].alias("seed_pos"))
        .agg(F.count("*").alias("products"), F.count("is_stored").alias("stored"))
    )
    seeds = shop.seeds()
    return seeds.join(per_seed, "seed_pos", "left").select(
        "seed_pos", "url",
        F.coalesce("products", F.lit(0)).cast("long").alias("products"),
        F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
    )


# -- product fields --------------------------------------------------------

def _details(spark, folder, only: tuple[str, ...] = RECORD_SLOTS) -> DataFrame:
    return page_details(_shop(spark, folder).product_pages(only=only))


def product_name(spark, folder):
    return _details(spark, folder).select("url", "name")


def product_sku(spark, folder):
    return _details(spark, folder).select("url", F.col("page_sku").alias("sku"))


def product_brand(spark, folder):
    return _details(spark, folder).select("url", F.col("page_brand").alias("brand"))


def product_price(spark, folder):
    return _details(spark, folder).select("url", F.col("page_price").alias("price"))


def product_quantity(spark, folder):
    return _details(spark, folder).select("url", "quantity")


def product_images(spark, folder):
    return _details(spark, folder).select("url", F.col("images_page").alias("images"))


def product_defaults(spark, folder, supplier=None, region=None):
    shop = _shop(spark, folder)
    from shelfspark.operators.fields import product_defaults as defaults

    sup, reg = defaults(F.col("store_region"), supplier or shop.supplier, region or shop.region)
    return shop.latest(products_only=True).select("url", sup.alias("supplier"), reg.alias("region"))


def jsonld_products(spark, folder):
    return J.jsonld_products(_shop(spark, folder).product_pages(only=("jsonld",)))


def jsonld_overlay(spark, folder):
    d = _details(spark, folder, only=("jsonld", "sku_text", "sku_meta", "brand_alt", "price_text"))
    return d.select(
        "url",
        F.coalesce("jl.sku", "page_sku").alias("sku"),
        F.coalesce("jl.brand", "page_brand").alias("brand"),
        F.coalesce("jl.price", "page_price").alias("price"),
        F.when(strip_ws(F.col("jl.description")) != "", strip_ws(F.col("jl.description"))).alias("description"),
        F.col("jl.images").alias("images"),
    )


def description_text(spark, folder):
    from shelfspark.operators.fields import description_text as joined

    return _details(spark, folder).select("url", joined(F.col("parts")).alias("description"))


def description_bullets(spark, folder):
    from shelfspark.operators.fields import description_with_bullets

    return _details(spark, folder).select(
        "url", description_with_bullets(F.col("parts"), F.col("bullets")).alias("description")
    )


def spec_rows(spark, folder):
    pages = _shop(spark, folder).product_pages()
    return pages.select("url", F.explode(SP.page_spec_rows(F.col("slots.spec_rows"))).alias("r")).select(
        "url", F.col("r.pos").cast("int").alias("pos"), "r.key", "r.value"
    )


def classify_spec_keys(spark, folder):
    return _product_rows(_shop(spark, folder).product_pages()).select("url", "pos", "key", "value", "attribute")


def normalize_length(spark, folder):
    rows = _product_rows(_shop(spark, folder).product_pages())
    return rows.filter(F.col("attribute").isin(*SP.DIMENSIONS)).select("url", "pos", "value", "metres")


def normalize_volume(spark, folder):
    rows = _product_rows(_shop(spark, folder).product_pages())
    return rows.filter(F.col("attribute") == "volume").select("url", "pos", "value", "cubic_metres")


def normalize_area(spark, folder):
    rows = _product_rows(_shop(spark, folder).product_pages())
    return rows.filter(F.col("attribute") == "coverage").select("url", "pos", "value", "square_metres")


def weight_from_volume(spark, folder):
    pages = _shop(spark, folder).product_pages()
    return pages.select(
        "url", F.explode(SP.weight_rows(SP.page_spec_rows(F.col("slots.spec_rows")))).alias("r")
    ).select("url", F.col("r.pos").cast("int").alias("pos"), F.col("r.value").alias("weight_raw"))


def pivot_dimensions(spark, folder):
    d = _details(spark, folder)
    has = F.exists("rows", lambda r: r["attribute"].isin(*SP.DIMENSIONS))
    return d.filter(has).select("url", "dims.*")


def pivot_attributes(spark, folder):
    d = _details(spark, folder)
    has = F.exists("rows", lambda r: r["attribute"].isNotNull())
    return d.filter(has).select(
        "url", "attrs.pieces_in_pack", "attrs.weight_raw", "attrs.product_type", "attrs.material",
        "attrs.coverage_raw", "attrs.coverage_m2", "attrs.volume_m3",
    )


def estimate_bulk_volume(spark, folder):
    d = _details(spark, folder)
    est = SP.bulk_estimate(F.col("name"), F.col("specs"), F.col("attrs.volume_m3"))
    return d.select("url", est.alias("volume_m3")).filter(F.col("volume_m3").isNotNull()).withColumn(
        "volume_source", F.lit("estimated")
    )


def calculate_volume(spark, folder):
    d = _details(spark, folder, only=("heading", "og_title", "spec_rows"))
    est = SP.bulk_estimate(F.col("name"), F.col("specs"), F.col("attrs.volume_m3"))
    calc = SP.calculated_volume(F.col("dims.length_m"), F.col("dims.width_m"), F.col("dims.thickness_m"))
    return (
        d.filter(F.col("attrs.volume_m3").isNull() & est.isNull())
        .select("url", calc.alias("volume_m3"))
        .filter(F.col("volume_m3").isNotNull())
        .withColumn("volume_source", F.lit("calculated"))
    )


def product_records(spark, folder):
    return _shop(spark, folder).records()


def new_product_details(spark, folder):
    """Product pages not yet in the catalogue, with their key fields.

    The anti join runs on the raw pages, before any parsing, so stored
    products cost no extraction work.
    """
    shop = _shop(spark, folder)
    new_urls = (
        shop.flags().filter("usable").select("url").filter(is_product_url(F.col("url"))).distinct()
        .join(K.stored_urls(shop.stored()), "url", "left_anti")
    )
    recs = shop.records(new_urls)
    return recs.select(
        "url", "name", "sku", "brand", "price", "length_m", "width_m", "thickness_m", "volume_m3", "volume_source"
    )


# -- catalogue -------------------------------------------------------------

def typed_stored_catalog(spark, folder):
    return _shop(spark, folder).catalog()


def catalog_projection(spark, folder):
    return K.catalog_projection(_shop(spark, folder).records())


def enrich_listing(spark, folder):
    shop = _shop(spark, folder)
    new = K.new_products(shop.listings(), shop.stored())
    return K.enrich_listing(new, shop.records(new))


def upsert_products(spark, folder):
    """Apply the product pages' updates to the stored catalogue by url.

    Every usable capture is an update; the latest one per url wins. The
    winner is decided by (fetched_at, capture_id), known before parsing, so
    only the winning capture of each url is parsed.
    """
    shop = _shop(spark, folder)
    latest = shop.latest(products_only=True).select("url", "capture_id", "fetched_at", "store_region", "html")
    updates = records_of(extract_elements(latest), shop.supplier, shop.region)
    # the updates are already reduced to the winner per url, so applying
    # them is a whole-row replacement by url (see K.upsert_products for the
    # general case of several updates per url)
    result = K.replace_rows(shop.catalog(), updates)
    out = work_path(spark, "catalog")
    result.write.parquet(out)
    return spark.read.parquet(out)


def stale_catalog_entries(spark, folder):
    shop = _shop(spark, folder)
    stored = shop.stored().filter(F.col("url").isNotNull()).select("url", "id")
    usable = shop.usable_urls()
    stats = shop.flags().select("url", "capture_id", "fetched_at").dropDuplicates(["capture_id"]).groupBy("url").agg(
        F.count("*").alias("captures"), F.max("fetched_at").alias("last_fetched_at")
    )
    return stored.join(usable, "url", "left_anti").join(stats, "url", "left").select(
        "url", "id", F.coalesce("captures", F.lit(0)).cast("long").alias("captures"), "last_fetched_at"
    )


def price_changes(spark, folder):
    shop = _shop(spark, folder)
    s = shop.catalog().select("url", F.col("price").alias("stored_price"))
    p = shop.records(K.stored_urls(shop.stored())).select("url", F.col("price").alias("current_price"))
    j = s.join(p, "url").filter(
        F.col("stored_price").isNotNull() & F.col("current_price").isNotNull() & (F.col("stored_price") != F.col("current_price"))
    )
    change = (F.col("current_price") - F.col("stored_price")).cast("decimal(13,2)")
    return j.select(
        "url", "stored_price", "current_price", change.alias("change"),
        (F.lit(100.0) * change.cast("double") / F.col("stored_price").cast("double")).alias("change_pct"),
    )


_DIFF_FIELDS = [
    "name", "sku", "brand", "price", "images", "quantity", "pieces_in_pack", "coverage_m2", "volume_m3",
    "length_m", "width_m", "thickness_m", "weight_raw", "product_type", "material", "description",
]
_DOUBLE_FIELDS = {"coverage_m2", "volume_m3", "length_m", "width_m", "thickness_m"}


def catalog_diff(spark, folder):
    shop = _shop(spark, folder)
    s = shop.catalog().alias("s")
    p = shop.records(K.stored_urls(shop.stored())).alias("p")
    j = s.join(p, "url")
    flags = []
    for f in sorted(_DIFF_FIELDS):
        a, b = F.col(f"s.{f}"), F.col(f"p.{f}")
        if f in _DOUBLE_FIELDS:
            unequal = F.abs(a - b) > F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
        else:
            unequal = a != b
        differs = (a.isNull() != b.isNull()) | (a.isNotNull() & b.isNotNull() & unequal)
        flags.append(F.when(differs, F.lit(f)))
    changed = F.array_compact(F.array(*flags))
    return j.select("url", changed.alias("changed")).withColumn("n_changed", F.size("changed")).filter(
        F.col("n_changed") > 0
    )


def migrate_legacy_catalog(spark, folder):
    """Create the catalogue table if absent, then add the legacy dump to it in its layout."""
    from shelfspark.sources.tables import migrate_catalog

    return migrate_catalog(spark, _shop(spark, folder).legacy(), work_path(spark, "catalog-table"))


def export_csv(spark, folder):
    from shelfspark.sources.sinks import export_csv as write_csv, no_export, read_export

    path = work_path(spark, "export")
    written = write_csv(_shop(spark, folder).catalog(), path)
    return read_export(spark, path) if written else no_export(spark)


def catalog_rejects(spark, folder):
    from shelfspark.plans.build import rejects

    return rejects(_shop(spark, folder))


def build_catalog(spark, folder, n: int | None = None, refresh: bool = False):
    from shelfspark.plans.build import build_catalog as build

    return build(_shop(spark, folder), n=n, refresh=refresh).catalog


def refresh_catalog(spark, folder):
    return build_catalog(spark, folder, refresh=True)


# -- reports ---------------------------------------------------------------

COMPLETENESS_FIELDS = [
    "name", "sku", "supplier", "price", "images", "region", "brand", "quantity", "pieces_in_pack",
    "coverage_m2", "volume_m3", "length_m", "width_m", "thickness_m", "weight_raw", "product_type",
    "material", "description",
]


def is_filled(field: str) -> Column:
    """Whether a record has a value in a field; an empty list of images is none."""
    value = F.col(field)
    return (value.isNotNull() & (F.size(value) > 0)) if field == "images" else value.isNotNull()


def field_completeness_of(records: DataFrame) -> DataFrame:
    counts = records.agg(
        F.count("*").alias("_n"), *[F.count_if(is_filled(c)).alias(c) for c in COMPLETENESS_FIELDS]
    )
    stacked = counts.select(
        "_n",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("filled")) for c in COMPLETENESS_FIELDS])
        ).alias("f"),
    )
    return stacked.select("f.field", "f.filled", (F.col("_n") - F.col("f.filled")).alias("missing"))


def field_completeness(spark, folder):
    return field_completeness_of(_shop(spark, folder).records())


def duplicate_skus(spark, folder):
    r = _shop(spark, folder).records(only=SKU_SLOTS).filter(F.col("sku").isNotNull()).select("sku", "url").distinct()
    return (
        r.groupBy("sku")
        .agg(F.sort_array(F.collect_list("url")).alias("urls"), F.count("*").alias("n"))
        .filter(F.col("n") >= 2)
    )


def spec_key_census(spark, folder):
    rows = _product_rows(_shop(spark, folder).product_pages())
    return rows.groupBy("key", "attribute").agg(
        F.count("*").alias("rows"), F.count_distinct("url").alias("pages")
    )


def unit_census(spark, folder):
    rows = _product_rows(_shop(spark, folder).product_pages())
    attribute = F.col("attribute")
    kind = (
        F.when(attribute.isin(*SP.DIMENSIONS), F.lit("length"))
        .when(attribute == "volume", F.lit("volume"))
        .when(attribute == "coverage", F.lit("area"))
    )
    converted = (
        F.when(kind == "length", F.col("metres")).when(kind == "volume", F.col("cubic_metres")).otherwise(F.col("square_metres"))
    )
    measured = rows.select(kind.alias("kind"), M.measure_unit(F.col("value")).alias("unit"), converted.alias("converted"))
    return measured.filter(F.col("kind").isNotNull()).groupBy("kind", "unit").agg(
        F.count("*").alias("rows"), F.count("converted").alias("converted")
    )


def jsonld_shape_census(spark, folder):
    pages = _shop(spark, folder).product_pages()
    js = F.col("slots.jsonld")
    shape = (
        F.when(F.size(js) == 0, F.lit("none"))
        .when(F.size(J.page_products(js)) > 0, F.lit("product"))
        .when(F.forall(js, lambda b: J.strict_json(b).isNull()), F.lit("invalid"))
        .otherwise(F.lit("no_product"))
    )
    return pages.groupBy(shape.alias("shape")).agg(F.count("*").alias("pages"))


def completeness_by_category(spark, folder):
    shop = _shop(spark, folder)
    listings = shop.listings()
    read = ("heading", "og_title", "brand_alt", "price_text", "jsonld", "spec_rows")
    recs = shop.records(listings, only=read).withColumn("_has", F.lit(1))
    j = listings.select("url", "head_url").join(recs, "url", "left")
    dims = F.col("length_m").isNotNull() & F.col("width_m").isNotNull() & F.col("thickness_m").isNotNull()
    return j.groupBy("head_url").agg(
        F.count("*").alias("listed"),
        F.count("_has").alias("extracted"),
        F.count("price").alias("with_price"),
        F.count("brand").alias("with_brand"),
        F.count_if(dims).alias("with_dimensions"),
        F.count("volume_m3").alias("with_volume"),
    )


def price_stats_by_type(spark, folder):
    r = _shop(spark, folder).records()
    return r.groupBy("product_type").agg(
        F.count("*").alias("products"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )


def brand_summary(spark, folder):
    r = _shop(spark, folder).records()
    return r.groupBy("brand").agg(
        F.count("*").alias("products"),
        F.count("price").alias("priced"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )


def sku_mismatch(spark, folder):
    shop = _shop(spark, folder)
    listings = shop.listings().select("url", F.col("sku").alias("listing_sku"))
    recs = shop.records(listings, only=SKU_SLOTS).select("url", F.col("sku").alias("page_sku"))
    j = listings.join(recs, "url")
    def norm(c):
        return F.lower(strip_ws(F.col(c)))

    return j.filter(
        F.col("listing_sku").isNotNull() & F.col("page_sku").isNotNull() & (norm("listing_sku") != norm("page_sku"))
    )


def blocked_capture_rate(spark, folder):
    flags = _shop(spark, folder).flags()
    rows = flags.select(
        "capture_id", F.to_date("fetched_at").alias("day"), "store_region", "blocked",
        (F.col("reason") == "empty").alias("empty"),
    ).dropDuplicates(["capture_id"])
    return rows.groupBy("day", "store_region").agg(
        F.count("*").alias("captures"), F.count_if("blocked").alias("blocked"), F.count_if("empty").alias("empty")
    ).withColumn("blocked_share", F.col("blocked") / F.col("captures"))


def late_captures(spark, folder):
    caps = _shop(spark, folder).captures().select("capture_id", "url", "fetched_at").dropDuplicates(["capture_id"])
    with_prior = O.prior_running_max(caps, "capture_id", "fetched_at")
    late = with_prior.filter(F.col("fetched_at") < F.col("prior_max"))
    secs = F.floor(
        (F.unix_micros(F.col("prior_max")) - F.unix_micros(F.col("fetched_at"))) / F.lit(1_000_000)
    ).cast("long")
    return late.select("capture_id", "url", "fetched_at", secs.alias("late_seconds"))


def capture_prices(shop: Shop) -> DataFrame:
    """Page price of every usable product capture, by the JSON-LD overlay rule."""
    parsed = C.parsed_captures(shop.captures(), only=("jsonld", "price_text"))
    jl = J.overlay_values(J.page_products(F.col("slots.jsonld")))
    from shelfspark.operators.fields import product_price as page_price

    priced = parsed.select(
        "capture_id", "url", "fetched_at", "store_region",
        F.coalesce(jl["price"], page_price(F.col("slots"))).alias("price"),
    )
    return priced.filter(F.col("price").isNotNull()).dropDuplicates(["capture_id"])


def price_changes_in(prices: DataFrame) -> DataFrame:
    """The first price of each url and every later one that differs from the one before, in order of fetching."""
    hour = F.floor(F.unix_micros("fetched_at") / F.lit(3_600_000_000)).cast("long")
    out = O.value_changes(prices, "url", ["fetched_at", "capture_id"], "price", hour)
    return out.select("url", "capture_id", "fetched_at", "price", "previous_price")


def price_history(spark, folder):
    return price_changes_in(capture_prices(_shop(spark, folder)))


def approx_price_quantiles(spark, folder):
    r = _shop(spark, folder).records().filter(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], 10000)
    return r.groupBy("product_type").agg(F.count("*").alias("n"), q.alias("q")).select(
        "product_type", "n", F.col("q")[0].cast(S.PRICE).alias("p50"), F.col("q")[1].cast(S.PRICE).alias("p90")
    )


def approx_distinct_urls_by_region(spark, folder):
    """Approximate distinct urls captured successfully per store region.

    One theta sketch per region, which is exact as long as it holds all
    urls and within about 1% beyond.
    """
    usable = _shop(spark, folder).flags().filter("usable").select("store_region", "url")
    urls = F.theta_sketch_estimate(F.theta_sketch_agg("url", 14))
    return usable.groupBy("store_region").agg(urls.alias("urls"))


def spec_key_heavy_hitters(spark, folder, k: int = 20):
    rows = _shop(spark, folder).product_pages().select(
        F.explode(SP.page_spec_rows(F.col("slots.spec_rows"))).alias("r")
    )
    counts = rows.groupBy(F.col("r.key").alias("key")).agg(F.count("*").alias("est_rows"))
    return counts.orderBy(F.col("est_rows").desc(), "key").limit(k)


def renamed_products(spark, folder):
    """Product urls superseded by a newer url with the same SKU.

    A renamed product page is captured under a second url that carries the
    same SKU. Per SKU, the current url is the one whose page was fetched
    last; every other url of that SKU is reported once, with the current url
    and whether the stale url is still stored in the catalogue. One row per
    stale url (never all pairs), and the current url per SKU comes from a
    partial aggregate, so a SKU on many urls stays spread out.
    """
    shop = _shop(spark, folder)
    recs = shop.records(keep=("fetched_at",)).filter(F.col("sku").isNotNull()).select("url", "sku", "fetched_at")
    recs = materialize(recs, "record-skus")
    current = recs.groupBy("sku").agg(
        F.max_by("url", F.struct("fetched_at", "url")).alias("current_url"),
        F.max("fetched_at").alias("current_fetched_at"),
        F.count("*").alias("urls"),
    ).filter(F.col("urls") >= 2)
    stored = K.stored_urls(shop.stored()).distinct().withColumn("stored", F.lit(True))
    stale = recs.join(current, "sku").filter(F.col("url") != F.col("current_url"))
    return stale.join(stored, "url", "left").select(
        "url", "sku", F.col("fetched_at").alias("last_fetched_at"), "current_url", "current_fetched_at",
        F.coalesce("stored", F.lit(False)).alias("stored"),
    )


def image_host_census(spark, folder):
    """Hosts serving product images, with how many products and images use each.

    Images of product records (gallery images, else JSON-LD images) are
    grouped by their lower-cased host; relative or host-less values count
    under a null host. Shows images served from outside the shop's own image
    host. Partial counts per host keep a dominant host spread out.
    """
    recs = _shop(spark, folder).records().select("url", F.explode("images").alias("image"))
    host = F.lower(F.regexp_extract("image", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1))
    per = recs.select("url", F.when(host != "", host).alias("host"))
    return per.groupBy("host").agg(
        F.count_distinct("url").alias("products"), F.count("*").alias("images")
    )


def listing_price_drift(spark, folder):
    """Products whose listing-card price differs from their product-page price.

    The card price is the one on the product's first sighting (crawl
    listings); the page price is the product record's. Rows where both are
    known and differ, with the difference page minus card.
    """
    shop = _shop(spark, folder)
    listings = shop.listings().select("url", "listing_url", "pos")
    cards = L.card_prices(shop.site_pages())
    recs = shop.records(listings).select("url", F.col("price").alias("page_price"))
    j = listings.join(cards, ["listing_url", "pos"]).join(recs, "url")
    return j.filter(
        F.col("card_price").isNotNull() & F.col("page_price").isNotNull() & (F.col("card_price") != F.col("page_price"))
    ).select(
        "url", "listing_url", "card_price", "page_price",
        (F.col("page_price") - F.col("card_price")).cast("decimal(13,2)").alias("difference"),
    )


def region_price_spread(spark, folder):
    """Per product and day, the lowest and highest page price across store regions.

    A region's price is that of its last usable capture of the UTC day
    (JSON-LD overlay rule), so a price that changes everywhere during the day
    is no spread. Rows with two or more regions (a null region counts as one)
    and differing prices.
    """
    prices = capture_prices(_shop(spark, folder)).withColumn("day", F.to_date("fetched_at"))
    last = F.max_by("price", F.struct("fetched_at", "capture_id")).alias("price")
    per = prices.groupBy("url", "day", "store_region").agg(last).groupBy("url", "day").agg(
        F.count("*").alias("regions"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return per.filter((F.col("regions") >= 2) & (F.col("min_price") != F.col("max_price"))).withColumn(
        "spread", (F.col("max_price") - F.col("min_price")).cast("decimal(13,2)")
    )
