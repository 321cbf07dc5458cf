"""History of the shop: states of product pages, price development, and when products were listed.

All jobs read every usable capture once and then work on light columns only. A
product with a large part of all captures is cut into runs of bounded length
wherever its captures must be put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark import schema as S
from shelfspark.operators import captures as C
from shelfspark.operators.links import STUB_SLOTS, with_stubs
from shelfspark.plans.ordering import value_changes, with_positions
from shelfspark.plans.records import RECORD_SLOTS, product_records
from shelfspark.plans.shop import Shop
from shelfspark.session import materialize

# Captures of one product that are compared in one task.
RUN_CAPTURES = 100_000
# What makes a new version of a product: the region says where a page was read, not what it said.
COMPARED = sorted(c for c in S.CATALOG_COLUMNS if c not in ("url", "region"))


def capture_records(shop: Shop, only: tuple[str, ...] = RECORD_SLOTS) -> DataFrame:
    """The record of every usable capture of a product page, with capture_id and fetched_at; copies stay.

    With `only`, the fields that come from other slots of the page are not to be used.
    """
    return product_records(C.parsed_captures(shop.captures(), only), shop.supplier, shop.region, keep=("capture_id", "fetched_at"))


def versions_of(records: DataFrame, run: int = RUN_CAPTURES) -> DataFrame:
    """Versions of each url in `records` (capture_id, fetched_at and the catalogue's columns).

    Captures are compared by a 64-bit hash of each column. Every version keeps
    the place of its first capture among those of its url, so its length and
    its end come from the next version alone.
    """
    hashes = F.array(*[F.xxhash64(F.col(c).isNull(), c) for c in COMPARED]).alias("hashes")
    seen = records.select("url", "capture_id", "fetched_at", hashes).dropDuplicates(["capture_id"])
    placed = with_positions(seen, "url", ["fetched_at", "capture_id"])
    starts = value_changes(placed, "url", ["position"], "hashes", F.floor(F.col("position") / run))
    differs = F.transform(F.arrays_zip("hashes", "previous_hashes"), lambda h: h["hashes"] != h["previous_hashes"])
    names = F.array(*map(F.lit, COMPARED))
    changed = F.when(F.col("position") > 0, F.filter(names, lambda _, i: F.get(differs, i)))
    starts = starts.select(
        "url", "capture_id", F.col("fetched_at").alias("valid_from"), F.col("position").alias("first"), F.col("group_size").alias("n"), changed.alias("changed")
    )
    numbered = with_positions(starts, "url", ["first"]).withColumn("version", (F.col("position") + 1).cast("int"))
    numbered = materialize(numbered.drop("position", "group_size"), "version-starts")
    following = numbered.select("url", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"), F.col("first").alias("next_first"))
    versions = numbered.join(following, ["url", "version"], "left")
    captures = F.coalesce("next_first", "n") - F.col("first")
    versions = versions.select("capture_id", "version", "valid_from", "valid_to", captures.alias("captures"), "changed")
    joined = versions.join(records, "capture_id").dropDuplicates(["capture_id"])
    given = [c for c in S.CATALOG_COLUMNS if c not in ("url", "region")]
    return joined.select("url", "version", "valid_from", "valid_to", "captures", "changed", *given)


def product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that a product page went through, with the period in which it held and what changed.

    A return to an earlier state is a new version; the last version has no end.
    """
    return versions_of(materialize(capture_records(Shop.from_folder(spark, folder)), "capture-records"))


def price_index_of(prices: DataFrame) -> DataFrame:
    """Chained price index per product type and day: product_type, day, products, price_index.

    `prices` has url, product_type, capture_id, fetched_at and price. A price
    holds until the product's next one, so only days with a new price move the
    index: the logarithms of all changes of a day are added up and divided by
    the number of products that had a price before. The type of a product is
    that of its latest row.
    """
    latest = F.struct("fetched_at", "capture_id")
    types = prices.groupBy("url").agg(F.max_by("product_type", latest).alias("product_type"))
    daily = prices.where("price > 0").groupBy("url", F.to_date("fetched_at").alias("day")).agg(F.max_by("price", latest).alias("price"))
    before = F.lag("price").over(Window.partitionBy("url").orderBy("day"))
    steps = daily.withColumn("before", before).join(types, "url")
    ratio = F.ln(F.col("price").cast("double")) - F.ln(F.col("before").cast("double"))
    per_day = steps.groupBy("product_type", "day").agg(
        F.coalesce(F.sum(ratio), F.lit(0.0)).alias("moved"), F.count_if(F.col("before").isNull()).alias("first_prices")
    )
    upto = Window.partitionBy("product_type").orderBy("day")
    per_day = per_day.withColumn("products", F.sum("first_prices").over(upto))
    mean = F.coalesce(F.try_divide("moved", F.col("products") - F.col("first_prices")), F.lit(0.0))
    return per_day.withColumn("mean", mean).select(
        "product_type", "day", "products", (F.lit(100.0) * F.exp(F.sum("mean").over(upto))).alias("price_index")
    )


def price_index(spark: SparkSession, folder: str) -> DataFrame:
    """How the prices of each product type develop, each product compared with itself only."""
    records = capture_records(Shop.from_folder(spark, folder), only=("price_text", "jsonld", "spec_rows"))
    return price_index_of(materialize(records.select("url", "product_type", "capture_id", "fetched_at", "price"), "capture-prices"))


def shown_products(shop: Shop) -> DataFrame:
    """The product urls that each usable capture of any page lists: page, capture_id, fetched_at and shown."""
    pages = with_stubs(C.parsed_captures(shop.captures(), STUB_SLOTS, products_only=False))
    return pages.select(F.col("url").alias("page"), "capture_id", "fetched_at", F.array_distinct("stubs.url").alias("shown"))


def range_history_of(captures: DataFrame) -> DataFrame:
    """When each product in `captures` (see shown_products) was listed, and when it was dropped.

    A page drops a product with its first capture after the last one that
    shows it. A product is dropped when the last page has dropped it, and not
    while any page still lists it.
    """
    seen = captures.dropDuplicates(["capture_id"])
    listing = seen.filter(F.size("shown") > 0).select("page").distinct()
    placed = materialize(with_positions(seen.join(listing, "page", "left_semi"), "page", ["fetched_at", "capture_id"]), "listing-captures")
    on_pages = placed.select("page", "position", "group_size", "fetched_at", F.explode("shown").alias("url")).groupBy("url", "page").agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"), F.max("position").alias("position"), F.max("group_size").alias("n")
    )
    following = placed.select("page", (F.col("position") - 1).alias("position"), F.col("fetched_at").alias("gone_at"))
    listings = F.count_if(F.col("position") == F.col("n") - 1)
    return on_pages.join(following, ["page", "position"], "left").groupBy("url").agg(
        F.min("first").alias("first_listed_at"), F.max("last").alias("last_listed_at"), listings.alias("listings"),
        F.when(listings == 0, F.max("gone_at")).alias("dropped_at"),
    )


def range_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each product entered the shop's range, on how many pages it is listed now, and when it was dropped."""
    return range_history_of(materialize(shown_products(Shop.from_folder(spark, folder)), "shown-products"))
