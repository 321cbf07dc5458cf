"""Jobs that look after a running catalogue: what to fetch next, what broke, what to restore."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark import schema as S
from shelfspark.functions.text import clean_text
from shelfspark.operators import catalog as K
from shelfspark.operators import name_sizes
from shelfspark.plans.history import capture_records
from shelfspark.plans.jobs import COMPLETENESS_FIELDS, capture_prices, field_completeness_of, is_filled, price_changes_in
from shelfspark.plans.ordering import with_sum_before
from shelfspark.plans.shop import Shop
from shelfspark.session import materialize, work_path
from shelfspark.sources.postgres import write_load
from shelfspark.sources.tables import add_columns, create_table, read_table

log = logging.getLogger("shelfspark")


def unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price of each product per square metre, cubic metre and piece, ranked within its type.

    Prices within a relative 1e-9 of each other share a rank. The rank of a
    price comes from the number of prices below its lower limit: limits and
    prices are put in one order, which is cut into ranges, so a type with very
    many products stays spread out.
    """
    read = ("heading", "og_title", "price_text", "jsonld", "spec_rows")
    records = Shop.from_folder(spark, folder).records(only=read).filter("price > 0")
    pieces = F.when(F.col("pieces_in_pack").rlike("^[0-9]+$"), F.col("pieces_in_pack").cast("double"))
    amounts = F.array(*[
        F.struct(F.lit(unit).alias("unit"), amount.alias("amount"))
        for unit, amount in (("m2", F.col("coverage_m2")), ("m3", F.col("volume_m3")), ("piece", pieces))
    ])
    rows = records.select("url", "product_type", "price", F.explode(amounts).alias("a")).filter("a.amount > 0")
    rows = rows.select(
        "url", "a.unit", "product_type", "price", "a.amount", (F.col("price").cast("double") / F.col("a.amount")).alias("unit_price")
    )
    counts = rows.groupBy("product_type", "unit", "unit_price").agg(F.count("*").alias("n"))
    price = F.ln("unit_price")
    ordered = counts.select(
        F.struct("product_type", "unit").alias("kind"), "unit_price",
        F.inline(F.array(F.struct(price.alias("at"), F.lit(0).alias("limit"), "n"), F.struct((price - 1e-9).alias("at"), F.lit(1).alias("limit"), F.lit(0).cast("bigint").alias("n")))),
    )
    below = with_sum_before(ordered, "kind", ["at", "limit"], F.col("n"), "below", "of_kind").where("limit = 1")
    ranks = below.select(
        F.col("kind.product_type").alias("t"), F.col("kind.unit").alias("u"), F.col("unit_price").alias("p"), (F.col("below") + 1).cast("long").alias("price_rank"),
    )
    same = F.col("product_type").eqNullSafe(F.col("t")) & (F.col("unit") == F.col("u")) & (F.col("unit_price") == F.col("p"))
    return rows.join(ranks, same).drop("t", "u", "p")


def crawl_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Urls that the crawl found and never fetched successfully, with what happened when it tried."""
    shop = Shop.from_folder(spark, folder)
    categories = shop.walk().filter("kind = 'missing'").select("url", F.lit(0).alias("rank"))
    last = shop.chains().groupBy("head_url").agg(F.max_by("url", "page_no").alias("url")).select("url").distinct()
    following = last.join(shop.site_nodes(), "url").filter("next_url is not null").select(F.col("next_url").alias("url"), F.lit(1).alias("rank"))
    products = shop.listings().select("url", F.lit(2).alias("rank"))
    found = categories.union(following).union(products).groupBy("url").agg(F.min("rank").alias("rank"))
    attempts = (
        shop.flags().dropDuplicates(["capture_id"]).groupBy("url")
        .agg(
            F.count("*").alias("attempts"), F.max("fetched_at").alias("last_attempt_at"),
            F.max_by("reason", F.struct("fetched_at", "capture_id")).alias("last_failure"),
        )
    )
    stored = K.stored_urls(shop.stored()).distinct().withColumn("stored", F.lit(True))
    kind = F.element_at(F.array(*map(F.lit, ("category", "listing", "product"))), F.col("rank") + 1)
    waiting = found.join(shop.usable_urls(), "url", "left_anti").join(attempts, "url", "left").join(stored, "url", "left")
    return waiting.select(
        "url", kind.alias("kind"), F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_attempt_at", "last_failure",
        F.coalesce("stored", F.lit(False)).alias("stored"),
    )


def extraction_drift(spark: SparkSession, folder: str, days: int = 7, least: float = 0.5) -> DataFrame:
    """Share of captures from which each product field was read, by day, against the days before.

    alarm marks a share below `least` times that of the `days` calendar days
    before, taken together, as after a redesign of the site.
    """
    shop = Shop.from_folder(spark, folder)
    fields = [f for f in COMPLETENESS_FIELDS if f not in ("supplier", "region")]
    # copies are dropped once only the day and a flag for each field are left of a page
    read = capture_records(shop).select("capture_id", F.to_date("fetched_at").alias("day"), *[is_filled(f).alias(f) for f in fields])
    daily = read.dropDuplicates(["capture_id"]).groupBy("day").agg(F.count("*").alias("captures"), *[F.count_if(f).alias(f) for f in fields])
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("filled")) for f in fields])).alias("f")
    rows = daily.select("day", "captures", stacked).select("day", "f.field", "captures", "f.filled")
    before = Window.partitionBy("field").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    rows = rows.withColumn("filled_before", F.sum("filled").over(before)).withColumn("captures_before", F.sum("captures").over(before))
    # compared as products of whole numbers, which are exact
    dropped = F.col("filled") * F.col("captures_before") < F.lit(least) * F.col("filled_before") * F.col("captures")
    return rows.select(
        "day", "field", "captures", "filled", (F.col("filled") / F.col("captures")).alias("share"),
        (F.col("filled_before") / F.col("captures_before")).alias("baseline"), F.coalesce(dropped, F.lit(False)).alias("alarm"),
    )


def product_breadcrumbs(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed product with the categories above each of its listings, from the department down."""
    shop = Shop.from_folder(spark, folder)
    walk = shop.walk().select("url", "path")
    titles = shop.site_pages().select("url", F.nullif(clean_text(F.col("slots.title")), F.lit("")).alias("title"))
    above = shop.walk().filter("kind = 'listing'").select(
        F.col("url").alias("head_url"), F.explode(F.transform(F.sequence(F.lit(1), F.size("path")), lambda n: F.slice("path", 1, n))).alias("path")
    )
    steps = above.join(walk, "path").join(titles, "url", "left")
    trail = steps.groupBy("head_url").agg(F.sort_array(F.collect_list(F.struct(F.size("path").alias("depth"), "url", "title"))).alias("trail"))
    first = shop.listings().select("url", "head_url", F.lit(True).alias("main"))
    seen = shop.sightings().select("url", "head_url").distinct()
    return seen.join(trail, "head_url").join(first, ["url", "head_url"], "left").select(
        "url", "head_url", F.col("trail.url").alias("category_urls"), F.col("trail.title").alias("category_titles"),
        F.coalesce("main", F.lit(False)).alias("main"),
    )


def restore_legacy_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Unite the stored catalogue with products that only the older dump holds.

    Restored rows keep their values; what the dump lacks of the columns added
    since, or left null in them, is read from the product's page, where there is one. Of rows that share a url, the
    one with the greatest id counts. Rows without url are written to a table
    of their own beside the result.
    """
    shop = Shop.from_folder(spark, folder)

    def newest(rows: DataFrame) -> DataFrame:
        ids = rows.filter("url is not null").groupBy("url").agg(F.max("id").alias("id"))
        return rows.join(ids, ["url", "id"], "left_semi")

    stored = newest(shop.stored())
    old = shop.legacy().join(stored.select("url"), "url", "left_anti").join(stored.select("id"), "id", "left_anti")
    old = newest(old)
    pages = K.catalog_projection(shop.records(old)).select("url", F.struct(*S.ADDED_COLUMNS).alias("page"))
    known = K.evolve_schema(old).join(pages, "url", "left")
    added = [F.coalesce(c, f"page.{c}").alias(c) for c in S.ADDED_COLUMNS]
    restored = known.select(*S.LEGACY_COLUMNS, *added)
    out = work_path(spark, "restored-catalog")
    create_table(spark, f"{out}/table")
    add_columns(spark, f"{out}/table")
    united = stored.select(*S.DB_COLUMNS).unionByName(restored.select(*S.DB_COLUMNS))
    united.write.mode("append").parquet(f"{out}/table")
    nameless = [t.filter("url is null").select("id", F.lit(name).alias("source")) for name, t in (("stored", shop.stored()), ("legacy", shop.legacy()))]
    nameless[0].union(nameless[1]).write.parquet(f"{out}/quarantine")
    saved = read_table(spark, f"{out}/table")
    log.info("saved %d rows to %s", saved.count(), f"{out}/table")
    return saved


def postgres_load(spark: SparkSession, folder: str) -> DataFrame:
    """Save new products for the PostgreSQL table: the lines of a bulk load, written beside the script that applies it."""
    shop = Shop.from_folder(spark, folder)
    new = K.new_products(shop.listings(), shop.stored())
    return write_load(K.enrich_listing(new, shop.records(new)), work_path(spark, "postgres-load")).lines


def complete_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Product records with missing dimensions, volumes and weights read from the names, saved as a new snapshot."""
    records = materialize(Shop.from_folder(spark, folder).records(), "records")
    out = work_path(spark, "completed-catalog")
    name_sizes.complete_from_names(records).write.parquet(out)
    completed = spark.read.parquet(out)
    before = {r.field: r.filled for r in field_completeness_of(records).collect()}
    for r in field_completeness_of(completed).collect():
        log.info("%s: filled in %d records, before in %d", r.field, r.filled, before[r.field])
    return completed


def pack_savings(spark: SparkSession, folder: str) -> DataFrame:
    """How much cheaper per kilogram or cubic metre the larger packs of a product are."""
    return name_sizes.pack_savings(materialize(Shop.from_folder(spark, folder).records().select("url", "brand", "name", "price"), "named-prices"))


def recrawl_plan_of(prices: DataFrame, now: Column) -> DataFrame:
    """The chance that each url's price has changed since it was last read.

    `prices` has url, capture_id, fetched_at and price, without copies; `now` is
    the time to plan for. Each url's rate of changes is drawn towards the
    shop's mean, the more so the shorter it was watched.
    """
    changes = price_changes_in(prices).groupBy("url").agg((F.count("*") - 1).alias("changes"))
    watched = prices.groupBy("url").agg(F.count("*").alias("captures"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last_priced_at"))
    urls = materialize(watched.join(changes, "url").withColumn("span", _days("first", "last_priced_at")), "watched-urls")
    between = F.try_divide(F.sum(F.col("span").cast("decimal(30,9)")), F.sum("changes")).cast("double")
    mean = urls.agg(between).scalar()
    rate = F.when(mean.isNull(), 0.0).otherwise(F.try_divide(F.col("changes") + 1.0, F.col("span") + mean))
    rated = urls.withColumn("change_rate", rate).withColumn("age", _days("last_priced_at", now))
    return rated.select("url", "captures", "changes", "last_priced_at", "change_rate", (-F.expm1(-F.col("change_rate") * F.col("age"))).alias("p_changed"))


def _days(start, end) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000)


def recrawl_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Known product pages with the chance that their price is out of date, written as a fetch list with the likeliest first."""
    shop = Shop.from_folder(spark, folder)
    prices = materialize(capture_prices(shop).select("url", "capture_id", "fetched_at", "price"), "capture-prices")
    plan = materialize(recrawl_plan_of(prices, shop.captures().agg(F.max("fetched_at")).scalar()), "recrawl-plan")
    out = work_path(spark, "fetch-list")
    plan.orderBy(F.col("p_changed").desc_nulls_last(), "url").select("url").write.text(out)
    log.info("urls to fetch are listed in %s", out)
    return plan
