"""Monitoring streams over arriving captures: new urls, blocked rates, prices.

All three resume from their checkpoint after a stop: hourly counts keep their
state in Spark's state store, new urls and the last price per url are kept in
folders of their own for each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.urls import is_product_url
from shelfspark.operators import captures as C
from shelfspark.operators import jsonld as J
from shelfspark.operators.extract import extract_elements
from shelfspark.operators.fields import product_price
from shelfspark.plans.ordering import value_changes
from shelfspark.streaming.batches import BatchFolders, spread

NEW_URLS = "url string, first_capture_id long, first_fetched_at timestamp"


def stream_new_urls(captures: DataFrame, target: str, checkpoint: str):
    """Announce each product url once, on its first usable capture.

    Batch k writes `target/batch_id=k` with the urls first seen in it: the
    least usable capture per url in the batch, less the urls announced by
    earlier batches.
    """
    announced = BatchFolders(captures.sparkSession, target, f"{target.rstrip('/')}-merged", NEW_URLS)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        caps = spread(batch).filter(is_product_url(F.col("url"))).select("capture_id", "url", "fetched_at", "html", "http_status")
        usable = C.flag_captures(caps).filter("usable")
        first = usable.groupBy("url").agg(
            F.min(F.struct("capture_id", "fetched_at")).alias("f")
        ).select("url", F.col("f.capture_id").alias("first_capture_id"), F.col("f.fetched_at").alias("first_fetched_at"))
        first = first.join(announced.read(0, batch_id).select("url"), "url", "left_anti")
        announced.write(first.select("url", "first_capture_id", "first_fetched_at"), batch_id)

    return (
        captures.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def hourly_blocked_counts(captures: DataFrame, lateness: str = "8 days") -> DataFrame:
    """Streaming hourly counts of distinct captures and blocked captures.

    Rows up to `lateness` behind the latest fetched_at seen still count;
    repeated rows are dropped while they are within that bound.
    """
    flagged = C.flag_captures(captures.select("capture_id", "fetched_at", "html", "http_status"))
    return (
        flagged.withWatermark("fetched_at", lateness)
        .dropDuplicatesWithinWatermark(["capture_id"])
        .groupBy(F.window("fetched_at", "1 hour"))
        .agg(F.count("*").alias("captures"), F.count_if("blocked").alias("blocked"))
        .select(F.col("window.start").alias("window_start"), "captures", "blocked")
    )


def stream_blocked_monitor(captures: DataFrame, target: str, checkpoint: str, lateness: str = "8 days"):
    """Keep hourly counts current: each batch writes the windows it changed.

    The result for a window is its row from the latest batch that wrote it
    (see latest_windows).
    """
    counts = hourly_blocked_counts(captures, lateness)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(
            f"{target}/batch_id={batch_id}"
        )

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_windows(spark, target: str) -> DataFrame:
    rows = spark.read.parquet(target)
    return rows.groupBy("window_start").agg(
        F.max_by(F.struct("captures", "blocked"), "batch_id").alias("c")
    ).select("window_start", "c.captures", "c.blocked")


PRICES = "url string, capture_id long, price decimal(12,2)"
# Capture ids compared in one task; a product with very many captures in a batch is cut into such runs.
RUN_IDS = 100_000


def capture_prices(captures: DataFrame) -> DataFrame:
    """Price of each usable product capture (JSON-LD overlay rule); nulls dropped."""
    caps = captures.filter(is_product_url(F.col("url"))).select("capture_id", "url", "html", "http_status")
    usable = C.flag_captures(caps).filter("usable").select("capture_id", "url", "html")
    parsed = extract_elements(usable, only=("jsonld", "price_text"))
    jl = J.overlay_values(J.page_products(F.col("slots.jsonld")))
    priced = parsed.select("capture_id", "url", F.coalesce(jl["price"], product_price(F.col("slots"))).alias("price"))
    return priced.filter(F.col("price").isNotNull())


def changes_since(prices: DataFrame, last: DataFrame, run: int = RUN_IDS) -> DataFrame:
    """Rows of `prices` that differ from the price before, with it as previous_price.

    Both frames have url, capture_id and price; `last` holds each url's latest
    price so far, and `prices` only captures with greater ids.
    """
    rows = prices.withColumn("new", F.lit(True)).unionByName(last.withColumn("new", F.lit(False)))
    changed = value_changes(rows, "url", ["capture_id"], "price", F.floor(F.col("capture_id") / run))
    return changed.filter("new").select("url", "capture_id", "price", "previous_price")


def stream_price_changes(captures: DataFrame, target: str, checkpoint: str):
    """Emit a url's price whenever an arriving capture shows a new one.

    Batch k writes its changes to `target/batch_id=k`, and beside the target
    the prices it read (`-prices`) and the last one of each url (`-last`), which
    later batches and restarts go on from. A replayed batch replaces its own
    folders. The capture id decides, not fetched_at. A capture that arrives
    after one with a greater id of the same url can't be compared any more: it
    is kept in `-late`, unless it is a copy of one that was handled.
    """
    spark, target = captures.sparkSession, target.rstrip("/")
    seen, last = (BatchFolders(spark, f"{target}-{name}", f"{target}-{name}-merged", PRICES) for name in ("prices", "last"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        seen.write(capture_prices(spread(batch)).select("url", "capture_id", "price").dropDuplicates(["capture_id"]), batch_id)
        prices = seen.read(batch_id, batch_id + 1)
        known = last.read(0, batch_id).join(prices.select("url").distinct(), "url", "left_semi")
        known = known.groupBy("url").agg(F.max(F.struct("capture_id", "price")).alias("l")).select("url", "l.*").persist()
        placed = prices.join(known.select("url", F.col("capture_id").alias("last_id")), "url", "left")
        is_late = F.coalesce(F.col("capture_id") <= F.col("last_id"), F.lit(False))
        fresh = placed.filter(~is_late).drop("last_id")
        late = placed.filter(is_late)
        if not late.isEmpty():  # all earlier captures are read only if there is something to look up
            late = late.join(seen.read(0, batch_id).select("capture_id"), "capture_id", "left_anti")
        late.select("url", "capture_id", "price", "last_id").write.mode("overwrite").parquet(f"{target}-late/batch_id={batch_id}")
        changes_since(fresh, known).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        latest = fresh.groupBy("url").agg(F.max(F.struct("capture_id", "price")).alias("l"))
        last.write(latest.select("url", "l.*"), batch_id)
        known.unpersist()

    return (
        captures.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
