"""Capture-level operators: blocked pages, quarantine and the page per url.

A capture is usable when its html is not blank, its status is unknown or
200, and it is not an anti-bot or gateway error page. Repeated identical
rows (same capture_id) count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.text import is_blank
from shelfspark.functions.urls import is_product_url
from shelfspark.operators.extract import blocked_by_source, blocked_by_title, extract_elements, page_title
from shelfspark.session import materialize


def _bad_status() -> Column:
    return F.col("http_status").isNotNull() & (F.col("http_status") != 200)


def flag_captures(captures: DataFrame) -> DataFrame:
    """Add title, blocked, usable and the reject reason to each capture row.

    reason is 'empty' (html null or blank), else 'status' (status known and
    not 200), else 'blocked'; null for a usable capture.
    """
    title = page_title(F.col("html"))
    flagged = captures.withColumn("title", title).withColumn(
        "blocked", blocked_by_title(F.col("title")) | blocked_by_source(F.col("html"))
    )
    reason = (
        F.when(is_blank(F.col("html")), F.lit("empty"))
        .when(_bad_status(), F.lit("status"))
        .when(F.col("blocked"), F.lit("blocked"))
    )
    return flagged.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())


def flag_blocked_pages(captures: DataFrame) -> DataFrame:
    """One row per distinct capture: is it an anti-bot or gateway error page?

    blocked: the collapsed title contains 'Access Denied', or 403 or 504 as a
    whole word, or the lower-cased source contains 'the request could not be
    satisfied'. http_status plays no part.
    """
    return (
        flag_captures(captures.select("capture_id", "url", "html", "http_status"))
        .select("capture_id", "url", "blocked")
        .dropDuplicates(["capture_id"])
    )


def ingest_captures(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split captures into accepted rows (as read) and rejects.

    Identical repeated rows count once. They are found by capture_id, so that
    only rows whose id occurs more than once are compared as a whole and the
    text of all other pages stays where it is. Returns (accepted, rejects):
    accepted has the six capture columns unchanged, rejects (capture_id, url,
    reason).
    """
    cols = captures.columns
    counts = captures.groupBy("capture_id").agg(F.count("*").alias("n"))
    repeated = materialize(counts.where("n > 1").select(F.col("capture_id").alias("repeated_id")), "repeated-captures")
    same = F.col("capture_id").eqNullSafe(F.col("repeated_id"))
    single, copies = captures.join(repeated, same, "left_anti"), captures.join(repeated, same, "left_semi").dropDuplicates()
    flagged = flag_captures(single.unionByName(copies))
    accepted = flagged.filter("usable").select(*cols)
    rejects = flagged.filter(~F.col("usable")).select("capture_id", "url", "reason")
    return accepted, rejects


_PAGE = ["capture_id", "fetched_at", "store_region", "http_status", "html"]


def capture_flags(captures: DataFrame) -> DataFrame:
    """Light per-capture flags (no html): capture_id, url, fetched_at, store_region,
    usable, reason and blocked."""
    flagged = flag_captures(captures.select("capture_id", "url", "fetched_at", "store_region", "html", "http_status"))
    return flagged.select("capture_id", "url", "fetched_at", "store_region", "usable", "reason", "blocked")


def latest_pages(
    captures: DataFrame, products_only: bool = False, flags: DataFrame | None = None, urls: DataFrame | None = None
) -> DataFrame:
    """The page to use per url: its latest usable capture.

    Latest means greatest fetched_at, ties broken by greatest capture_id;
    late rows compete like any other. The winner per url is found on the
    light columns with a partial aggregate, so a url captured very often (a
    best seller) is reduced map-side and never gathered into one task; the
    winning captures are then picked out of the table by capture_id (a
    broadcast or an evenly spread join, chosen at run time). `flags` may
    pass precomputed capture_flags, and `urls` the only urls wanted, so that
    page text meets a single join. Returns url plus the capture's columns.
    """
    rows = captures
    flagged = flags if flags is not None else capture_flags(captures)
    if products_only:
        rows = rows.filter(is_product_url(F.col("url")))
        flagged = flagged.filter(is_product_url(F.col("url")))
    if urls is not None:
        flagged = flagged.join(urls.select("url").distinct(), "url", "left_semi")
    winners = (
        flagged.filter("usable")
        .groupBy("url")
        .agg(F.max(F.struct("fetched_at", "capture_id")).alias("w"))
        .select(F.col("w.capture_id").alias("capture_id"))
    )
    picked = rows.join(winners, "capture_id", "left_semi").dropDuplicates(["capture_id"])
    return picked.select("url", *_PAGE)


def latest_captures(captures: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    """Latest usable capture per url, with counts of all and usable captures."""
    flags = flags if flags is not None else capture_flags(captures)
    pages = latest_pages(captures, flags=flags)
    counts = (
        flags.select("url", "capture_id", "usable")
        .dropDuplicates(["url", "capture_id"])
        .groupBy("url")
        .agg(F.count("*").alias("captures"), F.count_if("usable").alias("usable"))
    )
    return pages.join(counts, "url").select(
        "url", "capture_id", "fetched_at", "store_region", "http_status", "html", "captures", "usable"
    )


def parsed_captures(captures: DataFrame, only: tuple[str, ...], products_only: bool = True) -> DataFrame:
    """Every usable capture (of product urls by default), parsed, with the slots in `only`; copies stay.

    The title that tells blocked pages is read together with the slots, so
    each page goes through Python once.
    """
    rows = captures
    if products_only:
        rows = rows.filter(is_product_url(F.col("url")))
    rows = rows.filter(~is_blank(F.col("html")) & ~_bad_status() & ~blocked_by_source(F.col("html")))
    parsed = extract_elements(rows.select("capture_id", "url", "fetched_at", "store_region", "html"), only=("title", *only))
    return parsed.filter(~blocked_by_title(F.col("slots.title")))
