"""The page reader, link resolution and blocked flag on a table of malformed web pages."""

import duckdb
from pyspark.sql import functions as F

from shelfspark.operators.captures import flag_captures
from shelfspark.operators.extract import extract_elements
from shelfspark.operators.links import resolve_links


def test_malformed_pages_parse_and_links_match_a_count(spark, data_dir):
    path = f"{data_dir}/sf0.01/pages.parquet"
    pages = spark.read.parquet(path).select(F.col("page_id").alias("capture_id"), "url", "html")
    parsed = extract_elements(pages)
    assert parsed.count() == pages.count()
    links = resolve_links(parsed)
    n_links = links.count()
    # every anchor with an href, minus empty and javascript targets
    con = duckdb.connect()
    htmls = [r[0] for r in con.execute(f"SELECT html FROM read_parquet('{path}') WHERE html IS NOT NULL").fetchall()]
    from shelfspark.operators.html_tree import build

    expected = 0
    for h in htmls:
        for a in build(h).by_tag.get("a", []):
            href = a.attrs.get("href")
            if href is not None and href.strip() and not href.strip().lower().startswith("javascript:"):
                expected += 1
    assert n_links == expected
    assert links.filter(F.col("dst").isNull() | ~F.col("dst").rlike("^[a-z]+:")).count() == 0
    flagged = flag_captures(pages.withColumn("http_status", F.lit(None).cast("int")))
    with_title_tag = F.lower(F.col("html")).contains("<title")
    assert flagged.filter(with_title_tag & F.col("title").isNull()).count() == 0
