"""A run over one shop's tables: inputs, shared intermediate frames and phases.

`Shop` names the input tables by path and builds the shared frames lazily:
the parsed pages, the crawl (walk, chains, sightings, first sightings) and
the product records. Frames read by several later branches are written once
to the shared checkpoint folder (see `shelfspark.session.materialize`), so
the page parsing runs once per run and a lost executor does not repeat it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark import schema as S
from shelfspark.functions.urls import is_product_url
from shelfspark.operators import captures as C
from shelfspark.operators import catalog as K
from shelfspark.operators import graph as G
from shelfspark.operators import links as L
from shelfspark.operators.extract import extract_elements
from shelfspark.operators.fields import DEFAULT_REGION, DEFAULT_SUPPLIER
from shelfspark.plans.records import RECORD_SLOTS, product_records
from shelfspark.session import INPUT_PARTITIONS, configure, materialize
from shelfspark.sources import captures as src
from shelfspark.sources.tables import read_products


@dataclass
class Shop:
    spark: SparkSession
    captures_path: str
    seeds_path: str | None = None
    stored_path: str | None = None
    legacy_path: str | None = None
    supplier: str = DEFAULT_SUPPLIER
    region: str = DEFAULT_REGION
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kw) -> "Shop":
        """Tables stored as `<folder>/<table>.parquet`."""
        base = folder.rstrip("/")
        return cls(
            configure(spark),
            f"{base}/page_captures.parquet",
            f"{base}/crawl_seeds.parquet",
            f"{base}/stored_products.parquet",
            f"{base}/legacy_products.parquet",
            **kw,
        )

    def _once(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    # -- inputs ---------------------------------------------------------
    def captures(self) -> DataFrame:
        """Captured pages, spread over as many partitions as the session asks for."""
        def build():
            df = src.scan_pages(self.spark, self.captures_path)
            partitions = self.spark.conf.get(INPUT_PARTITIONS, None)
            return df.repartition(int(partitions)) if partitions else df

        return self._once("captures", build)

    def seeds(self) -> DataFrame:
        return src.read_seeds(self.spark, self.seeds_path)

    def stored(self) -> DataFrame:
        """The product database table as dumped (22 text-and-number columns)."""
        return read_products(self.spark, self.stored_path, S.STORED)

    def legacy(self) -> DataFrame:
        """An older dump of the product table, before all columns were added."""
        return read_products(self.spark, self.legacy_path, S.LEGACY)

    def catalog(self) -> DataFrame:
        """The stored table in the typed catalogue layout."""
        return K.typed_stored_catalog(self.stored())

    # -- pages ----------------------------------------------------------
    def flags(self) -> DataFrame:
        """Per-capture usable flags without html, computed once per run."""
        return self._once("flags", lambda: materialize(C.capture_flags(self.captures()), "flags"))

    def latest(self, products_only: bool = False, urls: DataFrame | None = None) -> DataFrame:
        return C.latest_pages(self.captures(), products_only, self.flags(), urls)

    def usable_urls(self) -> DataFrame:
        """Urls with at least one usable capture."""
        return self.flags().filter("usable").select("url").distinct()

    def product_pages(self, urls: DataFrame | None = None, only: tuple[str, ...] = RECORD_SLOTS) -> DataFrame:
        """Parsed latest pages of product urls (optionally only `urls`), with the slots in `only`."""
        pages = self.latest(products_only=True, urls=urls)
        return extract_elements(pages.select("url", "capture_id", "fetched_at", "store_region", "html"), only=only)

    def all_pages(self, only: tuple[str, ...] | None = None) -> DataFrame:
        """Parsed latest pages of every url, with all slots or those in `only` (materialised: several readers)."""
        return self._once(
            ("all_pages", only),
            lambda: materialize(
                extract_elements(self.latest().select("url", "capture_id", "store_region", "html"), only=only),
                "pages",
            ),
        )

    def site_pages(self) -> DataFrame:
        """Parsed latest pages of every url that a crawl can visit, with the slots a crawl reads (materialised).

        Category links never lead to product paths, so most product pages
        need no parsing here. Seeds and next-page links may name any url:
        pages on product paths that they reach are added until no more turn up.
        """
        def parse(pages: DataFrame) -> DataFrame:
            return materialize(extract_elements(pages.select("url", "capture_id", "html"), only=L.SITE_SLOTS), "site-pages")

        def build():
            pages = new = parse(self.latest().filter(~is_product_url(F.col("url"))))
            named = self.seeds().select("url").union(new.select(L.next_url(F.col("url"), F.col("slots"))))
            while True:
                wanted = named.filter(is_product_url(F.col("url"))).join(self.usable_urls(), "url", "left_semi")
                wanted = wanted.join(pages.select("url"), "url", "left_anti").distinct()
                if wanted.isEmpty():  # as in most shops, so nothing is written before
                    return pages
                new = parse(self.latest(urls=materialize(wanted, "more-urls")))
                pages = pages.unionByName(new)
                named = new.select(L.next_url(F.col("url"), F.col("slots")).alias("url"))

        return self._once("site_pages", build)

    def site_nodes(self) -> DataFrame:
        """Kind, category edges, stubs and next link of every page of the crawl."""
        return self._once("site_nodes", lambda: materialize(L.page_nodes(self.site_pages()), "nodes"))

    def chain_nodes(self) -> DataFrame:
        """Every usable url, with the next link of the parsed ones."""
        def build():
            usable = self.usable_urls()
            site = self.site_nodes().select("url", "next_url")
            return materialize(usable.join(site, "url", "left"), "chain-nodes")

        return self._once("chain_nodes", build)

    # -- crawl ----------------------------------------------------------
    def walk(self, max_depth: int | None = G.MAX_WALK_DEPTH) -> DataFrame:
        return self._once(
            ("walk", max_depth),
            lambda: materialize(G.category_walk(self.seeds(), self.site_nodes(), max_depth), "walk"),
        )

    def walked_edges(self) -> DataFrame:
        """Category links of every page of the walk: (src, dst, pos)."""
        edges = self.site_nodes().join(self.walk().select("url"), "url", "left_semi")
        return edges.select(F.col("url").alias("src"), F.explode("edges").alias("e")).select("src", "e.dst", F.col("e.pos").cast("int").alias("pos"))

    def chains(self) -> DataFrame:
        def build():
            heads = self.walk().filter(F.col("kind") == "listing").select("url")
            return materialize(G.pagination_chain(heads, self.chain_nodes()), "chains")

        return self._once("chains", build)

    def sightings(self) -> DataFrame:
        """union_listings: every product sighting on the walked chains."""
        return self._once(
            "sightings", lambda: L.union_listings(self.chains(), self.walk(), self.site_nodes())
        )

    def listings(self) -> DataFrame:
        """crawl_listings: first sighting per product url in walk order."""
        return self._once(
            "listings", lambda: materialize(L.first_seen_products(self.sightings()), "listings")
        )

    # -- products -------------------------------------------------------
    def records(
        self, urls: DataFrame | None = None, keep: tuple[str, ...] = (), only: tuple[str, ...] = RECORD_SLOTS
    ) -> DataFrame:
        """Product records; with `only`, the fields that come from other slots of the page are not to be used."""
        return product_records(self.product_pages(urls, only), self.supplier, self.region, keep)
