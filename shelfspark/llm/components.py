"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked id to the smallest id that its links reach: (id, component).

    `links` has two bigint columns, a and b. Alternating star contractions
    hang every id under a smaller neighbour until nothing moves, in about the
    logarithm of the longest chain of rounds. Each round is written to the
    shared folder, so a lost executor repeats one round at most. Ids without
    links, or linked to themselves only, are not in the result.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
    pairs, seen = materialize(pairs.distinct(), "links"), None
    while (state := _signature(pairs)) != seen:
        seen = state
        pairs = materialize(_small_star(_large_star(pairs)), "components")
    return pairs


def _signature(pairs: DataFrame):
    return pairs.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()


def _large_star(pairs: DataFrame) -> DataFrame:
    """Hang each id's larger neighbours under its smallest neighbour (or itself)."""
    both = pairs.select(F.col("id").alias("hub"), F.col("component").alias("id")).union(
        pairs.select(F.col("component").alias("hub"), "id")
    )
    least = both.groupBy("hub").agg(F.least("hub", F.min("id")).alias("component"))
    return both.join(least, "hub").where("id > hub").select("id", "component").distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Hang each id and its smaller neighbours under the smallest of them."""
    least = pairs.groupBy("id").agg(F.min("component").alias("least"))
    moved = pairs.join(least, "id").where("component > least").select(F.col("component").alias("id"), "least")
    return least.union(moved).distinct().toDF("id", "component")
