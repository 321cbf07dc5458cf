"""Link-graph traversals: the category walk and the pagination chains.

Both are iterative joins driven from the driver by a count per round. Each
round's result is written to the shared checkpoint folder, which keeps the
plan (and the recovery work after a lost executor) from growing with the
number of rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import materialize

MAX_WALK_DEPTH = 3


def category_walk(seeds: DataFrame, nodes: DataFrame, max_depth: int | None = MAX_WALK_DEPTH) -> DataFrame:
    """Breadth-first walk of the category graph from the seeds.

    seeds: (seed_pos, url). nodes: (url, kind, edges) from page_nodes. A page
    at depth d < max_depth whose kind is 'branch' expands along its edges;
    each url is kept once, at its least depth, with the least path among the
    paths of that depth. max_depth=None walks until no new url is reached.
    Returns (url, depth, path array<bigint>, kind); kind is 'missing' for a
    url without a usable capture.
    """
    branches = nodes.filter(F.col("kind") == "branch").select("url", "edges")
    level = seeds.groupBy("url").agg(F.min(F.array(F.col("seed_pos").cast("long"))).alias("path"))
    level = materialize(level.withColumn("depth", F.lit(0)), "walk-level")
    visited = level
    depth = 0
    while max_depth is None or depth < max_depth:
        expand = level.join(branches, "url").select(
            F.col("path"), F.explode("edges").alias("e")
        ).select(
            F.col("e.dst").alias("url"),
            F.concat(F.col("path"), F.array(F.col("e.pos").cast("long"))).alias("path"),
        )
        found = expand.groupBy("url").agg(F.min("path").alias("path")).join(
            visited.select("url"), "url", "left_anti"
        )
        depth += 1
        level = materialize(found.withColumn("depth", F.lit(depth)), "walk-level")
        if level.isEmpty():
            break
        # every level is already written, so the union is only a list of scans
        visited = visited.unionByName(level)
    kinds = nodes.select("url", "kind")
    return visited.join(kinds, "url", "left").select(
        "url",
        F.col("depth").cast("int").alias("depth"),
        "path",
        F.coalesce(F.col("kind"), F.lit("missing")).alias("kind"),
    )


def pagination_chain(heads: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pages of each listing chain: (head_url, url, page_no).

    A chain follows each page's next link while its target has a usable
    capture and is not already in the chain. With the first n pages of every
    chain and jumps of n, 2n and 3n pages, one join gives the next 3n pages. A
    page that a loop comes back to keeps its first number, and chains end when
    a round finds nothing new, so n pages take about log4(n) rounds.
    """
    usable = nodes.select(F.col("url").alias("to")).distinct()
    jump = nodes.where("next_url is not null").select("url", F.col("next_url").alias("to")).join(usable, "to", "left_semi")
    jump = jump.select("url", "to")
    first = heads.select("url").distinct().join(usable, F.col("url") == F.col("to"), "left_semi")
    chains = materialize(first.select(F.col("url").alias("head_url"), "url", F.lit(1).alias("page_no")), "chains")
    known = 1

    def then(one: DataFrame, other: DataFrame) -> DataFrame:
        return one.join(other.select(F.col("url").alias("to"), F.col("to").alias("onward")), "to").select("url", F.col("onward").alias("to"))

    while True:
        double = then(jump, jump)
        jumps = [jump, double, then(double, jump), then(double, double)]
        table = materialize(reduce(DataFrame.unionByName, [j.withColumn("times", F.lit(i + 1)) for i, j in enumerate(jumps)]), "chain-jumps")
        reached = chains.join(table.where("times < 4"), "url").withColumn("page_no", F.col("page_no") + F.col("times") * known)
        reached = reached.groupBy("head_url", F.col("to").alias("url")).agg(F.min("page_no").alias("page_no"))
        new = materialize(reached.join(chains, ["head_url", "url"], "left_anti"), "chains")
        if new.isEmpty():
            return chains
        # every round is already written, so the union is only a list of scans
        chains = chains.unionByName(new)
        jump, known = table.where("times = 4").select("url", "to"), known * 4
