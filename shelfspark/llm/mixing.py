"""Mix the sources of a corpus to target weights, within a budget of tokens.

Sources hang in a tree (domain, language, source). The budget flows down from
the root: each node shares what it gets among its children by weight, and a
child that cannot use its share, because its texts may be repeated a limited
number of times only, leaves the rest to its siblings. A whole branch that
cannot use its share leaves it to the siblings of that branch. A source then
supplies whole epochs of its documents and, of one more epoch in its own seeded
order, as many first documents as fit in what is left.

Everything is DataFrame operations. Documents are read twice, sources with a
large part of the corpus are cut into ranges of the seeded order, and texts are
never shuffled while the plan (a row for each source) is small enough for
Spark to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import materialize

# Documents of one source that are put in order together.
RANGE_DOCS = 10_000
MAX_EPOCHS = 4
# Target weight of a node: its tokens to this power. Below 1, small languages
# and sources get more than their part of the corpus.
SMOOTHING = 0.5


def token_count(text: Column) -> Column:
    """Words of a text, and one for its end; a null text has its end only."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Share each parent's `budget` among its nodes by `weight`, up to the `capacity` of each.

    What a node cannot take goes to its siblings, by weight again. In order of
    capacity for weight, a node is full if its part of what earlier ones left
    is more than it can take; all others get the same amount for their weight.
    """
    siblings = Window.partitionBy(*parent)
    ordered = siblings.orderBy(F.col("capacity") / F.col("weight"), "capacity", "weight")
    earlier = F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    later = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("capacity") / F.col("weight") <= (F.col("budget") - earlier) / later
    nodes = nodes.withColumn("full", full)
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0)).over(siblings)
    weights = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
    share = F.when(F.col("full"), F.col("capacity").cast("double")).otherwise(F.try_divide(F.col("weight") * left, weights))
    return nodes.withColumn("share", share).drop("full", "budget").withColumnRenamed("share", "budget")


def leaf_budgets(
    leaves: DataFrame, levels: list[str], budget: float, max_epochs: int, smoothing: float, factors: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Tokens that each leaf of the tree is to supply: `leaves` with a column budget.

    `leaves` has a column for each level, and tokens. `budget` is a multiple of
    all tokens. Leaves below a node with factor 0 are left out from the start,
    so that no ancestor gets budget for what they could hold.
    """
    leaves = leaves.withColumn("root", F.lit(0))
    budgets = leaves.groupBy("root").agg((F.sum("tokens") * F.lit(float(budget))).alias("budget"))
    factor = {level: F.lit(1.0) for level in levels}
    for level, given in factors.items():
        if given:
            known = F.create_map(*[F.lit(x) for name, by in given.items() for x in (name, float(by))])
            factor[level] = F.coalesce(F.try_element_at(known, F.col(level)), F.lit(1.0))
            leaves = leaves.where(factor[level] > 0)
    for depth, level in enumerate(levels):
        parent = ["root", *levels[:depth]]
        weight = F.pow(F.col("tokens").cast("double"), F.lit(smoothing)) * factor[level]
        nodes = leaves.groupBy(*parent, level).agg(F.sum("tokens").alias("tokens"))
        nodes = nodes.withColumn("capacity", F.col("tokens") * max_epochs).withColumn("weight", weight)
        budgets = share_out(nodes.join(budgets, parent), parent).select(*parent, level, "budget")
    return leaves.join(budgets, ["root", *levels]).drop("root")


def _order(epoch: Column, seed: int) -> Column:
    """Place of a document in the seeded order of an epoch; doc_id decides between equal ones."""
    return F.xxhash64("doc_id", F.lit(seed), epoch)


def _range(place: Column, docs: Column) -> Column:
    """Range of the order that a place falls in: one for each RANGE_DOCS documents of the source."""
    return F.floor((place.cast("double") / F.lit(2.0**64) + 0.5) * F.ceil(docs / RANGE_DOCS))


def epoch_plan(rows: DataFrame, budgets: DataFrame, levels: list[str], seed: int) -> DataFrame:
    """How far each leaf goes: whole epochs, and the last place of the epoch after them.

    A document is in that epoch if its (range, place, doc_id) comes no later
    than (last_range, last_place, last_id).
    """
    plan = budgets.withColumn("epochs", F.floor(F.col("budget") / F.col("tokens")).cast("int"))
    plan = plan.withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")).drop("budget", "tokens")
    plan = materialize(plan, "mixture-budgets")
    placed = (
        rows.join(plan, levels)
        .withColumn("place", _order(F.col("epochs") + 1, seed))
        .withColumn("range", _range(F.col("place"), F.col("docs")))
    )
    upto = Window.partitionBy(*levels).orderBy("range")
    ranges = (
        placed.groupBy(*levels, "range", "rest")
        .agg(F.sum("n_tokens").alias("n"))
        .withColumn("before", F.sum("n").over(upto) - F.col("n"))
        .where("before <= rest and before + n > rest")
        .select(*levels, F.col("range").alias("last_range"), "before")
    )
    ranges = materialize(ranges, "mixture-ranges")
    in_order = Window.partitionBy(*levels).orderBy("place", "doc_id")
    last = (
        placed.join(ranges, [placed[c] == ranges[c] for c in levels] + [placed["range"] == ranges["last_range"]])
        .select(*[placed[c] for c in levels], "place", "doc_id", "rest", "n_tokens", "before")
        .withColumn("upto", F.sum("n_tokens").over(in_order) + F.col("before"))
        .where("upto - n_tokens / 2 <= rest")
        .groupBy(*levels)
        .agg(F.max(F.struct("place", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"))).alias("last"))
    )
    return plan.join(ranges, levels, "left").join(last, levels, "left").select(*levels, "docs", "epochs", "last_range", "last")


def mix_sources(
    documents: DataFrame,
    levels: Mapping[str, Column],
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    smoothing: float = SMOOTHING,
    factors: Mapping[str, Mapping[str, float]] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Documents drawn to target weights: their columns, and the epoch (from 1) a row is drawn for.

    `levels` names the levels of the source tree from the top, each with the
    column that gives a document's node; missing values and empty ones are one
    node. `budget` is the size of the mixture as a multiple of the corpus, and
    `factors` multiplies the weights of named nodes, such as {"lang": {"de": 2}}
    (0 leaves a node out). A document is drawn once for each epoch it is in,
    at most `max_epochs` times, and not at all if its source is to supply less
    than one epoch and the document comes late in its order. Empty and null
    texts count as one token. Repeated rows are drawn together. A column
    `epoch` of `documents` is replaced.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    nodes = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values(), strict=True)]
    rows = materialize(documents.select("doc_id", *nodes, token_count(F.col("text")).alias("n_tokens")), "mixture-tokens")
    leaves = rows.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs"))
    leaves = materialize(leaves, "mixture-leaves")
    by_node = {n: (factors or {}).get(level, {}) for n, level in zip(names, levels, strict=True)}
    budgets = leaf_budgets(leaves, names, budget, max_epochs, smoothing, by_node)
    plan = materialize(epoch_plan(rows, budgets, names, seed), "mixture-plan")

    kept = [F.col(f"`{c}`") for c in documents.columns if c != "epoch"]
    place = _order(F.col("epochs") + 1, seed)
    key = F.struct(place.alias("place"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"))
    at = _range(place, F.col("docs"))
    more = (at < F.col("last_range")) | ((at == F.col("last_range")) & (key <= F.col("last")))
    drawn = F.col("epochs") + F.coalesce(more, F.lit(False)).cast("int")
    return (
        documents.select(F.struct(*kept).alias("document"), "doc_id", *nodes)
        .join(plan, names)
        .withColumn("drawn", drawn)
        .where("drawn > 0")
        .select("document.*", F.explode(F.sequence(F.lit(1), F.col("drawn"))).alias("epoch"))
    )
