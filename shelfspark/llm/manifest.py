"""A manifest that proves each document's place in a dataset by a Merkle tree.

Documents of a language are the leaves of a tree in which every `fanout`
consecutive nodes are hashed into one; the roots of all languages are the leaves
of a tree above them. A document, the digests beside its way up and the final
root are enough to tell whether the document is unchanged.

Trees are cut into blocks of consecutive leaves, which are hashed in parallel.
Above them the blocks swap roots: in each round, aligned groups of `fanout`
blocks, each from another subtree, tell each other the roots of their subtrees,
and every block hashes the parent by itself. So each ends up with all digests
beside its own way to the top, and nothing has to be handed back down.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.plans.ordering import with_positions
from shelfspark.session import materialize

FANOUT = 2
# Levels of a tree that one task hashes: it holds FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<left: string, right: string>>"


def leaf_hash(fields: Mapping[str, Column]) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes before it, a null one as `-`."""
    texts = [c.cast("string") for c in fields.values()]
    sized = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in texts]
    return F.sha2(F.concat(*sized), 256)


def _hash(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _levels(nodes: list[str], fanout: int, n: int) -> list[list[str]]:
    """The nodes and the `n` levels above them."""
    levels = [nodes]
    for _ in range(n):
        levels.append([_hash(levels[-1][i : i + fanout]) for i in range(0, len(levels[-1]), fanout)])
    return levels


def _steps(levels: list[list[str]], fanout: int) -> pa.ListArray:
    """For each node of the first level, what stands left and right of its way up, level by level."""
    left, right, at = [], [], []
    node = np.arange(len(levels[0]))
    for level in levels[:-1]:
        at.append(len(left) + node)
        runs = [(i, i - i % fanout) for i in range(len(level))]
        left += ["".join(level[first:i]) for i, first in runs]
        right += ["".join(level[i + 1 : first + fanout]) for i, first in runs]
        node = node // fanout
    flat = np.array(at, np.int64).reshape(len(at), len(levels[0])).T.ravel()
    steps = pa.StructArray.from_arrays([pa.array(s, pa.string()).take(flat) for s in (left, right)], ["left", "right"])
    return pa.ListArray.from_arrays(np.arange(len(levels[0]) + 1, dtype=np.int32) * len(at), steps)


def _height(leaves: Column, fanout: int) -> Column:
    """Levels above `leaves` nodes until a single one is left."""
    return F.size(F.filter(F.array(*[F.lit(fanout**i) for i in range(63) if fanout**i < 2**62]), lambda n: n < leaves))


def _in_blocks(leaves: DataFrame, order: list[str], fanout: int) -> DataFrame:
    """Leaves with their place in their tree: block, position, and the levels in and above the blocks."""
    height = _height(F.col("group_size"), fanout)
    placed = with_positions(leaves, "tree", order).withColumn("height", F.least(height, F.lit(BLOCK_LEVELS)))
    placed = placed.withColumn("above", height - F.col("height"))
    placed = placed.withColumn("block", F.floor(F.col("position") / F.lit(fanout**BLOCK_LEVELS)).cast("bigint"))
    return materialize(placed.drop("group_size"), "manifest-leaves")


def _swap_roots(placed: DataFrame, fanout: int) -> DataFrame:
    """Root and upper steps of every block: tree, block, root, upper."""

    def hash_block(rows: pa.Table) -> pa.Table:
        leaves = rows.sort_by("position")["leaf"].to_pylist()
        root = _levels(leaves, fanout, rows["height"][0].as_py())[-1]
        return rows.slice(0, 1).select(["tree", "block", "above"]).append_column("root", pa.array(root))

    tree = f"tree {placed.schema['tree'].dataType.simpleString()}"
    roots = placed.select("tree", "block", "above", "height", "position", "leaf").groupBy("tree", "block")
    blocks = materialize(roots.applyInArrow(hash_block, f"{tree}, block bigint, above int, root string"), "manifest-blocks")
    rounds = blocks.agg(F.coalesce(F.max("above"), F.lit(0))).first()[0]

    # The last subtree of a round may have fewer blocks than the others. Empty blocks fill it, so that
    # each block has a partner there; they learn the subtree's root as all others do.
    last = blocks.groupBy("tree").agg(F.max("block").alias("last"), F.max("above").alias("above"))
    whole = F.pow(F.lit(float(fanout)), F.greatest(F.col("above") - 1, F.lit(0))).cast("bigint")
    upto = F.ceil((F.col("last") + 1) / whole).cast("bigint") * whole
    missing = F.when(upto > F.col("last") + 1, F.sequence(F.col("last") + 1, upto - 1))
    empty = last.select("tree", F.explode(missing).alias("block"), "above", F.lit(None).cast("string").alias("root"))
    state = blocks.union(empty).withColumn("upper", F.array().cast(STEPS))
    for i in range(rounds):
        apart = fanout**i
        digit = (F.floor(F.col("block") / apart) % fanout).cast("int")
        partners = Window.partitionBy("tree", F.floor(F.col("block") / (apart * fanout)), F.col("block") % apart)
        # Subtrees without a leaf stand last and are left out.
        state = state.withColumn("peers", F.collect_list("root").over(partners.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        beside = [F.array_join(F.slice("peers", start, n), "") for start, n in ((F.lit(1), digit), (digit + 2, F.lit(fanout)))]
        step = F.array(F.struct(beside[0].alias("left"), beside[1].alias("right")))
        goes_on = F.col("above") > i
        state = state.withColumn("upper", F.when(goes_on, F.concat("upper", step)).otherwise(F.col("upper")))
        parent = F.when(F.size("peers") > 0, F.sha2(F.array_join("peers", ""), 256))
        state = state.withColumn("root", F.when(goes_on, parent).otherwise(F.col("root"))).drop("peers")
        if i % 4 == 3:
            state = materialize(state, "manifest-round")
    return state.join(blocks.select("tree", "block"), [state["tree"].eqNullSafe(blocks["tree"]), state["block"] == blocks["block"]], "left_semi").drop("above")


def _with_steps(placed: DataFrame, upper: DataFrame, fanout: int) -> DataFrame:
    """Leaves with all columns of their block in `upper`; its steps follow those inside the block, as `proof`."""
    own = [c for c in placed.columns if c not in ("block", "above", "height", "position")]
    given = [c for c in upper.columns if c not in ("tree", "block", "upper")]

    def prove(leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("position")
        steps = _steps(_levels(leaves["leaf"].to_pylist(), fanout, leaves["height"][0].as_py()), fanout)
        same = pa.array(np.zeros(len(leaves), np.int64))
        columns = [leaves[c] for c in own] + [block[c].combine_chunks().take(same) for c in given]
        above = block["upper"].combine_chunks().take(same)
        return pa.table([*columns, steps, above], [*own, *given, "inside", "above"])

    fields = [f"`{c}` {frame.schema[c].dataType.simpleString()}" for frame, names in ((placed, own), (upper, given)) for c in names]
    schema = ", ".join([*fields, f"inside {STEPS}", f"above {STEPS}"])
    proved = placed.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block")).applyInArrow(prove, schema)
    return proved.withColumn("proof", F.concat("inside", "above")).drop("inside", "above")


def merkle_proofs(leaves: DataFrame, order: list[str], fanout: int = FANOUT) -> DataFrame:
    """Proof of every leaf: the columns of `leaves` with subroot, root and proof.

    `leaves` has tree and leaf (a digest in hex); its rows are put in `order`
    within their tree, equal ones by digest. subroot is the root of the leaf's
    own tree, root that of the tree over all subroots, ordered by `tree`, null
    first. proof lists, from the leaf up to the root, the digests left and
    right of the way.
    """
    placed = _in_blocks(leaves, [*order, "leaf"], fanout)
    upper = materialize(_swap_roots(placed, fanout), "manifest-upper")
    trees = upper.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("of"), F.col("root").alias("leaf"))
    placed_trees = _in_blocks(trees, ["of"], fanout)
    tops = _with_steps(placed_trees, _swap_roots(placed_trees, fanout), fanout)
    tops = tops.select("of", "root", F.col("proof").alias("top"))
    upper = upper.withColumnRenamed("root", "subroot").join(tops, F.col("tree").eqNullSafe(F.col("of")))
    upper = upper.select("tree", "block", "subroot", "root", F.concat("upper", "top").alias("upper"))
    return _with_steps(placed, upper, fanout)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by a proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def dataset_manifest(documents: DataFrame, received: Mapping[str, Column] | None = None, fanout: int = FANOUT) -> DataFrame:
    """Manifest of a dataset, and a check of its documents as they were received.

    A row for each document (doc_id, source, lang, n_chars, text; any may be
    null, others are ignored): doc_id, leaf, subroot, root, proof_sha256 (a
    digest of the proof), folded_root (the root that the received document
    leads to), verified, and the proof. `received` names fields that may have
    changed on the way, with the columns that hold them now. Repeated rows are
    leaves of their own. An empty dataset has an empty manifest.
    """
    fields = {c: F.col(c) for c in FIELDS}
    now = fields | dict(received or {})
    leaf = leaf_hash(fields)
    changed = [~now[c].eqNullSafe(fields[c]) for c in received or {}]
    arrived = F.when(F.greatest(F.lit(False), *changed), leaf_hash(now)) if changed else F.lit(None).cast("string")
    leaves = documents.select("doc_id", F.col("lang").alias("tree"), leaf.alias("leaf"), arrived.alias("arrived"))
    proved = merkle_proofs(materialize(leaves, "document-hashes"), ["doc_id"], fanout)
    beside = F.transform("proof", lambda step: F.concat(step["left"], step["right"]))
    root = folded(F.coalesce("arrived", "leaf"), F.col("proof"))
    proved = proved.withColumn("folded_root", root).withColumn("proof_sha256", F.sha2(F.array_join(beside, ""), 256))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"), "proof"
    )
