"""Audit how differently the sources of a language use its words.

A term's share in a source is smoothed and kept as a whole number, so all sums
are exact. Each source has a segment tree over the ids of its language's terms:
leaves are the source's counts, and subtrees with the same counts are one node,
whichever source they stand in. Two sources are compared by walking their trees
from the top together. Pairs of nodes that come up more than once are walked
once, with the number of times they occur.

Trees are cut into subtrees of BLOCK_TERMS terms, which Spark spreads over its
tasks; terms are numbered by frequency, so that the many rare ones, which most
sources lack, share nodes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.plans.ordering import with_positions
from shelfspark.session import materialize

LEAST_DOCS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
BLOCK_TERMS = 4096
# Most leaves of all trees that one task holds; with very many sources, blocks get fewer terms.
BLOCK_LEAVES = 1 << 22
# Terms that a task counts before it hands the counts on.
HELD_TERMS = 500_000
SLICE = 4 << 20

_LETTERS = b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_FOLD = bytes(b if b in _LETTERS else 32 for b in bytes(range(256)).lower())


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """Terms of a UTF-8 text, some megabytes at a time: A-Z lower-cased, runs of letters and characters outside ASCII."""
    text, start = text.translate(_FOLD), 0
    while start < len(text):
        end = text.find(b" ", start + SLICE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def count_terms(documents: DataFrame) -> DataFrame:
    """Terms of each language and source: lang, source, term, n (occurrences), docs (documents with it).

    Every source also has a row with an empty term and no counts. Counts come
    in parts, from each task, that are still to be added up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in groups.items():
                terms = [b"", *n]
                same = [pa.array([name]).take(pa.array(np.zeros(len(terms), np.int64))) for name in (lang, source)]
                counts = [pa.array([0, *c], pa.int64()) for c in (n.values(), map(docs.__getitem__, n))]
                yield pa.RecordBatch.from_arrays([*same, pa.array(terms, pa.binary()).cast(pa.string()), *counts], ["lang", "source", "term", "n", "docs"])
            groups.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c] for c in ("lang", "source", "text")), strict=True):
                n, docs = groups.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                before, seen = len(n), set()
                for terms in _terms(text.as_py()):
                    n.update(terms)
                    seen.update(terms)
                docs.update(seen)
                held += len(n) - before
                if held > HELD_TERMS:
                    yield from flush()
                    held = 0
        yield from flush()

    named = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return documents.select(*named, text).mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")


def shares(count: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * terms)), exact for totals below 9e15."""
    whole, left = np.divmod(count + SMOOTHING, total + SMOOTHING * terms)
    for _ in range(3):  # long division, three decimal digits at a time
        more, left = np.divmod(left * 1000, total + SMOOTHING * terms)
        whole = whole * 1000 + more
    return 1 + whole


class CountTrees:
    """Segment trees over the rows of a matrix of counts, in which equal subtrees are one node.

    A count of -1 marks an id without a term. `down[i]` has the two children,
    one level further down, of the nodes of level i from the top.
    """

    def __init__(self, counts: np.ndarray):
        missing = (1 << (counts.shape[1] - 1).bit_length()) - counts.shape[1]
        counts = np.pad(counts, ((0, 0), (0, missing)), constant_values=-1)
        self.counts, nodes = np.unique(counts, return_inverse=True)
        nodes, self.down = nodes.reshape(counts.shape), []
        while nodes.shape[1] > 1:
            size = nodes.max() + 1
            pairs, parents = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.down.insert(0, np.stack(np.divmod(pairs, size)))
            nodes = parents.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def walk(self, one: int, others: np.ndarray) -> tuple[np.ndarray, ...]:
        """Walk a tree together with each of `others`: (which other, count, other count, times) of the distinct leaf pairs."""
        which, times = np.arange(len(others)), np.ones(len(others), np.int64)
        a, b = np.full(len(others), self.roots[one]), self.roots[others]
        for children in self.down:
            size = children.max() + 1
            pairs = (np.tile(which, 2) * size + children[:, a].ravel()) * size + children[:, b].ravel()
            pairs, at = np.unique(pairs, return_inverse=True)
            added = np.zeros(len(pairs), np.int64)
            np.add.at(added, at, np.tile(times, 2))
            times, (pairs, b) = added, np.divmod(pairs, size)
            which, a = np.divmod(pairs, size)
        return which, self.counts[a], self.counts[b], times

    def leaves(self, one: int, other: int) -> tuple[np.ndarray, ...]:
        """Walk two trees together where the first has counts: (id, count, other count)."""
        place, a, b = np.zeros(1, np.int64), self.roots[[one]], self.roots[[other]]
        empty = np.flatnonzero(self.counts <= 0)  # nodes of the level without any count
        nothing = [np.isin(np.arange(len(self.counts)), empty)]
        for children in reversed(self.down):
            nothing.append(nothing[-1][children].all(axis=0))
        for children, none in zip(self.down, reversed(nothing[:-1]), strict=True):
            place = np.concatenate((place * 2, place * 2 + 1))
            a, b = children[:, a].ravel(), children[:, b].ravel()
            some = ~none[a]
            place, a, b = place[some], a[some], b[some]
        some = self.counts[a] > 0
        return place[some], self.counts[a][some], self.counts[b][some]


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Compare the sources of a language over one block of its terms, with each other and with the language."""
    lang, n_terms = sources["lang"][0].as_py(), sources["terms"][0].as_py()
    names = sources["source"].to_pylist()
    totals = np.append(sources["total"].to_numpy(), sources["lang_total"][0].as_py())
    out = []
    if not len(terms):  # a language without terms
        out = [(names[i], "pair", other, 0) for i in range(len(names)) for other in names[i + 1 :]]
    else:
        terms = terms.sort_by("position")
        row = {name: i for i, name in enumerate(names)}
        counts = np.zeros((len(names) + 1, len(terms)), np.int64)
        for i, used in enumerate(terms["sources"].to_pylist()):
            for use in used:
                counts[row[use["source"]], i] = use["n"]
        counts[-1] = counts.sum(axis=0)
        trees = CountTrees(counts)
        items = terms["term"].to_pylist()
        in_order = np.empty(len(items), np.int64)
        in_order[sorted(range(len(items)), key=lambda i: items[i].encode())] = np.arange(len(items))
        for i, name in enumerate(names):
            others = np.arange(i + 1, len(names))
            which, a, b, times = trees.walk(i, others)
            apart = np.abs(shares(a, totals[i], n_terms) - shares(b, totals[others][which], n_terms)) * times
            apart[a < 0] = 0
            value = np.zeros(len(others), np.int64)
            np.add.at(value, which, apart)
            out += [(name, "pair", names[other], v) for other, v in zip(others, value.tolist(), strict=True)]
            place, a, b = trees.leaves(i, len(names))
            above = shares(a, totals[i], n_terms) - shares(b, totals[-1], n_terms)
            best = [x for x in np.lexsort((in_order[place], -above)).tolist() if above[x] > 0][:TOP_TERMS]
            out += [(name, "term", items[place[x]], int(above[x])) for x in best]
    columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.string(),) * 3 + (pa.int64(),), strict=True)] if out else [
        pa.array([], t) for t in (pa.string(),) * 3 + (pa.int64(),)
    ]
    return pa.table([pa.array([lang] * len(out), pa.string()), *columns], ["lang", "source", "part", "item", "value"])


def _ranked(rows: DataFrame) -> DataFrame:
    place: Column = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return rows.withColumn("rank", place)


def source_divergence(documents: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """How far the sources of each language are apart, and by which terms: lang, source, part, item, value, rank.

    `documents` has lang, source and text; null ones count as empty, other
    columns are ignored and repeated rows count each. Terms in fewer than
    `least_docs` documents of their language are left out. Rows of part `pair`
    give each other source of the language with the sum of differences between
    the shares of all terms, in parts of SCALE; those of part `term` the
    TOP_TERMS terms whose share in the source is most above that in the
    language. A language without terms has pairs of value 0.
    """
    counts = count_terms(documents).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    # The empty term stands for the sources themselves.
    by_term = materialize(by_term.where((F.col("docs") >= least_docs) | (F.col("term") == "")), "term-counts")
    terms, used = by_term.where("term <> ''"), by_term.select("lang", F.explode("sources").alias("used"))
    sources = materialize(used.groupBy("lang", "used.source").agg(F.sum("used.n").alias("total")), "source-totals")
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    languages = sources.groupBy("lang").agg(F.count("*").alias("n_sources")).join(kept, "lang", "left").fillna(0)
    most = languages.agg(F.coalesce(F.max("n_sources"), F.lit(1))).first()[0]
    width = max(1, min(BLOCK_TERMS, BLOCK_LEAVES // (most + 1)))

    numbered = with_positions(terms.withColumn("rare", -F.col("n")), "lang", ["rare", "term"])
    numbered = numbered.select("lang", "term", "sources", "position", F.floor(F.col("position") / width).cast("bigint").alias("block"))
    blocks = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.ceil(F.col("terms") / width), F.lit(1)).cast("bigint") - 1)
    asked = sources.join(languages, "lang").select("lang", "source", "total", "terms", "lang_total", F.explode(blocks).alias("block"))
    compared = numbered.groupBy("lang", "block").cogroup(asked.groupBy("lang", "block")).applyInArrow(
        _compare, "lang string, source string, part string, item string, value bigint"
    )
    compared = materialize(compared, "source-differences")
    one_way = compared.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    other_way = one_way.select("lang", F.col("item").alias("source"), "part", F.col("source").alias("item"), "value")
    return _ranked(one_way.union(other_way)).union(_ranked(compared.where("part = 'term'")).where(F.col("rank") <= TOP_TERMS))
