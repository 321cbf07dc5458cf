"""Find and remove passages of benchmark texts in training documents.

Texts are compared as words: A-Z lower-cased, letters, digits and everything
outside ASCII kept, all else a gap. A benchmark item's phrases are its runs of
ten words; an item of fewer words is one phrase. Each task cuts its documents
into shards, builds an FM-index of each shard, looks up every phrase in it whose
pairs of neighbouring words all occur there, and merges the words covered by
occurrences into spans.

Only runs of benchmark vocabulary long enough to hold a phrase enter an index,
which leaves out no occurrence and keeps the index small.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.batches import slices, words
from shelfspark.llm.fm_index import FMIndex
from shelfspark.session import materialize

WINDOW = 10
# Words of benchmark text that tasks hold at a time. A larger benchmark is
# searched block by block.
BLOCK_WORDS = 1_000_000
# Bits of the hash that tells which pairs of words a shard has.
PAIR_BITS = 23
FOUND = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"

_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


class PhraseTable(NamedTuple):
    """Distinct phrases of one length in sorted order, and the items that each is from."""

    phrases: np.ndarray  # a row of word ids each
    ends: np.ndarray  # where the items of each phrase end in `items`
    items: np.ndarray

    @classmethod
    def of(cls, phrases: np.ndarray, items: np.ndarray) -> PhraseTable:
        distinct, which = np.unique(phrases, axis=0, return_inverse=True)
        which, items = np.unique(np.stack((which.ravel(), items)), axis=1)
        return cls(distinct, np.cumsum(np.bincount(which, minlength=len(distinct))), items.astype(np.int32))

    def items_of(self, phrase: int) -> list[int]:
        return self.items[self.ends[phrase - 1] if phrase else 0 : self.ends[phrase]].tolist()

    def possible(self, pairs: np.ndarray) -> np.ndarray:
        """Numbers of the phrases whose neighbouring words all occur as neighbours, by `pairs` (see _pairs_in)."""
        left = np.arange(len(self.phrases))
        for j in range(self.phrases.shape[1] - 1):
            left = left[pairs[_pair(self.phrases[left, j], self.phrases[left, j + 1])]]
        return left


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring words, given by their ids."""
    both = first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)
    return (both * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PAIR_BITS)


def _pairs_in(ids: np.ndarray) -> np.ndarray:
    """For each hash of two words, whether it can occur in a sequence of ids."""
    seen = np.zeros(1 << PAIR_BITS, bool)
    seen[_pair(ids[:-1], ids[1:])] = True
    return seen


class Phrases:
    """The phrases of a block of benchmark items, as ids of their words."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.ids: dict[bytes, int] = {}
        self.names = [item for item, _ in items]
        found: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        for i, (_, said) in enumerate(items):
            if said:
                ids = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in said], np.int32)
                n = min(window, len(ids))
                found[n].append((i, np.lib.stride_tricks.sliding_window_view(ids, n)))
        self.by_length = {
            n: PhraseTable.of(np.concatenate([p for _, p in rows]), np.repeat([i for i, _ in rows], [len(p) for _, p in rows]))
            for n, rows in found.items()
        }

    def find(self, texts: list[bytes | None]) -> list[dict]:
        """Word count, hit spans (in words, end exclusive) and items found, for each text of a shard."""
        said = [words(t or b"") for t in texts]
        ends = np.cumsum([len(w) + 1 for w in said])
        starts = ends - [len(w) + 1 for w in said]
        out = [{"n_words": len(w), "spans": [], "items": []} for w in said]
        ids = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64)
        for w, at in zip(said, starts, strict=True):
            ids[at : at + len(w)] = np.fromiter(map(self.ids.get, w, repeat(0)), np.int64, len(w))
        where = self._runs(ids)
        if not len(where):
            return out
        index = FMIndex(ids[where], len(self.ids))
        edge, items = np.zeros(len(ids) + 1, np.int64), defaultdict(set)
        pairs = _pairs_in(ids[where])
        for n, table in self.by_length.items():
            possible = table.possible(pairs)
            phrase, at = index.search(table.phrases[possible])
            phrase, at = possible[phrase], where[at]
            np.add.at(edge, at, 1)
            np.add.at(edge, at + n, -1)
            text = np.searchsorted(ends, at, side="right")
            for t, p in np.unique(np.stack((text, phrase), axis=1), axis=0).tolist():
                items[t].update(self.names[i] for i in table.items_of(p))
        hit = np.diff(np.concatenate(([0], np.cumsum(edge) > 0)).astype(np.int8))
        first, last = np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)
        for t, a, b in zip(np.searchsorted(ends, first, side="right").tolist(), first.tolist(), last.tolist(), strict=True):
            out[t]["spans"].append({"start": a - int(starts[t]), "end": b - int(starts[t])})
        for t, names in items.items():
            out[t]["items"] = sorted(names)
        return out

    def _runs(self, ids: np.ndarray) -> np.ndarray:
        """Positions of known words in runs that can hold a phrase, each run with the gap after it."""
        known = np.diff(np.concatenate(([0], ids > 0, [0])).astype(np.int8))
        first, last = np.flatnonzero(known == 1), np.flatnonzero(known == -1)
        enough = last - first >= min(self.by_length, default=1)
        edge = np.zeros(len(ids) + 2, np.int64)
        edge[first[enough]] += 1
        edge[last[enough] + 1] -= 1
        return np.flatnonzero(np.cumsum(edge)[: len(ids)])


def phrase_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[Phrases]:
    """The phrases of a benchmark (item_id, text), in blocks of about `block_words` words; at least one block."""
    block, size, blocks = [], 0, 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("binary"))
    for item, text in rows.where("text is not null").toLocalIterator():
        block.append((item, words(bytes(text))))
        size += len(block[-1][1])
        if size >= block_words:
            yield Phrases(block)
            block, size, blocks = [], 0, blocks + 1
    if block or not blocks:
        yield Phrases(block)


def _merged(old: dict, new: dict) -> dict:
    spans: list[dict] = []
    for x in sorted(old["spans"] + new["spans"], key=lambda s: s["start"]):
        if spans and x["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], x["end"])
        else:
            spans.append(dict(x))
    return {"n_words": new["n_words"], "spans": spans, "items": sorted({*old["items"], *new["items"]})}


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where each document repeats benchmark phrases: doc_id, found (word count, word spans, item ids).

    One row for each row of `documents`. A null or empty text has no words; an
    empty benchmark, or one without words, is found nowhere. Items that share
    a phrase are all listed; an item without an id is listed as ''.
    """
    return _with_found(documents.select("doc_id", "text"), "text", benchmark).select("doc_id", "found")


def _with_found(rows: DataFrame, text: str, benchmark: DataFrame) -> DataFrame:
    """The rows with a column `found`: what all blocks of the benchmark find in `text`."""
    rows = rows.withColumn("found", F.lit(None).cast(FOUND))
    for i, phrases in enumerate(phrase_blocks(benchmark)):
        if i:  # one block at a time in memory
            rows = materialize(rows, "benchmark-passages")
        rows = rows.withColumn("found", _search(phrases)(F.col(text).cast("binary"), "found"))
    return rows


def _search(phrases: Phrases):
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found = [x for part in slices(texts) for x in phrases.find(part.to_pylist())]
        if earlier.null_count < len(earlier):
            found = [_merged(a, b) for a, b in zip(earlier.to_pylist(), found, strict=True)]
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])
        return pa.array(found, kind)

    return search


def cut(text: str, spans: list[dict]) -> str:
    """The text without the given spans of words; what stands between words at a cut goes too."""
    at = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    out, done = [], 0
    for s in spans:
        out.append(text[done : at[s["start"]][0]])
        done = at[s["end"] - 1][1]
    return "".join([*out, text[done:]])


def remove_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The same rows and columns, with benchmark passages cut out of `text`.

    Passages of all items are cut at once, since items can share words. A cut
    can bring two parts of another passage together, so changed texts are
    searched again until nothing is found. Texts without benchmark passages,
    null ones included, stay exactly as they are.
    """
    blocks = phrase_blocks(benchmark)
    remove = _remove(next(blocks))
    if next(blocks, None) is None:  # a single block is searched again within the task
        return documents.withColumn("text", remove("text"))
    clean, changed = [], documents.select(F.struct("*").alias("document"))
    while not clean or not changed.isEmpty():
        found = materialize(_with_found(changed, "document.text", benchmark), "benchmark-found")
        hit = F.size("found.spans") > 0
        clean.append(found.where(~hit).select("document.*"))
        text = _cut(F.col("document.text"), F.col("found.spans"))
        changed = found.where(hit).select(F.col("document").withField("text", text).alias("document"))
    return reduce(DataFrame.unionAll, clean)


def _cut(text: Column, spans: Column) -> Column:
    @F.arrow_udf("string")
    def cut_all(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([cut(t.as_py(), s.as_py()) for t, s in zip(texts, spans, strict=True)], pa.string())

    return cut_all(text, spans)


def _remove(phrases: Phrases):
    @F.arrow_udf("string")
    def removed(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            clean = part.to_pylist()
            todo = list(range(len(clean)))
            while todo:
                found = phrases.find([(clean[i] or "").encode() for i in todo])
                hit = [(i, x["spans"]) for i, x in zip(todo, found, strict=True) if x["spans"]]
                for i, spans in hit:
                    clean[i] = cut(clean[i], spans)
                todo = [i for i, _ in hit]
            out += clean
        return pa.array(out, pa.string())

    return removed


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document repeats benchmark phrases, and from which items."""
    found = find_benchmark_text(documents, benchmark)
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
