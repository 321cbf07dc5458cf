"""Benchmark passages against a search of every phrase at every word."""

import hashlib
import random
import re

import numpy as np
import pytest

from shelfspark.llm import decontamination
from shelfspark.llm.decontamination import benchmark_overlap, remove_benchmark_text
from shelfspark.llm.fm_index import FMIndex

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


@pytest.mark.parametrize("seed", range(6))
def test_index_finds_every_occurrence(seed):
    rng = np.random.default_rng(seed)
    ids = rng.integers(0, 4, 300)
    if seed % 2:
        ids = np.tile(ids[:60], 5)  # long repeats
    phrases = rng.integers(1, 4, (30, 3))
    phrase, at = FMIndex(ids, 5).search(phrases)
    expected = {(p, i) for p, ph in enumerate(phrases) for i in range(len(ids) - 2) if (ids[i : i + 3] == ph).all()}
    assert sorted(zip(phrase.tolist(), at.tolist(), strict=True)) == sorted(expected)


def by_hand(text, benchmark):
    said = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in (text, *(b[1] for b in benchmark))]
    words, hit, items = said[0], set(), set()
    for (item, _), own in zip(benchmark, said[1:], strict=True):
        n = min(10, len(own))
        for window in {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else ():
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) == window:
                    hit.update(range(i, i + n))
                    items.add(str(item))
    return len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)


@pytest.fixture
def tables(spark):
    rng = random.Random(4)
    vocabulary = ["the", "of", "Été", "x1", "and", "to", "in"]
    items = [" ".join(rng.choices(vocabulary, k=k)) for k in (30, 12, 10, 25)]
    benchmark = [*enumerate(items), (20, "rare phrase"), (21, None), (22, "..."), (3, items[0]), (None, "nobody's own words")]
    docs = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(10)]
    docs += [f"start {items[0].upper()} -- end, {items[1]}!", items[2], items[0] * 2, None, "", "???", "a rare phrase indeed", "Nobody's own words"]
    first = items[3].split()
    docs += [" ".join(first[:12] + first + first[12:]), "long " * 30_000 + items[1]]
    rows = [(i, t, 7) for i, t in enumerate(docs)] + [(0, docs[0], 7)]
    schema = "doc_id bigint, text string, n_words int"
    return rows, benchmark, spark.createDataFrame(rows, schema), spark.createDataFrame(benchmark, "item_id bigint, text string")


@pytest.mark.parametrize("block", [decontamination.BLOCK_WORDS, 20])
def test_overlap_by_hand(tables, monkeypatch, block):
    rows, benchmark, docs, items = tables
    blocks = decontamination.phrase_blocks
    monkeypatch.setattr(decontamination, "phrase_blocks", lambda b: blocks(b, block))
    named = [("" if i is None else i, t) for i, t in benchmark]
    found = {r[0]: tuple(r)[1:] for r in benchmark_overlap(docs, items).collect()}
    assert found == {i: by_hand(t, named) for i, t, _ in rows}


def test_removal_leaves_nothing_and_keeps_clean_texts(tables):
    rows, benchmark, docs, items = tables
    clean = remove_benchmark_text(docs, items)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    for i, text, _ in rows:
        assert not by_hand(texts[i], benchmark)[4]
        if not by_hand(text, benchmark)[4]:
            assert texts[i] == text
    assert texts[10].startswith("start ") and texts[10].endswith("!")


def test_removal_does_not_depend_on_blocks(spark, tables, monkeypatch):
    rows, benchmark, docs, items = tables
    first, shared, last = (" ".join(f"{w}{i}" for i in range(n)) for w, n in (("a", 12), ("s", 10), ("b", 12)))
    nested = f"start {first[:17]} {shared} b0 b1 b2 {first[18:]} end"  # the first cut joins the parts of `first`
    docs = docs.union(spark.createDataFrame([(50, f"start {first} {shared} b0 b1 b2 end", 7), (51, nested, 7)], docs.schema))
    items = items.union(spark.createDataFrame([(30, f"{first} {shared}"), (31, f"{shared} {last}")], items.schema))
    whole = sorted(remove_benchmark_text(docs, items).collect(), key=str)
    blocks = decontamination.phrase_blocks
    monkeypatch.setattr(decontamination, "phrase_blocks", lambda b: blocks(b, block_words=20))
    parts = remove_benchmark_text(docs, items)
    assert parts.columns == docs.columns and sorted(parts.collect(), key=str) == whole
    assert [" ".join(r.text.split()) for r in whole if r.doc_id in (50, 51)] == ["start end"] * 2


def test_empty_benchmark_and_no_documents(spark, tables):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert benchmark_overlap(tables[2], none).where("contaminated").count() == 0
    assert benchmark_overlap(tables[2].limit(0), tables[3]).count() == 0
