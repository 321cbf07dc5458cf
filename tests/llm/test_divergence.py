"""Source divergence against a plain version over all terms."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfspark.llm import divergence as D


def brute_force(rows, least_docs):
    docs, counts = {}, {}
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", folded)
        docs.setdefault(lang, Counter()).update(set(terms))
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def share(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1000000000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        of_lang = share(sum(sources.values(), Counter()))
        of_source = {s: share(c) for s, c in sources.items()}
        for s, p in of_source.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in of_source.items() if o != s]
            terms = [(of_lang[t] - p[t], t.encode()) for t in kept if sources[s][t] and p[t] > of_lang[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(out)


@pytest.mark.parametrize("width", [4096, 7])
def test_equals_a_plain_version(spark, monkeypatch, width):
    """Many terms and few, a source without terms, nulls, repeated rows and ties; over one block and many."""
    monkeypatch.setattr(D, "BLOCK_TERMS", width)
    monkeypatch.setattr(D, "SLICE", 16)
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("Aa", "é", "b", "ß") for b in "abcdefghijklmnopqrstuvwxyz"]
    rows = [
        (rng.choice(["de", "en", None]), rng.choice("abc") if i % 9 else None, " 1,".join(rng.choices(words, range(1, 105), k=rng.randrange(60))))
        for i in range(400)
    ]
    rows += [("de", "none", "12 -"), ("fr", "x", "seul"), ("fr", "y", None), ("one", "z", ""), *rows[:20]]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    found = D.source_divergence(documents, 10).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 10)


def test_empty_table(spark):
    assert D.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_shares_are_exact():
    for count, total, terms in [(0, 0, 1), (10**14, 3 * 10**14, 7), (8 * 10**15, 8 * 10**15 + 5, 3), (17, 1000003, 40)]:
        assert D.shares(np.array([count]), total, terms)[0] == 1 + 10**9 * (count + 5) // (total + 5 * terms)


def test_equal_subtrees_are_one_node():
    trees = D.CountTrees(np.array([[1, 2] * 8, [1, 2] * 8, [1, 2] * 7 + [3, 3]]))
    assert [level.shape[1] for level in trees.down] == [2, 2, 2, 2]
    assert trees.roots[0] == trees.roots[1] != trees.roots[2]
