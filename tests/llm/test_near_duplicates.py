"""Near-duplicate groups against all pairs compared one by one."""

import re

import numpy as np
import pytest
import xxhash

from shelfspark.llm.components import connected_components
from shelfspark.llm.gray_index import gray_rank, linked
from shelfspark.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups, near_duplicates, simhash


def groups(edges, nodes):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_gray_neighbours_differ_in_one_bit():
    codes = np.arange(64, dtype=np.uint64) ^ (np.arange(64, dtype=np.uint64) >> np.uint64(1))
    assert gray_rank(codes).tolist() == list(range(64))


@pytest.mark.parametrize("seed", range(8))
def test_index_links_like_all_pairs(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 300))
    codes = rng.integers(0, 2**63, 4, dtype=np.uint64)[rng.integers(0, 4, n)]
    for _ in range(seed):
        codes = codes ^ (np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64))
    buckets, ids = rng.integers(0, 3, n), rng.permutation(n)
    near = [
        (int(ids[i]), int(ids[j]))
        for i in range(n) for j in range(i)
        if buckets[i] == buckets[j] and int(codes[i] ^ codes[j]).bit_count() <= 4
    ]
    a, b = linked(buckets, codes, ids, 4)
    assert {**{i: i for i in range(n)}, **dict(zip(a.tolist(), b.tolist(), strict=True))} == groups(near, range(n))


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 202), (202, 200), (200, 201)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    expected = {k: v for k, v in groups(links, {x for link in links for x in link}).items() if k != v}
    assert {k: v for k, v in found.items() if k != v} == expected


def by_hand(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


ODD = ["", None, " \t\n", "One", "a b c", "É é x Y z\x0bw", "same words " * 40, "same words " * 40, "x " * 70_000]


def test_fingerprints_by_hand():
    for text in ODD:
        assert simhash(None if text is None else text.encode(), 4) % (1 << 64) == by_hand(text)


def test_groups_of_odd_and_similar_texts(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(500)]
    base = [" ".join(rng.choice(words, 400)) for _ in range(6)]
    texts = ODD + base + [t + " tail" for t in base] + [t.replace("w1 ", "w2 ", 1) for t in base]
    rows = [(i * 3 + 1, t, i) for i, t in enumerate(texts)] + [(None, base[0], 0), (1, ODD[0], 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint int")
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    codes = {r[0]: by_hand(r[1]) for r in rows if r[0] is not None}
    edges = [(a, b) for a in codes for b in codes if a < b and (codes[a] ^ codes[b]).bit_count() <= 4]
    expected = groups(edges, codes)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    shown = near_duplicate_groups(docs).where("doc_id is not null").collect()
    assert all(r.fingerprint == f"{codes[r.doc_id]:016x}" for r in shown)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted({r.doc_id for r in kept.collect()} - {None}) == sorted(set(expected.values()))


def test_no_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
