"""Category walk and pagination chains on small made-up graphs."""

import random

from shelfspark.operators.graph import category_walk, pagination_chain

EDGE = "array<struct<dst:string,pos:int>>"


def _nodes(spark, kinds, edges):
    rows = [(u, k, [{"dst": d, "pos": p} for d, p in edges.get(u, [])]) for u, k in kinds.items()]
    return spark.createDataFrame(rows, f"url string, kind string, edges {EDGE}")


def test_walk_depth_limit_cycles_and_repeated_seeds(spark):
    kinds = {"d0": "branch", "c1": "branch", "c2": "branch", "c3": "branch", "c4": "listing", "l1": "listing",
             "x": "dead_end"}
    edges = {"d0": [("c1", 0), ("l1", 1), ("d0b", 2)], "c1": [("c2", 0), ("d0", 1)], "c2": [("c3", 0), ("x", 1)],
             "c3": [("c4", 0)], "l1": [("c1", 0)]}
    seeds = spark.createDataFrame([(0, "d0"), (1, "d0"), (2, "gone")], "seed_pos long, url string")
    got = {r.url: (r.depth, list(r.path), r.kind) for r in category_walk(seeds, _nodes(spark, kinds, edges)).collect()}
    assert got == {
        "d0": (0, [0], "branch"),
        "gone": (0, [2], "missing"),
        "c1": (1, [0, 0], "branch"),
        "l1": (1, [0, 1], "listing"),
        "d0b": (1, [0, 2], "missing"),
        "c2": (2, [0, 0, 0], "branch"),
        "c3": (3, [0, 0, 0, 0], "branch"),
        "x": (3, [0, 0, 0, 1], "dead_end"),
    }
    unbounded = {r.url: r.depth for r in category_walk(seeds, _nodes(spark, kinds, edges), None).collect()}
    assert unbounded["c4"] == 4


def test_walk_least_path_among_same_depth(spark):
    kinds = {"s": "branch", "a": "branch", "b": "branch", "t": "listing"}
    edges = {"s": [("b", 0), ("a", 1)], "a": [("t", 0)], "b": [("t", 5)]}
    seeds = spark.createDataFrame([(0, "s")], "seed_pos long, url string")
    got = {r.url: list(r.path) for r in category_walk(seeds, _nodes(spark, kinds, edges)).collect()}
    assert got["t"] == [0, 0, 5]


def _brute_chains(nxt, heads):
    out = set()
    for h in heads:
        seen, u, i = [], h, 1
        while u is not None and u not in seen:
            seen.append(u)
            out.add((h, u, i))
            i += 1
            u = nxt.get(u)
        # targets outside the node set end the chain
    return out


def test_chains_match_brute_force_on_random_graphs(spark):
    rng = random.Random(7)
    for trial in range(3):
        n = 40
        urls = [f"p{i}" for i in range(n)]
        nxt = {}
        for u in urls:
            r = rng.random()
            if r < 0.7:
                nxt[u] = urls[min(n - 1, urls.index(u) + 1)] if rng.random() < 0.8 else rng.choice(urls)
            elif r < 0.8:
                nxt[u] = "missing-page"
        nodes = spark.createDataFrame([(u, nxt.get(u)) for u in urls], "url string, next_url string")
        heads = rng.sample(urls, 6)
        got = {(r.head_url, r.url, r.page_no) for r in pagination_chain(
            spark.createDataFrame([(h,) for h in heads], "url string"), nodes).collect()}
        valid = {u: v for u, v in nxt.items() if v in set(urls)}
        assert got == _brute_chains(valid, heads), trial


def test_chain_loop_back_to_first_page(spark):
    nodes = spark.createDataFrame([("a", "a?page=2"), ("a?page=2", "a?page=3"), ("a?page=3", "a")],
                                  "url string, next_url string")
    got = sorted((r.url, r.page_no) for r in pagination_chain(spark.createDataFrame([("a",)], "url string"), nodes).collect())
    assert got == [("a", 1), ("a?page=2", 2), ("a?page=3", 3)]


def test_long_chain_and_loop(spark):
    """3,000 pages in a row, two ways into a loop of 1,500 pages, and a head without a capture."""
    nxt = {f"c{i}": f"c{i + 1}" for i in range(2999)} | {f"o{i}": f"o{(i + 1) % 1500}" for i in range(1500)} | {"in1": "in2", "in2": "o700"}
    urls = sorted({*nxt, *nxt.values()})
    nodes = spark.createDataFrame([(u, nxt.get(u)) for u in urls], "url string, next_url string")
    heads = ["c0", "c1500", "o3", "in1", "gone"]
    found = pagination_chain(spark.createDataFrame([(h,) for h in heads], "url string"), nodes)
    assert dict(found.dtypes) == {"head_url": "string", "url": "string", "page_no": "int"}
    assert {tuple(r) for r in found.collect()} == _brute_chains(nxt, heads[:4])
