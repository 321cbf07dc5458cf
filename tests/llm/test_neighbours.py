"""Nearest neighbours against exact search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import neighbours
from shelfspark.llm.neighbours import nearest_neighbours
from shelfspark.llm.pruned_graph import PrunedGraph


def exact(rows, k):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for i, v in rows:
        if i % 10 == 0:
            score = vectors @ np.array(v, np.float32).astype(float)
            out[i] = [int(x) for x in ids[np.lexsort((ids, -score))] if x != i][:k]
    return out


def test_recall_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 700)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 90)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2000, 24)) * rng.uniform(0.5, 2, size=(2000, 1))  # of different lengths
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = nearest_neighbours(df, F.col("vec_id") % 10 == 0, k=20).orderBy("query_id", "rank").collect()
    expected = exact(rows, 20)
    assert len(found) == 20 * len(expected)
    got = {q: [r.vec_id for r in found if r.query_id == q] for q in expected}
    assert np.mean([len(set(got[q]) & set(expected[q])) / 20 for q in expected]) >= 0.9


def test_one_long_vector_hides_no_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 24))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[7] *= 10_000
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found, expected = nearest_neighbours(df, F.col("vec_id") % 10 == 0, k=20).collect(), exact(rows, 20)
    got = {q: {r.vec_id for r in found if r.query_id == q} for q in expected}
    assert np.mean([len(got[q] & set(expected[q])) / 20 for q in expected]) >= 0.9


def test_copies_odd_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    good = [(i, [1.0, float(i % 3), 0.5]) for i in range(60)]
    odd = [(70, None), (80, [0.0, 0.0, 0.0]), (90, [nan, 1.0, 1.0]), (100, [inf, 1.0, 1.0]), (110, [None, 1.0, 1.0]), (120, [])]
    df = spark.createDataFrame([(i, v, 1) for i, v in good + odd], "vec_id bigint, embedding array<float>, rank int")
    found = nearest_neighbours(df, F.col("vec_id") % 10 == 0, k=20).orderBy("query_id", "rank").collect()
    expected = exact(good, 20)
    assert {q: [r.vec_id for r in found if r.query_id == q] for q in expected} == expected
    assert {r.query_id for r in found} == set(expected)
    few = nearest_neighbours(df.where("vec_id < 3"), F.col("vec_id") == 0, k=20).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert nearest_neighbours(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize(("clusters", "skew"), [(3, 0), (8, 0), (30, 1.5), (300, 1.5)])
def test_tight_clusters_are_all_found(clusters, skew):
    """Every edge stays within its cluster, and the sizes of clusters may differ by far."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(clusters, 64))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    sizes = np.arange(1, clusters + 1) ** -float(skew)
    vectors = centres[rng.choice(clusters, 4000, p=sizes / sizes.sum())] + 0.02 * rng.normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    found = PrunedGraph(vectors).search(vectors[::10], neighbours.BEAM)[:, :21]
    true = np.argsort(-(vectors[::10] @ vectors.T), axis=1)[:, :21]
    hits = [len(set(f) & set(t)) for f, t in zip(found.tolist(), true.tolist(), strict=True)]
    assert np.mean(hits) / 21 >= 0.95 and min(hits) > 1


def test_clustered_queries_go_to_near_shards_only(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 200)
    asked, search = [], neighbours._search
    monkeypatch.setattr(neighbours, "_search", lambda graphs, queries, *rest: asked.append(queries) or search(graphs, queries, *rest))
    rng = np.random.default_rng(4)
    vectors = np.repeat(np.eye(16), [600, *[93] * 15], axis=0) + 0.01 * rng.normal(size=(1995, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found, expected = nearest_neighbours(df, F.col("vec_id") % 10 == 0, k=20).collect(), exact(rows, 20)
    got = {q: {r.vec_id for r in found if r.query_id == q} for q in expected}
    assert np.mean([len(got[q] & set(expected[q])) / 20 for q in expected]) >= 0.95
    shards = asked[1].select(F.size("shards").alias("n")).agg(F.avg("n"), F.max("n")).first()
    assert shards[0] < 4  # of over a dozen
